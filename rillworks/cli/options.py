"""Generate CLI options from function signatures so that the two stay in sync."""

import inspect
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from types import UnionType
from typing import Annotated, Any, Literal, Union, get_args, get_origin

from pyspark.sql import DataFrame

from rillworks.functions.times import DAY, HOUR, MINUTE, SECOND
from rillworks.sources.inputs import InputKind

# Called with the input's name, address and kind.
InputOpener = Callable[[str, str, InputKind], DataFrame]

_UNITS = {"second": SECOND, "minute": MINUTE, "hour": HOUR, "day": DAY}

# Injected by the command rather than exposed as CLI options.
_INJECTED_PARAMS = ("job", "spark")


def duration(text: str) -> timedelta:
    """Parse a duration such as `90s`, `0.5h`, `1 minute` or `10 minutes`."""
    if match := re.fullmatch(r"(\d+(?:\.\d+)?) ?([a-z]+)", text):
        for name, unit in _UNITS.items():
            if match[2] in (name[0], name, f"{name}s"):
                return float(match[1]) * unit
    raise ArgumentTypeError(f"{text!r} is not a duration such as 90s or '10 minutes'")


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def named_address(text: str) -> tuple[str, str]:
    name, separator, address = text.partition("=")
    if not (separator and name.isidentifier()):
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=ADDRESS")
    return name, address


_TYPE_PARSERS = {timedelta: duration, datetime: instant}


@dataclass(frozen=True)
class Option:
    """CLI option for a parameter of type `item`, or a `Sequence` or `Mapping` of that type."""

    name: str
    default: Any
    container: type | None
    item: Any

    @classmethod
    def of(cls, parameter: inspect.Parameter) -> "Option":
        hint = parameter.annotation
        if get_origin(hint) in (Union, UnionType):
            hint = get_args(hint)[0]
        if get_origin(hint) in (Sequence, Mapping):
            return cls(
                parameter.name, parameter.default, get_origin(hint), get_args(hint)[-1]
            )
        return cls(parameter.name, parameter.default, None, hint)

    @property
    def input_kind(self) -> InputKind | None:
        return get_args(self.item)[1] if get_origin(self.item) is Annotated else None

    def add_to(self, parser: ArgumentParser) -> None:
        required = self.default is inspect.Parameter.empty
        parser.add_argument(
            "--" + self.name.replace("_", "-"),
            required=required,
            default=None if required else self.default,
            nargs="+" if self.container else None,
            help=self._help(required),
            **self._syntax(),
        )

    def value_in(self, args: Namespace, open_input: InputOpener) -> Any:
        """Return this option's value from `args`, opening input addresses as DataFrames."""
        value = getattr(args, self.name)
        kind = self.input_kind
        if kind is None or value is None:
            return value
        if self.container is Mapping:
            return {name: open_input(name, address, kind) for name, address in value}
        if self.container is Sequence:
            return [open_input(self.name, address, kind) for address in value]
        return open_input(self.name, value, kind)

    def _syntax(self) -> dict[str, Any]:
        if self.container is Mapping:
            return {"type": named_address, "metavar": "FEED=ADDRESS"}
        if self.input_kind:
            return {"metavar": "ADDRESS"}
        if get_origin(self.item) is Literal:
            return {"choices": get_args(self.item)}
        type_parser = _TYPE_PARSERS.get(self.item, self.item)
        return {"type": type_parser, "metavar": type_parser.__name__.upper()}

    def _help(self, required: bool) -> str | None:
        if kind := self.input_kind:
            columns = ", ".join(column.split()[0] for column in kind.schema.split(","))
            return f"{'a stream' if kind.streaming else 'a table'} of {columns}"
        return None if required or not self.default else f"default: {self.default}"


def get_options(function: Callable) -> list[Option]:
    parameters = inspect.signature(function).parameters
    return [
        Option.of(parameter)
        for name, parameter in parameters.items()
        if name not in _INJECTED_PARAMS
    ]


def call_with_options(
    function: Callable, args: Namespace, open_input: InputOpener, **injected: Any
) -> Any:
    """Call `function` with the parsed options and any `injected` values its signature declares."""
    parameters = inspect.signature(function).parameters
    kwargs = {
        option.name: option.value_in(args, open_input)
        for option in get_options(function)
    }
    return function(
        **kwargs, **{name: injected[name] for name in injected if name in parameters}
    )
