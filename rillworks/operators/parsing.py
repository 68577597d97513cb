"""Parse comma-separated lines into typed rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """One field of a line. If `read` returns null and `fault` is set, the line is malformed."""

    name: str
    read: Callable[[Column], Column] = lambda text: text
    fault: str | None = None


@dataclass(frozen=True)
class LineFormat:
    """The positional schema of a feed's lines.

    Lines are split on every comma, with no quoting support, and trailing empty fields are dropped.
    Extra fields are ignored, unless `exact` makes them an error. `time` and `sender` name the
    event-time and sender fields, if the feed has them.
    """

    feed: str
    fields: tuple[Field, ...]
    time: str | None = None
    sender: str | None = None
    exact: bool = False


def format_parse_error(feed: str) -> Column:
    """Build an error message that identifies a malformed line and why it failed to parse."""
    template = "malformed line %s of %s (%s): %s"
    return F.format_string(template, "line_id", F.lit(feed), "reason", "line")


def _get_first_error(line_format: LineFormat) -> Column:
    actual = F.size("_pieces")
    expected = len(line_format.fields)
    count_mismatch = actual != expected if line_format.exact else actual < expected
    reason = F.when(F.col("line").isNull(), "null_line").when(
        count_mismatch, "field_count"
    )
    for field in line_format.fields:
        if field.fault:
            reason = reason.when(F.col(field.name).isNull(), field.fault)
    return reason


def validate_lines(
    lines: DataFrame, line_format: LineFormat, strict: bool = False
) -> DataFrame:
    """Add each line's typed fields and an error `reason`, which is null for valid lines.

    With `strict`, a malformed line fails the query with an error that identifies the line.
    """
    fields = line_format.fields
    tokens = F.split(F.rtrim("line", F.lit(",")), ",", len(fields) + 1)
    parsed = (
        lines.withColumn("_pieces", tokens)
        .withColumns(
            {f.name: f.read(F.get("_pieces", i)) for i, f in enumerate(fields)}
        )
        .withColumn("reason", _get_first_error(line_format))
    )
    parse_result = F.array(F.struct(*(field.name for field in fields), "reason"))
    if strict:
        error = F.raise_error(format_parse_error(line_format.feed))
        parse_result = F.when(F.col("reason").isNull(), parse_result).otherwise(error)
    # The generator blocks predicate pushdown on its output columns. Pushed-down filters would
    # re-parse each line, and could drop a malformed line before the strict check runs.
    return parsed.select(*lines.columns, F.inline(parse_result))


def parse_valid_lines(
    lines: DataFrame, line_format: LineFormat, strict: bool = False
) -> DataFrame:
    """Return the valid lines, with typed fields in place of the raw text."""
    validated = validate_lines(lines, line_format, strict)
    return validated.where(F.col("reason").isNull()).drop("line", "reason")


def malformed(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the malformed lines unchanged, with their `feed` and error `reason`."""
    validated = validate_lines(lines, line_format)
    return validated.where(F.col("reason").isNotNull()).select(
        F.lit(line_format.feed).alias("feed"), *lines.columns, "reason"
    )
