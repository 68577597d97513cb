"""Registry of the streaming jobs, batch reports and predefined plans that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from rillworks import jobs, plans, reports
from rillworks.streaming.tables import Result


def _public_functions(package: ModuleType) -> dict[str, Callable]:
    functions = {}
    for module_info in iter_modules(package.__path__, f"{package.__name__}."):
        for name, member in vars(import_module(module_info.name)).items():
            if inspect.isfunction(member) and member.__module__ == module_info.name:
                functions[name] = member
    return {
        name: function
        for name, function in functions.items()
        if not name.startswith("_")
    }


# A job returns a `Result` unless it writes to a broker.
JOBS = {
    name: function
    for name, function in _public_functions(jobs).items()
    if inspect.signature(function).return_annotation in (Result, Result | None)
}

REPORTS = _public_functions(reports)

PLANS = {
    name: function
    for name, function in _public_functions(plans).items()
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
