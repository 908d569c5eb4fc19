"""Discovery and option parsing for jobs that run on a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import cache
from typing import get_type_hints

from pyspark.sql import DataFrame

from changelake import plans, streaming
from changelake.errors import JobError

OPTION_PARSERS: dict[object, Callable[[str], object]] = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[datetime]: lambda text: [
        datetime.fromisoformat(timestamp) for timestamp in text.split(",")
    ],
}


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in the job packages that require exactly ``spark`` and ``data_dir``, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and _required(function) == ["spark", "data_dir"]
    }


def parse_options(
    job: Callable[..., DataFrame], raw_options: Mapping[str, str]
) -> dict[str, object]:
    """Parse string values for a job's optional parameters according to its type hints."""
    option_types = {
        name: hint
        for name, hint in get_type_hints(job).items()
        if name not in (*_required(job), "return")
    }
    if unknown := sorted(raw_options.keys() - option_types.keys()):
        raise JobError(
            f"{job.__name__} has no option {', '.join(unknown)}; it takes: {', '.join(option_types) or 'none'}"
        )
    try:
        return {
            name: OPTION_PARSERS[option_types[name]](value)
            for name, value in raw_options.items()
        }
    except ValueError as error:
        raise JobError(f"bad option for {job.__name__}: {error}") from error


def _required(function: Callable) -> list[str]:
    return [
        name
        for name, param in inspect.signature(function).parameters.items()
        if param.default is param.empty
    ]
