"""Discover the built-in jobs and their reference SQL queries."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from docketry import plans

Job = Callable[..., DataFrame]

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def discover_jobs() -> dict[str, Job]:
    """Find the public functions in ``docketry.plans`` that take ``spark`` and return a DataFrame."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and _is_job(name, function):
                jobs[name] = function
    return jobs


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_expected_sql(name: str) -> str:
    """Load the DuckDB query in ``<name>.sql``, which reads views named after the input tables.

    The query defines the expected result of the job of that name with its default arguments. An
    ``${other}`` placeholder expands to the query in ``other.sql``.
    """
    return _INCLUDE_PATTERN.sub(
        lambda match: load_expected_sql(match[1]),
        find_sql_files()[name].read_text("utf-8"),
    )


def _is_job(name: str, function: Job) -> bool:
    signature = inspect.signature(function)
    takes_session = next(iter(signature.parameters), None) == "spark"
    return (
        takes_session
        and signature.return_annotation is DataFrame
        and not name.startswith("_")
    )
