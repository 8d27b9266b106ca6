"""Discovery of built-in jobs and their equivalent SQL queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from cohortspark import plans

Job = Callable[..., DataFrame]


def discover_entry_points() -> dict[str, Job]:
    """Return all public functions under ``cohortspark.plans`` that take ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def discover_jobs() -> dict[str, Job]:
    """Return the entry points with no required arguments other than ``spark`` and ``data_dir``."""
    return {
        name: job
        for name, job in discover_entry_points().items()
        if not required_arguments(job)
    }


def required_arguments(job: Job) -> list[str]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent to running the job with its default arguments, or None if there is none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
