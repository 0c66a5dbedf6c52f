"""Named query registry. Each query takes a session and an input folder, and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (
    "jobs",
    "plans.staging",
    "plans.punctuality",
    "plans.reports",
    "plans.quality",
    "plans.timetables",
    "plans.fleet",
    "plans.network",
    "plans.models",
    "streaming",
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of each subject's `queries` module, keyed by name."""
    modules = (
        importlib.import_module(f"kerbtime.{subject}.queries") for subject in SUBJECTS
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
