"""Index of the register's built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from evenkeel.queries import (
    catalog,
    comparisons,
    databases,
    models,
    quality,
    sheets,
    streams,
    summaries,
    syncs,
    units,
    warehouse,
    workbooks,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    workbooks,
    sheets,
    quality,
    comparisons,
    syncs,
    units,
    warehouse,
    databases,
    catalog,
    summaries,
    models,
    streams,
)


def jobs() -> dict[str, Job]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
