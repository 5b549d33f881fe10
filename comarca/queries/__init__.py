"""Entry points for all jobs and reports. Each takes a SparkSession and a directory of input datasets.

Queries that write output also accept `lake_dir`. Reusing a `lake_dir` overwrites or appends to its data;
if it is omitted, a new directory is created under spark.checkpoint.dir.

Each module has a companion NAME_sql module with equivalent DuckDB SQL, and the tests compare their results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from comarca.queries import (
    checks,
    ingest,
    models,
    profiles,
    reports,
    steps,
    streams,
    tables,
    transform,
)

QUERY_MODULES = (
    ingest,
    transform,
    steps,
    tables,
    checks,
    profiles,
    reports,
    models,
    streams,
)


def by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
