"""Job entry points. Each is a function that takes ``(spark, data_dir)``.

The data directory is read-only and holds the Parquet tables listed in ``crashmart.sources.parquet``.
Jobs that write output use an isolated warehouse under ``spark.checkpoint.dir``.

Queries that can be expressed in plain SQL are followed by a ``<NAME>_SQL`` constant. This reference
SQL is written for DuckDB, independently of the Spark code, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashmart.queries import (
    dashboard,
    ingest,
    insights,
    models,
    quality,
    reports,
    star_tables,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (ingest, star_tables, quality, reports, dashboard, insights, models, streams)


def get_all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or ``None`` if it is not defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
