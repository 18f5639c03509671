"""Build DataFrames from small in-memory data, such as model parameters or job counters."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def inline_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame with ``rows`` inlined in its plan, so scans need no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    structs = pa.array(
        [tuple(row) for row in rows], pa.struct(to_arrow_schema(spark_schema))
    )
    return spark.createDataFrame(pa.Table.from_struct_array(structs), spark_schema)
