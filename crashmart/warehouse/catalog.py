"""Register warehouse tables in a Spark catalog namespace so they can be queried by name."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crashmart.functions.expressions import literal, aliased_columns
from crashmart.model.star import StarSchema
from crashmart.model.tables import FACT, TABLES, Table
from crashmart.operators.unions import union_all
from crashmart.runtime.concurrency import map_concurrently
from crashmart.runtime.scratch import ScratchDir
from crashmart.warehouse.namespaces import quoted, storage_namespace, stored_name
from crashmart.warehouse.store import YEAR, Warehouse

DEFAULT_NAMESPACE = "accidentes"

_OWNER = "crashmart.warehouse"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist, with managed tables stored under ``location``."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION {literal(location)}"
    )


@contextmanager
def temporary_namespace(scratch: ScratchDir) -> Iterator[str]:
    """Yield a temporary namespace and drop it on exit. External table files are preserved."""
    namespace = f"crashmart_{uuid4().hex}"
    namespaces = namespace, storage_namespace(namespace)
    for name in namespaces:
        create_namespace(scratch.spark, name, scratch.path("namespace"))
    try:
        yield namespace
    finally:
        for name in namespaces:
            scratch.spark.sql(f"DROP NAMESPACE {name} CASCADE")


def drop_table_or_view(spark: SparkSession, name: str) -> None:
    """Drop the named table or view if it exists."""
    if spark.catalog.tableExists(name):
        object_type = (
            "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        )
        spark.sql(f"DROP {object_type} {name}")


def register(warehouse: Warehouse, namespace: str = DEFAULT_NAMESPACE) -> None:
    """Register the six tables in a namespace, replacing any existing tables with the same names.

    The warehouse records the namespace and refreshes it after each write job. The catalog lists
    partition columns last, so the fact table is exposed through a view that restores the declared
    column order. Filters on the year still benefit from partition pruning.
    """
    spark = warehouse.spark
    for name in (namespace, storage_namespace(namespace)):
        create_namespace(spark, name, f"{warehouse.location}/managed/{name}")

    def register_table(table: Table) -> None:
        public_name = quoted(namespace, table.name)
        storage_name = stored_name(namespace, table)
        for identifier in dict.fromkeys((public_name, storage_name)):
            drop_table_or_view(spark, identifier)
        partition_clause = f"PARTITIONED BY ({YEAR})" if table is FACT else ""
        spark.sql(
            f"CREATE TABLE {storage_name} ({table.schema}) USING parquet {partition_clause}"
            f" LOCATION {literal(warehouse.path(table))}"
            f" TBLPROPERTIES ('{_OWNER}' = {literal(warehouse.location)})"
        )
        if table is FACT:
            spark.catalog.recoverPartitions(storage_name)
            spark.sql(
                f"CREATE VIEW {public_name} AS SELECT {', '.join(table.columns)} FROM {storage_name}"
            )

    map_concurrently(spark, TABLES, register_table)
    warehouse.namespaces.remember(namespace)


def register_warehouse(warehouse: Warehouse) -> None:
    """Ensure the warehouse is registered in this session under its namespaces or the default."""
    spark = warehouse.spark

    def is_registered(namespace: str) -> bool:
        fact_name = stored_name(namespace, FACT)
        table_names = [fact_name, *(quoted(namespace, table.name) for table in TABLES)]
        if not all(map(spark.catalog.tableExists, table_names)):
            return False
        return (_OWNER, warehouse.location) in spark.sql(
            f"SHOW TBLPROPERTIES {fact_name}"
        ).collect()

    for namespace in warehouse.namespaces.names() or [DEFAULT_NAMESPACE]:
        if not is_registered(namespace):
            register(warehouse, namespace)
    warehouse.namespaces.refresh()


def read_registered_star(
    spark: SparkSession, namespace: str = DEFAULT_NAMESPACE
) -> StarSchema:
    """Read the star schema from its catalog tables."""
    return StarSchema(lambda table: spark.table(quoted(namespace, table.name)))


def list_tables(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """List each table with its columns and row count. The namespace must not be empty."""

    def describe_table(name: str) -> DataFrame:
        df = spark.table(quoted(namespace, name))
        metadata = {
            "table_name": literal(name),
            "column_names": literal(",".join(df.columns)),
        }
        return df.agg(*aliased_columns(**metadata, row_count="count(*)"))

    catalog_rows = spark.sql(f"SHOW TABLES IN {quoted(namespace)}").collect()
    table_names = [row.tableName for row in catalog_rows if not row.isTemporary]
    return union_all(map(describe_table, table_names)).orderBy("table_name")


def bootstrap(warehouse: Warehouse, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Create or reset the warehouse and its namespace, then list the namespace's tables."""
    register(warehouse.reset(), namespace)
    return list_tables(warehouse.spark, namespace)
