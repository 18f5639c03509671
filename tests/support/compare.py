"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crashmart.model.tables import TABLES


def rows(df, *columns):
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sort_nulls_last(tuples):
    """Return the tuples sorted with nulls last."""
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def sorted_rows(df, *columns):
    return sort_nulls_last(rows(df, *columns))


def collect_star_rows(star):
    """Collect the sorted rows of all six star schema tables."""
    return {table: sorted_rows(star[table]) for table in TABLES}


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir, query):
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def assert_same_table(actual, expected, ordered=False):
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not ordered:
        fields = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in fields]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        if not actual[field.name].equals(expected[field.name]):
            expected_values = expected[field.name].to_pylist()
            if pa.types.is_floating(field.type):
                expected_values = pytest.approx(expected_values, rel=1e-11)
            assert actual[field.name].to_pylist() == expected_values, field.name


def physical_plan(df):
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
