"""Tests for batch scan counts and dimension member completeness during warehouse loads."""

import pytest

from crashmart.model.records import CODE_COLUMNS
from crashmart.model.tables import DIMENSIONS
from crashmart.plans.dimensions import distinct_codes, extract_natural_keys
from tests.support.builders import DEFAULT_ACCIDENT, make_records
from tests.support.compare import rows

SIZE = 20_000


@pytest.fixture
def many(spark, scratch):
    values = DEFAULT_ACCIDENT | {"mpio": "id % 20", "condmuerto": "id % 2"}
    code_exprs = [f"int({value}) AS {name}" for name, value in values.items()]
    return scratch.keep(spark.range(SIZE).selectExpr("id AS record_id", *code_exprs))


@pytest.mark.parametrize("condition", ["true", "false"])
def test_distinct_codes_preserve_natural_keys_of_null_invalid_and_duplicate_records(
    spark, scratch, condition
):
    edge_cases = [{name: value} for name in CODE_COLUMNS for value in (None, -1, 99)]
    records_df = make_records(spark, *edge_cases, dict.fromkeys(CODE_COLUMNS))
    raw_df = scratch.keep(records_df.union(records_df).filter(condition))
    codes = distinct_codes(raw_df, DIMENSIONS, scratch)
    for table in DIMENSIONS:
        actual = extract_natural_keys(codes[table], table)
        expected = extract_natural_keys(raw_df, table)
        assert set(rows(actual)) == set(rows(expected))
