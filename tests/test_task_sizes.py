"""The number of rows per load task must stay bounded as the fact table grows."""

from collections import Counter

import pytest

from crashmart.operators import numbering
from crashmart.operators.numbering import LoadOrder
from tests.support.compare import sorted_rows


@pytest.mark.parametrize("few_blocks", [True, False])
def test_row_numbering_keeps_partition_size_bounded(
    spark, scratch, monkeypatch, few_blocks
):
    monkeypatch.setattr(numbering, "TASK_ROWS", 200)
    monkeypatch.setattr(numbering, "fits_broadcast", lambda _: few_blocks)
    df = spark.range(0, 6_400_000, 1_000)
    load_order = LoadOrder.of(df, ["id"], scratch)
    numbered_df = load_order.number(load_order.locate(df), "n")
    actual = sorted_rows(numbered_df.selectExpr("id", "n", "spark_partition_id()"))
    assert [row_number for _, row_number, _ in actual] == list(range(1, 6_401))
    assert max(Counter(partition_id for *_, partition_id in actual).values()) <= 400
