"""Test that partitioned writes do not buffer each task's rows for a sort."""

from contextlib import ExitStack

from crashmart.runtime.session import default_settings
from crashmart.sources.parquet import publish


def test_all_partitions_are_written_without_sorting(spark, tmp_path, planned_writes):
    df = spark.range(90, numPartitions=2).selectExpr("id", "int(id % 3) AS anio")
    written_df = publish(df, str(tmp_path), "extract", partition_by=["anio"])
    assert sorted(written_df.collect()) == df.collect()
    assert len(list(tmp_path.glob("extract/anio=*/*.parquet"))) == 6
    (plan,) = planned_writes()
    assert "Sort" not in plan


def test_default_settings_persist_until_last_overlapping_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(default_settings(spark, {key: "4"}))
        with default_settings(spark, {key: "4"}):
            outer_stack.close()
            assert spark.conf.get(key, None) == "4"
    assert spark.conf.get(key, None) is None
