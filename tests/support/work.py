"""Collect input and shuffle row counts from Spark stage metrics."""

from contextlib import contextmanager
from itertools import takewhile
from types import SimpleNamespace


def _iter_latest_stages(spark):
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
    stages = (
        sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, None)
    )
    return (stages.apply(n) for n in range(stages.size()))


@contextmanager
def counted_work(spark):
    """Yield the block's metrics; ``rows_read`` and ``rows_shuffled`` are set when it exits."""
    last_stage_id = next((stage.stageId() for stage in _iter_latest_stages(spark)), -1)
    metrics = SimpleNamespace()
    yield metrics
    stages = list(
        takewhile(
            lambda stage: stage.stageId() > last_stage_id, _iter_latest_stages(spark)
        )
    )
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
