"""Bootstrap confidence intervals for the mean of a small-integer measure."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_DRAWS_PER_STEP = 100


def bootstrap_mean_intervals(
    df: DataFrame,
    group: str,
    measure: str,
    confidence: float = 0.95,
    num_resamples: int = 4_000,
) -> DataFrame:
    """Return the size ``n``, ``mean`` and confidence bounds ``low`` and ``high`` for each group.

    Sampling ``n`` rows with replacement is equivalent to one multinomial draw from their
    histogram, so Spark counts each value once and the resampling cost is independent of ``n``.
    ``group`` must be a string column. Its value seeds the RNG, making intervals reproducible.
    """

    def resample(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by(measure)
        group_key = histogram[group][0].as_py()
        values = histogram[measure].to_numpy().astype(float)
        counts = histogram["count"].to_numpy()
        n = int(counts.sum())
        rng = np.random.default_rng(zlib.crc32(group_key.encode()))
        means = [
            rng.multinomial(n, counts / n, _DRAWS_PER_STEP) @ values / n
            for _ in range(0, num_resamples, _DRAWS_PER_STEP)
        ]
        low, high = np.quantile(
            np.concatenate(means), [(1 - confidence) / 2, (1 + confidence) / 2]
        )
        mean = counts @ values / n
        return pa.Table.from_pylist(
            [{group: group_key, "n": n, "mean": mean, "low": low, "high": high}]
        )

    schema = f"{group} STRING, n BIGINT, mean DOUBLE, low DOUBLE, high DOUBLE"
    return (
        df.groupBy(group, measure).count().groupBy(group).applyInArrow(resample, schema)
    )
