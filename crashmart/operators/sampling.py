"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crashmart.functions.expressions import aliased_columns
from crashmart.operators.joins import join_lookup
from crashmart.operators.ranking import over
from crashmart.runtime.scratch import ScratchDir


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_column: str,
    downsample_factor: int,
    weight_column: str,
    scratch: ScratchDir,
    seed: int = 0,
) -> DataFrame:
    """Sample ``ceil(n / downsample_factor)`` of each stratum's ``n`` rows; weights sum to ``n``.

    Selects the rows with the lowest hashes of ``id_column``, which must be unique. To avoid
    sorting a whole stratum, hashes are counted in bands that double in width with distance from
    the expected cutoff. Bands below the actual cutoff are selected in full. Only the band
    containing the cutoff is ranked, and its size is roughly the square root of the sample size.
    Strata columns must not be null.
    """
    expected_cutoff = (2**63 - 1) // downsample_factor
    centered_hash = (
        f"shiftrightunsigned(xxhash64({id_column}, {seed}), 1) - {expected_cutoff}"
    )
    hashed_df = df.selectExpr("*", f"{centered_hash} AS _ticket").selectExpr(
        "*", "int(sign(_ticket) * ceil(log2(abs(_ticket) + 1D))) AS _band"
    )
    cutoffs_df = scratch.keep(
        hashed_df.groupBy(*strata, "_band")
        .count()
        .select(
            *strata,
            *aliased_columns(
                _cut="_band",
                _rows="count",
                _size=f"sum(count) {over(strata)}",
                _below=f"sum(count) {over(strata, '_band')} - count",
            ),
        )
        .selectExpr(
            "*", f"(_size + {downsample_factor - 1}) DIV {downsample_factor} AS _quota"
        )
        .filter("_quota - _below BETWEEN 1 AND _rows")
    )
    rank_window = over(
        [*strata, "if(_band < _cut, _ticket, NULL)"], f"_ticket, {id_column}"
    )
    return (
        join_lookup(hashed_df, cutoffs_df, strata, "inner", spread_by=id_column)
        .filter("_band <= _cut")
        .selectExpr("*", f"row_number() {rank_window} AS _place")
        .filter("_band < _cut OR _place <= _quota - _below")
        .selectExpr(*df.columns, f"_size / _quota AS {weight_column}")
    )
