"""Weekly patrol shift scheduling based on the location and time of past fatal accidents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashmart.functions.expressions import aliased_columns
from crashmart.model.star import StarSchema
from crashmart.operators.ranking import over
from crashmart.plans.reports import count_fatal_accidents

HOURS_PER_WEEK = 7 * 24


def build_patrol_plan(star: StarSchema, shifts: int = 10, hours: int = 4) -> DataFrame:
    """Greedily select each state's shifts by the number of additional fatal accidents covered.

    A shift is a range of consecutive hours of the week in one municipality; Sunday wraps into
    Monday. Shifts in different municipalities cover disjoint accidents, and marginal gains never
    increase. Candidates can therefore be selected independently from each municipality's 168
    hourly counts and then ranked within the state.
    """
    hourly_counts = count_fatal_accidents(
        star, "cve_edo", "cve_mpio", "diasemana_num", "hora"
    ).filter("diasemana_num BETWEEN 1 AND 7 AND hora BETWEEN 0 AND 23")
    hour_struct = (
        "struct((diasemana_num - 1) * 24 + hora AS hour, accidentes_fatales AS count)"
    )
    weekly_profiles = hourly_counts.groupBy("cve_edo", "cve_mpio").agg(
        *aliased_columns(week=f"collect_list({hour_struct})")
    )
    schema = "cve_edo INT, cve_mpio INT, start INT, gain BIGINT"
    candidates = weekly_profiles.mapInArrow(
        partial(_select_municipal_shifts, shifts, hours), schema
    )
    ranking_window = over(["cve_edo"], "gain DESC, cve_mpio, start")
    shift_cols = aliased_columns(
        diasemana_num="int(start DIV 24) + 1",
        hora="pmod(start, 24)",
        fatales_nuevos="gain",
        fatales_cubiertos=f"sum(gain) {ranking_window}",
    )
    return (
        candidates.select("*", *aliased_columns(turno=f"row_number() {ranking_window}"))
        .filter(f"turno <= {shifts}")
        .select("cve_edo", "turno", "cve_mpio", *shift_cols)
    )


def _select_municipal_shifts(
    shifts: int, hours: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Greedily select shifts for each municipality independently, vectorised over each batch."""
    for batch in batches:
        row_indices = np.arange(len(batch))
        hour_of_week, counts = (
            column.to_numpy() for column in batch["week"].flatten().flatten()
        )
        uncovered = np.zeros((len(batch), HOURS_PER_WEEK), np.int64)
        uncovered[
            np.repeat(row_indices, batch["week"].value_lengths()), hour_of_week
        ] = counts
        for _ in range(shifts):
            gains = sum(np.roll(uncovered, -offset, axis=1) for offset in range(hours))
            best_start = gains.argmax(axis=1)
            best_gain = gains.max(axis=1)
            uncovered[
                row_indices[:, None],
                (best_start[:, None] + np.arange(hours)) % HOURS_PER_WEEK,
            ] = 0
            output_batch = batch.drop_columns("week").append_column(
                "start", pa.array(best_start, pa.int32())
            )
            yield output_batch.append_column("gain", pa.array(best_gain)).filter(
                best_gain > 0
            )
