"""Upserts into the place dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashmart.model.tables import PLACE
from crashmart.operators.constraints import require_valid_values
from crashmart.plans.dimensions import merge_places
from crashmart.runtime.scratch import ScratchDir
from crashmart.warehouse.store import Warehouse


def upsert_places(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert new places from ``records`` and refresh all state names.

    Surrogate keys are stable, so no facts need updating. Returns each key's ``status``.

    The merged rows are staged next to the dimension before they replace it. If the replacement
    is interrupted, the next run recovers from the staged rows, so no keys are lost.
    """
    warehouse.finish_switch()
    with ScratchDir(warehouse.spark) as scratch:
        places = merge_places(warehouse.read(PLACE), records, scratch)
        merged = ScratchDir(warehouse.spark).until_exit().keep(places)
    require_valid_values({PLACE: merged.filter("status = 'new'")})
    warehouse.revise("merged-places", {PLACE: merged})
    return merged.select(PLACE.key, "status")
