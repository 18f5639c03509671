"""Streaming jobs that update the warehouse and hotspot metrics from raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashmart.functions.codes import IS_VALID_RECORD, clean_column
from crashmart.functions.expressions import aliased_columns
from crashmart.functions.labels import zone_type
from crashmart.functions.victims import IS_FATAL
from crashmart.model.records import CODE_COLUMNS
from crashmart.model.star import ACCIDENT_COUNTS
from crashmart.model.tables import DIMENSIONS
from crashmart.operators.ranking import rank_by
from crashmart.plans.facts import RECORD_ORDER
from crashmart.plans.reports import MIN_ACCIDENTS, with_fatality_rate
from crashmart.streaming.runner import start_batches
from crashmart.streaming.snapshots import SnapshotStore
from crashmart.warehouse.compaction import compact
from crashmart.warehouse.increments import append_records
from crashmart.warehouse.store import Unit, Warehouse

_HOTSPOTS_SCHEMA = (
    "diasemana INT, hora INT, tipo_zona STRING, causaacci INT, total_accidentes BIGINT, "
    "accidentes_fatales BIGINT, porcentaje_fatalidad DOUBLE, ranking BIGINT"
)


def start_warehouse_build(
    records: DataFrame, folder: str, every: str | None = None, compact_every: int = 100
) -> StreamingQuery:
    """Append each batch to the existing warehouse in ``folder``, loading dimensions before facts.

    The warehouse journal detects retried batches, so facts are never duplicated. A batch reads
    the dimensions but not the stored facts, and the dimensions are compacted every
    ``compact_every`` batches, so the cost per batch does not grow with the history.
    """
    warehouse = Warehouse(records.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Materialize the cache first, since several jobs read the batch concurrently.
            if batch_df.persist().count():
                append_records(warehouse, batch_df)
        finally:
            batch_df.unpersist()
        if (batch_id + 1) % compact_every == 0:
            compact(warehouse, [Unit(table.name) for table in DIMENSIONS])

    return start_batches(
        records.select(*RECORD_ORDER, *CODE_COLUMNS), write_batch, folder, every
    )


def start_hotspots(
    records: DataFrame,
    folder: str,
    every: str | None = None,
    min_accidents: int = MIN_ACCIDENTS,
) -> StreamingQuery:
    """Maintain the fatality rate and rank of each weekday, hour, zone and cause combination.

    Only 3,000 combinations are possible after cleaning, so the streaming state is bounded.
    """
    snapshots = SnapshotStore(records.sparkSession, folder, _HOTSPOTS_SCHEMA)
    group_keys = {
        "diasemana": clean_column("diasemana"),
        "hora": clean_column("hora"),
        "tipo_zona": zone_type(),
        "causaacci": clean_column("causaacci"),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rates = with_fatality_rate(batch_df, min_accidents)
        snapshots.write(
            rates.select(
                "*", *aliased_columns(ranking=rank_by("porcentaje_fatalidad"))
            ),
            batch_id,
        )

    accidents = records.filter(IS_VALID_RECORD).select(
        *aliased_columns(**group_keys, es_fatal=IS_FATAL)
    )
    counts = accidents.groupBy(*group_keys).agg(*aliased_columns(**ACCIDENT_COUNTS))
    return start_batches(counts, write_batch, folder, every, mode="complete")


def read_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fatality rates and ranks as of the latest batch."""
    return SnapshotStore(spark, folder, _HOTSPOTS_SCHEMA).read()
