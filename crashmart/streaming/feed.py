"""Streaming metrics over a feed whose messages can be duplicated, out of order or months late.

Watermarks are deliberately omitted so that every message is counted once, however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashmart.functions.expressions import inline_rows, aliased_columns
from crashmart.functions.victims import DEATHS, IS_FATAL
from crashmart.operators.lookups import get_latest_per_key
from crashmart.plans.feed import (
    IS_ACTIVE_ACCIDENT,
    get_first_reports,
    select_version_columns,
)
from crashmart.runtime import files
from crashmart.runtime.scratch import ScratchDir
from crashmart.streaming.runner import start_batches
from crashmart.streaming.sightings import (
    first_seen_in_batch,
    deduplicate_stream,
    with_batch_marker,
)
from crashmart.streaming.snapshots import SnapshotStore
from crashmart.warehouse.current_reports import CurrentReportStore

_DAILY = "edo INT, fecha DATE, total_accidentes BIGINT, accidentes_fatales BIGINT, tardios BIGINT"
_WEEKLY = "edo INT, desde DATE, folios_fatales BIGINT, municipios BIGINT"
_ALERTS = (
    "folio BIGINT, revision INT, edo INT, mpio INT, total_muertos BIGINT, dias INT"
)
_TOTALS = (
    "edo INT, causaacci INT, total_accidentes BIGINT, accidentes_fatales BIGINT, "
    "total_muertos BIGINT, total_heridos BIGINT"
)


def start_daily_counts(
    messages: DataFrame,
    folder: str,
    every: str | None = None,
    late_after_days: int = 30,
) -> StreamingQuery:
    """Count total, fatal and late first reports per state and accident date."""
    snapshots = SnapshotStore(messages.sparkSession, folder, _DAILY)
    measures = aliased_columns(
        total_accidentes="1",
        accidentes_fatales=f"int({IS_FATAL})",
        tardios=f"int(datediff(date(sent_at), fecha) > {late_after_days})",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshots.add(batch_df.drop("folio"), ("edo", "fecha"), batch_id)

    reports = get_first_reports(messages).select("folio", "edo", "fecha", *measures)
    return start_batches(
        deduplicate_stream(reports), write_batch, folder, every, mode="update"
    )


def read_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily counts as of the latest batch."""
    return SnapshotStore(spark, folder, _DAILY).read()


def start_weekly_watch(
    messages: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count distinct fatal reports and their municipalities per state in sliding 7-day windows.

    Windows are based on ``sent_at`` and start every midnight. To get both distinct counts, a
    message is exploded into a folio row and a municipality row per window, each adding 1 if new.
    """
    snapshots = SnapshotStore(messages.sparkSession, folder, _WEEKLY)
    explode_expr = inline_rows(
        [
            {"thing": "folio", "folios_fatales": "1", "municipios": "0"},
            {"thing": "bigint(mpio)", "folios_fatales": "0", "municipios": "1"},
        ]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshots.add(batch_df.drop("thing"), ("edo", "desde"), batch_id)

    exploded_df = (
        messages.filter(f"NOT withdrawn AND edo BETWEEN 1 AND 32 AND {IS_FATAL}")
        .select("edo", "folio", "mpio", F.window("sent_at", "7 days", "1 day"))
        .selectExpr("edo", "date(window.start) AS desde", explode_expr)
        .filter("thing IS NOT NULL")
    )
    return start_batches(
        deduplicate_stream(exploded_df), write_batch, folder, every, mode="update"
    )


def read_weekly_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Read the 7-day window counts as of the latest batch."""
    return SnapshotStore(spark, folder, _WEEKLY).read()


def start_fatal_escalations(
    messages: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Emit one alert for each revision that changes an accident from non-fatal to fatal.

    Fatal versions are keyed by their own revision number and non-fatal versions by the next one.
    The alert fires in the batch that first completes the pair, regardless of arrival order.
    """

    def max_if_fatal(expr: str) -> str:
        return f"max(if(fatal, {expr}, NULL))"

    agg_exprs = aliased_columns(
        edo=max_if_fatal("edo"),
        mpio=max_if_fatal("mpio"),
        total_muertos=max_if_fatal(DEATHS),
        dias=f"datediff({max_if_fatal('date(sent_at)')}, max(if(fatal, NULL, date(sent_at))))",
        due=f"{first_seen_in_batch('fatal')} OR {first_seen_in_batch('NOT fatal')}",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{folder}/alerts/batch={batch_id}")

    alerts = (
        with_batch_marker(messages.filter("NOT withdrawn"))
        .select("*", *aliased_columns(fatal=IS_FATAL))
        .groupBy("folio", *aliased_columns(later="revision + if(fatal, 0L, 1L)"))
        .agg(*agg_exprs)
        .filter("due AND dias IS NOT NULL")
        .selectExpr(
            "folio", "int(later) AS revision", "edo", "mpio", "total_muertos", "dias"
        )
    )
    return start_batches(alerts, write_batch, folder, every, mode="update")


def read_fatal_escalations(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alerts emitted so far."""
    files.make_folder(spark, f"{folder}/alerts")
    return spark.read.schema(_ALERTS).parquet(f"{folder}/alerts").drop("batch")


def start_corrected_totals(
    messages: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain totals per state and cause, retracting the contributions of superseded versions.

    Each batch commits its totals before upserting into the current reports. A retried batch
    therefore finds either its totals already committed or the versions to retract still in place.
    """
    spark = messages.sparkSession
    snapshots = SnapshotStore(spark, folder, _TOTALS)
    report_store = CurrentReportStore(spark, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(spark) as scratch:
            updates_df = scratch.keep(
                get_latest_per_key(batch_df, ["folio"], "revision")
            )
            if batch_id not in snapshots.batches():
                existing_df = report_store.read_folios(updates_df)
                merged_df = get_latest_per_key(
                    existing_df.unionByName(updates_df), ["folio"], "revision"
                )
                changes = _to_signed_deltas(merged_df, 1).unionByName(
                    _to_signed_deltas(existing_df, -1)
                )
                snapshots.add(changes, ("edo", "causaacci"), batch_id)
            report_store.merge(updates_df)

    return start_batches(select_version_columns(messages), write_batch, folder, every)


def _to_signed_deltas(reports: DataFrame, sign: int) -> DataFrame:
    delta_columns = aliased_columns(
        causaacci="int(sk_causa)",
        total_accidentes=str(sign),
        accidentes_fatales=f"{sign} * int(es_fatal)",
        total_muertos=f"{sign} * total_muertos",
        total_heridos=f"{sign} * total_heridos",
    )
    return reports.filter(IS_ACTIVE_ACCIDENT).select("edo", *delta_columns)


def read_corrected_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corrected totals as of the latest batch."""
    return SnapshotStore(spark, folder, _TOTALS).read()
