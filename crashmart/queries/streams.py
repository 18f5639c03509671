"""Streaming jobs replayed over historical data, with a restart between batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashmart.model.records import CODE_COLUMNS, DEATH_COUNTS, INJURY_COUNTS
from crashmart.plans.audits import member_usage
from crashmart.queries import sql_parts as sql
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources.deliveries import with_archived_names
from crashmart.sources.parquet import read_archive, read_feed, read_records
from crashmart.streaming import deliveries, feed, records
from crashmart.streaming.replay import replay_deliveries, replay_rows
from crashmart.warehouse.store import Warehouse

# A replay copies the history to an input folder, so prune the columns that a job doesn't read.
_DATE_AND_PLACE = ("anio", "mes", "dia", "edo", "mpio")
_COMBINATION = ("diasemana", "hora", "urbana", "suburbana", "causaacci")


def _read_feed_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    envelope = ("folio", "revision", "sent_at", "withdrawn")
    return read_feed(spark, data_dir).select(
        *envelope, *_DATE_AND_PLACE, *DEATH_COUNTS, *columns
    )


def _run_replay(
    history: DataFrame, start: Callable[[DataFrame, str], StreamingQuery]
) -> str:
    """Replay all of ``history`` through a streaming job and return its output folder."""
    output_dir = ScratchDir(history.sparkSession).path("stream")
    replay_rows(history, lambda stream: start(stream, output_dir))
    return output_dir


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they arrive in a landing folder and summarize the staging table per file."""
    output_dir = ScratchDir(spark).path("stream")
    archive = read_archive(spark, data_dir)
    replay_deliveries(
        archive, lambda listing: deliveries.start_file_ingest(listing, output_dir)
    )
    summary = deliveries.summarize_staging(deliveries.read_staging(spark, output_dir))
    return with_archived_names(summary, archive)


def stream_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records into an empty warehouse and aggregate its facts by year and state."""
    warehouse = Warehouse(spark, ScratchDir(spark).path("warehouse")).reset()
    history = read_records(spark, data_dir).select("record_id", *CODE_COLUMNS)
    replay_rows(
        history,
        lambda stream: records.start_warehouse_build(stream, warehouse.location),
    )
    return member_usage(warehouse.star())


STREAM_WAREHOUSE_BUILD_SQL = f"""
SELECT anio, edo AS cve_edo, {sql.COUNTS},
    count(DISTINCT (mes, dia, hora, diasemana)) AS tiempos,
    count(DISTINCT (mpio, urbana, suburbana)) AS lugares,
    count(DISTINCT (sexo, edad, aliento, uso_cinturon)) AS conductores
FROM {sql.CLEANED_RECORDS} WHERE {sql.VALID_RECORD_FILTER} GROUP BY anio, edo
"""


def stream_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the fatality rate and rank per weekday, hour, zone and cause as records arrive."""
    history = read_records(spark, data_dir).select(
        *_DATE_AND_PLACE, *_COMBINATION, *DEATH_COUNTS
    )
    output_dir = _run_replay(history, records.start_hotspots)
    return records.read_hotspots(spark, output_dir)


STREAM_HOTSPOTS_SQL = f"""
SELECT *, rank() OVER (ORDER BY porcentaje_fatalidad DESC) AS ranking
FROM (SELECT diasemana, hora, {sql.ZONE} AS tipo_zona, causaacci, {sql.COUNTS}, {sql.FATALITY_RATE}
      FROM {sql.CLEANED_RECORDS} WHERE {sql.VALID_RECORD_FILTER} GROUP BY 1, 2, 3, 4)
WHERE total_accidentes >= 30
"""


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count initial reports by state and accident date, handling duplicates and very late data."""
    output_dir = _run_replay(
        _read_feed_messages(spark, data_dir), feed.start_daily_counts
    )
    return feed.read_daily_counts(spark, output_dir)


STREAM_DAILY_COUNTS_SQL = f"""
SELECT edo, fecha, {sql.COUNTS}, {sql.count_where("sent_at::DATE - fecha > 30")} AS tardios
FROM (SELECT DISTINCT folio, edo, sent_at, {sql.DATE} AS fecha, {sql.DEATHS} > 0 AS es_fatal
      FROM accident_feed WHERE revision = 1)
WHERE edo BETWEEN 1 AND 32 AND fecha IS NOT NULL GROUP BY edo, fecha
"""


def stream_weekly_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fatal accidents reported per state over a seven-day sliding window."""
    output_dir = _run_replay(
        _read_feed_messages(spark, data_dir), feed.start_weekly_watch
    )
    return feed.read_weekly_watch(spark, output_dir)


STREAM_WEEKLY_WATCH_SQL = f"""
SELECT edo, desde, count(DISTINCT folio) AS folios_fatales, count(DISTINCT mpio) AS municipios
FROM (SELECT edo, folio, mpio, sent_at::DATE - unnest(range(7))::INT AS desde FROM accident_feed
      WHERE NOT withdrawn AND edo BETWEEN 1 AND 32 AND {sql.DEATHS} > 0)
GROUP BY edo, desde
"""


def stream_fatal_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each correction that changes an accident from non-fatal to fatal."""
    output_dir = _run_replay(
        _read_feed_messages(spark, data_dir), feed.start_fatal_escalations
    )
    return feed.read_fatal_escalations(spark, output_dir)


STREAM_FATAL_ESCALATIONS_SQL = f"""
WITH standing AS (
    SELECT DISTINCT folio, revision, edo, mpio, sent_at::DATE AS sent, {sql.DEATHS} AS deaths
    FROM accident_feed WHERE NOT withdrawn)
SELECT later.folio, later.revision, later.edo, later.mpio, later.deaths AS total_muertos,
    (later.sent - earlier.sent)::INT AS dias
FROM standing later JOIN standing earlier
    ON later.folio = earlier.folio AND later.revision = earlier.revision::BIGINT + 1
WHERE later.deaths > 0 AND earlier.deaths <= 0
"""


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per state and cause as reports are revised, reassigned or withdrawn."""
    history = _read_feed_messages(spark, data_dir, "causaacci", *INJURY_COUNTS)
    output_dir = _run_replay(history, feed.start_corrected_totals)
    return feed.read_corrected_totals(spark, output_dir)


STREAM_CORRECTED_TOTALS_SQL = f"""
SELECT edo, causa AS causaacci, {sql.COUNTS},
    sum(muertos)::BIGINT AS total_muertos, sum(heridos)::BIGINT AS total_heridos
FROM {sql.CURRENT_REPORTS} GROUP BY edo, causa
"""
