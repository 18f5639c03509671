"""Test streaming jobs batch by batch with duplicates, late messages and injected failures."""

from datetime import date, timedelta

import pytest

from crashmart.model.records import CODE_COLUMNS
from crashmart.runtime import files
from crashmart.streaming import deliveries, feed
from crashmart.streaming.records import (
    read_hotspots,
    start_hotspots,
    start_warehouse_build,
)
from crashmart.streaming.runner import start_batches, watch_folder
from crashmart.warehouse.current_reports import CurrentReportStore
from tests.support.builders import (
    DEFAULT_ACCIDENT,
    make_message,
    make_messages_df,
    make_records,
)
from tests.support.compare import rows, sorted_rows
from tests.support.dbf_files import make_accident_file
from tests.support.faults import INJECTED_FAILURE_MESSAGE, stopped_at


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run(spark, tmp_path, folder):
    """Append a batch to the input directory and run the job from its checkpoint until caught up."""

    def append_and_run(start_job, batch_df):
        input_dir = str(tmp_path / "inbox")
        batch_df.write.mode("append").parquet(input_dir)
        start_job(
            watch_folder(spark, input_dir, batch_df.schema), folder
        ).awaitTermination()

    return append_and_run


def test_daily_counts_include_late_reports_and_ignore_duplicates(spark, run, folder):
    run(
        feed.start_daily_counts,
        make_messages_df(spark, make_message(1), make_message(1), make_message(2, 2)),
    )
    assert rows(feed.read_daily_counts(spark, folder)) == [
        (14, date(2021, 3, 7), 1, 0, 0)
    ]
    late = make_message(2, sent="2021-04-07", condmuerto=1, withdrawn=True)
    on_time = make_message(3, sent="2021-04-06 23:59:59")
    run(
        feed.start_daily_counts,
        make_messages_df(
            spark, make_message(1), late, on_time, make_message(4, dia=32)
        ),
    )
    assert rows(feed.read_daily_counts(spark, folder)) == [
        (14, date(2021, 3, 7), 3, 1, 1)
    ]


def test_write_failure_preserves_previous_result_and_recovers_without_data_loss(
    spark, run, folder
):
    for folio in range(4):
        run(feed.start_daily_counts, make_messages_df(spark, make_message(folio)))
    with stopped_at(files, "create_text"):
        run(
            feed.start_daily_counts,
            make_messages_df(spark, make_message(0), make_message(4)),
        )
    assert rows(feed.read_daily_counts(spark, folder), "total_accidentes") == [(4,)]
    run(
        feed.start_daily_counts,
        make_messages_df(spark, make_message(4), make_message(5)),
    )
    assert rows(feed.read_daily_counts(spark, folder), "total_accidentes") == [(6,)]


def test_weekly_windows_count_distinct_folios_and_municipalities(spark, run, folder):
    original = make_message(1, sent="2024-03-10 00:00:00", condmuerto=1)
    run(
        feed.start_weekly_watch,
        make_messages_df(spark, original, make_message(9, sent="2024-03-10")),
    )
    relocated = make_message(1, 2, sent="2024-03-12 23:59:59", condmuerto=1, mpio=40)
    null_municipality = make_message(2, sent="2024-03-10", condmuerto=1, mpio=None)
    withdrawal = make_message(
        1, 3, sent="2024-03-11", condmuerto=1, mpio=41, withdrawn=True
    )
    run(
        feed.start_weekly_watch,
        make_messages_df(spark, original, relocated, null_municipality, withdrawal),
    )

    counts = [(2, 1)] * 2 + [(2, 2)] * 5 + [(1, 1)] * 2
    expected = [
        (14, date(2024, 3, 4) + timedelta(days), *n) for days, n in enumerate(counts)
    ]
    assert sorted_rows(feed.read_weekly_watch(spark, folder)) == expected


def test_escalation_alerts_once_regardless_of_revision_arrival_order(
    spark, run, folder
):
    def make_fatal(folio, revision=2, **overrides):
        return make_message(
            folio, revision, sent="2021-03-06", peatmuerto=2, **overrides
        )

    first_batch = [
        make_message(1),
        make_fatal(2, mpio=None),
        make_message(3),
        make_message(4, withdrawn=True),
        make_fatal(5, 1),
    ]
    second_batch = [
        make_fatal(1),
        make_message(2),
        make_fatal(3, revision=3),
        make_fatal(4),
        make_fatal(5),
    ]
    run(feed.start_fatal_escalations, make_messages_df(spark, *first_batch))
    assert feed.read_fatal_escalations(spark, folder).isEmpty()
    for batch in (second_batch, first_batch, first_batch + second_batch):
        run(feed.start_fatal_escalations, make_messages_df(spark, *batch))
        alerts = sorted_rows(feed.read_fatal_escalations(spark, folder))
        assert alerts == [(1, 2, 14, 39, 2, -2), (2, 2, 14, None, 2, -2)]


@pytest.mark.parametrize(
    "point",
    [(files, "create_text"), (CurrentReportStore, "merge")],
    ids=["in totals", "before merge"],
)
def test_corrections_retract_previous_values_exactly_once_after_failure(
    spark, run, folder, point
):
    injury_report = make_message(1, condherido=3)
    run(
        feed.start_corrected_totals,
        make_messages_df(spark, injury_report, make_message(2, 2, edo=5)),
    )
    correction = make_message(1, 2, edo=9, causaacci=None, condmuerto=1, condherido=2)
    with stopped_at(*point):
        run(
            feed.start_corrected_totals,
            make_messages_df(spark, correction, make_message(2, 3, withdrawn=True)),
        )
    run(
        feed.start_corrected_totals,
        make_messages_df(spark, make_message(2, edo=5), correction),
    )
    assert rows(feed.read_corrected_totals(spark, folder)) == [(9, 5, 1, 1, 1, 2)]


@pytest.mark.parametrize(
    ("start", "read"),
    [
        (feed.start_daily_counts, feed.read_daily_counts),
        (feed.start_weekly_watch, feed.read_weekly_watch),
        (feed.start_fatal_escalations, feed.read_fatal_escalations),
        (feed.start_corrected_totals, feed.read_corrected_totals),
    ],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, run, folder, start, read
):
    def start_failing_batches(stream_df, write_batch, *args, **kwargs):
        def write_then_fail(*batch_args):
            write_batch(*batch_args)
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

        return start_batches(stream_df, write_then_fail, *args, **kwargs)

    run(start, make_messages_df(spark, make_message(1), make_message(2, condmuerto=1)))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(feed, "start_batches", start_failing_batches)
        run(
            start,
            make_messages_df(spark, make_message(1, 2, condmuerto=1), make_message(3)),
        )
    rows_before_replay = sorted_rows(read(spark, folder))
    run(start, make_messages_df(spark))
    assert rows_before_replay and sorted_rows(read(spark, folder)) == rows_before_replay


def test_hotspots_appear_when_they_reach_thirty_accidents(spark, run, folder):
    run(start_hotspots, make_records(spark, *[{"hora": 24}] * 29))
    assert read_hotspots(spark, folder).isEmpty()
    run(
        start_hotspots, make_records(spark, {"hora": None, "condmuerto": 1}, *[{}] * 30)
    )
    expected = [
        (7, 2, "Urbana", 1, 30, 0, 0.0, 2),
        (7, 99, "Urbana", 1, 30, 1, 3.33, 1),
    ]
    assert sorted_rows(read_hotspots(spark, folder)) == expected


def test_running_ingest_loads_new_files_and_skips_corrupt_files(
    spark, tmp_path, folder
):
    partition_dir = tmp_path / "inbox" / "file_year=2022"
    partition_dir.mkdir(parents=True)
    content = make_accident_file(
        [DEFAULT_ACCIDENT, DEFAULT_ACCIDENT | {"edo": 0}], CODE_COLUMNS
    )
    for name in ("a", "b"):
        listing_df = deliveries.watch_deliveries(spark, str(partition_dir.parent))
        query = deliveries.start_file_ingest(
            listing_df, folder, every="100 milliseconds"
        )
        for suffix, payload in ((".dbf", content), ("-cut.dbf", content[:50])):
            (partition_dir / "_arriving").write_bytes(payload)
            (partition_dir / "_arriving").rename(partition_dir / f"{name}{suffix}")
        query.processAllAvailable()
        query.stop()
    summary_df = deliveries.summarize_staging(deliveries.read_staging(spark, folder))
    assert sorted_rows(summary_df) == [("a.dbf", 2, 1, 0, 1), ("b.dbf", 2, 1, 0, 1)]


def test_starting_stream_preserves_session_config(spark, run):
    original_conf = dict(spark.conf.getAll)
    run(feed.start_daily_counts, make_messages_df(spark, make_message(1)))
    assert dict(spark.conf.getAll) == original_conf
