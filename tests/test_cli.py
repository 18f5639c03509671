"""Tests for the CLI across the warehouse lifecycle."""

import pytest

from crashmart.cli import main
from crashmart.model.records import CODE_COLUMNS
from crashmart.streaming.deliveries import read_staging
from crashmart.streaming.feed import read_corrected_totals
from tests.support.builders import DEFAULT_ACCIDENT, make_message, make_messages_df
from tests.support.compare import sorted_rows
from tests.support.dbf_files import make_accident_file


@pytest.fixture
def delivery(tmp_path):
    def write_delivery(name, *overrides):
        content = make_accident_file(
            [DEFAULT_ACCIDENT | override for override in overrides], CODE_COLUMNS
        )
        (tmp_path / name).write_bytes(content)
        return str(tmp_path / name)

    return write_delivery


def test_streaming_jobs_process_available_input(spark, tmp_path, delivery):
    (tmp_path / "files").mkdir()
    delivery("files/2021.dbf", {}, {})
    assert (
        main(["stream", "files", str(tmp_path / "files"), str(tmp_path / "staged")])
        == 0
    )
    assert read_staging(spark, str(tmp_path / "staged")).count() == 2

    input_dir = str(tmp_path / "feed")
    totals_dir = str(tmp_path / "totals")
    make_messages_df(spark, make_message(1, condherido=2)).write.parquet(input_dir)
    assert main(["stream", "corrected-totals", input_dir, totals_dir]) == 0
    assert sorted_rows(read_corrected_totals(spark, totals_dir)) == [
        (14, 1, 1, 0, 0, 2)
    ]


def test_named_query_prints_and_writes_results(spark, sample_dir, tmp_path, capsys):
    assert main(["query", "hour_band_risk", sample_dir, "--output", str(tmp_path)]) == 0
    assert "Madrugada" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "hour_band_risk")).count() == 4
