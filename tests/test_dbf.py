"""Test DBF ingestion using a byte-level reference reader and hand-built files."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from crashmart.model.records import (
    CODE_COLUMNS,
    DEATH_COUNTS,
    TEXT_COLUMNS,
)
from crashmart.queries import ingest, streams
from crashmart.sources.deliveries import list_files, unpack_archive
from crashmart.sources.parquet import read_archive
from tests.support.compare import sort_nulls_last, rows, sorted_rows
from tests.support.dbf_files import (
    parse_code,
    make_dbf_bytes,
    read_all_records,
    read_fields,
)

FIELDS = [("HORA", "N", 4), ("NOTAS", "C", 8)]


def read_archive_rows(data_dir):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/dbf_files.parquet").to_pylist()
    ]


def read_live_records(content):
    """Yield the 1-based position and typed values of every non-deleted record."""
    for position, (is_live, raw_values) in enumerate(
        read_all_records(content), start=1
    ):
        if is_live:
            codes = {
                name: parse_code(raw_values.get(name.upper())) for name in CODE_COLUMNS
            }
            texts = {name: raw_values.get(name.upper()) for name in TEXT_COLUMNS}
            yield position, codes | {
                name: text and text.rstrip(" \0") for name, text in texts.items()
            }


def is_kept(record):
    has_required_fields = None not in (record["anio"], record["dia"], record["mpio"])
    return (
        has_required_fields
        and record["mes"] in range(1, 13)
        and record["edo"] in range(1, 33)
    )


def total(record, count_columns):
    return sum(record[name] or 0 for name in count_columns)


def test_scan_returns_every_live_record(spark, data_dir):
    expected = [
        (name, position, *record.values())
        for name, _, content in read_archive_rows(data_dir)
        for position, record in read_live_records(content)
    ]
    assert sorted_rows(ingest.dbf_scan(spark, data_dir)) == sort_nulls_last(expected)


def test_row_counts_cover_every_file(spark, data_dir):
    def count_records(content):
        if read_fields(content) is None:
            return "unreadable", None, None, None, None
        declared = int.from_bytes(content[4:8], "little")
        live_flags = [is_live for is_live, _ in read_all_records(content)]
        status = (
            "empty"
            if not declared
            else "truncated" if len(live_flags) < declared else "ok"
        )
        return (
            status,
            declared,
            live_flags.count(True),
            live_flags.count(False),
            declared - len(live_flags),
        )

    expected = [
        (name, year, *count_records(content))
        for name, year, content in read_archive_rows(data_dir)
    ]
    assert sorted_rows(ingest.dbf_row_counts(spark, data_dir)) == sort_nulls_last(
        expected
    )


def test_layout_drift_lists_every_field_in_every_year(spark, data_dir):
    file_counts = defaultdict(int)
    field_occurrences = defaultdict(list)
    for _, year, content in read_archive_rows(data_dir):
        if (fields := read_fields(content)) is not None:
            file_counts[year] += 1
            for position, (name, *type_spec) in enumerate(fields, start=1):
                field_occurrences[year, name].append((position, tuple(type_spec)))

    def get_field_stats(year, name):
        occurrences = field_occurrences.get((year, name))
        if not occurrences:
            return 0, file_counts[year], 0, None, None, None
        positions, type_specs = zip(*occurrences)
        bounds = (
            max(width for _, width, _ in type_specs),
            min(positions),
            max(positions),
        )
        return (
            len(occurrences),
            file_counts[year] - len(occurrences),
            len(set(type_specs)),
            *bounds,
        )

    expected = {
        (year, name, *get_field_stats(year, name))
        for year in file_counts
        for _, name in field_occurrences
    }
    assert sorted_rows(ingest.dbf_layout_drift(spark, data_dir)) == sort_nulls_last(
        expected
    )


def test_stream_stages_each_file_exactly_once(spark, data_dir):
    expected = []
    for name, year, content in read_archive_rows(data_dir):
        if records := [record for _, record in read_live_records(content)]:
            valid_records = list(filter(is_kept, records))
            fatal_count = sum(
                total(record, DEATH_COUNTS) > 0 for record in valid_records
            )
            year_mismatch_count = sum(
                record["anio"] != year for record in valid_records
            )
            expected.append(
                (
                    name,
                    len(records),
                    len(valid_records),
                    fatal_count,
                    year_mismatch_count,
                )
            )
    assert sorted_rows(streams.stream_file_ingest(spark, data_dir)) == sort_nulls_last(
        expected
    )


def _patch_bytes(content, offset, replacement):
    return content[:offset] + replacement + content[offset + len(replacement) :]


VALID_DBF = make_dbf_bytes(FIELDS, [{"HORA": 1}])


def test_list_files_rejects_missing_files_and_duplicate_names(spark, scratch, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.dbf"):
        list_files(spark, [str(tmp_path / "absent.dbf")], scratch)
    (tmp_path / "a.dbf").write_bytes(VALID_DBF)
    with pytest.raises(ValueError, match="a.dbf"):
        list_files(spark, [str(tmp_path), str(tmp_path / "a.dbf")], scratch)


def test_unpack_archive_preserves_bytes_and_prevents_path_traversal(
    spark, scratch, tmp_path, awkward_dir
):
    archive_df = read_archive(spark, awkward_dir)
    unpack_archive(archive_df, str(tmp_path / "out"), scratch, partition_by=())
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    unpacked_contents = sorted(
        path.read_bytes() for path in (tmp_path / "out").iterdir()
    )
    assert unpacked_contents == sorted(
        content for *_, content in read_archive_rows(awkward_dir)
    )
