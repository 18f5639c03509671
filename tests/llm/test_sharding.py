"""Tests for histogram sort sharding: exact counts, balance, ordering and a single exchange."""

import random
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from crashmart.llm import queries
from crashmart.llm.sharding import find_splitters, shard_by_bytes, write_shards
from crashmart.sources.inline import inline_table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_prose,
    read_table_rows,
    with_colliding_columns,
)
from tests.support.compare import sort_nulls_last, physical_plan, rows, sorted_rows


def shard_sizes(assignments):
    """Assert that each shard's slots are contiguous from zero and return the bytes per shard."""
    shards = defaultdict(list)
    for shard, slot, size in sorted(assignments):
        assert slot == len(shards[shard])
        shards[shard].append(size)
    return {shard: sum(sizes) for shard, sizes in shards.items()}


def test_assigns_each_row_once_and_balances_shards(spark, corpus_dir):
    actual = rows(queries.byte_balanced_shards(spark, corpus_dir))
    encoded = [
        (doc_id, (text or "").encode())
        for doc_id, text, _ in read_table_rows(corpus_dir)
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert sort_nulls_last(row[:4] for row in actual) == sort_nulls_last(expected)

    sizes = shard_sizes((row[4], row[5], row[1]) for row in actual)
    max_row_size = max((row[1] for row in actual), default=0)
    mean_shard_size = sum(sizes.values()) / 40
    assert set(sizes) <= set(range(40))
    assert all(
        abs(sizes.get(shard, 0) - mean_shard_size) <= max_row_size
        for shard in range(40)
    )


@pytest.mark.parametrize("shards", [1, 3, 20])
def test_splits_duplicate_group_to_balance_shards(spark, shards):
    docs_df = make_documents_df(
        spark, [generate_prose(n % 3 and n, 5) for n in range(9_000)]
    )
    assignments = sorted_rows(
        shard_by_bytes(docs_df, shards), "shard", "slot", "size", "doc_id"
    )
    sizes = shard_sizes(row[:3] for row in assignments)
    assert len(sizes) == shards and max(sizes.values()) < 1.01 * min(sizes.values())
    resharded_df = shard_by_bytes(docs_df.repartition(5), shards)
    assert sorted_rows(resharded_df, "shard", "slot", "size", "doc_id") == assignments


def test_splitter_counts_are_exact_for_skewed_keys(spark):
    rng = random.Random(5)
    keys = [
        -(2**62),
        2**62 - 1,
        *range(1_000),
        *(rng.getrandbits(40) for _ in range(1_000)),
    ]
    key_sizes = [(key, rng.randint(1, 20)) for key in keys]
    total_bytes = sum(size for _, size in key_sizes)
    splitters = find_splitters(
        inline_table(spark, key_sizes, "key BIGINT, size BIGINT"), 7, 0
    )
    assert len(splitters) == 6
    for index, splitter in enumerate(splitters, start=1):
        sizes_below = [size for key, size in key_sizes if key < splitter.key]
        assert (splitter.bytes_below, splitter.rows_below) == (
            sum(sizes_below),
            len(sizes_below),
        )
        assert abs(splitter.bytes_below - total_bytes * index / 7) <= 10


def test_shards_follow_custom_order_with_single_native_exchange(spark):
    docs_df = with_colliding_columns(
        make_documents_df(spark, [generate_prose(n, n % 7) for n in range(200)])
    )
    sharded_df = shard_by_bytes(docs_df, 3, order="-doc_id")
    doc_ids = [row[-1] for row in sorted_rows(sharded_df, "shard", "slot", "doc_id")]
    assert doc_ids == list(range(199, -1, -1))
    assert re.findall("Exchange|Python|Arrow", physical_plan(sharded_df)) == [
        "Exchange"
    ]
    assert_colliding_columns_preserved(sharded_df, replaced=["size", "slot"])


def test_shard_files_contain_all_texts_in_contiguous_slots(spark, tmp_path):
    texts = [generate_prose(n, 4) for n in range(300)]
    manifest = rows(
        write_shards(shard_by_bytes(make_documents_df(spark, texts), 2), str(tmp_path))
    )
    assert sum(size for *_, size in manifest) == sum(len(text) + 16 for text in texts)
    parts = [
        pq.read_table(path).to_pydict() for path in tmp_path.glob("shards/*/*.parquet")
    ]
    assert sorted(text for part in parts for text in part["text"]) == sorted(texts)
    assert all(
        part["slot"] == [*range(part["slot"][0], part["slot"][-1] + 1)]
        for part in parts
    )
