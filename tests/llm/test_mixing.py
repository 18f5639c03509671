"""Tests for source mixing, using reference targets and a round trip through the output blocks."""

import re
from collections import Counter
from statistics import pvariance

import pytest

from crashmart.llm import queries
from crashmart.llm.mixing import mix_sources, permute_index
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    read_table_rows,
    with_colliding_columns,
    split_words,
)
from tests.support.compare import sort_nulls_last, physical_plan, rows, sorted_rows


def compute_reference_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + rank % 3 for rank, name in enumerate(names)}
    targets = {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > 3 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 3 * source_sizes[name]
            del weights[name]


def test_sources_meet_targets_within_three_epochs(spark, corpus_dir):
    docs = [
        (doc_id, len(split_words(text)), source)
        for doc_id, text, source in read_table_rows(corpus_dir)
    ]
    source_sizes = Counter()
    sampled_by_source = Counter()
    for _, size, source in docs:
        source_sizes[source] += size
    targets = compute_reference_targets(source_sizes)

    actual = rows(queries.source_mix(spark, corpus_dir))
    assert sort_nulls_last(
        (row[0], row[1], row[5]) for row in actual
    ) == sort_nulls_last(docs)
    for _, size, source_size, target, sampled_words, source in actual:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= sampled_words <= 3 * size
        sampled_by_source[source] += sampled_words
    assert all(
        abs(sampled_by_source[source] - targets[source]) <= 0.5
        for source in source_sizes
    )


DOCS = [
    (
        n,
        " ".join(f"{n}.{word}" for word in range(n % 23)),
        "small" if n % 5 == 0 else "large",
    )
    for n in range(1_500)
]
SETTINGS = {"weight": "1", "block_words": 8, "shard_blocks": 20}


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        with_colliding_columns(make_documents_df(spark, DOCS)), **SETTINGS
    )


def test_blocks_fill_every_slot_and_match_reported_usage(mix):
    blocks = sorted_rows(mix.blocks())
    assert [block[:2] for block in blocks] == [
        divmod(n, 20) for n in range(len(blocks))
    ]
    assert sum(len(words) != 8 for *_, words in blocks) <= 4
    word_counts = Counter(
        (source, word) for *_, source, words in blocks for word in words
    )
    assert {(source, count) for (source, _), count in word_counts.items()} == {
        ("large", 1),
        ("small", 2),
        ("small", 3),
    }
    words_per_document = Counter(
        int(word.split(".")[0]) for _, word in word_counts.elements()
    )
    assert words_per_document == Counter(dict(rows(mix.usage(), "doc_id", "taken")))


def test_shard_counts_have_multinomial_variance_and_epochs_are_ordered(mix):
    slots = set(
        rows(
            mix.spans.where("source = 'small' AND shard < 100"),
            "shard",
            "slot",
            "epoch",
        )
    )
    counts = Counter(shard for shard, *_ in slots)
    assert 3 < pvariance(counts[shard] for shard in range(100)) < 7.5
    epochs = [epoch for *_, epoch in sorted(slots)]
    assert epochs == sorted(epochs)


def test_document_level_mix_approximates_targets_without_python_udfs(mix):
    mixed_df = mix.documents()
    copy_counts = Counter(rows(mixed_df, "doc_id", "text", "source"))
    words_per_source = Counter()
    for _, text, source in copy_counts.elements():
        words_per_source[source] += len(text.split())
    assert set(copy_counts) < set(DOCS) and max(copy_counts.values()) == 3
    assert words_per_source["small"] == pytest.approx(
        words_per_source["large"], rel=0.05
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(mixed_df))
    assert_colliding_columns_preserved(mixed_df)


def test_mix_is_independent_of_partitioning(spark, mix):
    repartitioned_mix = mix_sources(
        make_documents_df(spark, DOCS[::-1]).repartition(3), **SETTINGS
    )
    assert sorted_rows(repartitioned_mix.spans) == sorted_rows(mix.spans)


def test_permutations_are_bijective_for_every_size_and_differ_by_key(spark):
    permuted_df = (
        spark.range(1, 70)
        .selectExpr("id AS n", "explode(sequence(0, id - 1)) AS i")
        .selectExpr(
            "n", "i", permute_index("i", "n", "1"), permute_index("i", "n", "2")
        )
    )
    actual = rows(permuted_df)
    assert sorted((n, permuted_index) for n, _, permuted_index, _ in actual) == sorted(
        row[:2] for row in actual
    )
    assert (
        sum(i == first or first == second for _, i, first, second in actual)
        < len(actual) / 10
    )
