"""Tests for language model token counts, probability normalisation and held-out performance."""

import math
import pickle
import random
import tracemalloc
import zlib
from collections import Counter
from contextlib import contextmanager
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from crashmart.llm import language_model, maxent, queries, words
from crashmart.llm.language_model import train_language_model
from crashmart.llm.word_tree import WordTree, zero_fork_weights
from tests.llm.corpora import (
    make_documents_df,
    ascii_lower,
    edge_case_documents,
    read_table_rows,
    with_colliding_columns,
    split_words,
)
from tests.support.compare import sort_nulls_last, rows
from tests.support.work import counted_work


def tokenize(text):
    return [*split_words(ascii_lower(text)), ""]


def compute_unigram_stats(train_counts, text):
    """Return the token count, in-vocabulary count and unigram log10 probability of a text."""
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    counts = [train_counts[token] for token in tokenize(text)]
    return (
        len(counts),
        sum(map(bool, counts)),
        sum(math.log10((c + 0.5) / smoothed_total) for c in counts),
    )


def assert_close(actual, expected):
    actual, expected = sort_nulls_last(actual), sort_nulls_last(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-7
    )


@contextmanager
def traced_memory():
    """Yield a function that returns the current and peak bytes allocated within the block."""
    tracemalloc.start()
    try:
        yield tracemalloc.get_traced_memory
    finally:
        tracemalloc.stop()


def encoded_texts(lengths):
    """Return a 300-token head vocabulary, texts with the given word counts, and their encoding.

    Some of the words are outside the head vocabulary.
    """
    rng = random.Random(5)
    vocabulary = [f"{n}w" for n in range(320)]
    tokens = language_model._tokenise(pa.array([" ".join(vocabulary[:299])]))[0]
    outcomes = np.append(
        language_model._rank_or_group(tokens, 128), np.arange(128, 256)
    )
    ones = np.ones_like(outcomes)
    tree = WordTree.of(outcomes, ones, ones)
    head = language_model.Head(tokens, ones[:300], np.bincount(outcomes), tree)
    texts = pa.array(
        [" ".join(rng.choices(vocabulary, k=length)) for length in lengths]
    )
    return head, texts, pa.record_batch(language_model._encode(head, texts))


def test_counts_and_base_scores_match_reference(spark, corpus_dir):
    docs = [
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1, text)
        for doc_id, text, _ in read_table_rows(corpus_dir)
    ]
    train_counts = Counter(
        token for _, held_out, text in docs if not held_out for token in tokenize(text)
    )
    total = train_counts.total()
    expected = [
        (i, held_out, total, *compute_unigram_stats(train_counts, text))
        for i, held_out, text in docs
    ]
    columns = (
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    actual = rows(queries.language_model_scores(spark, corpus_dir), *columns)
    assert_close([row[:-1] for row in actual], expected)
    assert all(-math.inf < row[-1] < 0 for row in actual)
    if total > 100_000:
        gains = [
            (score - base_score) / n
            for _, held_out, _, n, _, base_score, score in actual
            if held_out
        ]
        assert np.mean(gains) > 0.1


def test_joins_counts_for_tokens_outside_head_vocabulary(spark):
    docs = edge_case_documents()
    train_counts = Counter(
        token for _, text, _ in docs[::2] for token in tokenize(text)
    )
    model = train_language_model(
        with_colliding_columns(make_documents_df(spark, docs[::2])),
        steps=1,
        head_size=3,
    )
    actual = rows(
        model.score(with_colliding_columns(make_documents_df(spark, docs))).drop(
            "score"
        )
    )
    assert_close(
        actual,
        [
            (doc_id, *compute_unigram_stats(train_counts, text))
            for doc_id, text, _ in docs
        ],
    )


def test_distributed_training_learns_skip_gram_dependencies(spark, monkeypatch):
    rng = random.Random(4)

    def make_text(shift):
        context_ids = rng.choices(range(12), k=100)
        return " ".join(
            f"a{n} x{rng.randrange(30)} b{(n + shift) % 12}" for n in context_ids
        )

    monkeypatch.setattr(language_model, "_TOKENS_PER_WORKER", 20_000)
    model = train_language_model(
        make_documents_df(spark, [make_text(0) for _ in range(800)])
    )
    scored_df = model.score(make_documents_df(spark, [make_text(0), make_text(5)]))
    (base_score, matching_score), (_, shifted_score) = rows(
        scored_df.orderBy("doc_id"), "base_score", "score"
    )
    assert matching_score > base_score + 100 and matching_score > shifted_score + 50


@pytest.mark.parametrize("head_size", [1 << 18, 3])
def test_learns_bigrams_of_rare_words_with_shared_prefixes(spark, head_size):
    common_text = " ".join(f"c{n}" for n in range(2_100))
    pairs = [f"aa{n} bb{n}" for n in range(20)]
    mismatched_pairs = [f"aa{n} bb{(n + 1) % 20}" for n in range(20)]
    docs_df = make_documents_df(spark, [common_text] * 50 + pairs * 40)
    model = train_language_model(docs_df, steps=2, head_size=head_size)
    scores = dict(
        rows(
            model.score(make_documents_df(spark, pairs + mismatched_pairs)),
            "doc_id",
            "score",
        )
    )
    assert all(scores[n] > scores[n + 20] + 0.3 for n in range(20))


def test_training_broadcasts_one_weight_table_at_a_time(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    text = " ".join(f"w{n}" for n in range(200))
    model = train_language_model(
        make_documents_df(spark, [text] * 3), steps=1, table_bits=10
    )
    assert all(table.any() for table in model.weights)
    assert max(broadcast_sizes) < 1.2 * max(table.nbytes for table in model.weights)


def test_training_encodes_each_text_once_and_unpersists_cached_data(spark, monkeypatch):
    encoded_count = spark.sparkContext.accumulator(0)
    original_slices = words.slices

    def spy_slices(texts):
        encoded_count.add(len(texts))
        return original_slices(texts)

    monkeypatch.setattr(words, "slices", spy_slices)
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_persistent_rdds())
    train_language_model(
        make_documents_df(spark, [f"a b{n} c" for n in range(30)]),
        steps=2,
        table_bits=6,
    )
    assert encoded_count.value == 30
    assert set(get_persistent_rdds()) <= rdd_ids_before


def test_training_shuffles_each_text_once_for_all_steps_and_tables(spark):
    docs_df = spark.range(5_000).selectExpr("id AS doc_id", "'a b c' AS text")
    with counted_work(spark) as metrics:
        train_language_model(docs_df, steps=2, table_bits=6)
    assert 5_000 <= metrics.rows_shuffled < 6_000


def test_null_empty_and_duplicate_texts_train_each_table_once_in_order(
    spark, monkeypatch
):
    trained_count = spark.sparkContext.accumulator(0)
    original_update = language_model._local_update

    def spy_local_update(model, prior, batches, fixed):
        batches = list(batches)
        lot_ids = [lot_id for batch in batches for lot_id in batch["lot"].to_pylist()]
        assert (
            lot_ids == sorted(lot_ids) and len({lot_id % 2 for lot_id in lot_ids}) <= 1
        )
        trained_count.add(len(lot_ids))
        return original_update(model, prior, batches, fixed)

    monkeypatch.setattr(language_model, "_local_update", spy_local_update)
    monkeypatch.setattr(language_model, "_TOKENS_PER_WORKER", 10)
    docs = edge_case_documents()
    model = train_language_model(make_documents_df(spark, docs), steps=2, table_bits=6)
    assert trained_count.value == len(model.weights) * len(docs)


def test_head_vocabulary_is_broadcast_once_for_all_steps(spark, monkeypatch):
    payloads = []
    original_broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value):
        payloads.append(pickle.dumps(value))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    model = train_language_model(
        make_documents_df(spark, ["a b c", "b c d"]), steps=2, table_bits=6
    )
    assert sum(model.head.tokens.tobytes() in payload for payload in payloads) == 1


def test_arrow_batches_stay_near_slice_size_limit(spark, monkeypatch):
    oversized_count = spark.sparkContext.accumulator(0)
    original_slices = words.slices

    def spy_slices(texts):
        oversized_count.add(int(texts.nbytes > 1.2 * words.SLICE_BYTES))
        return original_slices(texts)

    monkeypatch.setattr(words, "slices", spy_slices)
    text_expr = "repeat(concat(repeat('x', 200), id, ' '), 1000) AS text"
    docs_df = spark.range(60, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    scored_df = train_language_model(docs_df, steps=1, table_bits=6).score(docs_df)
    assert rows(scored_df, "n_tokens", "n_known") == [(1001, 1001)] * 60
    assert oversized_count.value == 0


def test_training_holds_one_table_on_driver_and_scoring_is_repeatable(spark):
    docs_df = make_documents_df(spark, ["a b c", "b c d"])
    with traced_memory() as get_memory_usage:
        model = train_language_model(docs_df, steps=1, table_bits=16, head_size=2)
        current_bytes, peak_bytes = get_memory_usage()
    table_bytes = model.weights[0].nbytes
    assert current_bytes < table_bytes and peak_bytes < 3 * table_bytes
    first_df, second_df = (model.score(docs_df) for _ in range(2))
    assert_close(rows(first_df, "doc_id", "score"), rows(second_df, "doc_id", "score"))


@pytest.mark.parametrize(
    ("learn", "zeros"),
    [
        (language_model._train_upper_levels, maxent.zero_weights),
        (language_model._train_head_tree, zero_fork_weights),
    ],
)
def test_training_on_long_text_does_not_materialise_all_features(learn, zeros):
    head, _, encoded = encoded_texts([1_000_000])
    with traced_memory() as get_memory_usage:
        learn(head, zeros(6), zeros(6) + 2, encoded)
        _, peak_bytes = get_memory_usage()
    assert peak_bytes < 20e6


def test_history_features_are_preserved_across_batch_boundaries(monkeypatch):
    monkeypatch.setattr(maxent, "BATCH_TOKENS", 1)
    head, texts, encoded = encoded_texts([*range(20), 0, 0, 300, *range(20)])
    keys, codes, bounds = language_model._tokenise(texts)
    features, outcomes = zip(*language_model._TokenEvents(head, encoded).upper())
    assert len(features) > 50
    assert (np.hstack(features) == maxent.history_features(keys[codes], bounds)).all()
    rank_by_key = {key: rank for rank, key in enumerate(head.tokens[:128])}
    assert list(np.hstack(outcomes)) == [
        rank_by_key.get(key, 128 + key % 128) for key in keys[codes]
    ]


def test_local_update_uses_aligned_native_float32_tables():
    tables = []
    deserialised_weights = pickle.loads(pickle.dumps(zero_fork_weights(6)))
    model = SimpleNamespace(
        value=(lambda *args: tables.extend(args[:2]), deserialised_weights)
    )
    list(language_model._local_update(model, 2.0, [None]))
    assert [set(table.flat) for table in tables] == [{0}, {2}]
    assert all(table.dtype is np.dtype(np.float32) for table in tables)
    assert all(table.ctypes.data % 64 == 0 for table in tables)


def test_gradient_step_sums_counts_of_tokens_sharing_a_weight_row():
    rng = np.random.default_rng(3)
    weights = rng.normal(size=maxent.zero_weights(6).shape).astype(np.float32)
    precision = rng.uniform(5, 20, weights.shape).astype(np.float32)
    features = maxent.history_features(rng.zipf(1.5, 300), np.array([0, 300]))
    masses = rng.uniform(0.5, 99, maxent.OUTCOMES)
    events = masses, features, rng.integers(maxent.OUTCOMES, size=300)
    observed_counts, expected_counts = np.zeros((2, *weights.shape))
    for _, level, row_indices, targets, probabilities in maxent._iter_softmax_batches(
        weights, *events
    ):
        for (template, token), row in np.ndenumerate(row_indices):
            observed_counts[level, template, row, targets[token]] += 1
            expected_counts[level, template, row] += probabilities[:, token]
    curvature = (observed_counts + expected_counts) / 2
    expected_weights = weights + (observed_counts - expected_counts) / (
        precision + len(maxent.TEMPLATES) * curvature
    )
    expected_precision = precision + curvature
    maxent.ascend(weights, precision, *events)
    assert weights == pytest.approx(expected_weights, abs=1e-5)
    assert precision == pytest.approx(expected_precision, rel=1e-5)


def test_word_probabilities_sum_to_one_per_group():
    rng = np.random.default_rng(2)
    groups = np.array([0, 0, 0, 0, 1, 1, 2])
    sizes = np.array([1, 7, 2, 300, 1, 5, 1])
    masses = rng.uniform(0.5, 99, 7)
    leaves = np.repeat(np.arange(7), sizes)
    tree = WordTree.of(groups, masses, sizes)
    zeros = zero_fork_weights(6)
    features = rng.integers(2**32, size=(4, 1)).repeat(len(leaves), axis=1)
    events = features, leaves, np.concatenate([np.arange(size) for size in sizes])
    priors = masses / sizes / np.bincount(groups, masses)[groups]
    assert 10 ** tree.log10_probabilities(zeros, *events) == pytest.approx(
        priors[leaves], rel=1e-4
    )
    weights = rng.normal(size=zeros.shape).astype(np.float32)
    probabilities = 10 ** tree.log10_probabilities(weights, *events)
    assert np.bincount(groups[leaves], probabilities) == pytest.approx(1, abs=1e-5)


def test_model_trained_on_empty_corpus_can_score(spark):
    scored_df = train_language_model(make_documents_df(spark, [])).score(
        make_documents_df(spark, ["a b"])
    )
    assert rows(scored_df) == [
        (0, 3, 0, pytest.approx(0), pytest.approx(-3 * math.log10(128)))
    ]


def test_outcome_probabilities_sum_to_one_given_a_history():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=maxent.zero_weights(6).shape).astype(np.float32)
    history = maxent.history_features(np.array([7, 8, 9, 1]), np.array([0, 4]))[:, -1:]
    features = history.repeat(maxent.OUTCOMES, axis=1)
    outcomes = np.arange(maxent.OUTCOMES)
    masses = rng.uniform(0.5, 99, maxent.OUTCOMES)
    probabilities = 10 ** maxent.log10_probabilities(
        weights, masses, features, outcomes
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_history_features_do_not_cross_document_boundaries():
    features = maxent.history_features(np.array([5, 6, 7, 5, 6]), np.array([0, 3, 5]))
    assert (features[:, :2] == features[:, 3:]).all()
