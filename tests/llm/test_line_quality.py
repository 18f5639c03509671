"""Tests for line labelling: CRF against brute force, statistics against Python, and accuracy."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from crashmart.llm import line_quality, queries
from crashmart.llm.crf import LinearChainCRF
from crashmart.llm.frames import read_table
from crashmart.llm.line_quality import fit_line_model, label_lines, train_line_model
from crashmart.sources.inline import inline_table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_prose,
    read_table_rows,
    with_colliding_columns,
    split_words,
)
from tests.support.compare import sort_nulls_last, rows


def statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        failed,
    )


def test_statistics_match_reference(spark, corpus_dir):
    actual = rows(queries.document_quality(spark, corpus_dir))
    expected = [
        (doc_id, *statistics(text)) for doc_id, text, _ in read_table_rows(corpus_dir)
    ]
    assert sort_nulls_last(row[:7] for row in actual) == sort_nulls_last(expected)
    assert all(
        retained == (content_ratio >= 0.5 and not failed)
        for *_, failed, retained, content_ratio in actual
    )


def test_classifies_held_out_documents_accurately(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), t) for t in ("documents", "labels")
    )
    model = train_line_model(docs_df, labels_df.filter("doc_id % 4 != 0"))
    held_out_df = label_lines(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    retention_df = (
        held_out_df.selectExpr("quality", "int(retained) AS r")
        .groupBy("quality")
        .avg("r")
    )
    retention_rates = dict(rows(retention_df))
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


def test_builds_training_labels_for_documents_with_many_lines(spark, monkeypatch):
    monkeypatch.setattr(line_quality, "fit_line_model", lambda examples_df: examples_df)
    lines_expr = "CAST(concat(sequence(id, 300000), array(7L)) AS ARRAY<STRING>)"
    docs_df = spark.range(2).selectExpr(
        "id AS doc_id", rf"array_join({lines_expr}, '\n') AS text"
    )
    examples_df = train_line_model(
        docs_df, docs_df.selectExpr("doc_id", "doc_id AS quality")
    )
    flags = sorted(flags for (flags,) in rows(examples_df, "boilerplate"))
    assert flags == [[False] * 300_000 + [True], [True] * 300_002]


def test_line_label_depends_on_neighbouring_lines(spark):
    def make_page(seed, paragraphs):
        menu = [f"HOME | SHOP | {seed}", f"m{seed}", f"HELP | LOGIN | {seed}"]
        body = [
            generate_prose(seed, paragraphs * 20),
            f"b{seed}",
            generate_prose(-seed - 999, paragraphs * 20),
        ]
        return "\n".join([*menu, "", *body]), [True] * 3 + [False] * 4

    examples = [make_page(seed, 1 + seed % 3) for seed in range(100, 160)]
    model = fit_line_model(
        inline_table(spark, examples, "text STRING, boilerplate ARRAY<BOOLEAN>")
    )
    text, flags = make_page(777, 2)
    labelled_df = label_lines(
        with_colliding_columns(
            make_documents_df(spark, [text, "NEWS | MAPS | 12", None])
        ),
        model,
    )
    assert rows(labelled_df, "boilerplate", "content", "retained") == [
        (flags, "\n".join(text.split("\n")[3:]), True),
        ([True], "", False),
        ([False], None, False),
    ]
    assert_colliding_columns_preserved(labelled_df, replaced=["n_words", "content"])


@pytest.fixture
def field():
    rng = np.random.default_rng(3)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    return model, rng.normal(size=(19, 3)), np.array([0, 0, 1, 8, 10, 10, 19])


def score_all_labellings(model, features):
    return {
        labels: features @ model.weights @ np.array(labels)
        + sum(model.transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(features))
    }


def test_viterbi_finds_highest_scoring_labelling(field):
    model, features, bounds = field
    scores = [score_all_labellings(model, features[a:b]) for a, b in pairwise(bounds)]
    best_labels = [
        label for candidates in scores for label in max(candidates, key=candidates.get)
    ]
    assert model.decode(features, bounds).tolist() == best_labels


def test_loss_and_gradient_match_brute_force(field):
    model, features, bounds = field
    labels = np.arange(19) // 3 % 2

    def compute_brute_force_loss(params):
        candidate_model = LinearChainCRF(params[:3], params[3:].reshape(2, 2))
        total = 0
        for start, end in pairwise(bounds):
            scores = score_all_labellings(candidate_model, features[start:end])
            total += (
                np.logaddexp.reduce(list(scores.values()))
                - scores[tuple(labels[start:end])]
            )
        return total

    params = np.concatenate([model.weights, model.transitions.ravel()])
    numerical_gradient = [
        (compute_brute_force_loss(params + d) - compute_brute_force_loss(params - d))
        / 2e-5
        for d in 1e-5 * np.eye(7)
    ]
    loss, gradient = model.loss(features, bounds, labels)
    assert loss == pytest.approx(compute_brute_force_loss(params))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)
