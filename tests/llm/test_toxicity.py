"""Tests for the toxicity classifier chain, including accuracy on held-out documents."""

import numpy as np
import pytest

from crashmart.llm import queries, toxicity
from crashmart.llm.frames import sample_labelled_texts, read_table
from crashmart.llm.toxicity import fit_classifier_chain, train_toxicity_model
from crashmart.sources.inline import inline_table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_prose,
    read_table_rows,
    with_colliding_columns,
)
from tests.support.compare import sort_nulls_last, rows, sorted_rows


def make_training_examples(spark):
    # The abusive words are made up for the test.
    label_pairs = [(int(n % 5 == 0), int(n % 7 == 0)) for n in range(280)]
    labelled_rows = [
        (
            generate_prose(n, 40) + " Grobnik!" * jeer + " zarkle" * menace,
            jeer,
            menace,
            jeer | menace,
        )
        for n, (jeer, menace) in enumerate(label_pairs)
    ]
    rows_with_nulls = [(generate_prose(-1, 9), None, None, 0), (None, 0, 0, None)]
    return inline_table(
        spark,
        labelled_rows + rows_with_nulls,
        "text STRING, jeer INT, menace INT, toxic INT",
    )


@pytest.fixture(scope="module")
def chain(spark):
    return fit_classifier_chain(
        make_training_examples(spark), ["jeer", "menace", "toxic"]
    )


def test_classifies_held_out_documents_accurately(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = train_toxicity_model(docs, labels.filter("doc_id % 4 != 0"))
    held_out_df = chain.score(docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"))
    rates_df = (
        held_out_df.selectExpr("toxic", "int(rejected) AS r").groupBy("toxic").avg("r")
    )
    rejection_rates = dict(rows(rates_df))
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01


def test_detects_each_category_at_any_text_position(spark, chain):
    texts = [
        generate_prose(900, 40),
        "you GROBNIK",
        generate_prose(901, 60_000) + " zarkle.",
        "",
        None,
    ]
    scored_df = chain.score(make_documents_df(spark, texts))
    flags_df = scored_df.selectExpr("p_jeer > 0.5", "p_menace > 0.5", "rejected")
    assert rows(flags_df) == [(0, 0, 0), (1, 0, 1), (0, 1, 1), (0, 0, 0), (0, 0, 0)]


def test_later_models_use_earlier_probabilities_as_features(chain):
    assert [len(link.dense) for link in chain.links.values()] == [1, 2, 3]
    assert (chain.links["toxic"].dense[1:] > 0).all()


def test_training_uses_out_of_fold_probabilities(spark, monkeypatch):
    fit_calls = []
    original_fit_link = toxicity._fit_link

    def spy_fit_link(features, labels, train_mask, n_terms):
        fit_calls.append(
            (
                features,
                train_mask,
                original_fit_link(features, labels, train_mask, n_terms),
            )
        )
        return fit_calls[-1][-1]

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    fit_classifier_chain(
        make_training_examples(spark).dropna(), ["jeer", "toxic"], folds=3
    )
    _, *folds, (extended_features, _, _) = fit_calls
    assert (sum(~train_mask for _, train_mask, _ in folds) == 1).all()
    for features, train_mask, link in folds:
        predicted = 1 / (1 + np.exp(-link.logits(features)))
        assert extended_features.dense[~train_mask, 1] == pytest.approx(
            predicted[~train_mask]
        )


def test_every_row_gets_probabilities(spark, corpus_dir):
    actual = rows(queries.toxicity_scores(spark, corpus_dir))
    assert sort_nulls_last(row[:1] for row in actual) == sort_nulls_last(
        row[:1] for row in read_table_rows(corpus_dir)
    )
    assert all(0 <= probability <= 1 for row in actual for probability in row[1:-1])


def test_model_without_labels_rejects_nothing_and_preserves_other_columns(
    spark, empty_corpus
):
    docs = with_colliding_columns(make_documents_df(spark, ["you fool", None]))
    scored_df = train_toxicity_model(
        docs, read_table(spark, empty_corpus, "labels")
    ).score(docs)
    assert rows(scored_df, "rejected") == [(False,), (False,)]
    assert_colliding_columns_preserved(scored_df, replaced=["rejected"])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(spark, [generate_prose(n, 3) for n in range(100)])
    labels = docs.selectExpr("doc_id", "1 AS toxic")
    sample = sorted_rows(sample_labelled_texts(docs, labels, ["toxic"], 10))
    resampled_df = sample_labelled_texts(
        docs.union(docs), labels.union(labels).repartition(3), ["toxic"], 10
    )
    assert len(sample) == 10 and sorted_rows(resampled_df) == sample
