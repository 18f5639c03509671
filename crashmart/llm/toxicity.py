"""Toxicity classification with a classifier chain (Read et al., 2009).

Each category has a logistic regression model whose features are the text's words and the
probabilities of all earlier categories. Later models are trained on out-of-fold probabilities,
because in-sample ones are overconfident compared with those seen at inference time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashmart.functions.expressions import aliased_columns
from crashmart.llm.frames import sample_labelled_texts, workspace
from crashmart.llm.optimize import minimize, sigmoid
from crashmart.llm.words import (
    TokenisedTexts,
    hash_each,
    to_list_array,
    text_udf_columns,
)

# Common English keywords for each type of abuse. They only categorise examples already labelled
# toxic; toxicity itself is learned from the labels, in any language.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

# Word prefixes of these lengths are terms too, so related word forms share features.
_STEM_LENGTHS = (4, 5)
# Minimum likelihood-ratio statistic for including a term in a model (p < 0.001).
_MIN_EVIDENCE = 10.8
# A term must also reach this odds ratio for the category. Common, weakly associated words
# would dominate the training matrix without adding predictive value.
_MIN_ODDS_RATIO = 3
_PENALTY = 1.0


def _count_terms(words: TokenisedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term hash and count for each distinct (text, term) pair."""
    lowered = pc.utf8_lower(words.distinct)
    stems = [pc.utf8_slice_codeunits(lowered, 0, length) for length in _STEM_LENGTHS]
    terms = pc.dictionary_encode(pa.concat_arrays([lowered, *stems]))
    codes = terms.indices.to_numpy().reshape(1 + len(stems), -1)[:, words.codes]
    pairs, counts = np.unique(words.owners << 32 | codes, return_counts=True)
    hashes = hash_each(terms.dictionary).view(np.int64)
    return pairs >> 32, hashes[pairs & 0xFFFFFFFF], counts


@dataclass(frozen=True)
class _Features:
    """A sparse document-term matrix, plus ``dense`` columns for length and probabilities."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> _Features:
        words = TokenisedTexts.alphanumeric(texts)
        rows, terms, counts = _count_terms(words)
        columns = (
            pc.index_in(terms, value_set=pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        in_vocab = np.flatnonzero(columns >= 0)
        in_vocab = in_vocab[np.lexsort((columns[in_vocab], rows[in_vocab]))]
        # Boost counts by up to 2x in short texts, but never down-weight them in long ones.
        length_boost = np.clip(400 / (words.counts + 100), 1, 2)
        values = np.log1p(counts[in_vocab] * length_boost[rows[in_vocab]])
        return cls(
            rows[in_vocab],
            columns[in_vocab],
            values,
            np.tanh(words.counts / 2000)[:, None],
        )

    def with_column(self, values: np.ndarray) -> _Features:
        return replace(self, dense=np.column_stack([self.dense, values]))

    def entries(self, chosen: np.ndarray) -> _Features:
        return _Features(
            self.rows[chosen], self.columns[chosen], self.values[chosen], self.dense
        )

    def subset(self, chosen: np.ndarray) -> _Features:
        filtered = self.entries(chosen[self.rows])
        return replace(
            filtered,
            rows=np.cumsum(chosen)[filtered.rows] - 1,
            dense=self.dense[chosen],
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """A linear model for one category. Trailing ``dense`` weights apply to earlier predictions."""

    terms: np.ndarray
    dense: np.ndarray
    bias: float

    def logits(self, features: _Features) -> np.ndarray:
        """Return the log odds of the category for each text."""
        weighted = self.terms[features.columns] * features.values
        sparse_scores = np.bincount(features.rows, weighted, len(features.dense))
        return sparse_scores + features.dense @ self.dense + self.bias


def _term_log_ratios(
    features: _Features, labels: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return each term's smoothed log odds ratio, or 0 if it is too low or not significant."""
    pos_counts = np.bincount(features.columns, labels[features.rows], n_terms)
    neg_counts = np.bincount(features.columns, minlength=n_terms) - pos_counts
    base_rate = labels.mean()
    doc_freq = np.maximum(pos_counts + neg_counts, 1)
    g_statistic = 2 * sum(
        count * np.log(np.maximum(count, 1) / (doc_freq * prior))
        for count, prior in ((pos_counts, base_rate), (neg_counts, 1 - base_rate))
    )
    log_ratio = np.log(
        (pos_counts + base_rate)
        / (neg_counts + 1 - base_rate)
        * (1 - base_rate)
        / base_rate
    )
    return np.where(
        (g_statistic >= _MIN_EVIDENCE) & (log_ratio >= np.log(_MIN_ODDS_RATIO)),
        log_ratio,
        0,
    )


def _fit_link(
    features: _Features, labels: np.ndarray, chosen: np.ndarray, n_terms: int
) -> CategoryClassifier:
    """Fit ridge logistic regression on the ``chosen`` examples, scaling terms by log odds ratio."""
    features, labels = features.subset(chosen), labels[chosen]
    n_dense = features.dense.shape[1]
    n_positive = labels.sum()
    if n_positive in (0, len(labels)):
        odds = (n_positive + 0.1) / (len(labels) - n_positive + 0.9)
        return CategoryClassifier(np.zeros(n_terms), np.zeros(n_dense), np.log(odds))

    scales = _term_log_ratios(features, labels, n_terms)
    features = features.entries(scales[features.columns] > 0)

    def build_classifier(params: np.ndarray) -> CategoryClassifier:
        return CategoryClassifier(
            params[:n_terms] * scales, params[n_terms:-1], params[-1]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = build_classifier(params).logits(features)
        errors = sigmoid(logits) - labels
        weighted_errors = errors[features.rows] * features.values
        term_gradient = scales * np.bincount(features.columns, weighted_errors, n_terms)
        weights = params[:-1]
        gradient = (
            np.concatenate([term_gradient, errors @ features.dense])
            + _PENALTY * weights
        )
        loss = (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + _PENALTY * weights @ weights / 2
        )
        return loss, np.append(gradient, errors.sum())

    return build_classifier(minimize(objective, n_terms + n_dense + 1))


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain: a vocabulary of term hashes and one classifier per category, in order."""

    vocabulary: np.ndarray
    links: Mapping[str, CategoryClassifier]

    def _probabilities(self, texts: pa.Array) -> dict[str, np.ndarray]:
        features = _Features.of(texts, self.vocabulary)
        predictions = {}
        for category, classifier in self.links.items():
            predictions[f"p_{category}"] = probability = sigmoid(
                classifier.logits(features)
            )
            features = features.with_column(probability)
        return predictions

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``p_<category>`` for each category, and ``rejected`` by thresholding the last one.

        Each row is scored on its full text without a shuffle, so duplicates get the same scores.
        Null text is treated as empty. Existing columns with the same names are replaced.
        """
        schema = ", ".join(f"`p_{category}` DOUBLE" for category in self.links)
        columns = text_udf_columns(self._probabilities, schema)
        *_, final_probability = columns.values()
        return docs.withColumns({**columns, "rejected": final_probability >= threshold})


def _select_discriminative_terms(
    examples: DataFrame, categories: Sequence[str], max_terms: int
) -> np.ndarray:
    """Select the terms most associated with any category as candidate features for each model."""

    def extract_terms(texts: pa.Array) -> dict[str, pa.Array]:
        text_indices, terms, _ = _count_terms(TokenisedTexts.alphanumeric(texts))
        return {
            "terms": to_list_array(
                terms, np.bincount(text_indices, minlength=len(texts))
            )
        }

    def build_association_expr(category: str, rate: float) -> str:
        positives = f"sum(`{category}`)"
        total = f"count(`{category}`)"
        meets_min_odds = f"{positives} * {1 - rate}D >= {_MIN_ODDS_RATIO} * ({total} - {positives}) * {rate}D"
        return f"if({meets_min_odds}, try_divide({positives} - {total} * {rate}D, sqrt({total} * {rate}D)), 0)"

    base_rates = examples.select(*(F.avg(name) for name in categories)).first()
    scores = [
        build_association_expr(name, rate)
        for name, rate in zip(categories, base_rates)
        if rate
    ]
    if not scores:
        return np.empty(0, np.int64)
    terms = text_udf_columns(extract_terms, "terms ARRAY<BIGINT>")["terms"]
    candidate_terms = (
        examples.select(*categories, F.explode(terms).alias("_term"))
        .groupBy("_term")
        .agg(
            *aliased_columns(
                texts="count(*)", lean=f"greatest(0D, {', '.join(scores)})"
            )
        )
        .filter("texts > 2 AND lean > 2")
    )
    top_terms = candidate_terms.orderBy(F.desc("lean"), "_term").limit(max_terms)
    return top_terms.toArrow()["_term"].to_numpy()


def fit_classifier_chain(
    examples: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    max_terms: int = 4096,
) -> ToxicityChain:
    """Fit a chain to a bounded sample with a ``text`` column and a 0/1 column per category.

    Executors vectorise the texts over at most ``max_terms`` terms, and only those features are
    collected. A null label excludes the example from that category's model. A category with a
    single class or no examples gets a constant probability, which is 0.1 with no examples.
    """

    def extract_features(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        batch_features = _Features.of(texts, vocabulary)
        counts = np.bincount(batch_features.rows, minlength=len(texts))
        return {
            "_columns": to_list_array(batch_features.columns, counts),
            "_values": to_list_array(batch_features.values, counts),
            "_length": batch_features.dense[:, 0],
        }

    with workspace(examples.sparkSession) as scratch:
        examples = scratch.keep(examples.select("text", *categories))
        vocabulary = _select_discriminative_terms(examples, categories, max_terms)
        columns = text_udf_columns(
            extract_features,
            "_columns ARRAY<INT>, _values ARRAY<DOUBLE>, _length DOUBLE",
        )
        columns["_ticket"] = F.xxhash64("text")
        table = examples.withColumns(columns).drop("text").toArrow().sort_by("_ticket")

    features = _Features(
        pc.list_parent_indices(table["_columns"].combine_chunks()).to_numpy(),
        *(pc.list_flatten(table[name]).to_numpy() for name in ("_columns", "_values")),
        table["_length"].to_numpy()[:, None],
    )
    fold_ids = table["_ticket"].to_numpy() % folds
    classifiers = {}
    for category in categories:
        labels = table[category].cast(pa.float64()).to_numpy()
        is_labelled = ~np.isnan(labels)
        classifiers[category] = _fit_link(
            features, labels, is_labelled, len(vocabulary)
        )
        if category != categories[-1]:
            oof_probabilities = np.zeros(len(labels))
            for held_out in (fold_ids == fold for fold in range(folds)):
                classifier = _fit_link(
                    features, labels, is_labelled & ~held_out, len(vocabulary)
                )
                oof_probabilities[held_out] = sigmoid(
                    classifier.logits(features.subset(held_out))
                )
            features = features.with_column(oof_probabilities)
    return ToxicityChain(vocabulary, classifiers)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
) -> ToxicityChain:
    """Fit a chain to at most ``max_examples`` documents, using only the ``toxic`` label.

    A toxic example is assigned to every category in ``seeds`` for which it contains a seed word.
    These categories come first in the chain, and ``toxic`` itself comes last.
    """
    examples = sample_labelled_texts(docs, labels, ["toxic"], max_examples)
    words = F.split(F.lower("text"), r"\P{L}+")
    category_labels = {
        name: F.when(
            F.col("toxic") > 0, F.arrays_overlap(words, F.lit(list(seed_words)))
        )
        .otherwise(False)
        .cast("int")
        for name, seed_words in seeds.items()
    }
    return fit_classifier_chain(
        examples.withColumns(category_labels), [*seeds, "toxic"]
    )
