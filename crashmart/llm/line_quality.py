"""Assess document quality by labelling lines as content or boilerplate.

A conditional random field (CRF) labels a text's lines as a sequence, so a short line within prose
is content while the same line in a menu is not. Documents with enough content are retained.
The features are structural rather than lexical, so they apply to any space-delimited language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashmart.llm.crf import LinearChainCRF, fit_crf
from crashmart.llm.frames import sample_labelled_texts
from crashmart.llm.words import (
    TokenisedTexts,
    counts_to_offsets,
    to_list_array,
    text_udf_columns,
    segment_sums,
)

FEATURES = (
    "bias",
    "log_words",
    "log_word_length",
    "symbol_share",
    "punctuation_share",
    "letterless_words",
    "shouted_words",
    "repeated_words",
    "repeats_a_line",
    "ends_a_sentence",
    "is_first",
    "is_last",
)
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = "[#*$%&|<>]"
_WINDOW = 3


def _in_repeated_window(words: TokenisedTexts) -> np.ndarray:
    """Flag words that belong to an n-gram occurring more than once in the same text."""
    starts = np.flatnonzero(words.words_left >= _WINDOW)
    ngram_hashes = (words.window_hashes(_WINDOW) + words.owners.astype(np.uint64))[
        starts
    ]
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[counts[inverse] > 1][:, None] + np.arange(_WINDOW)] = True
    return is_repeated


def _is_duplicate_line(lines: pa.ListArray) -> np.ndarray:
    """Flag lines that duplicate an earlier line in the same text."""
    text_indices = np.repeat(
        np.arange(len(lines)), pc.list_value_length(lines).to_numpy()
    )
    line_codes = pc.dictionary_encode(lines.flatten()).indices.to_numpy()
    is_duplicate = np.ones(len(line_codes), bool)
    is_duplicate[np.unique(text_indices << 32 | line_codes, return_index=True)[1]] = (
        False
    )
    return is_duplicate


@dataclass(frozen=True)
class _LineFeatures:
    """Features and statistics for non-blank lines, with per-text offsets in ``bounds``.

    ``filled`` holds their indices among all lines, and ``all_bounds`` holds the per-text offsets
    with blank lines included.
    """

    bounds: np.ndarray
    filled: np.ndarray
    all_bounds: np.ndarray
    features: np.ndarray
    statistics: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> _LineFeatures:
        lines = pc.split_pattern(texts, "\n")
        all_offsets = counts_to_offsets(pc.list_value_length(lines).to_numpy())
        words = TokenisedTexts.of(lines.flatten())
        nonblank_indices = np.flatnonzero(words.counts)
        offsets = np.searchsorted(nonblank_indices, all_offsets)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))

        def sum_per_line(word_values: pa.Array) -> np.ndarray:
            values = word_values.to_numpy(zero_copy_only=False)
            return segment_sums(values[words.codes], words.bounds)[nonblank_indices]

        match_regex = partial(pc.match_substring_regex, words.distinct)
        count_regex = partial(pc.count_substring_regex, words.distinct)
        n_words = words.counts[nonblank_indices]
        n_chars = sum_per_line(pc.utf8_length(words.distinct))
        n_symbols = sum_per_line(count_regex(_SYMBOL))
        words_by_text = TokenisedTexts(
            words.distinct, words.codes, words.bounds[all_offsets]
        )
        n_repeated = segment_sums(_in_repeated_window(words_by_text), words.bounds)[
            nonblank_indices
        ]

        is_duplicate = _is_duplicate_line(lines)[nonblank_indices]
        last_words = words.distinct.take(
            words.codes[words.bounds[nonblank_indices + 1] - 1]
        )
        sentence_ends = pc.match_substring_regex(last_words, r"[\pL\pN][.!?。]\p{Pf}?$")
        index = np.arange(len(nonblank_indices))
        features = {
            "bias": np.ones(len(nonblank_indices)),
            "log_words": np.log(n_words),
            "log_word_length": np.log(n_chars / n_words),
            "symbol_share": n_symbols / n_chars,
            "punctuation_share": sum_per_line(count_regex("[[:punct:]]")) / n_chars,
            "letterless_words": 1 - sum_per_line(match_regex(r"\pL")) / n_words,
            "shouted_words": sum_per_line(pc.utf8_is_upper(words.distinct)) / n_words,
            "repeated_words": n_repeated / n_words,
            "repeats_a_line": is_duplicate,
            "ends_a_sentence": sentence_ends.to_numpy(zero_copy_only=False),
            "is_first": index == offsets[text_indices],
            "is_last": index + 1 == offsets[text_indices + 1],
        }
        statistics = dict(
            zip(STATISTICS, (n_words, n_chars, n_symbols, is_duplicate, n_repeated))
        )
        matrix = np.column_stack([features[name] for name in FEATURES])
        return cls(offsets, nonblank_indices, all_offsets, matrix, statistics)


def _extract_line_features(texts: pa.Array) -> dict[str, pa.Array]:
    lines = _LineFeatures.of(texts)
    counts = np.diff(lines.bounds)
    line_numbers = lines.filled - np.repeat(lines.all_bounds[:-1], counts)
    return {
        "numbers": to_list_array(line_numbers.astype(np.int32), counts),
        "features": to_list_array(lines.features.ravel(), counts * len(FEATURES)),
    }


def fit_line_model(examples: DataFrame, max_lines: int = 200_000) -> LinearChainCRF:
    """Fit the CRF on a bounded sample of texts with per-line ``boilerplate`` labels.

    Whole texts are sampled in pseudorandom order, up to ``max_lines`` lines in total, and their
    features are collected without the text. With no examples, the model labels all lines content.
    """
    columns = text_udf_columns(
        _extract_line_features, "numbers ARRAY<INT>, features ARRAY<DOUBLE>"
    )
    training_df = examples.withColumns(columns).selectExpr(
        "xxhash64(text) AS lot",
        "features",
        "transform(numbers, line -> int(get(boilerplate, line) IS TRUE)) AS labels",
    )
    running_total_sql = (
        f"sum(size(labels)) OVER (ORDER BY size(labels) > {max_lines}, lot) AS so_far"
    )
    table = (
        training_df.selectExpr("*", running_total_sql)
        .filter(f"so_far <= {max_lines}")
        .toArrow()
        .sort_by("lot")
    )
    features, labels = (table[name].combine_chunks() for name in ("features", "labels"))
    return fit_crf(
        features.flatten().to_numpy().reshape(-1, len(FEATURES)),
        counts_to_offsets(pc.list_value_length(labels).to_numpy()),
        labels.flatten().to_numpy(),
    )


def _flag_duplicate_lines(texts: pa.Array) -> dict[str, pa.Array]:
    lines = pc.split_pattern(texts, "\n")
    return {
        "repeats": to_list_array(
            _is_duplicate_line(lines), pc.list_value_length(lines).to_numpy()
        )
    }


def train_line_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 3000
) -> LinearChainCRF:
    """Fit the CRF on up to ``max_examples`` documents using document-level ``quality`` labels.

    Every line in a document with quality 0 is labelled boilerplate. In other documents, only
    duplicates of an earlier line are.
    """
    examples = sample_labelled_texts(docs, labels, ["quality"], max_examples)
    flagged_df = examples.withColumns(
        text_udf_columns(_flag_duplicate_lines, "repeats ARRAY<BOOLEAN>")
    )
    boilerplate_sql = "transform(repeats, again -> quality = 0 OR again)"
    return fit_line_model(
        flagged_df.selectExpr("text", f"{boilerplate_sql} AS boilerplate")
    )


def _predict_line_labels(
    model: LinearChainCRF, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    lines = _LineFeatures.of(texts)
    is_boilerplate = model.decode(lines.features, lines.bounds) == 1
    flags = np.zeros(lines.all_bounds[-1], bool)
    flags[lines.filled] = is_boilerplate
    totals = {
        name: segment_sums(value, lines.bounds)
        for name, value in lines.statistics.items()
    }
    content_chars = segment_sums(
        lines.statistics["word_chars"] * ~is_boilerplate, lines.bounds
    )
    return totals | {
        "boilerplate": to_list_array(flags, np.diff(lines.all_bounds)),
        "content_share": content_chars / np.maximum(totals["word_chars"], 1),
    }


def label_lines(
    docs: DataFrame, model: LinearChainCRF, min_content_share: float = 0.5
) -> DataFrame:
    """Label every line of each text, without a shuffle, and add these columns:

    - ``boilerplate``: a flag for each line; ``content``: the text without the flagged lines
    - ``content_share``: the fraction of word characters that are in content lines
    - ``retained``: whether that fraction is at least ``min_content_share``
    - ``n_words``, ``word_chars``, ``n_symbols`` (characters in ``#*$%&|<>``), ``n_dup_lines``
      (duplicates of an earlier line) and ``n_repeat_words`` (words in a trigram that occurs
      more than once in the text)

    Blank lines are never flagged or counted. A null or blank text has share 0 and is not
    retained. Duplicate rows get the same result. Existing columns with these names are overwritten.
    """
    count_fields = ", ".join(f"{name} BIGINT" for name in STATISTICS)
    schema = f"{count_fields}, boilerplate ARRAY<BOOLEAN>, content_share DOUBLE"
    content_sql = (
        r"array_join(filter(split(text, '\n'), (line, i) -> NOT boilerplate[i]), '\n')"
    )
    retained_sql = f"n_words > 0 AND content_share >= {min_content_share}"
    labelled_df = docs.withColumns(
        text_udf_columns(partial(_predict_line_labels, model), schema)
    )
    return labelled_df.withColumns(
        {"retained": F.expr(retained_sql), "content": F.expr(content_sql)}
    )
