"""Tests for license template matching against regular expressions and known license texts."""

import random
import re

import numpy as np
import pytest

from crashmart.llm import queries
from crashmart.llm.licenses import Automaton, scan_licenses
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    ascii_lower,
    generate_prose,
    read_table_rows,
    with_colliding_columns,
)
from tests.support.compare import sort_nulls_last, rows

PHRASES = {
    ("gnu", "general", "public", "license"): "gpl",
    ("apache", "license"): "apache",
    ("cc", "by"): "cc-by",
    ("mit", "license"): "mit",
}

# The company name is fictional.
BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
 * Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.
 2) Redistributions in binary form must reproduce the above copyright notice, this list of
   conditions and the following disclaimer in the documentation and/or other materials provided
   with the distribution.
{}
This software is provided by Quux Widgets, Inc. ``as is'' and any expressed or implied warranties,
including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall Quux Widgets be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to,
procurement of substitute goods or services; loss of use, data, or profits; or business
interruption) however caused and on any theory of liability, whether in contract, strict liability,
or tort (including negligence or otherwise) arising in any way out of the use of this software, even
if advised of the possibility of such damage."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. The software is provided "as is" and Quux Widgets disclaims all warranties
with regard to this software including all implied warranties of merchantability and fitness. In no
event shall Quux Widgets be liable for any special, direct, indirect, or consequential damages or
any damages whatsoever resulting from loss of use, data or profits, whether in an action of
contract, negligence or other tortious action, arising out of or in connection with the use or
performance of this software."""
THIRD_CLAUSE = """3. Neither the name of Quux Widgets nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written
permission."""


def compute_phrase_stats(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start] == phrase[0]
        and tuple(words[start : start + len(phrase)]) == phrase
    ]
    offset_range = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        *offset_range,
        ",".join(sorted({label for _, label in matches})),
    )


def test_detects_all_named_licenses(spark, corpus_dir):
    actual = rows(queries.license_findings(spark, corpus_dir))
    expected = [
        (doc_id, *compute_phrase_stats(text))
        for doc_id, text, _ in read_table_rows(corpus_dir)
    ]
    assert sort_nulls_last(row[:6] for row in actual) == sort_nulls_last(expected)
    for *_, phrase_labels, labels, score in actual:
        assert (
            set(phrase_labels.split(",")) <= {"", *labels.split(",")}
            and 0 <= score <= 1
        )
        assert labels.split(",") == sorted(set(labels.split(",")))


def test_template_text_must_match_unless_optional_or_replaceable(spark):
    expected = {
        BSD.format(""): ["bsd-2-clause"],
        BSD.format(THIRD_CLAUSE): ["bsd-3-clause"],
        BSD.format("3. No military use."): [],
        BSD.format("").replace("are\npermitted", "are not permitted"): [],
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl-3",
            "gpl",
        ],
        "We argued about the Apache License.": ["apache"],
        "Licensed under CC BY-NC 4.0. All rights": ["cc-by-nc", "cc-by"],
        "reserved": [],
        generate_prose(1, 50_000) + " Released under the MIT Licence": ["mit"],
    }
    scanned_df = scan_licenses(
        with_colliding_columns(make_documents_df(spark, list(expected)))
    )
    assert dict(rows(scanned_df, "text", "licenses.label")) == expected
    assert_colliding_columns_preserved(scanned_df, replaced=["n_words"])


def test_requires_liability_clause_and_accepts_holder_names_of_any_length(spark):
    # The modified licenses and the long holder name are synthetic test data.
    holder = "the Regents of " + generate_prose(2, 300)
    expected = {}
    texts = {
        "isc": ISC,
        "bsd-2-clause": BSD.format(""),
        "bsd-3-clause": BSD.format(THIRD_CLAUSE),
    }
    for label, text in texts.items():
        expected[text] = expected[text.replace("Quux Widgets", holder)] = [label]
        expected[f"{text} {text}"] = [label, label]
        expected[text.partition("event shall")[0]] = []
        expected[text.replace("liable for any", "liable for more than half of any")] = (
            []
        )
    truncated_license = BSD.format("").partition("be liable")[0]
    expected[truncated_license + texts["bsd-3-clause"]] = ["bsd-3-clause"]
    scanned_df = scan_licenses(make_documents_df(spark, list(expected)))
    assert dict(rows(scanned_df, "text", "licenses.label")) == expected


def test_finding_reports_span_and_literal_word_ratio(spark):
    scanned_df = scan_licenses(
        make_documents_df(
            spark, ["x", "See: Copyright 2020 Quux. All rights reserved!"]
        )
    )
    spans_df = scanned_df.selectExpr("doc_id", "inline(licenses)")
    assert rows(spans_df) == [(1, "all-rights-reserved", "template", 1, 6, 4 / 6)]


@pytest.mark.parametrize(
    ("markup", "pattern"),
    [
        ("a [[b [[c]] ]] a", "a(bc?)?a"),
        ("[[a]] b <<x:3>> c [[c c]]", "a?b.{1,3}c(cc)?"),
        ("<<x:1>> <<a b|c>> <<a|b|>>", ".(ab|c)[ab]?"),
    ],
)
def test_automaton_matches_equivalent_regex(markup, pattern):
    automaton = Automaton.compile(markup, {b"a": 0, b"b": 1, b"c": 2})
    text = "".join(random.Random(6).choices("abc", k=300))
    spans = [
        (start, end)
        for start in range(300)
        for end in range(start, min(start + 9, 301))
        if re.fullmatch(pattern, text[start:end])
    ]
    maximal_spans = [
        s
        for s in spans
        if not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in spans)
    ]
    symbols = np.array([*map("abc".index, text), -4])
    assert [
        tuple(row[:2]) for row in automaton.find(symbols, np.arange(300))
    ] == maximal_spans


@pytest.mark.parametrize("markup", ["a [[b", "a ]] b", "[[a]] <<x:2>>", ""])
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="optional region|mandatory"):
        Automaton.compile(markup, {})
