"""Test Arrow tokenisation against a regex reference implementation."""

import re
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from crashmart.llm import words
from crashmart.llm.words import TokenisedTexts
from tests.llm.corpora import ascii_lower, split_words

TEXTS = st.lists(st.text(" \t\n\x0b\x1c\x85\u00a0\0aB1_-É😀", max_size=12), max_size=6)


def decode_tokens(tokenised):
    tokens = tokenised.distinct.take(tokenised.codes).to_pylist()
    return [tokens[start:end] for start, end in pairwise(tokenised.bounds)]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_sliced_array_tokens_match_regex_reference(texts):
    array = pa.array(["before", *texts], pa.large_string()).slice(1)
    assert decode_tokens(TokenisedTexts.of(array)) == [
        split_words(text) for text in texts
    ]
    expected_tokens = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    assert decode_tokens(TokenisedTexts.alphanumeric(array)) == expected_tokens


def test_slices_keep_every_text_intact(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    texts = ["abc", None, "x" * 35, "", "DEFG", "hijklmn", "o"]
    chunks = [
        pc.ascii_lower(chunk).to_pylist() for chunk in words.slices(pa.array(texts))
    ]
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk] == [
        ascii_lower(text) for text in texts
    ]
