"""Tests for sequence packing, using an exact round trip against the reference tokenizer."""

import os
import random
import tracemalloc
import zlib
from itertools import pairwise, product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crashmart.llm import packing, queries, token_ids, words
from crashmart.llm.frames import read_table
from crashmart.llm.hilbert import hilbert_keys
from crashmart.llm.packing import (
    assemble_sequences,
    compute_curve_keys,
    pack_by_hilbert_order,
)
from crashmart.llm.token_ids import Encoder
from tests.llm.corpora import make_documents_df, read_table_rows, with_colliding_columns
from tests.support.compare import sort_nulls_last, rows, sorted_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture
def encoder(tokenizer_file):
    return Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def assert_same_ids(encoder, tokenizer, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.large_string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def test_pieces_fill_sequences_and_reconstruct_each_document(
    spark, corpus_dir, tokenizer_file
):
    docs_df = with_colliding_columns(read_table(spark, corpus_dir, "documents"))
    pieces = queries.pack_for_training(docs_df).collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    position, unpacked = 0, []
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert 0 < piece.length == len(piece.ids) // 4 <= 2048 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        if piece.start == 0:
            unpacked.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (unpacked[-1][0], len(unpacked[-1][2]))
        unpacked[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length

    encode = Tokenizer.from_file(tokenizer_file).encode
    encoded = [
        (i, encode(t or "", add_special_tokens=False).ids)
        for i, t, _ in read_table_rows(corpus_dir)
    ]
    assert sort_nulls_last(unpacked) == sort_nulls_last(
        (i, len(ids) + 1, [*ids, 1]) for i, ids in encoded
    )


def test_packing_clusters_documents_by_topic_and_separates_duplicates(
    spark, tokenizer_file
):
    topics = [
        "goal match team coach league score player referee".split(),
        "flour oven butter sugar bake dough yeast salt".split(),
        "orbit star planet comet moon rocket galaxy light".split(),
    ]
    rng = random.Random(7)
    docs_df = make_documents_df(
        spark, [" ".join(rng.choices(topics[n % 3], k=200)) for n in range(90)]
    )
    packed_df = pack_by_hilbert_order(docs_df.union(docs_df), tokenizer_file, 1).filter(
        "start = 0"
    )
    ordered_rows = sorted_rows(
        packed_df, "sequence_id", "offset", "copy", "curve_key", "doc_id"
    )
    assert [row[2:] for row in ordered_rows] == sorted(row[2:] for row in ordered_rows)
    doc_ids = [row[-1] for row in ordered_rows]
    assert (
        doc_ids[:90] == doc_ids[90:]
        and sum(a % 3 != b % 3 for a, b in pairwise(doc_ids[:90])) < 10
    )


def test_assembles_sequences_and_pads_only_the_last(spark, tokenizer_file):
    (token_id,) = (
        Tokenizer.from_file(tokenizer_file).encode("cat", add_special_tokens=False).ids
    )
    pieces_df = pack_by_hilbert_order(
        make_documents_df(spark, ["cat cat"] * 2), tokenizer_file, 1, sequence_length=4
    )
    assembled = rows(assemble_sequences(pieces_df, 70_000, 4).orderBy("sequence_id"))
    actual = [
        (sequence_id, np.frombuffer(ids, "<u4").tolist(), n)
        for sequence_id, ids, n in assembled
    ]
    assert actual == [
        (0, [token_id, token_id, 1, token_id], 4),
        (1, [token_id, 1, 70_000, 70_000], 2),
    ]


def test_packing_is_independent_of_partitioning(spark, odd_corpus):
    repartitioned_df = read_table(spark, odd_corpus, "documents").repartition(5)
    repacked_df = queries.pack_for_training(repartitioned_df).drop("copy", "ids")
    assert sorted_rows(queries.packed_pieces(spark, odd_corpus)) == sorted_rows(
        repacked_df
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_WORDS", 50)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @given(
        st.lists(st.text(" \t\n\x0b\x1c\u00a0\u0301'sΣİe1.😀", max_size=40), max_size=5)
    )
    @settings(deadline=None, database=None)
    def check_ids_match(texts):
        ids, bounds = encoder.encode(pa.array(texts, pa.large_string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected

    check_ids_match()


def test_word_cache_uses_under_60_bytes_per_word(encoder):
    stems = ["".join(letters) for letters in product("abcdefgh", repeat=5)]
    texts = pa.array([" ".join(stems)], pa.large_string())
    encoder.encode(pa.array(["first"], pa.large_string()))
    tracemalloc.start()
    try:
        encoder.encode(texts)
        current_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert current_bytes < 60 * len(stems)


def test_large_partition_is_split_into_multiple_batches(
    spark, tokenizer_file, monkeypatch
):
    batch_count = spark.sparkContext.accumulator(0)
    original_slices = words.slices

    def spy_slices(texts):
        batch_count.add(1)
        return original_slices(texts)

    monkeypatch.setattr(words, "slices", spy_slices)
    docs_df = spark.range(0, 120, 1, 1).selectExpr(
        "id AS doc_id", "repeat('cat ', 25000) AS text"
    )
    pack_by_hilbert_order(docs_df, tokenizer_file, 1)
    assert batch_count.value >= 3


def test_uncached_words_are_normalised_and_tokenized_in_batches(encoder):
    stems = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    variant_texts = [f"{word} {word.title()} {word.upper()}, {word}." for word in stems]
    encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    encoder.encode(pa.array(variant_texts, pa.large_string()))
    calls = encoder._tokenizer.encode_batch_fast.call_args_list
    tokenizer_inputs = [text for call in calls for text in call.args[0]]
    assert len(tokenizer_inputs) < 10
    assert (
        sorted(
            word for text in tokenizer_inputs for word in text.split() if len(word) > 1
        )
        == stems
    )


def test_ids_match_tokenizer_for_case_punctuation_accents_and_added_tokens(
    encoder, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    # Synthetic fragments of malformed text.
    fragments = [
        *"JIAstÉİΣ .,'1=<_",
        *"\x00\x01\u030c\u0307\u0338\u0085",
        "'LL",
        " \x01 ",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>"]

    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=12).map("".join), max_size=3
        )
    )
    @settings(deadline=None, database=None, max_examples=500)
    def check_ids_match(texts):
        assert_same_ids(encoder, tokenizer, texts)

    check_ids_match()
    for text in (
        "J\u030c.",
        "İ. I\u0307.",
        "a=\u0338",
        "<|ENDOFTEXT|>",
        "a \x01 b\x01 c",
    ):
        assert_same_ids(encoder, tokenizer, [text, "A", "", "."])


def test_hash_collisions_do_not_change_token_ids(encoder, tokenizer_file, monkeypatch):
    monkeypatch.setattr(
        token_ids, "hash_each", lambda stems: np.zeros(len(stems), np.uint64)
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for text in ("cat dog", "dog bird cat"):
        assert_same_ids(encoder, tokenizer, [text])


@pytest.mark.parametrize(
    ("n_docs", "id_type"), [(3, "<u2"), (70_000, "<u2"), (70_000, "<u4")]
)
def test_curve_key_is_independent_of_other_documents(n_docs, id_type):
    ids = np.array([5, 5, 9, min(np.iinfo(id_type).max, 200_000)], id_type)
    batch_keys = compute_curve_keys(
        np.tile(ids, n_docs), np.arange(n_docs + 1) * len(ids)
    )
    assert set(batch_keys) == set(compute_curve_keys(ids, np.array([0, len(ids)])))


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
