"""Test multi-stage exact deduplication against a group-by on the full text."""

import pytest

from crashmart.llm import exact_dedup, queries
from crashmart.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    with_colliding_columns,
)
from tests.support.compare import assert_same_table, rows, run_sql, sorted_rows


def test_query_matches_reference_sql(spark, corpus_dir):
    actual = queries.exact_duplicates(spark, corpus_dir).toArrow()
    assert_same_table(actual, run_sql(corpus_dir, queries.EXACT_COPIES_SQL))


@pytest.mark.parametrize(
    "bitmap_words", [1, 1 << 20], ids=["full bitmap", "sparse bitmap"]
)
def test_distinguishes_texts_with_same_length_and_prefix(spark, bitmap_words):
    texts = [
        "p" * 100 + "a",
        "p" * 100 + "b",
        "P" * 100 + "A",
        *("x" * n for n in range(1, 300)),
    ]
    marked = mark_exact_duplicates(
        make_documents_df(spark, texts), bitmap_words=bitmap_words
    )
    actual = sorted_rows(marked, "doc_id", "keep_id", "group_size", "kept")
    assert actual[:3] == [(0, 2, 2, False), (1, 1, 1, True), (2, 2, 2, True)]
    assert actual[3:] == [(n, n, 1, True) for n in range(3, len(texts))]


def test_hashes_full_text_only_for_duplicate_candidates(spark, monkeypatch):
    guarded_digest = (
        "if(text LIKE 'same%', sha2(text, 256), raise_error('hashed ' || text))"
    )
    monkeypatch.setattr(exact_dedup, "text_digest", lambda _: guarded_digest)
    texts = ["same text", "same text", "same tent", "also nine", "alone in its length"]
    deduplicated = drop_exact_duplicates(
        make_documents_df(spark, texts), prefix_chars=4
    )
    assert sorted_rows(deduplicated, "doc_id") == [(1,), (2,), (3,), (4,)]


def test_keeps_one_row_per_duplicate_group_and_preserves_columns(spark):
    docs = with_colliding_columns(
        make_documents_df(
            spark, [(1, "a", "x"), *[(2, "A", "y")] * 2, (None, "a", "z")]
        )
    )
    assert rows(drop_exact_duplicates(docs), "doc_id", "text", "source") == [
        (2, "A", "y")
    ]
    assert_colliding_columns_preserved(drop_exact_duplicates(docs))
    assert_colliding_columns_preserved(mark_exact_duplicates(docs), replaced=["Kept"])
