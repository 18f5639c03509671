"""End-to-end tests of the five pipeline stages on injected bad rows, edge cases and empty input."""

from collections import Counter

import corpus_pipeline
from crashmart.llm.frames import read_table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    generate_prose,
    with_colliding_columns,
    write_tables,
)
from tests.support.compare import rows


def collect_ids_per_stage(spark, scratch, docs_df, data_dir):
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = scratch.keep(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, ids_by_stage[name] = result_df, Counter(
            doc_id for (doc_id,) in rows(result_df, "doc_id")
        )
    return docs_df, ids_by_stage


def packed_ids(pieces_df):
    return Counter(
        doc_id for (doc_id,) in rows(pieces_df.filter("start = 0"), "doc_id")
    )


def test_each_stage_removes_only_expected_documents(spark, scratch, tmp_path):
    # The insults are synthetic test data.
    texts = [generate_prose(n, 80) + " you idiot" * (n % 10 == 0) for n in range(300)]
    texts += [texts[1].upper(), texts[2] + " with a new ending"]
    docs = [
        (n, text, "small" if n % 7 == 3 else "large") for n, text in enumerate(texts)
    ]
    labels = [(n, 1, int(n % 10 == 0)) for n in range(200)]
    data_dir = write_tables(tmp_path, documents=docs, labels=labels)

    raw_df = read_table(spark, data_dir, "documents")
    _, ids_by_stage = collect_ids_per_stage(spark, scratch, raw_df, data_dir)
    non_toxic_ids = set(range(302)) - set(range(0, 300, 10))
    assert ids_by_stage["toxicity"] == Counter(non_toxic_ids)
    assert ids_by_stage["exact_dedup"] == Counter(non_toxic_ids - {1})
    assert ids_by_stage["near_dedup"] == Counter(non_toxic_ids - {1, 301})
    assert set(ids_by_stage["mixing"]) < non_toxic_ids - {1, 301}
    assert {(n % 7 == 3, count) for n, count in ids_by_stage["mixing"].items()} == {
        (True, 3),
        (False, 1),
    }
    assert packed_ids(corpus_pipeline.run(spark, data_dir)) == ids_by_stage["mixing"]


def test_handles_edge_case_rows_and_preserves_colliding_columns(
    spark, scratch, odd_corpus
):
    docs_df = with_colliding_columns(read_table(spark, odd_corpus, "documents"))
    mixed_df, ids_by_stage = collect_ids_per_stage(spark, scratch, docs_df, odd_corpus)
    assert_colliding_columns_preserved(mixed_df)
    assert (
        packed_ids(corpus_pipeline.pack(spark, mixed_df, odd_corpus))
        == ids_by_stage["mixing"]
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
