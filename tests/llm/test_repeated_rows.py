"""Data skew tests where duplicates of one row, including its id, make up most of the table.

Results must stay complete, and no single task may receive all the duplicates.
"""

from collections import Counter

import pytest

from crashmart.llm import jaccard_join, packing
from crashmart.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from crashmart.llm.mixing import mix_sources
from crashmart.llm.queries import pack_for_training
from tests.support.compare import physical_plan, rows, sorted_rows

REPEATS, OTHERS = 3_000, 40


@pytest.fixture
def docs(spark, scratch):
    """Return synthetic documents in which the duplicated row has a null id."""
    return scratch.keep(
        spark.range(REPEATS + OTHERS, numPartitions=8).selectExpr(
            f"if(id < {OTHERS}, id, NULL) AS doc_id",
            f"if(id < {OTHERS}, 'text number ' || id, 'page not found') AS text",
            "'web' AS source",
        )
    )


@pytest.fixture
def fixed_tasks(configure):
    """Disable auto-broadcast joins and partition coalescing to mimic shuffles on a large input."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def max_partition_rows(df):
    return max(Counter(rows(df.selectExpr("spark_partition_id()"))).values())


def test_exact_dedup_distributes_duplicates_across_partitions(docs, fixed_tasks):
    marked_df = mark_exact_duplicates(docs, without=["text"])
    assert "text" not in marked_df.columns
    assert Counter(rows(marked_df, "group_size", "kept")) == {
        (1, True): OTHERS,
        (REPEATS, True): 1,
        (REPEATS, False): REPEATS - 1,
    }
    assert max_partition_rows(marked_df.filter("NOT kept")) < REPEATS / 3


def test_drop_exact_duplicates_partially_aggregates_before_shuffle(docs):
    deduplicated_df = drop_exact_duplicates(docs)
    assert "partial_max_by" in physical_plan(deduplicated_df)
    assert sorted_rows(deduplicated_df) == sorted_rows(docs.distinct())


def test_jaccard_join_deduplicates_rows_before_segmenting(docs, monkeypatch):
    input_counts = []
    original_segments = jaccard_join.vertical_segments

    def spy_vertical_segments(texts_df, *args):
        input_counts.append(texts_df.count())
        return original_segments(texts_df, *args)

    monkeypatch.setattr(jaccard_join, "vertical_segments", spy_vertical_segments)
    assert sorted_rows(jaccard_join.drop_near_duplicates(docs)) == sorted_rows(
        docs.distinct()
    )
    assert input_counts == [OTHERS + 1]


def test_mixing_full_corpus_preserves_duplicates(docs):
    mix = mix_sources(docs, "1")
    assert sorted_rows(mix.documents()) == sorted_rows(docs)
    word_counts = Counter(
        word for (words,) in rows(mix.blocks(), "words") for word in words
    )
    assert word_counts == Counter(
        word for (text,) in rows(docs, "text") for word in text.split()
    )


def test_packing_numbers_duplicates_across_partitions(docs, fixed_tasks, monkeypatch):
    max_partition_sizes = []
    original_number_copies = packing._number_copies

    def spy_number_copies(df):
        max_partition_sizes.append(
            max_partition_rows(original_number_copies(df).filter("copy > 0"))
        )
        return original_number_copies(df)

    monkeypatch.setattr(packing, "_RUN_BITS", 5)
    monkeypatch.setattr(packing, "_number_copies", spy_number_copies)
    first_pieces_df = pack_for_training(docs).filter("start = 0 AND doc_id IS NULL")
    assert sorted_rows(first_pieces_df, "copy") == [(n,) for n in range(REPEATS)]
    assert max_partition_sizes[0] < REPEATS / 3
