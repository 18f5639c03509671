"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All
but the last return rows of ``docs`` and pass every input column through unchanged. Every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashmart.llm.exact_dedup import drop_exact_duplicates
from crashmart.llm.frames import PassthroughColumns, materialize, read_table, workspace
from crashmart.llm.jaccard_join import drop_near_duplicates
from crashmart.llm.mixing import mix_sources
from crashmart.llm.queries import SOURCE_WEIGHT, pack_for_training
from crashmart.llm.toxicity import train_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents with a classifier chain trained on the labels in ``sf_dir``.

    Null text is treated as empty. If there are no labelled documents, all rows are kept.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(*training_tables)
    passthrough = PassthroughColumns(docs, text="text")
    return passthrough.restore(model.score(passthrough.rows).filter("NOT rejected"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents, up to three times, to match the source weights.

    Repeated rows keep their id. Null is its own source, and documents with no words are dropped.
    """
    return mix_sources(docs, SOURCE_WEIGHT).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack all rows, including repeats, into sequences. Null text is treated as empty."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
