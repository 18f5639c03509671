"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``.

The data directory holds the Parquet tables ``documents`` (doc_id, text, source), ``labels``
(doc_id, quality, toxic) and ``pages`` (page_id, url, html). Every query processes its whole table
and returns per-row results, with checksums in place of large payloads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crashmart.functions.expressions import aliased_columns
from crashmart.llm.exact_dedup import mark_exact_duplicates, text_digest
from crashmart.llm.frames import read_table
from crashmart.llm.jaccard_join import near_duplicate_links
from crashmart.llm.language_model import train_language_model
from crashmart.llm.licenses import scan_licenses
from crashmart.llm.line_quality import STATISTICS, label_lines, train_line_model
from crashmart.llm.mixing import mix_sources
from crashmart.llm.packing import pack_by_hilbert_order
from crashmart.llm.sharding import shard_by_bytes
from crashmart.llm.toxicity import train_toxicity_model
from crashmart.llm.url_filter import Rule, classify_urls, label_junk_pages

SHARDS = 40
# Sources sorted by name get weights 1, 2, 3, 1, 2, 3 and so on.
SOURCE_WEIGHT = "1 + rank % 3"
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 <=> 1"
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category and whether it is rejected."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs).drop("text")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size."""
    sharded = shard_by_bytes(read_table(spark, data_dir, "documents"), SHARDS)
    return sharded.selectExpr(
        "doc_id",
        "size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHT).usage()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, its retained row and the text digest."""
    docs = read_table(spark, data_dir, "documents")
    hashed = docs.select(
        "doc_id", "text", *aliased_columns(text_sha256=text_digest("text"))
    )
    marked = mark_exact_duplicates(hashed, without=["text"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                         'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(body) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY body)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(f"NOT ({IS_HELD_OUT})"))
    return model.score(docs).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, based on a rule or on its template's junk rate."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages.select("page_id", "url"), label_junk_pages(pages), URL_RULES
    ).drop("url")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is long enough, not repetitive, and mostly content lines."""
    docs = read_table(spark, data_dir, "documents")
    model = train_line_model(docs, read_table(spark, data_dir, "labels"))
    failed_expr = "(n_words < 50 OR 100 * n_repeat_words > 50 * n_words)"
    return label_lines(docs, model).selectExpr(
        "doc_id",
        *STATISTICS,
        f"{failed_expr} AS base_failed",
        f"retained AND NOT {failed_expr} AS kept",
        "content_share",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name positions and license template matches.

    ``score`` is the best template match score, or 0 if no template matches.
    """

    def labels_expr(findings: str) -> str:
        return f"array_join(array_sort(array_distinct({findings}.label)), ',')"

    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    with_names = scanned.selectExpr(
        "*", "filter(licenses, found -> found.kind = 'name') AS names"
    )
    template_matches = "filter(licenses, found -> found.kind = 'template')"
    return with_names.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.first_word) AS first_word",
        "array_max(names.first_word) AS last_word",
        f"{labels_expr('names')} AS base_labels",
        f"{labels_expr('licenses')} AS labels",
        f"coalesce(array_max({template_matches}.score), 0) AS score",
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the pieces of 2,048-token sequences, with ``ids`` and their checksum ``ids_crc32``.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return pack_by_hilbert_order(docs, tokenizer_file, END_ID).selectExpr(
        *("doc_id", "start", "length"),
        "crc32(ids) AS ids_crc32",
        *("doc_tokens", "sequence_id", "offset", "copy", "ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's token ids in the training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop(
        "copy", "ids"
    )


def near_duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at Jaccard >= 0.75 on five-word shingles."""
    return near_duplicate_links(read_table(spark, data_dir, "documents"))
