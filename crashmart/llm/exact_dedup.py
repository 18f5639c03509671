"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

A text that is unique at one stage has no duplicate and skips the more expensive stages. Candidate
groups are passed to the next scan as a fixed-size bitmap, so detecting duplicates shuffles no
text. A false positive in the bitmap costs an extra hash but does not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from crashmart.functions.expressions import aliased_columns
from crashmart.llm.frames import ROW_ID_EXPR, PassthroughColumns, materialize
from crashmart.operators.joins import with_group_totals
from crashmart.operators.repeats import BITMAP_WORDS, flag_duplicate_candidates
from crashmart.runtime.scratch import ScratchDir


def normalise_text(text: str) -> str:
    """Return SQL that lowercases only A-Z and maps null to '', with a fast path for pure ASCII."""
    fallback_expr = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"coalesce(if(octet_length({text}) = length({text}), lower({text}), {fallback_expr}), '')"


def text_digest(text: str) -> str:
    """Return SQL for the SHA-256 hex digest of the normalised text."""
    return f"sha2({normalise_text(text)}, 256)"


def _split_duplicate_candidates(
    rows: DataFrame, prefix_chars: int, bitmap_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split into rows unique by length or prefix and duplicate candidates with a full ``digest``."""
    scratch = ScratchDir(rows.sparkSession).until_exit()
    length_expr = "coalesce(octet_length(text), 0)"
    prefix_expr = normalise_text(f"left(text, {prefix_chars})")
    same_length = flag_duplicate_candidates(
        rows, length_expr, scratch, rows, bitmap_words
    ).filter("repeats")
    flagged = flag_duplicate_candidates(
        rows, f"{length_expr}, {prefix_expr}", scratch, same_length, bitmap_words
    )
    hash_columns = aliased_columns(
        digest=text_digest("text"), spelling="xxhash64(text)"
    )
    candidates = flagged.filter("repeats").select("*", *hash_columns)
    return flagged.filter("NOT repeats").drop("text", "repeats"), candidates.drop(
        "text", "repeats"
    )


def mark_exact_duplicates(
    docs: DataFrame,
    prefix_chars: int = 64,
    bitmap_words: int = BITMAP_WORDS,
    without: Sequence[str] = (),
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, marking each text's largest ``doc_id`` as kept.

    Full texts are compared after lowercasing A-Z and treating null as empty. Exactly one row per
    group is kept, even with duplicate rows or IDs, and null IDs rank lowest. Existing columns
    with the new names are replaced. Empty input yields empty output.

    Duplicate candidates are materialized and shuffled. Columns in ``without`` are dropped first,
    so include ``text`` if only the flags are needed. Each bitmap has at most ``bitmap_words``
    rows of 64 bits, which bounds its broadcast size.
    """
    passthrough = PassthroughColumns(docs, without, doc_id="doc_id", text="text")
    unique_rows, candidates = _split_duplicate_candidates(
        passthrough.rows, prefix_chars, bitmap_words
    )
    with_row_ids = materialize(
        candidates.select("*", *aliased_columns(row=ROW_ID_EXPR))
    )
    canonical_expr = "max(struct(doc_id, spelling, row))"
    grouped = with_group_totals(
        with_row_ids, ["digest"], "row", keeper=canonical_expr, group_size="count(*)"
    )
    marked = unique_rows.selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size", "true AS kept"
    ).union(
        grouped.selectExpr(
            *unique_rows.columns, "keeper.doc_id", "group_size", "row = keeper.row"
        )
    )
    return passthrough.restore(marked, "keep_id", "group_size", "kept")


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = 64, bitmap_words: int = BITMAP_WORDS
) -> DataFrame:
    """Deduplicate by the rules of ``mark_exact_duplicates``, leaving all columns unchanged.

    Partial aggregation means each task shuffles only its top row per group, whatever the group size.
    """
    passthrough = PassthroughColumns(docs, doc_id="doc_id", text="text")
    unique_rows, candidates = _split_duplicate_candidates(
        passthrough.rows, prefix_chars, bitmap_words
    )
    canonical_expr = (
        f"max_by(struct({', '.join(unique_rows.columns)}), struct(doc_id, spelling))"
    )
    deduplicated = (
        candidates.groupBy("digest")
        .agg(*aliased_columns(best=canonical_expr))
        .select("best.*")
    )
    return passthrough.restore(unique_rows.union(deduplicated))
