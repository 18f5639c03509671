"""Bloom-style prefilter that rules out unique keys without shuffling the full rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashmart.functions.expressions import aliased_columns
from crashmart.runtime.scratch import ScratchDir

BITMAP_WORDS = 1 << 20


def flag_duplicate_candidates(
    df: DataFrame,
    key: str,
    scratch: ScratchDir,
    reference_df: DataFrame | None = None,
    bitmap_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Add a ``repeats`` flag that is true for every duplicated ``key``, with some false positives.

    Keys are counted as 64-bit hashes in ``reference_df``, which defaults to ``df``. Each duplicated
    hash sets one bit in a bitmap of at most ``bitmap_words`` 64-bit words, which bounds the
    broadcast size regardless of the data. The false positive rate rises as the bitmap fills.
    """
    key_hash = aliased_columns(_mark=f"xxhash64({key})")
    word_index = aliased_columns(_word=f"pmod(shiftright(_mark, 6), {bitmap_words})")
    bit_index = "int(_mark & 63)"
    duplicate_hashes = (
        (df if reference_df is None else reference_df)
        .groupBy(*key_hash)
        .count()
        .filter("count > 1")
    )
    bitmap_df = duplicate_hashes.groupBy(*word_index).agg(
        *aliased_columns(_bits=f"bit_or(shiftleft(1L, {bit_index}))")
    )
    return (
        df.select("*", *key_hash)
        .select("*", *word_index)
        .join(F.broadcast(scratch.keep(bitmap_df)), "_word", "left")
        .select(
            *df.columns,
            *aliased_columns(
                repeats=f"coalesce(bit_get(_bits, {bit_index}) = 1, false)"
            ),
        )
    )
