"""Compare two warehouses by content, ignoring surrogate keys and labels."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame

from crashmart.functions.expressions import aliased_columns
from crashmart.model.star import StarSchema
from crashmart.model.tables import DIMENSIONS, FACT, TABLES
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources.parquet import publish

_KEYS = {table.key for table in TABLES}
# Columns to compare: the fact's non-key columns and the natural keys of its five dimensions.
CONTENT_COLUMNS = (
    *(column for column in FACT.columns if column not in _KEYS),
    *(column for table in DIMENSIONS for column in table.natural_key),
)
_BOOLEAN_COLUMNS = {
    column for table in TABLES for column in table.columns_of("BOOLEAN")
}
# Columns the summary still needs for rows whose counts match on both sides.
_SUMMARY_GROUP_COLUMNS = ("anio_origen", "cve_edo", "total_muertos")

# Bit-pack small integers and booleans three per word for comparison, offset to reserve 0 for null.
_BITS, _RAISED_BY = 17, 2**15 + 1
_PACKED_COLUMN_GROUPS = {
    f"_word{index}": columns
    for index, columns in enumerate(batched(CONTENT_COLUMNS, 3))
}
_PACK_EXPRS = {
    word: " | ".join(
        f"shiftleft(coalesce(smallint({column}) + {_RAISED_BY}L, 0L), {_BITS * position})"
        for position, column in enumerate(columns)
    )
    for word, columns in _PACKED_COLUMN_GROUPS.items()
}
_UNPACK_EXPRS = {
    column: f"{'boolean' if column in _BOOLEAN_COLUMNS else 'int'}"
    f"(nullif(shiftright({word}, {_BITS * position}) & {2**_BITS - 1}, 0) - {_RAISED_BY})"
    for word, columns in _PACKED_COLUMN_GROUPS.items()
    for position, column in enumerate(columns)
}


def compare_stars(before: StarSchema, after: StarSchema, folder: str) -> DataFrame:
    """Match facts by content and summarize unchanged, removed and added rows per year and state.

    Distinct rows whose counts differ are written to ``differences`` under ``folder`` with their
    ``antes`` and ``despues`` counts. The returned totals are written to ``summary``. Unmatched
    dimension keys yield nulls. Each input is read once and is not modified.
    """
    packed_dfs = [
        star.facts(*CONTENT_COLUMNS, keep_unmatched=True).select(
            *aliased_columns(**_PACK_EXPRS, later=str(is_after))
        )
        for star, is_after in ((before, False), (after, True))
    ]
    count_exprs = aliased_columns(
        antes="count_if(NOT later)", despues="count_if(later)"
    )
    removed = "greatest(antes - despues, 0)"
    added = "greatest(despues - antes, 0)"
    summary_exprs = aliased_columns(
        iguales="sum(least(antes, despues))",
        retirados=f"sum({removed})",
        agregados=f"sum({added})",
        muertos_retirados=f"sum({removed} * total_muertos)",
        muertos_agregados=f"sum({added} * total_muertos)",
    )
    counts_df = (
        packed_dfs[0]
        .union(packed_dfs[1])
        .groupBy(*_PACKED_COLUMN_GROUPS)
        .agg(*count_exprs)
    )
    with ScratchDir(before.spark) as scratch:
        comparison_df = scratch.keep(_collapse_unchanged_rows(counts_df))
        publish(comparison_df.filter("antes != despues"), folder, "differences")
        return publish(
            comparison_df.groupBy("anio_origen", "cve_edo").agg(*summary_exprs),
            folder,
            "summary",
        )


def _collapse_unchanged_rows(counts_df: DataFrame) -> DataFrame:
    """Unpack rows whose counts differ and pre-aggregate the rest to a few totals per task."""
    summary_keys = aliased_columns(
        **{column: _UNPACK_EXPRS[column] for column in _SUMMARY_GROUP_COLUMNS}
    )
    diff_keys = aliased_columns(
        **{word: f"if(antes = despues, 0L, {word})" for word in _PACKED_COLUMN_GROUPS}
    )
    sum_exprs = aliased_columns(antes="sum(antes)", despues="sum(despues)")
    collapsed_df = counts_df.groupBy(*summary_keys, *diff_keys).agg(*sum_exprs)
    unpacked_columns = aliased_columns(
        **_UNPACK_EXPRS | {column: column for column in _SUMMARY_GROUP_COLUMNS}
    )
    return collapsed_df.select(*unpacked_columns, "antes", "despues")
