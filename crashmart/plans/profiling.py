"""Pre-load profiling of source files: schema drift, data quality and cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashmart.functions.codes import IS_VALID_RECORD
from crashmart.functions.dates import PLAUSIBLE_YEARS, safe_make_date
from crashmart.functions.expressions import (
    array_literal,
    inline_rows,
    literal,
    aliased_columns,
)
from crashmart.functions.numbers import row_hash
from crashmart.model.records import CODE_COLUMNS, VICTIM_COUNTS
from crashmart.plans.dimensions import DIMENSION_MAPPINGS, OBSERVED_DIMENSIONS
from crashmart.sources.inline import inline_table

# Inclusive range of recognised codes for each column.
RECOGNISED_CODES = {
    "anio": PLAUSIBLE_YEARS,
    "mes": (1, 12),
    "dia": (1, 31),
    "hora": (0, 23),
    "diasemana": (1, 7),
    "edo": (1, 32),
    "mpio": (1, 998),
    "urbana": (0, 2),
    "suburbana": (0, 3),
    "tipaccid": (1, 12),
    "causaacci": (1, 5),
    "sexo": (1, 3),
    "edad": (1, 98),
    "aliento": (4, 6),
    "cinturon": (7, 9),
} | dict.fromkeys(VICTIM_COUNTS, (0, 2**31 - 1))

# 2^14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
_SKETCH_BITS = 14


def profile_code_quality(
    records: DataFrame, file_col: str = "source_file"
) -> DataFrame:
    """Compute null, unrecognised and distinct counts and the value range per file and code column.

    All metrics are derived from per-value counts, which are partially aggregated before the shuffle.
    """
    lower_bounds, upper_bounds = (
        array_literal(bounds) for bounds in zip(*RECOGNISED_CODES.values())
    )
    unpivot_expr = (
        f"posexplode(array({', '.join(RECOGNISED_CODES)})) AS (position, value)"
    )
    aggregations = aliased_columns(
        column_name=f"{array_literal(RECOGNISED_CODES)}[position]",
        row_count="sum(count)",
        null_count="sum(if(value IS NULL, count, 0))",
        unrecognised=f"sum(if(value < {lower_bounds}[position] OR value > {upper_bounds}[position], count, 0))",
        distinct_values="count(value)",
        min_value="min(value)",
        max_value="max(value)",
    )
    value_counts = (
        records.selectExpr(file_col, unpivot_expr)
        .groupBy(file_col, "position", "value")
        .count()
    )
    return (
        value_counts.groupBy(file_col, "position").agg(*aggregations).drop("position")
    )


def check_calendar_consistency(records: DataFrame) -> DataFrame:
    """Count impossible dates and unknown or wrong weekdays in valid records, by year and state.

    The load does not reject these records, and reports use the weekday from the source data.
    """
    category_expr = (
        "CASE WHEN fecha IS NULL THEN 0 "
        "WHEN diasemana IS NULL OR diasemana NOT BETWEEN 1 AND 7 THEN 1 "
        "WHEN diasemana != weekday(fecha) + 1 THEN 2 ELSE 3 END"
    )
    categories = ("impossible_date", "unknown_weekday", "wrong_weekday", "consistent")
    count_exprs = {
        name: f"count_if(verdict = {index})" for index, name in enumerate(categories)
    }
    return (
        records.filter(IS_VALID_RECORD)
        .select("anio", "edo", "diasemana", *aliased_columns(fecha=safe_make_date()))
        .select("anio", "edo", *aliased_columns(verdict=category_expr))
        .groupBy("anio", "edo")
        .agg(*aliased_columns(row_count="count(*)", **count_exprs))
    )


def estimate_cardinalities(
    records: DataFrame, file_col: str = "source_file"
) -> DataFrame:
    """Estimate the cardinality of each observed dimension and the number of distinct accidents.

    Returns per-file rows plus overall rows with a null ``file_col``. Overall estimates merge the
    per-file HyperLogLog sketches, so the records are read once and only sketches are shuffled.
    """
    hash_exprs = {
        table.name: f"if({mapping.usable}, {row_hash(mapping.natural_key.values())}, NULL)"
        for table, mapping in DIMENSION_MAPPINGS.items()
        if table in OBSERVED_DIMENSIONS
    } | {"accidentes": row_hash(CODE_COLUMNS)}
    file_sketches = (
        records.select(file_col, *aliased_columns(**hash_exprs))
        .groupBy(file_col)
        .agg(
            *aliased_columns(
                **{
                    name: f"hll_sketch_agg({name}, {_SKETCH_BITS})"
                    for name in hash_exprs
                }
            )
        )
    )
    # The placeholder row ensures that overall estimates are returned even for empty input.
    placeholder = inline_table(records.sparkSession, [(None,)], f"{file_col} STRING")
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}, true))" for name in hash_exprs
    }
    estimates = (
        file_sketches.selectExpr(
            f"explode(array({file_col}, NULL)) AS {file_col}", *hash_exprs
        )
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy(file_col)
        .agg(*aliased_columns(**estimate_exprs))
    )
    return estimates.selectExpr(
        file_col,
        inline_rows(
            {"subject": literal(name), "estimate": name} for name in hash_exprs
        ),
    )


def detect_schema_drift(headers: DataFrame) -> DataFrame:
    """Summarise each field's presence, position and formats across readable files, by file year.

    A field found in any year gets a row for every year, so missing fields are reported explicitly.
    """
    aggregations = {
        "files_with": "count(*)",
        "formats": "count(DISTINCT field.kind, field.width, field.decimals)",
        "max_width": "max(field.width)",
        "first_position": "min(position)",
        "last_position": "max(position)",
    }
    # Prepend a null sentinel field to every file; counting it gives the number of files per year.
    fields_expr = "posexplode(concat(array(NULL), fields)) AS (position, field)"
    file_counts_expr = "collect_list(if(field_name IS NULL, struct(file_year, files_with AS files), NULL))"
    stats_by_year_expr = f"map_from_entries(collect_list(struct(file_year, struct({', '.join(aggregations)}))))"
    return (
        headers.selectExpr("file_year", fields_expr)
        .groupBy("file_year", *aliased_columns(field_name="field.name"))
        .agg(*aliased_columns(**aggregations))
        .selectExpr("*", f"{file_counts_expr} OVER () AS years")
        .filter("field_name IS NOT NULL")
        .groupBy("field_name")
        .agg(*aliased_columns(years="first(years)", by_year=stats_by_year_expr))
        .selectExpr("field_name", "by_year", "inline(years)")
        .selectExpr("file_year", "field_name", "files", "by_year[file_year] AS found")
        .selectExpr(
            "file_year",
            "field_name",
            "coalesce(found.files_with, 0) AS files_with",
            "files - coalesce(found.files_with, 0) AS files_without",
            "coalesce(found.formats, 0) AS formats",
            "found.max_width",
            "found.first_position",
            "found.last_position",
        )
    )
