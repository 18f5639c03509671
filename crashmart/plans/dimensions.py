"""Builders for the five dimensions: three derived from the records and two from static catalogs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashmart.functions.codes import (
    HAS_PLACE,
    HAS_TIME,
    IS_VALID_RECORD,
    clean_column,
    code_to_boolean,
)
from crashmart.functions.expressions import inline_rows, literal, aliased_columns
from crashmart.functions.labels import catalog_label, zone_type
from crashmart.model import catalogs
from crashmart.model.tables import ACCIDENT_TYPE, CAUSE, DRIVER, PLACE, TIME, Table
from crashmart.operators.numbering import add_row_numbers
from crashmart.operators.unions import union_all
from crashmart.runtime.scratch import ScratchDir


class DimensionMapping(NamedTuple):
    """SQL expressions that map a raw record to a dimension member.

    ``usable`` filters the records, ``natural_key`` and ``labels`` define the member's columns,
    and ``codes`` lists all source columns that the mapping depends on.
    """

    codes: tuple[str, ...]
    usable: str
    natural_key: dict[str, str]
    labels: dict[str, str]


DIMENSION_MAPPINGS = {
    TIME: DimensionMapping(
        ("anio", "mes", "dia", "hora", "diasemana"),
        HAS_TIME,
        {
            "anio": "anio",
            "mes": "mes",
            "dia": "dia",
            "hora": clean_column("hora"),
            "diasemana_num": clean_column("diasemana"),
        },
        {
            "nom_dia": catalog_label("diasemana_num", catalogs.WEEKDAYS),
            "nom_mes": catalog_label("mes", catalogs.MONTHS),
            "es_fin_semana": "diasemana_num IN (6, 7)",
        },
    ),
    PLACE: DimensionMapping(
        ("edo", "mpio", "urbana", "suburbana"),
        HAS_PLACE,
        {
            "cve_edo": "edo",
            "cve_mpio": "mpio",
            "urbana": "urbana",
            "suburbana": "suburbana",
        },
        {
            "nom_estado": catalog_label("cve_edo", catalogs.STATES),
            "tipo_zona": zone_type(),
        },
    ),
    ACCIDENT_TYPE: DimensionMapping(
        ("tipaccid",),
        "true",
        {"cve_tipaccid": clean_column("tipaccid")},
        {"desc_tipo": catalog_label("cve_tipaccid", catalogs.ACCIDENT_TYPES)},
    ),
    CAUSE: DimensionMapping(
        ("causaacci",),
        "true",
        {"cve_causaacci": clean_column("causaacci")},
        {"desc_causa": catalog_label("cve_causaacci", catalogs.CAUSES)},
    ),
    DRIVER: DimensionMapping(
        ("sexo", "edad", "aliento", "cinturon"),
        "true",
        {
            "cve_sexo": "sexo",
            "edad": clean_column("edad"),
            "aliento": code_to_boolean("aliento", yes=4, no=5),
            "uso_cinturon": code_to_boolean("cinturon", yes=7, no=8),
        },
        {"desc_sexo": catalog_label("cve_sexo", catalogs.SEXES)},
    ),
}

OBSERVED_DIMENSIONS = (TIME, PLACE, DRIVER)
STATIC_DIMENSIONS = {ACCIDENT_TYPE: catalogs.ACCIDENT_TYPES, CAUSE: catalogs.CAUSES}


def distinct_codes(
    records: DataFrame, tables: Sequence[Table], scratch: ScratchDir
) -> dict[Table, DataFrame]:
    """Extract the distinct raw codes needed to build each dimension, in a single scan.

    The codes are stacked into shared columns to keep rows narrow during deduplication.
    """
    source_cols = [DIMENSION_MAPPINGS[table].codes for table in tables]
    shared_cols = [f"code{i}" for i in range(max(map(len, source_cols)))]
    stack_expr = inline_rows(
        {
            "dimension": str(i),
            **dict(zip_longest(shared_cols, columns, fillvalue="NULL")),
        }
        for i, columns in enumerate(source_cols)
    )
    unique_codes = scratch.keep(records.selectExpr(stack_expr).distinct())
    return {
        table: unique_codes.filter(f"dimension = {i}").select(
            *aliased_columns(**dict(zip(source_cols[i], shared_cols)))
        )
        for i, table in enumerate(tables)
    }


def extract_natural_keys(records: DataFrame, table: Table) -> DataFrame:
    """Return the natural key of every record that has one, even if it is not loaded as a fact."""
    mapping = DIMENSION_MAPPINGS[table]
    return records.filter(mapping.usable).select(
        *aliased_columns(**mapping.natural_key)
    )


def with_labels(members: DataFrame, table: Table) -> DataFrame:
    """Add the table's label columns to members that already have surrogate and natural keys."""
    return members.select(
        *aliased_columns(
            **{c: c for c in table.columns} | DIMENSION_MAPPINGS[table].labels
        )
    )


def assign_surrogate_keys(
    members: DataFrame, table: Table, scratch: ScratchDir, offset: int = 0
) -> DataFrame:
    """Add surrogate keys and labels to distinct natural keys.

    Surrogate keys start at ``offset + 1`` and follow natural key order.
    """
    return with_labels(
        add_row_numbers(members, table.natural_key, table.key, scratch, offset), table
    )


def build_dimension(records: DataFrame, table: Table, scratch: ScratchDir) -> DataFrame:
    """Build a dimension for an initial load, with consecutive surrogate keys starting at 1.

    Observed members are loaded as reported: days and weekdays aren't validated against a
    calendar, and unknown is treated as a distinct value.
    """
    if table in STATIC_DIMENSIONS:
        return build_static_dimension(records.sparkSession, table)
    return assign_surrogate_keys(
        scratch.keep(extract_natural_keys(records, table).distinct()), table, scratch
    )


def build_static_dimension(spark: SparkSession, table: Table) -> DataFrame:
    """Build the accident type or cause dimension, using catalog codes as surrogate keys."""
    codes = spark.range(1, len(STATIC_DIMENSIONS[table]) + 1, numPartitions=1)
    keys = codes.selectExpr(f"id AS {table.key}", f"int(id) AS {table.natural_key[0]}")
    return with_labels(keys, table)


def catalog_usage(records: DataFrame) -> DataFrame:
    """Count valid records per member of both static dimensions, including unused members."""
    key_exprs = {
        table: DIMENSION_MAPPINGS[table].natural_key for table in STATIC_DIMENSIONS
    }
    pair_counts = (
        records.filter(IS_VALID_RECORD)
        .groupBy(*aliased_columns(**key_exprs[ACCIDENT_TYPE], **key_exprs[CAUSE]))
        .count()
    )
    usage_counts = pair_counts.selectExpr(
        inline_rows(
            {"table_name": literal(t.name), "code": t.natural_key[0]} for t in key_exprs
        ),
        "count",
    )
    members = [
        build_static_dimension(records.sparkSession, table)
        .toDF("member_key", "code", "label")
        .selectExpr("*", f"{literal(table.name)} AS table_name", "0L AS count")
        for table in STATIC_DIMENSIONS
    ]
    aggregations = aliased_columns(
        member_key="max(member_key)", label="max(label)", total_accidentes="sum(count)"
    )
    member_counts = (
        union_all([usage_counts, *members])
        .groupBy("table_name", "code")
        .agg(*aggregations)
    )
    return member_counts.select(
        "table_name", "member_key", "code", "label", "total_accidentes"
    )


def merge_places(
    existing: DataFrame, records: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Merge newly observed places into the existing dimension and refresh state names.

    Existing surrogate keys are preserved, and new keys start after the current maximum.
    ``status`` is ``seen`` for existing places found in the records, ``unseen`` for other
    existing places, and ``new`` for inserted places.
    """
    observed = (
        extract_natural_keys(records, PLACE)
        .distinct()
        .selectExpr("struct(*) AS observed")
    )
    existing_key_fields = ", ".join(
        f"int({column}) AS {column}" for column in PLACE.natural_key
    )
    # Struct equality treats null fields as equal, which makes the join null-safe.
    join_condition = F.expr(f"observed = struct({existing_key_fields})")
    joined = scratch.keep(existing.join(observed, join_condition, "full"))

    max_key = existing.selectExpr("coalesce(max(sk_lugar), 0)").first()[0]
    unmatched = joined.filter("sk_lugar IS NULL").select("observed.*")
    new_places = assign_surrogate_keys(unmatched, PLACE, scratch, max_key)
    update_exprs = {column: column for column in PLACE.columns} | {
        "nom_estado": f"coalesce({DIMENSION_MAPPINGS[PLACE].labels['nom_estado']}, nom_estado)",
        "status": "if(observed IS NULL, 'unseen', 'seen')",
    }
    updated_places = joined.filter("sk_lugar IS NOT NULL").select(
        *aliased_columns(**update_exprs)
    )
    return updated_places.unionByName(new_places.selectExpr("*", "'new' AS status"))
