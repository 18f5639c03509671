"""Fatality rates by vehicle type and road surface, which exist only in the raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashmart.functions.codes import IS_VALID_RECORD
from crashmart.functions.expressions import inline_rows, literal, aliased_columns
from crashmart.functions.labels import zone_type
from crashmart.functions.numbers import percent
from crashmart.functions.victims import IS_FATAL
from crashmart.model.records import VEHICLE_COUNTS
from crashmart.model.star import ACCIDENT_COUNTS, SUMMED_COUNTS
from crashmart.plans.reports import FATALITY_RATE, with_fatality_rate


def vehicle_risk(records: DataFrame) -> DataFrame:
    """Compare the fatality rates of accidents with and without each vehicle type.

    An accident is counted under every vehicle type involved. Null counts are treated as zero.
    """
    counts_by_type_expr = inline_rows(
        {
            "vehiculo": literal(vehicle_type),
            "total_accidentes": f"count_if({vehicle_type} > 0)",
            "accidentes_fatales": f"count_if({vehicle_type} > 0 AND es_fatal)",
            "all_accidents": "count(*)",
            "all_fatal": "count_if(es_fatal)",
        }
        for vehicle_type in VEHICLE_COUNTS
    )
    rate_without_vehicle = percent(
        "all_fatal - accidentes_fatales", "all_accidents - total_accidentes"
    )
    rate_cols = aliased_columns(
        porcentaje_fatalidad=FATALITY_RATE, porcentaje_sin_vehiculo=rate_without_vehicle
    )
    accidents = records.filter(IS_VALID_RECORD).selectExpr(
        *VEHICLE_COUNTS, f"{IS_FATAL} AS es_fatal"
    )
    return accidents.selectExpr(counts_by_type_expr).select(
        "vehiculo", *ACCIDENT_COUNTS, *rate_cols
    )


def surface_risk(records: DataFrame) -> DataFrame:
    """Compute the fatality rate by road surface and zone type.

    Reported surface values have inconsistent case and padding. They are trimmed and lowercased
    after pre-aggregation to avoid normalising every record. Blank values become null (unknown).
    """
    normalised_surface = "nullif(lower(trim(superficie)), '')"
    raw_surface_counts = (
        records.filter(IS_VALID_RECORD)
        .select(
            "superficie", *aliased_columns(tipo_zona=zone_type(), es_fatal=IS_FATAL)
        )
        .groupBy("superficie", "tipo_zona")
        .agg(*aliased_columns(**ACCIDENT_COUNTS))
    )
    grouped = raw_surface_counts.groupBy(
        *aliased_columns(superficie=normalised_surface), "tipo_zona"
    )
    return with_fatality_rate(grouped.agg(*aliased_columns(**SUMMED_COUNTS)))
