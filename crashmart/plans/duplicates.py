"""Detection of likely duplicate accident reports. The load itself does not deduplicate them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashmart.functions.codes import IS_VALID_RECORD
from crashmart.functions.expressions import aliased_columns
from crashmart.functions.victims import DEATHS
from crashmart.model.records import DATA_COLUMNS
from crashmart.operators.near_duplicates import near_duplicate_groups
from crashmart.operators.repeats import flag_duplicate_candidates
from crashmart.runtime.scratch import ScratchDir

BLOCKING_COLUMNS = ("anio", "mes", "dia", "edo", "mpio")
COMPARISON_COLUMNS = (
    "hora",
    "minutos",
    "tipaccid",
    "causaacci",
    "sexo",
    "edad",
    "aliento",
    "cinturon",
)


def find_exact_duplicates(records: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return one row per group of records that match on every data column.

    ``surplus_deaths`` is the number of deaths overcounted due to duplicates. Most records are
    unique, so 8-byte hashes are counted first to filter those out during the scan. Only the
    remaining candidates are shuffled and compared in full.
    """
    per_file = (
        flag_duplicate_candidates(records, ", ".join(DATA_COLUMNS), scratch)
        .filter("repeats")
        .groupBy(*DATA_COLUMNS, "source_file")
        .agg(
            *aliased_columns(
                lowest="min(record_id)", highest="max(record_id)", rows="count(*)"
            )
        )
    )
    aggregations = {
        "first_record_id": "min(lowest)",
        "last_record_id": "max(highest)",
        "copies": "sum(rows)",
        "files": "count(*)",
        "surplus_deaths": f"(sum(rows) - 1) * {DEATHS}",
    }
    groups = per_file.groupBy(*DATA_COLUMNS).agg(*aliased_columns(**aggregations))
    return groups.filter("copies > 1").select(*aggregations)


def find_near_duplicate_reports(records: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Group near-duplicate valid records with the same date and municipality.

    Two records match if they differ in at most one comparison column. Grouping is transitive,
    so a group may be a long chain of matches.
    """
    valid_records = records.filter(IS_VALID_RECORD)
    return near_duplicate_groups(
        valid_records, "record_id", BLOCKING_COLUMNS, COMPARISON_COLUMNS, scratch
    )
