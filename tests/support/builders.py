"""Builders for small test datasets: records, feed messages and star schemas."""

from datetime import datetime

from crashmart.model.records import (
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    VICTIM_COUNTS,
)
from crashmart.model.star import StarSchema
from crashmart.model.tables import DIMENSIONS, FACT
from crashmart.sources.inline import inline_table

# Sunday 7 March 2021 at 02:00 in urban Jalisco: sober male driver, 30, seat belt on, no casualties.
DEFAULT_ACCIDENT = {
    **{"anio": 2021, "mes": 3, "dia": 7, "hora": 2, "minutos": 0, "diasemana": 7},
    **{
        "edo": 14,
        "mpio": 39,
        "urbana": 1,
        "suburbana": 0,
        "tipaccid": 1,
        "causaacci": 1,
    },
    **{"sexo": 2, "edad": 30, "aliento": 5, "cinturon": 7},
    **dict.fromkeys(VICTIM_COUNTS, 0),
}


def table(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing columns with null."""
    names = [column.split()[0] for column in schema.split(", ")]
    return inline_table(
        spark, [[row.get(name) for name in names] for row in rows], schema
    )


def make_records(spark, *overrides, first_id=1):
    """Create a DataFrame with one record per dict of overrides to ``DEFAULT_ACCIDENT``."""
    rows = [
        {"record_id": record_id, "source_file": "a.dbf", **DEFAULT_ACCIDENT, **override}
        for record_id, override in enumerate(overrides, start=first_id)
    ]
    return table(spark, rows, RECORD_SCHEMA)


def make_message(folio, revision=1, sent="2021-03-08", **overrides):
    """Build a feed message from ``DEFAULT_ACCIDENT`` and the given overrides."""
    sent_at = datetime.fromisoformat(sent)
    envelope = {
        "folio": folio,
        "revision": revision,
        "sent_at": sent_at,
        "withdrawn": False,
    }
    return {**envelope, **DEFAULT_ACCIDENT, **overrides}


def make_messages_df(spark, *messages):
    return table(spark, messages, MESSAGE_SCHEMA)


def make_star_from_groups(spark, *groups):
    """Build a star schema from ``(fatal_count, total_count, attributes)`` groups.

    Each group gets ``total_count`` facts and its own member in every dimension.
    """
    type_defaults = {"SMALLINT": 1, "STRING": "x", "BOOLEAN": False}
    tables = {}
    for dimension in DIMENSIONS:
        defaults = {
            field.name: type_defaults.get(field.data_type) for field in dimension.fields
        }
        members = [
            {**defaults, dimension.key: key, **group[2]}
            for key, group in enumerate(groups)
        ]
        tables[dimension] = table(spark, members, dimension.schema)
    facts = [
        dict.fromkeys(FACT.columns, 0)
        | {dimension.key: key for dimension in DIMENSIONS}
        | {
            FACT.key: key * 10**6 + n,
            "es_fatal": n < fatal_count,
            "total_muertos": int(n < fatal_count),
        }
        for key, (fatal_count, total_count, _) in enumerate(groups)
        for n in range(total_count)
    ]
    return StarSchema.of({**tables, FACT: table(spark, facts, FACT.schema)})
