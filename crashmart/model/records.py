"""Column names and schemas for raw accident records."""

from __future__ import annotations

from collections.abc import Iterable

# Victim count column prefixes: drivers, passengers, pedestrians, cyclists and others.
ROLES = ("cond", "pasa", "peat", "cicl", "otro")
DEATH_COUNTS = tuple(f"{role}muerto" for role in ROLES)
INJURY_COUNTS = tuple(f"{role}herido" for role in ROLES)
VICTIM_COUNTS = tuple(
    column for pair in zip(DEATH_COUNTS, INJURY_COUNTS) for column in pair
)

# The 25 integer source columns used to build the warehouse.
CODE_COLUMNS = (
    *("anio", "mes", "dia", "hora", "diasemana"),
    *("edo", "mpio", "urbana", "suburbana"),
    *("tipaccid", "causaacci"),
    *("sexo", "edad", "aliento", "cinturon"),
    *VICTIM_COUNTS,
)

# Number of vehicles involved, by vehicle type.
VEHICLE_COUNTS = (
    "autos",
    "vagonetas",
    "microbuses",
    "autobuses",
    "tranvias",
    "camionetas",
    "camiones",
    "tractores",
    "trenes",
    "motos",
    "bicicletas",
    "otrosveh",
)

NUMBER_COLUMNS = (*CODE_COLUMNS, "minutos", *VEHICLE_COUNTS)
TEXT_COLUMNS = ("superficie", "notas")
DATA_COLUMNS = (*NUMBER_COLUMNS, *TEXT_COLUMNS)


def _columns_ddl(names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


# Typed records from the annual files. ``record_id`` is the unique position in load order.
RECORD_SCHEMA = (
    "record_id BIGINT, source_file STRING, "
    f"{_columns_ddl(NUMBER_COLUMNS, 'INT')}, {_columns_ddl(TEXT_COLUMNS, 'STRING')}"
)

# Live feed messages. Each is a full snapshot of a report (``folio``) at one ``revision``.
MESSAGE_SCHEMA = (
    "folio BIGINT, revision INT, sent_at TIMESTAMP_NTZ, withdrawn BOOLEAN, "
    f"{_columns_ddl(CODE_COLUMNS, 'INT')}, minutos INT"
)
