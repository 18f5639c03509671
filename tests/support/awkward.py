"""Generate a synthetic edge-case dataset that guarantees only the table contracts.

It has nulls in every nullable column, negative and sparse keys, orphaned facts, dimension members
with duplicate labels or natural keys, frequent ties, and skew: one place has a third of all rows.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from crashmart.model.records import (
    CODE_COLUMNS,
    DEATH_COUNTS,
    INJURY_COUNTS,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    VEHICLE_COUNTS,
    VICTIM_COUNTS,
)
from crashmart.model.tables import (
    ACCIDENT_TYPE,
    CAUSE,
    DIMENSIONS,
    DRIVER,
    FACT,
    PLACE,
    TIME,
)
from crashmart.sources.parquet import STAGED_NAMES, STORED_NAMES
from tests.support.dbf_files import make_dbf_bytes

REISSUED_COLUMNS = [
    c for c in reversed(CODE_COLUMNS) if c not in ("cinturon", "otroherido")
]

SCHEMAS = {
    "accident_records": RECORD_SCHEMA,
    "accident_feed": MESSAGE_SCHEMA,
    "reissued_records": ", ".join(
        ["line_id BIGINT", *(f"{c} STRING" for c in REISSUED_COLUMNS)]
    ),
    "dbf_files": "file_name STRING, file_year INT, content BINARY",
    **{name: table.schema for table, name in STORED_NAMES.items()},
    **{
        name: table.schema.replace("SMALLINT", "INT")
        for table, name in STAGED_NAMES.items()
    },
}
ARROW_TYPES = {
    "SMALLINT": pa.int16(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

# Maps each raw column to (typical values, edge-case or invalid values).
CODE_VALUES = {
    "anio": ((2020, 2020, 2021, 2024), (21, 1900, 9999, -5)),
    "mes": ((2, 3, 12), (0, 13)),
    "dia": ((1, 10, 29), (0, 31, 32, -1)),
    "hora": ((2, 23), (-1, 24, 99)),
    "diasemana": ((6, 7), (0, 1, 8, 9)),
    "edo": ((1, 14, 21), (0, 32, 33)),
    "mpio": ((1, 247), (0, 999, -3)),
    "urbana": ((1, 0), (2, 9)),
    "suburbana": ((0, 3), (9,)),
    "tipaccid": ((1, 2, 10), (0, 12, 13)),
    "causaacci": ((1,), (0, 2, 5, 6)),
    "sexo": ((1, 2, 3), (0, 4)),
    "edad": ((1, 30, 45, 98), (0, 99, -1)),
    "aliento": ((4, 5, 6), (0, 7)),
    "cinturon": ((7, 8, 9), (0, 4)),
    "minutos": ((0, 30, 59), (60, 99)),
} | dict.fromkeys((*VICTIM_COUNTS, *VEHICLE_COUNTS), ((0,), (1, 2, -1)))

# Synthetic formats that deliberately corrupt numeric strings.
NUMBER_FORMATS = (
    " {} ",
    "+{}",
    "00{}",
    "{}.9",
    "{}.",
    "{}e0",
    "{},5",
    "{}\n",
    "\t{}",
    "",
    "ND",
)
STATE_NAMES = (
    "Álamo",
    "Zeta",
    "alamo",
    "Álamo ",
    "",
    "O'Higgins",
    "😀",
    "￮",
    "a|b",
    "Sur",
    "Este",
)
FILE_NAMES = (
    "../up.dbf",
    "_hid.DBF",
    ".dot",
    "a b+c%20.dbf",
    "ñ[1]*.dbf",
    "x=1/y:z",
    "b.dbf.gz",
)
LONG_NAME = "ñ" * 300 + ".dbf"


def write_tables(output_dir, rows_by_table):
    """Write every table as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        columns = (column.split() for column in schema.split(", "))
        arrow_schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        arrow_table = pa.Table.from_pylist(rows_by_table.get(name, []), arrow_schema)
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def tables(seed=7):
    rng = random.Random(seed)
    members = _members(rng)
    facts = [_generate_fact(rng, key, members) for key in _generate_keys(rng, 6_000)]
    staged_places = _generate_staged_places(rng, members[PLACE])
    return {
        "accident_records": _generate_records(rng),
        "accident_feed": _generate_feed(rng),
        "reissued_records": _generate_reissue(rng),
        "dbf_files": _generate_deliveries(rng),
        **{
            STORED_NAMES[table]: rows
            for table, rows in {**members, FACT: facts}.items()
        },
        "staged_lugar": staged_places,
        "staged_accidente": _generate_staged_facts(
            rng, {**members, PLACE: staged_places}, facts
        ),
    }


def _generate_keys(rng, count):
    """Return unique keys in random order: a dense range around zero plus sparse outliers."""
    keys = [*range(-20, count - 40), *rng.sample(range(10**6, 2**61), 10)]
    keys += rng.sample(range(-(2**62), -(10**6)), 10)
    return rng.sample(keys, count)


def _generate_accident(rng):
    def sample_code(typical_values, edge_values):
        draw = rng.random()
        return (
            None
            if draw < 0.02
            else rng.choice(edge_values if draw < 0.1 else typical_values)
        )

    return {name: sample_code(*values) for name, values in CODE_VALUES.items()}


def _generate_records(rng):
    accidents = [
        _generate_accident(rng)
        | {
            "superficie": rng.choice([None, "", "Lodo", "lodo ", " LODO"]),
            "notas": None,
        }
        for _ in range(2_200)
    ]
    accidents += rng.choices(accidents[:80], k=200) + [accidents[0]] * 500
    overrides = (
        {"notas": ""},
        {"autos": None, "motos": 0},
        {"autos": 0, "motos": None},
        {"edad": 7},
    )
    accidents += [
        accident | override for accident in accidents[:25] for override in overrides
    ]
    return [
        {"record_id": key, "source_file": rng.choice(["a", "A", "a ", ""]), **accident}
        for key, accident in zip(_generate_keys(rng, len(accidents)), accidents)
    ]


def _generate_feed(rng):
    feed = []
    for folio in _generate_keys(rng, 500):
        for revision in dict.fromkeys(
            rng.sample([0, 1, 1, 2, 3, 2**31 - 2, 2**31 - 1], 3)
        ):
            sent_at = datetime(2024, 2, 20) + timedelta(days=rng.uniform(0, 45))
            envelope = {"sent_at": sent_at, "withdrawn": rng.random() < 0.15}
            feed.append(
                {
                    "folio": folio,
                    "revision": revision,
                    **envelope,
                    **_generate_accident(rng),
                }
            )
    feed += rng.choices(feed, k=300) + [feed[0]] * 600
    return rng.sample(feed, len(feed))


def _format_as_text(rng, accident):
    def format_value(value):
        pattern = rng.choice(NUMBER_FORMATS) if rng.random() < 0.1 else "{}"
        return None if value is None else pattern.format(value)

    return {name: format_value(value) for name, value in accident.items()}


def _generate_reissue(rng):
    lines = [_format_as_text(rng, _generate_accident(rng)) for _ in range(400)]
    lines += [
        lines[0] | {"hora": text}
        for text in ("７", "2147483648", "-2147483648.5", "-0.5")
    ]
    lines = [line for line in lines if "14" not in (line["edo"] or "")]
    return [
        {"line_id": key, **line}
        for key, line in zip(_generate_keys(rng, len(lines)), lines)
    ]


def _generate_deliveries(rng):
    def make_file(num_records, **options):
        names = rng.sample(CODE_COLUMNS, len(CODE_COLUMNS))
        names.remove(rng.choice(["cinturon", "otroherido", "edad"]))
        fields = [(name.upper(), rng.choice("NC"), rng.randint(7, 8)) for name in names]
        fields += rng.sample(
            [("SUPERFICIE", "C", 9), ("NOTAS", "C", 254), ("TURNO", "C", 0)], 2
        )
        text_values = {"SUPERFICIE": " Mañana\0", "NOTAS": 'dijo "ÿ"\r\n'}
        accidents = (
            _format_as_text(rng, _generate_accident(rng)) for _ in range(num_records)
        )
        records = [
            {name.upper(): text for name, text in row.items()} | text_values
            for row in accidents
        ]
        return make_dbf_bytes(fields, records, deleted={1, 5}, **options)

    contents = [make_file(rng.randint(1, 40)) for _ in FILE_NAMES]
    contents += [
        make_file(600),
        make_file(0),
        make_file(9, end_mark=False, padding=b"\0" * 263),
    ]
    contents += [
        make_file(9, declared=4),
        make_file(9, declared=2**32 - 1),
        make_file(9)[:-30],
    ]
    contents += [
        b"",
        make_file(3)[:20],
        make_file(3)[:100],
        make_dbf_bytes([("ANIO", "N", 4)] * 2, [{}]),
    ]
    names = [
        *FILE_NAMES,
        LONG_NAME,
        *(f"lote_{index}.dbf" for index in range(len(contents))),
    ]
    return [
        {
            "file_name": name,
            "file_year": rng.choice([2020, 2021, 2024]),
            "content": content,
        }
        for name, content in zip(names, contents)
    ]


def _members(rng):
    choice = rng.choice

    def make_time():
        weekday = choice([1, 7, 7, 8, 0])
        return {
            "anio": choice([2018, 2020, 2020, 2020, 2021] * 8 + [1900, 21, -3]),
            "mes": choice([1, 2, 3, 3, 12] * 5 + [0, 13]),
            "dia": rng.randint(0, 32),
            "hora": choice([0, 0, 5, 6, 17, 23, 23, 99, -1]),
            "diasemana_num": weekday,
            "nom_dia": (
                choice(["Domingo"] * 9 + ["Domingo "]) if weekday == 7 else "domingo"
            ),
            "nom_mes": "un mes cuyo nombre no cabe",
            "es_fin_semana": rng.random() < 0.5,
        }

    def make_place():
        state = choice([*range(1, 15), 21, 21, 21, 40])
        return {
            "cve_edo": state,
            "nom_estado": STATE_NAMES[state % len(STATE_NAMES)],
            "cve_mpio": choice([1, 247, *range(2, 9)]),
            "urbana": choice([0, 1, None]),
            "suburbana": choice([0, 3, None]),
            "tipo_zona": choice(
                ["Urbana", "Urbana", "Suburbana", "sub'urbana \\ ${x}"]
            ),
        }

    def make_driver():
        flags = {
            "aliento": choice([True, False, None]),
            "uso_cinturon": choice([True, False, None]),
        }
        sex = {"cve_sexo": choice([2, 3, None]), "desc_sexo": choice(["M", None])}
        return {**sex, "edad": choice([30, 39, -5, None]), **flags}

    def add_surrogate_keys(table, rows):
        return [{table.key: key, **row} for key, row in enumerate(rows, start=-2)]

    types = [
        {"cve_tipaccid": code, "desc_tipo": f"t{code % 9}"}
        for code in (10, 2, 1, 5, 11)
    ]
    causes = [
        {"cve_causaacci": code, "desc_causa": f"c{code % 3}"} for code in (4, 1, 2)
    ]
    return {
        TIME: add_surrogate_keys(TIME, [make_time() for _ in range(400)]),
        PLACE: add_surrogate_keys(PLACE, [make_place() for _ in range(200)]),
        ACCIDENT_TYPE: add_surrogate_keys(ACCIDENT_TYPE, [*types, types[1]]),
        CAUSE: add_surrogate_keys(CAUSE, causes),
        DRIVER: add_surrogate_keys(DRIVER, [make_driver() for _ in range(60)]),
    }


def _generate_fact(rng, key, members):
    def sample_foreign_key(table):
        rows = members[table]
        if rng.random() < 0.02:
            return len(rows) + rng.randint(-2, 2)
        return (rows[0] if rng.random() < 0.33 else rng.choice(rows))[table.key]

    counts = {name: rng.choice([0] * 30 + [1, 1, 2, -1]) for name in VICTIM_COUNTS}
    deaths, injuries = (
        sum(counts[c] for c in names) for names in (DEATH_COUNTS, INJURY_COUNTS)
    )
    fact = {
        FACT.key: key,
        **{table.key: sample_foreign_key(table) for table in DIMENSIONS},
        "anio_origen": rng.choice([2018, 2019, 2020, 2021, -3]),
        **counts,
        "total_muertos": deaths,
        "total_heridos": injuries,
        "total_victimas": deaths + injuries,
        "es_fatal": (deaths > 0) != (rng.random() < 0.02),
    }
    if rng.random() < 0.005:
        fact |= dict.fromkeys(
            (*INJURY_COUNTS, "total_heridos", "total_victimas"), 32767
        )
    return fact


def _corrupt_rows(rng, rows, faults):
    """Inject a null or a fault into some rows in place; return all rows plus a few duplicates."""
    for row in rng.sample(rows, len(rows) // 3):
        row.update(rng.choice([*faults, {rng.choice(list(row)): None}]))
    return rows + [dict(row) for row in rng.sample(rows, 5)]


def _generate_staged_places(rng, existing_places):
    places = [
        {**place, PLACE.key: 190 + index}
        for index, place in enumerate(existing_places[:90])
    ]
    faults = [
        {"cve_mpio": 32768},
        {"urbana": -32769},
        {"urbana": -32768},
        {PLACE.key: 250},
    ]
    faults += [
        {"nom_estado": "😀" * 50},
        {"nom_estado": "ñ" * 51},
        {"tipo_zona": "U" + " " * 40},
    ]
    return _corrupt_rows(
        rng, places, [*faults, {"tipo_zona": " " * 30 + "U"}, {PLACE.key: None}]
    )


def _generate_staged_facts(rng, members, existing_facts):
    facts = [_generate_fact(rng, 10_000 + index, members) for index in range(400)]
    faults = [
        {FACT.key: existing_facts[0][FACT.key]},
        {FACT.key: 10_001},
        {FACT.key: None},
    ]
    faults += [{"anio_origen": 202007}, dict.fromkeys(DEATH_COUNTS, 2**31 - 1)]
    return _corrupt_rows(rng, facts, faults)
