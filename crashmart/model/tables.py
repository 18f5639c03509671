"""Schemas and constraints for the six warehouse tables, shared by storage, DDL and audits."""

from __future__ import annotations

from dataclasses import dataclass

from crashmart.model.records import VICTIM_COUNTS


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is in code points, excluding trailing spaces.

    ``default`` is the value a relational database stores when an insert omits the column.
    """

    name: str
    data_type: str = "SMALLINT"
    required: bool = True
    max_length: int | None = None
    default: int | bool | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    ``natural_key`` lists the columns that identify a dimension member in the source data.
    ``unique_codes`` lists the columns, other than the primary key, with a unique constraint.
    """

    name: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...] = ()
    unique_codes: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """All column names, in schema order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The storage schema as a Spark DDL string."""
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its storage type, in schema order."""
        return [
            f"CAST({field.name} AS {field.data_type}) AS {field.name}"
            for field in self.fields
        ]

    def columns_of(self, data_type: str) -> list[str]:
        """Return the names of the columns with the given data type."""
        return [field.name for field in self.fields if field.data_type == data_type]


TIME = Table(
    "dim_tiempo",
    (
        Field("sk_tiempo", "BIGINT"),
        Field("anio"),
        Field("mes"),
        Field("dia"),
        Field("hora"),
        Field("diasemana_num"),
        Field("nom_dia", "STRING", max_length=20),
        Field("nom_mes", "STRING", max_length=20),
        Field("es_fin_semana", "BOOLEAN"),
    ),
    natural_key=("anio", "mes", "dia", "hora", "diasemana_num"),
)

PLACE = Table(
    "dim_lugar",
    (
        Field("sk_lugar", "BIGINT"),
        Field("cve_edo"),
        Field("nom_estado", "STRING", max_length=50),
        Field("cve_mpio"),
        Field("urbana", required=False),
        Field("suburbana", required=False),
        Field("tipo_zona", "STRING", max_length=30),
    ),
    natural_key=("cve_edo", "cve_mpio", "urbana", "suburbana"),
)

ACCIDENT_TYPE = Table(
    "dim_tipo_accidente",
    (
        Field("sk_tipo", "BIGINT"),
        Field("cve_tipaccid"),
        Field("desc_tipo", "STRING", max_length=80),
    ),
    natural_key=("cve_tipaccid",),
    unique_codes=("cve_tipaccid",),
)

CAUSE = Table(
    "dim_causa",
    (
        Field("sk_causa", "BIGINT"),
        Field("cve_causaacci"),
        Field("desc_causa", "STRING", max_length=60),
    ),
    natural_key=("cve_causaacci",),
    unique_codes=("cve_causaacci",),
)

DRIVER = Table(
    "dim_conductor",
    (
        Field("sk_conductor", "BIGINT"),
        Field("cve_sexo", required=False),
        Field("desc_sexo", "STRING", required=False, max_length=20),
        Field("edad", required=False),
        Field("aliento", "BOOLEAN", required=False),
        Field("uso_cinturon", "BOOLEAN", required=False),
    ),
    natural_key=("cve_sexo", "edad", "aliento", "uso_cinturon"),
)

DIMENSIONS = (TIME, PLACE, ACCIDENT_TYPE, CAUSE, DRIVER)

# One row per accident. Each foreign key has the same name as the primary key it references.
FACT = Table(
    "fact_accidente",
    (
        Field("sk_accidente", "BIGINT"),
        *(Field(dimension.key, "BIGINT") for dimension in DIMENSIONS),
        Field("anio_origen"),
        *(Field(column, default=0) for column in VICTIM_COUNTS),
        Field("total_muertos", default=0),
        Field("total_heridos", default=0),
        Field("total_victimas", default=0),
        Field("es_fatal", "BOOLEAN", default=False),
    ),
)

# In load order: dimensions are loaded before the facts that reference them.
TABLES = (*DIMENSIONS, FACT)
