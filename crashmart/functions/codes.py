"""Cleaning rules for raw coded fields, and validity checks for loading records as facts."""

from __future__ import annotations

from crashmart.functions.expressions import literal

# Column -> (minimum valid code, maximum valid code, default for any other value).
CLEANING_RULES = {
    "hora": (0, 23, 99),
    "diasemana": (1, 7, 8),
    "mes": (1, 12, None),
    "edad": (1, 98, None),
    "tipaccid": (1, 12, 12),
    "causaacci": (1, 5, 5),
}

# Predicates for a valid time and location, keyed by the drop reason reported on failure.
_TIME_CHECKS = {
    "sin_anio": "anio IS NOT NULL",
    "mes_invalido": "mes IS NOT NULL AND mes BETWEEN 1 AND 12",
    "sin_dia": "dia IS NOT NULL",
}
_PLACE_CHECKS = {
    "estado_invalido": "edo IS NOT NULL AND edo BETWEEN 1 AND 32",
    "sin_municipio": "mpio IS NOT NULL",
}
_VALIDITY_CHECKS = _TIME_CHECKS | _PLACE_CHECKS

HAS_TIME = " AND ".join(_TIME_CHECKS.values())
HAS_PLACE = " AND ".join(_PLACE_CHECKS.values())
IS_VALID_RECORD = f"({HAS_TIME} AND {HAS_PLACE})"

DROP_REASONS = tuple(_VALIDITY_CHECKS)
DROP_REASON = "CASE {} END".format(
    " ".join(
        f"WHEN NOT ({check}) THEN '{reason}'"
        for reason, check in _VALIDITY_CHECKS.items()
    )
)


def in_range_or_default(
    value: str, low: int, high: int, default: int | None = None
) -> str:
    """Return ``value`` if it is in the inclusive range, or ``default`` if out of range or null."""
    return f"if({value} BETWEEN {low} AND {high}, {value}, {literal(default)})"


def clean_column(column: str) -> str:
    """Apply a raw column's rule from ``CLEANING_RULES``."""
    return in_range_or_default(column, *CLEANING_RULES[column])


def code_to_boolean(code: str, yes: int, no: int) -> str:
    """Map the ``yes`` code to true, the ``no`` code to false, and any other to null (unknown)."""
    return f"CASE {code} WHEN {yes} THEN true WHEN {no} THEN false END"
