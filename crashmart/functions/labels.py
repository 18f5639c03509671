"""Expressions that map codes and numeric values to report labels."""

from __future__ import annotations

from collections.abc import Sequence

from crashmart.functions.codes import in_range_or_default
from crashmart.functions.expressions import array_literal

# Labels for the four six-hour bands of the day, starting at midnight.
HOUR_BANDS = ("Madrugada", "Mañana", "Tarde", "Noche")
# Labels for a decreased, unchanged or increased count.
TRENDS = ("Mejoró", "Sin cambio", "Empeoró")


def catalog_label(code: str, labels: Sequence[str]) -> str:
    """Look up the label for a 1-based code, or return null if it is not in the catalog."""
    return f"try_element_at({array_literal(labels)}, {in_range_or_default(code, 1, len(labels))})"


def zone_type(urban: str = "urbana", suburban: str = "suburbana") -> str:
    """Classify the zone type. Urban takes precedence if a site is also coded as suburban."""
    return (
        f"CASE WHEN {urban} BETWEEN 1 AND 2 THEN 'Urbana' "
        f"WHEN {suburban} BETWEEN 1 AND 3 THEN 'Suburbana' ELSE 'No especificado' END"
    )


def hour_band(hour: str = "hora") -> str:
    """Bucket an hour into its six-hour band. The unknown hour code 99 maps to night."""
    return f"get({array_literal(HOUR_BANDS)}, int({in_range_or_default(hour, 0, 23, 23)} DIV 6))"


def trend(change: str) -> str:
    """Label a change in accident count as improved, unchanged or worse. Null maps to a dash."""
    return f"coalesce(get({array_literal(TRENDS)}, int(sign({change})) + 1), '—')"
