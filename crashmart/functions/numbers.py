"""Expressions for safe numeric parsing and arithmetic."""

from __future__ import annotations

from collections.abc import Iterable

# Matches a numeric string: optional sign, ASCII digits, optional fraction and space padding.
# The capture group is the integer part.
NUMBER_PATTERN = r" *([+-]?[0-9]+)(?:\.[0-9]+)? *"


def text_to_int(text: str) -> str:
    """Parse the integer part of a numeric string. Invalid input or 32-bit overflow gives null."""
    integer_part = f"try_cast(substring_index({text}, '.', 1) AS INT)"
    return rf"if({text} RLIKE r'\A{NUMBER_PATTERN}\z', {integer_part}, NULL)"


def row_total(columns: Iterable[str]) -> str:
    """Sum columns row-wise as a 64-bit integer, treating null as 0."""
    return f"({' + '.join(f'coalesce({column}, 0L)' for column in columns)})"


def row_hash(values: Iterable[str]) -> str:
    """Hash integers or booleans, using a sentinel so nulls and their positions affect the hash."""
    return f"xxhash64({', '.join(f'coalesce(bigint({value}), {2**32})' for value in values)})"


def percent(part: str, total: str, decimals: int = 2) -> str:
    """Compute ``100 * part / total`` for integers, rounding half away from zero.

    Returns null if ``total`` is 0. Floating-point division can round ties incorrectly (23 of 4000
    would give 0.57), so integer division truncates the quotient to one extra digit before rounding.
    """
    scale = 10 ** (decimals + 1)
    quotient = f"CAST({part} AS DECIMAL(20)) * {100 * scale} DIV nullif({total}, 0)"
    return f"(round({quotient}, -1) / {scale}D)"


def wilson_bounds(hits: str, trials: str, z: float) -> tuple[str, str]:
    """Return the lower and upper Wilson score bounds of a proportion, as percentages."""
    centre = f"({hits} + {z * z / 2}D)"
    margin = f"{z}D * sqrt({hits} * (1 - {hits} / {trials}) + {z * z / 4}D)"
    scale = f"100 / ({trials} + {z * z}D)"
    return f"({centre} - {margin}) * {scale}", f"({centre} + {margin}) * {scale}"
