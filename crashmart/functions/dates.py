"""Calendar arithmetic on unvalidated date parts."""

from __future__ import annotations

from crashmart.functions.codes import in_range_or_default

# Years outside this range are typos or placeholders, such as 21 and 9999.
PLAUSIBLE_YEARS = (1900, 2100)


def safe_make_date(year: str = "anio", month: str = "mes", day: str = "dia") -> str:
    """Build a date from its parts. An invalid date or implausible year gives null, not an error."""
    month_start = f"make_date({in_range_or_default(year, *PLAUSIBLE_YEARS)}, {in_range_or_default(month, 1, 12)}, 1)"
    return f"if({day} BETWEEN 1 AND day(last_day({month_start})), date_add({month_start}, {day} - 1), NULL)"


def month_index(year: str = "anio", month: str = "mes") -> str:
    """Return months since year 0, so consecutive months differ by one across year boundaries."""
    return f"({year} * 12 + {month} - 1)"


def year_from_index(index: str) -> str:
    """Extract the year from a month index."""
    return f"int(floor(({index}) / 12))"


def month_from_index(index: str) -> str:
    """Extract the month (1 to 12) from a month index."""
    return f"(pmod({index}, 12) + 1)"


def year_month_from_index(index: str) -> str:
    """Convert a month index to a YYYYMM integer, such as 202403."""
    return f"({year_from_index(index)} * 100 + {month_from_index(index)})"


def seconds_until(end_ts: str, date: str, hour: str, minute: str) -> str:
    """Return the whole seconds from a date and time to ``end_ts``, ignoring time zones."""
    days = f"bigint(datediff(date({end_ts}), {date}))"
    minutes = (
        f"({days} * 24 + hour({end_ts}) - {hour}) * 60 + minute({end_ts}) - {minute}"
    )
    return f"(({minutes}) * 60 + second({end_ts}))"
