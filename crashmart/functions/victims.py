"""Non-null accident measures derived from the ten victim count columns."""

from crashmart.functions.numbers import row_total
from crashmart.model.records import DEATH_COUNTS, INJURY_COUNTS

DEATHS = row_total(DEATH_COUNTS)
INJURIES = row_total(INJURY_COUNTS)
IS_FATAL = f"({DEATHS} > 0)"

VICTIM_MEASURES = {
    "total_muertos": DEATHS,
    "total_heridos": INJURIES,
    "total_victimas": f"{DEATHS} + {INJURIES}",
    "es_fatal": IS_FATAL,
}
