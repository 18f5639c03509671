"""Edge-case tests for row-level expressions."""

import calendar
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashmart.functions import codes, dates, labels, numbers
from crashmart.functions.expressions import literal
from crashmart.model.catalogs import SEXES
from crashmart.sources.inline import inline_table
from tests.support.dbf_files import parse_code

few_examples = settings(max_examples=8, deadline=None, database=None)


def evaluate(spark, expression, schema, inputs):
    """Evaluate the expression for each input using codegen rather than constant folding."""
    rows = [
        (n, *(row if isinstance(row, tuple) else (row,)))
        for n, row in enumerate(inputs)
    ]
    df = inline_table(spark, rows, f"n INT, {schema}").repartition(1)
    return [value for _, value in sorted(df.selectExpr("n", expression).collect())]


@pytest.mark.parametrize(
    ("column", "given_codes", "expected"),
    [
        ("hora", [0, 23, -1, 24, None], [0, 23, 99, 99, 99]),
        ("diasemana", [1, 7, 0, 9, None], [1, 7, 8, 8, 8]),
        ("mes", [1, 12, 0, 13, None], [1, 12, None, None, None]),
        ("edad", [1, 98, 0, 99, None], [1, 98, None, None, None]),
        ("tipaccid", [1, 11, 0, 13, None], [1, 11, 12, 12, 12]),
        ("causaacci", [1, 4, 0, 6, None], [1, 4, 5, 5, 5]),
    ],
)
def test_cleaning_keeps_valid_codes_and_is_idempotent(
    spark, column, given_codes, expected
):
    actual = evaluate(
        spark, codes.clean_column(column), f"{column} INT", given_codes + expected
    )
    assert actual == expected * 2


def test_text_to_int_uses_strict_parsing(spark):
    valid = {
        " 07": 7,
        "+3 ": 3,
        "23.9": 23,
        "-0.5": 0,
        "-2147483648": -(2**31),
        "0" * 30: 0,
    }
    # Synthetic, deliberately invalid numeric strings.
    invalid = [
        "",
        " ",
        "ND",
        "3,5",
        "3e0",
        "７",
        "3.",
        ".5",
        "- 1",
        "1\n",
        "\t1",
        "2147483648",
    ]
    actual = evaluate(
        spark, numbers.text_to_int("t"), "t STRING", [*valid, *invalid, None]
    )
    assert actual == [*valid.values(), *[None] * (len(invalid) + 1)]


@few_examples
@given(st.lists(st.text(" +-.0129e\n", max_size=13), min_size=50))
def test_text_to_int_matches_reference_parser(spark, texts):
    expected = [parse_code(text) for text in texts]
    assert evaluate(spark, numbers.text_to_int("t"), "t STRING", texts) == expected


def test_percent_rounds_half_away_from_zero(spark):
    pairs = [
        (23, 4000),
        (201, 20000),
        (-23, 4000),
        (23, -4000),
        (0, 5),
        (1, 0),
        (None, 3),
    ]
    actual = evaluate(spark, numbers.percent("a", "b"), "a BIGINT, b BIGINT", pairs)
    assert actual == [0.58, 1.01, -0.58, -0.58, 0.0, None, None]
    assert evaluate(
        spark, numbers.percent("a", "b", 1), "a INT, b INT", [(-1, 16)]
    ) == [-6.3]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 20_000), st.integers(1, 10**13), st.integers(-1, 1))
    )
)
def test_percent_is_exact_near_rounding_boundaries_for_large_counts(spark, cases):
    pairs = [
        (half_steps * scale + offset, 20_000 * scale)
        for half_steps, scale, offset in cases
    ]
    with localcontext(prec=60):
        exact = [
            (Decimal(100 * a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for a, b in pairs
        ]
    actual = evaluate(spark, numbers.percent("a", "b"), "a BIGINT, b BIGINT", pairs)
    assert actual == list(map(float, exact))


def test_row_hash_distinguishes_null_from_zero_and_is_position_sensitive(spark):
    pairs = [(None, 1), (1, None), (0, 1), (None, None), (0, 0)]
    assert len(
        set(evaluate(spark, numbers.row_hash("ab"), "a INT, b INT", pairs))
    ) == len(pairs)


def test_row_total_avoids_overflow_and_treats_null_as_zero(spark):
    pairs = [(2**31 - 1, 2**31 - 1), (None, -1), (None, None)]
    assert evaluate(spark, numbers.row_total("ab"), "a INT, b INT", pairs) == [
        2**32 - 2,
        -1,
        0,
    ]


def test_catalog_label_is_null_for_unknown_codes(spark):
    actual = evaluate(
        spark, labels.catalog_label("c", SEXES), "c INT", [1, 3, 0, 4, -1, None]
    )
    assert actual == ["Se fugó", "Mujer", None, None, None, None]


def test_urban_takes_precedence_over_suburban(spark):
    zone_codes = [(2, 3), (None, 3), (0, 0), (9, None)]
    actual = evaluate(
        spark, labels.zone_type(), "urbana INT, suburbana INT", zone_codes
    )
    assert actual == ["Urbana", "Suburbana", "No especificado", "No especificado"]


def test_trend_labels(spark):
    actual = evaluate(spark, labels.trend("d"), "d BIGINT", [5, -1, 0, None])
    assert actual == ["Empeoró", "Mejoró", "Sin cambio", "—"]


def test_safe_make_date_follows_gregorian_calendar(spark):
    def expected_date(year, month, day):
        if year in range(1900, 2101) and month in range(1, 13):
            if day in range(1, calendar.monthrange(year, month)[1] + 1):
                return date(year, month, day)
        return None

    years = [21, 1899, 1900, 2000, 2024, 2100, 2101, None]
    days = [-(2**31), 0, 1, 29, 31, 32, None]
    cases = list(product(years, [0, 2, 4, 12, 13, None], days))
    actual = evaluate(
        spark, dates.safe_make_date(), "anio INT, mes INT, dia INT", cases
    )
    assert actual == [expected_date(*date_parts) for date_parts in cases]


def test_lag_ignores_daylight_saving_and_floors_fractional_seconds(spark):
    lag = dates.seconds_until("sent", "DATE'2024-03-10'", "1", "30")
    timestamps = [
        datetime(2024, 3, 10, 3, 30),
        datetime(2024, 3, 10, 1, 29, 59, 500_000),
    ]
    assert evaluate(spark, lag, "sent TIMESTAMP_NTZ", timestamps) == [7200, -1]


@pytest.mark.parametrize(
    "value", ["O'Higgins \\", "${spark.app.name}", "", 1e-300, -3, True, None]
)
def test_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value
