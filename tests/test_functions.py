"""Tests for column expressions against known values and Python reference implementations."""

import math
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from landfall.functions.dates import parse_compact_date, parse_sas_date, week_start
from landfall.functions.geo import EARTH_RADIUS_KM, great_circle_km
from landfall.functions.numbers import parse_double, parse_int, floor_to_integer
from landfall.functions.rows import row_hash
from landfall.functions.text import normalize_place_name, fill_missing_text, split_part
from landfall.model.calendar import calendar_rows
from tests.comparison import assert_rows, collect_sorted_rows
from tests.raw_data import INF, NAN, create_df


def assert_maps(spark, data_type: str, expression, cases: list[tuple]) -> None:
    """Assert that an expression on column ``x`` satisfies each ``(input, expected)`` pair."""
    df = create_df(spark, f"x {data_type}", [(value,) for value, _ in cases])
    assert [row[0] for row in df.select(expression).collect()] == [
        expected for _, expected in cases
    ]


def test_parse_sas_date_uses_1960_epoch_and_rounds_down(spark):
    cases = [
        (20559.0, date(2016, 4, 15)),
        (20559.75, date(2016, 4, 15)),
        (20555.0, date(2016, 4, 11)),
        (0.9, date(1960, 1, 1)),
        (-0.5, date(1959, 12, 31)),
        (-715509.0, date.min),
        (2936549.5, date.max),
        *((invalid, None) for invalid in (-715509.5, 2936550.0, NAN, INF, None)),
    ]
    assert_maps(spark, "double", parse_sas_date("x"), cases)


@settings(max_examples=8, deadline=None, database=None)
@given(numbers=st.lists(st.floats() | st.floats(-1e6, 4e6), min_size=40, max_size=60))
def test_parse_sas_date_matches_python_reference(spark, numbers):
    def parse_in_python(number: float) -> date | None:
        try:
            return date(1960, 1, 1) + timedelta(days=math.floor(number))
        except (OverflowError, ValueError):
            return None

    assert_maps(
        spark,
        "double",
        parse_sas_date("x"),
        [(number, parse_in_python(number)) for number in numbers],
    )


def test_parse_compact_date_requires_valid_eight_digit_date(spark):
    invalid = (
        "20150229",
        "2016041",
        " 20160415",
        "20160415\n",
        "00000101",
        "２０１６０４１５",
        "",
        None,
    )
    cases = [("20160229", date(2016, 2, 29)), *((text, None) for text in invalid)]
    assert_maps(spark, "string", parse_compact_date("x", "yyyyMMdd"), cases)
    cases = [("10142016", date(2016, 10, 14)), ("14102016", None), ("OPEN", None)]
    assert_maps(spark, "string", parse_compact_date("x", "MMddyyyy"), cases)


def test_weeks_start_on_monday(spark):
    cases = [
        (date(2016, 1, 3), date(2015, 12, 28)),
        (date(2016, 1, 4), date(2016, 1, 4)),
    ]
    assert_maps(spark, "date", week_start("x"), cases)


def test_floor_to_integer_returns_null_when_out_of_range(spark):
    cases = [
        (-0.5, -1),
        (2.0**31 - 0.5, 2**31 - 1),
        (2.0**31, None),
        (NAN, None),
        (-INF, None),
    ]
    assert_maps(spark, "double", floor_to_integer("x"), cases)
    cases = [(3e9 + 0.5, 3_000_000_000), (-(2.0**63), -(2**63)), (2.0**63, None)]
    assert_maps(spark, "double", floor_to_integer("x", "bigint"), cases)


def test_numeric_parsing_is_stricter_than_cast(spark):
    invalid = ("12,400", "n/a", "1.0", "2147483648", "\t1", "1 2", "", None)
    cases = [(" +12 ", 12), ("-007", -7), *((text, None) for text in invalid)]
    assert_maps(spark, "string", parse_int(col("x")), cases)
    invalid = ("2,61", "NaN", "Infinity", "1e999", "1d", "0x10", ".", "", None)
    cases = [
        (" 62.9", 62.9),
        ("-1E2", -100.0),
        (".5", 0.5),
        *((text, None) for text in invalid),
    ]
    assert_maps(spark, "string", parse_double(col("x")), cases)


def test_text_helpers(spark):
    cases = [
        ("US-IA", "IA"),
        ("US-IA-1", "IA"),
        ("US-", None),
        ("US", None),
        (None, None),
    ]
    assert_maps(spark, "string", split_part("x", "-", 1), cases)
    assert_maps(
        spark, "string", fill_missing_text("x"), [(None, "NA"), ("", "NA"), (" ", " ")]
    )
    assert_maps(
        spark, "string", normalize_place_name("x"), [(" ÎLE  Verte ", "île  verte")]
    )


def test_row_hash_distinguishes_null_positions(spark):
    df = create_df(spark, "a int, b int", [(None, 1), (1, None)])
    assert len(set(collect_sorted_rows(df.select(row_hash(["a", "b"]))))) == 2


@pytest.mark.parametrize(
    ("positions", "degrees"),
    [((179.5, 0, -179.5, 0), 1), ((0, 0, 180, 0), 180), ((5, 90, 7, 0), 90)],
)
def test_great_circle_distance(spark, positions, degrees):
    distance = spark.range(1).select(great_circle_km(*map(lit, positions))).first()[0]
    assert distance == pytest.approx(math.radians(degrees) * EARTH_RADIUS_KM)


def test_calendar(spark):
    calendar_df = calendar_rows(spark)
    days = {day: parts for day, *parts in collect_sorted_rows(calendar_df)}
    assert (len(days), min(days), max(days)) == (
        2224,
        date(2015, 12, 1),
        date(2022, 1, 1),
    )
    assert days[date(2019, 5, 2)] == [2, 18, 5, 2019, 5]
    assert days[date(2016, 1, 1)] == [1, 53, 1, 2016, 6]
    june_weeks_df = (
        calendar_df.filter("year = 2016 AND month = 6").groupBy("week").count()
    )
    assert_rows(june_weeks_df, [(22, 5), (23, 7), (24, 7), (25, 7), (26, 4)])
