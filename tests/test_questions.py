"""Test the main lake reports against hand-calculated results for a small synthetic dataset."""

from datetime import date
from statistics import correlation

import pytest
from pyspark.sql import functions as F

from landfall.catalog import JOBS
from landfall.model.lake import COMPLETE, Lake
from landfall.model.star import Star
from landfall.plans.build import run_build
from landfall.plans.mart import join_dimensions
from landfall.quality.keys import QualityError
from landfall.reports.access import run_query
from landfall.reports.cities import CITY
from landfall.settings import Settings
from tests.comparison import assert_rows, collect_sorted_rows
from tests.raw_data import (
    NAN,
    arrival,
    to_sas_date,
    create_df,
    to_line_rows,
    write_raw_folder,
)

# ID, arrival date, residence, port, state and airline. ID 1 is duplicated; ID 2 has two versions.
ENTRIES = [
    (1, "2016-04-11", 101, "AAA", "AA", "NA"),
    (1, "2016-04-11", 101, "AAA", "AA", "NA"),
    (2, "2016-04-17", 101, "AAA", "AA", "NA"),
    (2, "2016-04-17", 101, "AAA", "BB", "NA"),
    (3, "2016-05-02", 102, "BBB", "BB", "XY"),
    (4, "2016-05-03", 102, "BBB", "BB", "XY"),
    (None, "2016-05-04", 102, "AAA", "CC", None),
    (5, "2016-01-01", 999, "QQQ", "AA", "XY"),
    (6, "2017-04-10", NAN, None, "ZZ", "XY"),
    (7, "1999-12-31", 999, "BBB", "AA", ""),
    (8, None, None, "", None, "NA"),
]
# City, state, population, foreign-born, race and race count. City totals repeat for each race.
CITIES = [
    ("Alpha", "AA", 1000, 100, "Red", 600),
    ("Alpha", "AA", 1000, 100, "Blue", 400),
    ("Twin", "AA", 3000, 300, "Red", 1400),
    ("Twin", "BB", 500, 250, "Red", 100),
    ("Twin", "BB", 500, 250, "Red", 100),
    ("Coast", "CC", 100, 0, "Red", 90),
    ("Dale", "DD", 200, 50, "Blue", 20),
]
REGIONS = [
    ("US-AA", "Alphaland", "US"),
    ("US-AA", "Old Alpha", "US"),
    ("US-BB", None, "US"),
]
SAS_LABELS_TEXT = """value country
101 = 'NORLAND'
102 = 'SUDLAND'
103 = 'QUIETLAND' ;
value $port
'AAA' = 'ALPHA, AA'
'BBB' = 'BRAVO, BB' ;
value $state
'AA' = 'ALPHALAND'
'BB' = 'BRAVOLAND' ;"""

JANUARY, APRIL, MAY = (date(2016, month, 1) for month in (1, 4, 5))

EXPECTED_RESULTS = {
    # Week 15 of 2016 is grouped with week 15 of 2017, and New Year's Day is in week 53.
    "weekly_arrivals": [(15, 4), (18, 3), (53, 1), (None, 2)],
    "iso_weekly_arrivals": [
        (2015, 53, date(2015, 12, 28), 1, 1),
        (2016, 15, date(2016, 4, 11), 3, 2),
        (2016, 18, date(2016, 5, 2), 3, 3),
        (2017, 15, date(2017, 4, 10), 1, 1),
        (None, None, None, 2, 1),
    ],
    # April and May tie, as do their weeks.
    "busiest_week_and_month": [
        ("week", date(2016, 4, 11), 3, 3 / 8),
        ("month", APRIL, 3, 3 / 8),
    ],
    "busiest_periods_by_port": [
        ("AAA", "week", "ALPHA, AA", date(2016, 4, 11), 3, 3 / 4, 1),
        ("AAA", "month", "ALPHA, AA", APRIL, 3, 3 / 4, 1),
        ("BBB", "week", "BRAVO, BB", date(2016, 5, 2), 2, 1.0, 2),
        ("BBB", "month", "BRAVO, BB", MAY, 2, 1.0, 2),
        ("QQQ", "week", None, date(2015, 12, 28), 1, 1.0, 3),
        ("QQQ", "month", None, JANUARY, 1, 1.0, 3),
    ],
    "top_residence_countries": [
        (101, "NORLAND", 3, 3 / 8, 1, 3 / 8),
        (102, "SUDLAND", 3, 3 / 8, 2, 6 / 8),
        (999, None, 2, 2 / 8, 3, 1.0),
    ],
    "state_arrivals_vs_population": [
        ("AA", 4, 4000, 400, 1.0, 0.1),
        ("BB", 3, 500, 250, 6.0, 0.5),
        ("CC", 1, 100, 0, 10.0, 0.0),
        ("DD", 0, 200, 50, 0.0, 0.25),
        ("ZZ", 1, None, None, None, None),
    ],
    "port_state_race_mix": [
        ("AAA", "AA", "Red", 2, 2 / 4, 0.5),
        ("AAA", "AA", "Blue", 2, 2 / 4, 0.1),
        ("BBB", "AA", "Red", 1, 1 / 4, 0.5),
        ("BBB", "AA", "Blue", 1, 1 / 4, 0.1),
        ("QQQ", "AA", "Red", 1, 1 / 4, 0.5),
        ("QQQ", "AA", "Blue", 1, 1 / 4, 0.1),
        ("AAA", "BB", "Red", 1, 1 / 3, 0.2),
        ("BBB", "BB", "Red", 2, 2 / 3, 0.2),
        ("AAA", "CC", "Red", 1, 1.0, 0.9),
    ],
    # Each list holds the shares for states AA, BB and CC.
    "entry_race_correlation": [
        (port, race, 3, correlation(port_shares, race_shares))
        for port, port_shares in (
            ("AAA", [2 / 4, 1 / 3, 1]),
            ("BBB", [1 / 4, 2 / 3, 0]),
            ("QQQ", [1 / 4, 0, 0]),
        )
        for race, race_shares in (("Red", [0.5, 0.2, 0.9]), ("Blue", [0.1, 0, 0]))
    ],
    "airline_state_mix": [
        ("NA", "AA", 2, 2 / 3, 2 / 3, 4000, 0.1),
        ("NA", "BB", 1, 1 / 3, 1 / 3, 500, 0.5),
        ("XY", "AA", 1, 1 / 4, 1 / 3, 4000, 0.1),
        ("XY", "BB", 2, 2 / 4, 2 / 3, 500, 0.5),
        ("XY", "ZZ", 1, 1 / 4, 1.0, None, None),
    ],
    # Bravo has a port but no matching row in CITIES.
    "sql_gateways_by_country": [
        (101, "NORLAND", 1, "AAA", "ALPHA, AA", "alpha", "AA", 1000, 3, 1.0),
        (102, "SUDLAND", 1, "BBB", "BRAVO, BB", None, None, None, 2, 2 / 3),
        (102, "SUDLAND", 2, "AAA", "ALPHA, AA", "alpha", "AA", 1000, 1, 1 / 3),
        (999, None, 1, "BBB", "BRAVO, BB", None, None, None, 1, 1 / 2),
        (999, None, 2, "QQQ", None, None, None, None, 1, 1 / 2),
    ],
}


def write_folder(folder, entries: list[tuple]) -> str:
    raw_arrivals = [
        arrival(
            cicid,
            arrdate=day and to_sas_date(day),
            i94res=origin,
            i94port=port,
            i94addr=state,
        )
        | {"airline": airline}
        for cicid, day, origin, port, state, airline in entries
    ]
    columns = (
        "city",
        "state_code",
        "total_population",
        "foreign_born",
        "race",
        "count",
    )
    return write_raw_folder(
        folder,
        arrivals_raw=raw_arrivals,
        demographics_raw=[dict(zip(columns, map(str, city))) for city in CITIES],
        regions_raw=REGIONS,
        label_lines=to_line_rows(SAS_LABELS_TEXT),
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("by_hand"), ENTRIES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, folder, name):
    assert_rows(JOBS[name](spark, folder), EXPECTED_RESULTS[name])


def test_cube_distinguishes_subtotals_from_null_ports_and_origins(spark, folder):
    cube_df = JOBS["port_origin_cube"](spark, folder)
    assert_rows(
        cube_df.select("level", "entry_port", "residency", "n_arrivals", "n_states"),
        [
            ("port_origin", "AAA", 101, 3, 2),
            ("port_origin", "AAA", 102, 1, 1),
            ("port_origin", "BBB", 102, 2, 1),
            ("port_origin", "BBB", 999, 1, 1),
            ("port_origin", "QQQ", 999, 1, 1),
            ("port_origin", None, None, 2, 1),
            ("port", "AAA", None, 4, 3),
            ("port", "BBB", None, 3, 2),
            ("port", "QQQ", None, 1, 1),
            ("port", None, None, 2, 1),
            ("origin", None, 101, 3, 2),
            ("origin", None, 102, 3, 2),
            ("origin", None, 999, 2, 1),
            ("origin", None, None, 2, 1),
            ("all", None, None, 10, 4),
        ],
    )


def test_date_range_can_extend_beyond_calendar_dimension(spark, folder):
    assert_rows(
        JOBS["sql_over_lake"](spark, folder, date(1900, 1, 1), date(2016, 5, 2)),
        [
            ("AA", 1999, 12, "Alphaland", 1, 1),
            ("AA", 2016, 1, "Alphaland", 1, 1),
            ("AA", 2016, 4, "Alphaland", 2, 1),
            ("BB", 2016, 4, None, 1, 1),
            ("BB", 2016, 5, None, 1, 1),
        ],
    )


def test_lake_sql_uses_labels_and_validated_city_dimension(spark, folder, tmp_path):
    lake = Lake(spark, str(tmp_path))
    run_build(spark, Settings.for_raw_folder(folder, lake.root))
    star = Star(spark, lake.root)
    assert_rows(
        run_query(star, "SELECT min(entry_port) AS port FROM arrivals"), [("AAA",)]
    )

    JOBS["parse_label_dictionary"](spark, folder, lake.root)
    for _ in range(2):
        cities_df = JOBS["build_city_dimension"](spark, lake.root, lake.root)
    assert (lake.status(CITY), cities_df.select("city_key").distinct().count()) == (
        COMPLETE,
        5,
    )
    assert run_query(star, "SELECT * FROM City").inputFiles() == cities_df.inputFiles()
    job_name = "sql_gateways_by_country"
    assert_rows(JOBS[job_name](spark, lake.root), EXPECTED_RESULTS[job_name])


def test_mart_has_no_orphan_facts_and_preserves_surrogate_keys(spark, folder, tmp_path):
    def read_key_map(dimension: str) -> dict:
        dimension_df = spark.read.parquet(str(tmp_path / "lake" / "mart" / dimension))
        return {code: key for key, code, *_ in collect_sorted_rows(dimension_df)}

    build_mart = JOBS["build_warehouse_mart"]
    build_mart(
        spark, write_folder(tmp_path / "earlier", ENTRIES[:3]), str(tmp_path / "lake")
    )
    initial_port_keys = read_key_map("port")
    facts_df = build_mart(spark, folder, str(tmp_path / "lake"))

    assert initial_port_keys.items() < read_key_map("port").items()
    assert read_key_map("port").keys() == {"AAA", "BBB", "QQQ", None}
    assert read_key_map("residence").keys() == {"101", "102", "103", "999", None}
    assert read_key_map("state").keys() == {"AA", "BB", "99"}
    assert len(set(read_key_map("date").values())) == 2224 + 1
    assert facts_df.agg(F.sum("n_arrivals")).first()[0] == 10
    undated_df = facts_df.filter("date IS NULL").select(
        "residence_code", "port_code", "state_code"
    )
    assert_rows(undated_df, [("999", "BBB", "AA"), (None, None, "99")])


def test_join_dimensions_raises_on_orphan_fact(spark):
    facts_df = create_df(spark, "port_key bigint, n_arrivals bigint", [(1, 5), (2, 5)])
    ports_df = create_df(spark, "port_key bigint, port_code string", [(1, "AAA")])
    with pytest.raises(QualityError, match="2 facts give 1 rows"):
        join_dimensions(facts_df, {"port": ports_df})
