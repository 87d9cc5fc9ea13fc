"""Tests for the scans, shuffles and broadcast joins in the jobs' physical plans."""

import re

import pytest
from pyspark.sql import DataFrame

from landfall.catalog import JOBS
from landfall.model.star import Star
from landfall.plans.build import run_build
from landfall.plans.history import build_version_history
from landfall.settings import Settings
from landfall.sources.labels import parse_label_dictionary
from landfall.sources.readers import read_raw
from landfall.sources.schemas import ARRIVALS_FEED
from tests.comparison import get_query_plan


@pytest.fixture(scope="module")
def lake(spark, awkward_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("lake"))
    run_build(spark, Settings.for_raw_folder(awkward_dir, root))
    parse_label_dictionary(spark, awkward_dir, root)
    return root


def count_plan_nodes(df: DataFrame, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", get_query_plan(df), re.MULTILINE))


def test_weekly_arrivals_read_one_column_and_shuffle_only_counts(spark, lake):
    weekly_df = JOBS["weekly_arrivals"](spark, lake)
    assert "ReadSchema: struct<arrival_date:date>" in get_query_plan(weekly_df)
    assert (
        count_plan_nodes(weekly_df, "BroadcastHashJoin"),
        count_plan_nodes(weekly_df, "Exchange"),
    ) == (1, 1)


def test_loads_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    star = Star(spark, awkward_dir)
    assert "EqualTo(iso_country,US)" in get_query_plan(star.airport)
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(star.arrivals))
    assert len(columns.split(",")) == 14
    assert (
        count_plan_nodes(star.arrivals, "HashAggregate"),
        count_plan_nodes(star.arrivals, "Exchange"),
    ) == (2, 1)


def test_date_range_filter_is_pushed_down(spark, lake):
    plan = get_query_plan(JOBS["sql_over_lake"](spark, lake))
    assert "GreaterThanOrEqual(arrival_date,2016-01-01)" in plan


def test_label_dictionary_is_broadcast_only_below_threshold(spark, lake):
    decoded_df = JOBS["decode_arrival_labels"](spark, lake)
    assert (
        count_plan_nodes(decoded_df, "BroadcastHashJoin"),
        count_plan_nodes(decoded_df, "Exchange"),
    ) == (4, 0)
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", 100)
    assert (
        count_plan_nodes(
            JOBS["decode_arrival_labels"](low_threshold_session, lake),
            "BroadcastHashJoin",
        )
        == 0
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, lake):
    assert "3, Partial" in get_query_plan(JOBS["busiest_flights_by_port"](spark, lake))


def test_version_history_uses_one_shuffle_for_typical_records(spark, awkward_dir):
    assert (
        count_plan_nodes(
            build_version_history(read_raw(spark, awkward_dir, ARRIVALS_FEED)),
            "Exchange",
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["read_airport_csv", "decode_arrival_dates", "fill_missing_text"]
)
def test_row_level_jobs_do_not_shuffle(spark, awkward_dir, name):
    assert count_plan_nodes(JOBS[name](spark, awkward_dir), "Exchange") == 0
