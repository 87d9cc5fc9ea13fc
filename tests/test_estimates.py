"""Tests for approximate jobs: sketches against exact values, models against holdout data."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from landfall.learning.demographics import cluster_cities
from landfall.learning.forecast import (
    backtest_forecast,
    forecast_days,
    forecast_port_arrivals,
)
from landfall.learning.imputation import infer_arrival_state, predict_stay_length
from landfall.model.star import Star
from landfall.quality.profile import approx_column_cardinality, estimate_cardinalities
from landfall.reports.records import sample_arrivals, sample_rows
from landfall.reports.stays import approx_stay_quantiles
from landfall.reports.visitors import approx_distinct_admissions
from landfall.sources.schemas import ARRIVALS_RAW
from tests.comparison import assert_rows, collect_sorted_rows, fetch_sql_rows
from tests.raw_data import (
    SAS_LABELS_TEXT,
    arrival,
    to_sas_date,
    create_df,
    to_line_rows,
    write_raw_folder,
)

ARRIVALS_QUERY = "-- uses: arrivals\nSELECT * FROM arrivals"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_column_cardinalities(spark, data_dir):
    columns = zip(
        ARRIVALS_RAW.schema.names, zip(*fetch_sql_rows("FROM arrivals_raw", data_dir))
    )
    values = {
        name: [v for v in column if v is not None and v == v]
        for name, column in columns
    }
    results = collect_sorted_rows(approx_column_cardinality(spark, data_dir))
    assert len(results) == len(values)
    for name, n_filled, estimate in results:
        assert n_filled == len(values[name])
        assert estimate == pytest.approx(
            len(set(values[name])), rel=0.05, abs=2 if n_filled else 0
        )


def test_duplicates_do_not_change_cardinality_estimate(spark):
    unique_df = spark.range(0, 50_000, 1, 1)
    doubled_df = spark.range(0, 100_000, 1, 7)
    duplicated_df = doubled_df.select((col("id") % 50_000).alias("id"))
    assert_rows(
        estimate_cardinalities(duplicated_df).drop("n_filled"),
        collect_sorted_rows(estimate_cardinalities(unique_df).drop("n_filled")),
    )


def test_distinct_admissions_at_every_grouping_level(spark, data_dir):
    exact_query = """-- uses: extract_rows
        SELECT entry_port, date_trunc('month', arrival_date)::DATE AS month_start,
            count(*), count(DISTINCT admission_no)
        FROM extract_rows
        WHERE admission_no > 0 AND entry_port IS NOT NULL AND arrival_date IS NOT NULL
        GROUP BY CUBE (entry_port, month_start)"""
    exact_counts = {
        (port, month): counts
        for port, month, *counts in fetch_sql_rows(exact_query, data_dir)
    }
    results = collect_sorted_rows(approx_distinct_admissions(spark, data_dir))
    for level, port, month, n_rows, estimate in results:
        expected_n_rows, n_distinct = exact_counts.pop((port, month))
        assert level == (
            "_".join(["port"] * bool(port) + ["month"] * bool(month)) or "all"
        )
        assert (n_rows, estimate) == (
            expected_n_rows,
            pytest.approx(n_distinct, rel=0.05, abs=3),
        )
    assert not exact_counts


def test_stay_quantiles(spark, data_dir):
    exact_query = """-- uses: stays
        SELECT entry_port, list(stay ORDER BY stay) FROM stays WHERE stay IS NOT NULL GROUP BY 1"""
    stays_by_port = dict(fetch_sql_rows(exact_query, data_dir))
    for port, n, *estimates in collect_sorted_rows(
        approx_stay_quantiles(spark, data_dir)
    ):
        stays = stays_by_port.pop(port)
        assert n == len(stays) and estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            within_tolerance = {
                stay
                for rank, stay in enumerate(stays, 1)
                if abs(rank - q * n) <= n / 200 + 1
            }
            assert estimate in within_tolerance
    assert not stays_by_port


def test_sample_is_uniform_and_deterministic(spark, medium_dir):
    population = fetch_sql_rows(ARRIVALS_QUERY, medium_dir)
    sample = collect_sorted_rows(sample_arrivals(spark, medium_dir))
    assert len(set(sample) & set(population)) == len(sample)
    for key_func in (
        lambda row: 0,
        lambda row: row[2],
        lambda row: row[3] and row[3].month,
    ):
        sample_counts = Counter(map(key_func, sample))
        for group, n in Counter(map(key_func, population)).items():
            assert abs(sample_counts[group] - 0.05 * n) <= 5 * math.sqrt(0.0475 * n) + 5

    repartitioned_df = Star(spark, medium_dir).arrivals.repartition(5)
    assert_rows(sample_rows(repartitioned_df, 0.05, seed=0), sample)
    assert (
        len(
            set(collect_sorted_rows(sample_rows(repartitioned_df, 0.05, seed=1)))
            & set(sample)
        )
        < len(sample) / 5
    )


class TestForecast:
    FIRST, LAST = date(2016, 1, 1), date(2016, 12, 3)

    def test_beats_seasonal_naive_baseline_without_data_leakage(
        self, spark, medium_dir
    ):
        daily_counts = Counter(
            (row[2], row[3]) for row in fetch_sql_rows(ARRIVALS_QUERY, medium_dir)
        )
        ports = {
            port
            for port, day in daily_counts
            if port and day and self.FIRST <= day <= self.LAST
        }
        results = collect_sorted_rows(forecast_port_arrivals(spark, medium_dir))
        assert len(results) == len({row[:2] for row in results}) == 28 * len(ports)

        model_error = naive_error = 0
        for port, day, actual, forecast in results:
            assert actual == daily_counts[port, day] and 0 <= forecast < math.inf
            seasonal_lag = timedelta(weeks=math.ceil((day - self.LAST).days / 7))
            model_error += (forecast - actual) ** 2
            naive_error += (daily_counts[port, day - seasonal_lag] - actual) ** 2
        assert model_error < naive_error

        train_df = Star(spark, medium_dir).arrivals.filter(
            col("arrival_date") <= self.LAST
        )
        backtest_df = backtest_forecast(train_df, self.FIRST, self.LAST, 28)
        assert_rows(
            backtest_df,
            [(port, day, 0, forecast) for port, day, _, forecast in results],
        )

    def test_extrapolates_trend_and_weekly_seasonality(self, spark):
        def expected_arrivals(day: date) -> int:
            return (2000 + 10 * (day - self.FIRST).days) * (
                2 if day.weekday() == 5 else 1
            )

        days = (
            self.FIRST + timedelta(n) for n in range((self.LAST - self.FIRST).days + 1)
        )
        rows = [("AAA", day, expected_arrivals(day)) for day in days]
        history_df = create_df(
            spark, "entry_port string, date date, n_arrivals bigint", rows
        )
        results = collect_sorted_rows(
            forecast_days(history_df, self.FIRST, self.LAST, 14)
        )
        assert [row[2] for row in results] == pytest.approx(
            [expected_arrivals(row[1]) for row in results], 0.03
        )


class TestImputation:
    def test_stay_predictions_beat_median_baseline(self, spark, medium_dir):
        train_filter = "coalesce(stay IS NOT NULL AND day(arrival_date) <= 24, false)"
        baseline_query = f"""-- uses: stays
            SELECT median(stay) FILTER ({train_filter}), count(*) FILTER (NOT {train_filter}) FROM stays"""
        ((median, n_to_predict),) = fetch_sql_rows(baseline_query, medium_dir)
        results = [
            row[3:]
            for row in collect_sorted_rows(predict_stay_length(spark, medium_dir))
        ]
        assert len(results) == n_to_predict and all(
            0 <= predicted < math.inf for _, predicted in results
        )
        labelled = [
            (actual, predicted) for actual, predicted in results if actual is not None
        ]
        model_error = sum(abs(actual - predicted) for actual, predicted in labelled)
        assert model_error < 0.95 * sum(abs(actual - median) for actual, _ in labelled)

    def test_excludes_holdout_from_training_and_predicts_unseen_inputs(
        self, spark, tmp_path
    ):
        train_rows = [arrival(n, depdate=to_sas_date("2016-04-20")) for n in range(3)]
        holdout_dates = {
            "arrdate": to_sas_date("2016-10-28"),
            "depdate": to_sas_date("2016-12-27"),
        }
        holdout_rows = [
            arrival(n, i94addr="BB", **holdout_dates) for n in range(10, 40)
        ]
        rows = [*train_rows, *holdout_rows, {"cicid": 99}]
        raw_dir = write_raw_folder(
            tmp_path, arrivals_raw=rows, label_lines=to_line_rows(SAS_LABELS_TEXT)
        )
        assert_rows(
            predict_stay_length(spark, raw_dir).select("predicted_days"), [(5.0,)] * 31
        )
        assert_rows(
            infer_arrival_state(spark, raw_dir).select("predicted_state"),
            [("AA",)] * 31,
        )


def test_city_clusters_are_compact_and_converged(spark, data_dir):
    results = collect_sorted_rows(cluster_cities(spark, data_dir))
    points, labels = np.array([row[2:5] for row in results]), np.array(
        [row[5] for row in results]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.98
    assert np.square(points - centroids[labels]).sum() <= np.square(points).sum() / 2


@pytest.mark.parametrize(
    "job",
    [
        approx_distinct_admissions,
        approx_stay_quantiles,
        cluster_cities,
        forecast_port_arrivals,
        infer_arrival_state,
        predict_stay_length,
        sample_arrivals,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert_rows(job(spark, empty_dir), [])


def test_empty_columns_have_zero_cardinality(spark, empty_dir):
    expected = [(name, 0, 0) for name in ARRIVALS_RAW.schema.names]
    assert_rows(approx_column_cardinality(spark, empty_dir), expected)
