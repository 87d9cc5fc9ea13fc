"""Forecast daily arrivals per port for officer scheduling.

Each forecast is a weekly volume multiplied by a day-of-week share. The volume comes from one of
several moving-average smoothers, which differ in window size and trend weight. Each port uses the
smoother with the lowest error on its own history: a long window for noisy, low-volume ports, and a
short window with a trend for high-volume ports.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    sequence,
    struct,
    transform,
    weekday,
    when,
)

from landfall.functions.numbers import null_to_zero
from landfall.model.arrivals import count_arrivals
from landfall.model.calendar import REPORT_YEAR
from landfall.model.star import Star
from landfall.operators.ordered import fill_missing_dates
from landfall.storage.scratch import materialize

SMOOTHING_WINDOW_WEEKS = (1, 2, 4, 8, 16)
TREND_WEIGHTS = (0.0, 0.5, 1.0)
# Prior weight: above this many arrivals, a port's weekday profile outweighs the national one.
WEEKDAY_PRIOR = 500


def forecast_days(
    history: DataFrame, first: date, last: date, n_days: int
) -> DataFrame:
    """Return a ``forecast`` per port for each of the ``n_days`` dates after ``last``.

    ``history`` contains ``n_arrivals`` per ``entry_port`` and ``date`` from ``first`` to ``last``.
    """
    if (last - first).days < 6:
        raise ValueError("A forecast needs at least a week of history")
    weekday_totals = array(
        *(
            F.sum(when(weekday("date") == d, col("n_arrivals")).otherwise(0))
            for d in range(7)
        )
    )
    profile = struct(weekday_totals.alias("by_weekday"), F.sum("n_arrivals").alias("n"))
    weekday_profiles = (
        history.groupBy("entry_port")
        .agg(profile.alias("own"))
        .withColumn("national", history.agg(profile).scalar())
    )
    forecast_inputs = (
        _select_best_smoothers(
            _aggregate_weekly_volumes(history, first, last), math.ceil(n_days / 7)
        )
        .join(weekday_profiles, "entry_port")
        .withColumn("ahead", explode(sequence(lit(1), lit(n_days))))
        .withColumn("date", date_add(lit(last), "ahead"))
    )
    port_count, national_count = (
        get(f"{name}.by_weekday", weekday("date")) for name in ("own", "national")
    )
    national_share = national_count / col("national.n")
    share = (port_count + WEEKDAY_PRIOR * national_share) / (
        col("own.n") + WEEKDAY_PRIOR
    )
    # Measure the horizon from the midpoint of the final week, three days before ``last``.
    volume = _forecast_volume((col("ahead") + 3) / 7)
    return forecast_inputs.select(
        "entry_port", "date", (volume * share).alias("forecast")
    )


def backtest_forecast(
    arrivals: DataFrame, first: date, last: date, n_days: int
) -> DataFrame:
    """Train on ``first`` to ``last`` and return daily forecasts with their ``actual`` counts."""
    in_range = col("arrival_date").between(first, last + timedelta(days=n_days))
    filtered = arrivals.filter(isnotnull("entry_port") & in_range)
    daily = materialize(
        count_arrivals(filtered, "entry_port", col("arrival_date").alias("date"))
    )
    return (
        forecast_days(daily.filter(col("date") <= last), first, last, n_days)
        .join(daily.filter(col("date") > last), ["entry_port", "date"], "left")
        .select(
            "entry_port", "date", null_to_zero("n_arrivals").alias("actual"), "forecast"
        )
    )


def forecast_port_arrivals(
    spark: SparkSession,
    data_dir: str,
    first: date = date(REPORT_YEAR, 1, 1),
    last: date = date(REPORT_YEAR, 12, 3),
    n_days: int = 28,
) -> DataFrame:
    """Forecast daily arrivals per port after the training period from ``first`` to ``last``."""
    return backtest_forecast(Star(spark, data_dir).arrivals, first, last, n_days)


def _aggregate_weekly_volumes(history: DataFrame, first: date, last: date) -> DataFrame:
    """Sum arrivals per port and complete week. Week 0 ends on ``last``; week -1 precedes it."""
    return (
        fill_missing_dates(history, "entry_port", ["n_arrivals"], first, last)
        .groupBy("entry_port", (-floor(datediff(lit(last), "date") / 7)).alias("week"))
        .agg(F.sum("n_arrivals").alias("volume"), count("*").alias("n_days"))
        .filter(col("n_days") == 7)
    )


def _select_best_smoothers(weeks: DataFrame, n_weeks_ahead: int) -> DataFrame:
    """Return each port's final ``level`` and ``slope`` from its lowest-error smoother."""
    port_window = Window.partitionBy("entry_port").orderBy("week")

    def compute_moving_averages(n_weeks: int) -> Column:
        recent_avg = avg("volume").over(port_window.rowsBetween(1 - n_weeks, 0))
        previous_avg = avg("volume").over(
            port_window.rowsBetween(1 - 2 * n_weeks, -n_weeks)
        )
        return struct(
            lit(n_weeks).alias("span"),
            recent_avg.alias("recent"),
            previous_avg.alias("earlier"),
        )

    span = col("span")
    slope = null_to_zero(col("recent") - col("earlier")) * col("weight") / span
    fit = struct(
        (col("recent") + slope * (span - 1) / 2).alias("level"), slope.alias("slope")
    )
    squared_errors = transform(
        "outcomes", lambda actual, index: F.pow(actual - _forecast_volume(index + 1), 2)
    )
    return (
        weeks.select(
            "entry_port",
            "week",
            collect_list("volume")
            .over(port_window.rowsBetween(1, n_weeks_ahead))
            .alias("outcomes"),
            array(*map(compute_moving_averages, SMOOTHING_WINDOW_WEEKS)).alias(
                "averages"
            ),
        )
        .select("*", inline("averages"))
        .withColumn("weight", explode(lit(list(TREND_WEIGHTS))))
        .withColumn("fit", fit)
        .groupBy("entry_port", "span", "weight")
        .agg(
            F.sum(aggregate(squared_errors, lit(0.0), lambda acc, x: acc + x)).alias(
                "error"
            ),
            max_by("fit.level", "week").alias("level"),
            max_by("fit.slope", "week").alias("slope"),
        )
        .groupBy("entry_port")
        .agg(F.min(struct("error", "weight", "span", "level", "slope")).alias("fit"))
    )


def _forecast_volume(weeks_ahead: Column) -> Column:
    return greatest(col("fit.level") + col("fit.slope") * weeks_ahead, lit(0.0))
