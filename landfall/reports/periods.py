"""Arrival reports by week, month, weekday and day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    dayofweek,
    desc,
    isnotnull,
    lit,
    min_by,
    rank,
    stack,
    struct,
    when,
)

from landfall.functions.dates import month_start, week_start
from landfall.model.arrivals import count_arrivals
from landfall.model.calendar import REPORT_YEAR, in_calendar
from landfall.model.codes import AIR, LAND, SEA, with_label
from landfall.model.star import Star
from landfall.operators.groups import share_of_group_total
from landfall.operators.ordered import fill_missing_dates


def count_by_week(arrivals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count arrivals per week number, grouping dates outside the calendar under a null week.

    The calendar has one row per day for a few years, so it is always small enough to broadcast.
    """
    week_lookup = broadcast(calendar.select(col("date").alias("arrival_date"), "week"))
    return arrivals.join(week_lookup, "arrival_date", "left").groupBy("week").count()


def weekly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrivals per week number of the date dimension, aggregated across years."""
    star = Star(spark, data_dir)
    return count_by_week(star.arrivals, star.calendar)


def traffic_by_day(arrivals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``n_arrivals`` and recorded ``n_departures`` to every calendar row in a single pass."""
    crossings = arrivals.selectExpr(
        "stack(2, arrival_date, true, departure_date, false) AS (date, inbound)"
    )
    daily_counts = (
        crossings.filter(in_calendar("date"))
        .groupBy("date")
        .agg(
            count_if("inbound").alias("n_arrivals"),
            count_if(~col("inbound")).alias("n_departures"),
        )
    )
    return calendar.join(daily_counts, "date", "left").fillna(0)


def calendar_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrivals and departures for every calendar day, including days with no traffic."""
    star = Star(spark, data_dir)
    return traffic_by_day(star.arrivals, star.calendar)


def count_by_iso_week(arrivals: DataFrame) -> DataFrame:
    """Count arrivals and distinct days per ISO week; dates outside the calendar get a null week."""
    iso_week_start = when(in_calendar("arrival_date"), week_start("arrival_date"))
    weekly_counts = (
        count_arrivals(arrivals, "arrival_date")
        .groupBy(iso_week_start.alias("week_start"))
        .agg(
            F.sum("n_arrivals").alias("n_arrivals"),
            count("arrival_date").cast("int").alias("n_days"),
        )
    )
    return weekly_counts.selectExpr(
        "extract(YEAROFWEEK FROM week_start) AS iso_year",
        "weekofyear(week_start) AS week",
        "*",
    )


def iso_weekly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrivals per ISO year and week."""
    return count_by_iso_week(Star(spark, data_dir).arrivals)


def rank_weeks_within_months(arrivals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rank weeks by arrivals within each non-empty month, splitting weeks at month boundaries."""
    month_window = Window.partitionBy("year", "month")
    return (
        traffic_by_day(arrivals, calendar)
        .groupBy("year", "month", "week")
        .agg(
            count("*").cast("int").alias("n_days"),
            F.sum("n_arrivals").alias("n_arrivals"),
        )
        .withColumns(
            {
                "arrivals_per_day": col("n_arrivals") / col("n_days"),
                "share": share_of_group_total("n_arrivals", "year", "month"),
                "rank": rank().over(month_window.orderBy(desc("n_arrivals"))),
            }
        )
        .dropna(subset="share")
    )


def busiest_weeks_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's weeks ranked by arrivals, with daily means to compare partial weeks."""
    star = Star(spark, data_dir)
    return rank_weeks_within_months(star.arrivals, star.calendar)


def find_busiest_periods(arrivals: DataFrame, *group_columns: str) -> DataFrame:
    """Find the week and month with the most arrivals per group, breaking ties by earliest date."""
    periods = stack(
        lit(2),
        lit("week"),
        week_start("arrival_date"),
        lit("month"),
        month_start("arrival_date"),
    ).alias("period", "period_start")
    arrivals_desc_key = struct(-col("n_arrivals"), "period_start")
    return (
        arrivals.filter(in_calendar("arrival_date"))
        .select(*group_columns, periods)
        .transform(count_arrivals, *group_columns, "period", "period_start")
        .groupBy(*group_columns, "period")
        .agg(
            min_by("period_start", arrivals_desc_key).alias("period_start"),
            F.max("n_arrivals").alias("n_arrivals"),
            (F.max("n_arrivals") / F.sum("n_arrivals")).alias("share"),
        )
    )


def busiest_week_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the week and the month with the most arrivals overall."""
    return find_busiest_periods(Star(spark, data_dir).arrivals)


def rank_port_peaks(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Find each port's busiest week and month, and rank ports by peak arrivals per period type."""
    peaks = find_busiest_periods(arrivals.dropna(subset="entry_port"), "entry_port")
    rank_window = Window.partitionBy("period").orderBy(desc("n_arrivals"))
    return with_label(peaks, labels, "entry_port", "port_name").select(
        "entry_port",
        "period",
        "port_name",
        "period_start",
        "n_arrivals",
        "share",
        rank().over(rank_window).alias("peak_rank"),
    )


def busiest_periods_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each entry port's busiest week and month, with ports ranked by peak arrivals."""
    star = Star(spark, data_dir)
    return rank_port_peaks(star.arrivals, star.labels)


def compute_daily_trend(arrivals: DataFrame, year: int) -> DataFrame:
    """Compute daily arrivals, 7-day rolling mean and running total per port active in ``year``."""
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    lookback_start = year_start - timedelta(days=6)
    arrivals_in_range = arrivals.filter(
        isnotnull("entry_port") & col("arrival_date").between(lookback_start, year_end)
    )
    daily_counts = count_arrivals(
        arrivals_in_range, "entry_port", col("arrival_date").alias("date")
    )

    port_window = Window.partitionBy("entry_port")
    in_year = col("date") >= year_start
    in_year_total = F.sum(when(in_year, col("n_arrivals")))
    metrics = {
        "mean_7d": F.sum("n_arrivals").over(
            port_window.orderBy("date").rowsBetween(-6, 0)
        )
        / 7,
        "year_to_date": in_year_total.over(port_window.orderBy("date")),
        "whole_year": in_year_total.over(port_window),
    }
    series = fill_missing_dates(
        daily_counts, "entry_port", ["n_arrivals"], lookback_start, year_end
    ).withColumns(metrics)
    return series.filter(in_year & (col("whole_year") > 0)).drop("whole_year")


def port_daily_trend(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Report a gap-filled daily time series of arrivals per port, for monitoring and staffing."""
    return compute_daily_trend(Star(spark, data_dir).arrivals, year)


def modes_by_weekday(arrivals: DataFrame) -> DataFrame:
    """Count air, sea, land and other arrivals per port and weekday (1 = Sunday)."""
    weekday = when(in_calendar("arrival_date"), dayofweek("arrival_date"))
    mode = col("transportation")
    return arrivals.groupBy("entry_port", weekday.alias("weekday")).agg(
        count_if(mode == AIR).alias("n_air"),
        count_if(mode == SEA).alias("n_sea"),
        count_if(mode == LAND).alias("n_land"),
        count_if(mode.isNull() | ~mode.isin(AIR, SEA, LAND)).alias("n_other"),
    )


def weekday_mode_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each port's arrivals by weekday and transport mode, for shift planning."""
    return modes_by_weekday(Star(spark, data_dir).arrivals)
