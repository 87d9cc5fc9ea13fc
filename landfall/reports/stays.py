"""Reports on length of stay, overstay rates and daily visitor presence."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from landfall.model.arrivals import (
    admitted_until,
    convert_raw_arrivals,
    has_departed,
    stay_length_days,
)
from landfall.model.calendar import REPORT_YEAR
from landfall.model.star import Star
from landfall.operators.groups import summarize_histogram
from landfall.operators.ordered import fill_missing_dates
from landfall.operators.repeats import distinct_rows
from landfall.sources.readers import read_raw
from landfall.sources.schemas import ARRIVALS_RAW

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compute_stay_stats(arrivals: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the exact mean, median, p90 and maximum of the known stay lengths per group."""
    histogram = arrivals.groupBy(*group_cols, stay_length_days().alias("stay")).agg(
        count("*").alias("n_rows")
    )
    quantiles = {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)}
    return summarize_histogram(
        histogram, group_cols, "stay", quantiles
    ).withColumnsRenamed(
        {
            "n_rows": "n_arrivals",
            "n_values": "n_stays",
            "mean": "mean_days",
            "max": "max_days",
        }
    )


def stay_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report length-of-stay statistics by country of residence and travel purpose."""
    return compute_stay_stats(
        Star(spark, data_dir).arrivals, "residency", "travel_purpose"
    )


def estimate_stay_quantiles(arrivals: DataFrame, *group_cols: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of the known stay lengths, using one sketch per group."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = percentile_approx("stay", list(quantiles.values()), QUANTILE_ACCURACY)
    group_stats = (
        arrivals.select(*group_cols, stay_length_days().alias("stay"))
        .dropna(subset="stay")
        .groupBy(*group_cols)
        .agg(count("*").alias("n_stays"), estimates.alias("estimates"))
    )
    quantile_cols = (
        get("estimates", index).alias(name) for index, name in enumerate(quantiles)
    )
    return group_stats.select(*group_cols, "n_stays", *quantile_cols)


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate p50, p90 and p99 stay lengths for each entry port."""
    return estimate_stay_quantiles(Star(spark, data_dir).arrivals, "entry_port")


def summarize_overstays(raw_df: DataFrame, report_date: date) -> DataFrame:
    """Summarize late and missing departures among visits due to end before ``report_date``."""
    is_late_departure = has_departed() & (col("departure_date") > col("admitted_until"))
    return (
        convert_raw_arrivals(raw_df, admitted_until())
        .filter(col("admitted_until") < report_date)
        .transform(distinct_rows)
        .groupBy("residency", "visa_type")
        .agg(
            count("*").alias("n_due"),
            count_if(~has_departed()).alias("n_no_departure"),
            count_if(is_late_departure).alias("n_left_late"),
        )
        .withColumn("overstay_rate", expr("(n_no_departure + n_left_late) / n_due"))
    )


def overstay_rates(
    spark: SparkSession, data_dir: str, report_date: date = date(REPORT_YEAR, 12, 31)
) -> DataFrame:
    """Report visits that exceeded their admitted-until date, by country and visa type."""
    return summarize_overstays(read_raw(spark, data_dir, ARRIVALS_RAW), report_date)


def compute_daily_presence(arrivals: DataFrame, year: int) -> DataFrame:
    """Count visitors present and visitors with no recorded departure, per state and day.

    Each visit emits a +1 delta on its first day and a -1 delta after its last. Daily counts are the
    running sum of the deltas, so the cost of a visit does not depend on its length.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    stay_start = greatest("arrival_date", lit(year_start))
    stay_end = col("departure_date")
    is_present = has_departed() & (stay_start <= year_end) & (stay_start <= stay_end)
    is_open = ~has_departed() & (stay_start <= year_end)
    departs_before_year_end = is_present & (stay_end < year_end)

    def build_delta(day: Column, present_delta: Column, open_delta: Column) -> Column:
        return struct(
            day.alias("date"),
            present_delta.alias("n_present"),
            open_delta.alias("n_open"),
        )

    # Visits outside the year still emit a zero delta, which keeps their state in the report.
    deltas = array(
        build_delta(
            least(stay_start, lit(year_end)),
            is_present.cast("int"),
            is_open.cast("int"),
        ),
        when(
            departs_before_year_end, build_delta(date_add(stay_end, 1), lit(-1), lit(0))
        ),
    )
    count_cols = ("n_present", "n_open")
    daily_deltas = (
        arrivals.filter("arrival_state IS NOT NULL AND arrival_date IS NOT NULL")
        .select("arrival_state", inline(deltas))
        .dropna(subset="date")
        .groupBy("arrival_state", "date")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    running_window = Window.partitionBy("arrival_state").orderBy("date")
    dense_deltas = fill_missing_dates(
        daily_deltas, "arrival_state", count_cols, year_start, year_end
    )
    return dense_deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in count_cols}
    )


def visitors_present_daily(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Report the number of visitors present in each state on each day of ``year``."""
    return compute_daily_presence(Star(spark, data_dir).arrivals, year)
