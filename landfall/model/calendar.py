"""The date dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    dayofweek,
    lit,
    month,
    weekofyear,
    year,
)

# Inclusive date range of the lake's calendar.
FIRST_DAY = date(2015, 12, 1)
LAST_DAY = date(2022, 1, 1)

# Default reporting year.
REPORT_YEAR = 2016


def calendar_rows(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Generate one row per day. ``week`` is the ISO week; ``weekday`` starts at 1 for Sunday."""
    days_df = spark.range((last - first).days + 1, numPartitions=1)
    return days_df.select(
        date_add(lit(first), col("id").cast("int")).alias("date")
    ).withColumns(
        {
            "day": dayofmonth("date"),
            "week": weekofyear("date"),
            "month": month("date"),
            "year": year("date"),
            "weekday": dayofweek("date"),
        }
    )


def in_calendar(column: str) -> Column:
    """Return whether a date is within the calendar range; null for a null date."""
    return col(column).between(FIRST_DAY, LAST_DAY)
