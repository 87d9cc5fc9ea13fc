"""The arrivals fact table and the date expressions shared by all jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, when, year

from landfall.functions.dates import SAS_EPOCH, parse_compact_date, parse_sas_date
from landfall.functions.numbers import floor_to_integer
from landfall.functions.rows import is_missing
from landfall.functions.text import empty_to_null
from landfall.model.calendar import in_calendar
from landfall.operators.repeats import distinct_rows
from landfall.sources.schemas import ARRIVALS_RAW

# Sentinel date for visits with no recorded departure.
NO_DEPARTURE = SAS_EPOCH

# Ages above this are treated as invalid.
MAX_AGE = 119


def get_column_conversions() -> dict[str, Column]:
    """Map each arrivals column to its expression over a raw extract or feed row."""
    is_departure_missing = is_missing(ARRIVALS_RAW.schema["depdate"])
    return {
        "immi_id": floor_to_integer("cicid", "bigint"),
        "residency": floor_to_integer("i94res"),
        "entry_port": empty_to_null("i94port"),
        "arrival_date": parse_sas_date("arrdate"),
        "transportation": floor_to_integer("i94mode"),
        "arrival_state": empty_to_null("i94addr"),
        "departure_date": when(is_departure_missing, NO_DEPARTURE).otherwise(
            parse_sas_date("depdate")
        ),
        "age": floor_to_integer("i94bir"),
        "travel_purpose": floor_to_integer("i94visa"),
        "birth_year": floor_to_integer("biryear"),
        "gender": empty_to_null("gender"),
        "airline": empty_to_null("airline"),
        "flight_number": empty_to_null("fltno"),
        "visa_type": empty_to_null("visatype"),
    }


def convert_raw_arrivals(raw: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert extract or feed rows to the table schema, keeping duplicates and ``extra_cols``."""
    columns = get_column_conversions()
    return raw.withColumns(columns).select(*columns, *extra_cols)


def arrival_rows(raw: DataFrame) -> DataFrame:
    """Convert raw arrivals and drop exact duplicates. Ids may still be null or non-unique.

    The shuffle key is the whole row and duplicates are combined map-side, so neither heavy
    duplication nor a high-volume port causes skew.
    """
    return distinct_rows(convert_raw_arrivals(raw))


def filed_date() -> Column:
    """Parse the filing date of a raw row."""
    return parse_compact_date("dtadfile", "yyyyMMdd").alias("filed_date")


def admitted_until() -> Column:
    """Parse the last day of a raw row's allowed stay; null if the stay is open-ended."""
    return parse_compact_date("dtaddto", "MMddyyyy").alias("admitted_until")


def has_departed() -> Column:
    """Return whether a departure is recorded; never null."""
    return expr(
        f"departure_date IS NOT NULL AND departure_date != DATE '{NO_DEPARTURE}'"
    )


def arrival_month() -> Column:
    """Return the arrival month as an integer like 201604, for tables that are updated by period.

    Dates outside the calendar map to null, so mistyped dates don't each create a partition.
    """
    month = year("arrival_date") * 100 + F.month("arrival_date")
    return when(in_calendar("arrival_date"), month)


def stay_length_days() -> Column:
    """Return the days from arrival to departure; null if negative or either date is unknown."""
    days = datediff("departure_date", "arrival_date")
    return when(has_departed() & (days >= 0), days)


def count_arrivals(arrivals: DataFrame, *by: Column | str) -> DataFrame:
    """Compute ``n_arrivals`` per group. Reports pre-aggregate this way before joins or windows."""
    return arrivals.groupBy(*by).agg(count("*").alias("n_arrivals"))
