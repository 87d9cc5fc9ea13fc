"""Parse SAS dates and digit strings, and truncate dates to reporting periods."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, substring, trunc, when

# SAS dates are stored as days since this epoch.
SAS_EPOCH = date(1960, 1, 1)


def parse_sas_date(column: str) -> Column:
    """Convert a double column of SAS day numbers to dates; null if NaN or outside years 1-9999."""
    min_days = (date.min - SAS_EPOCH).days
    max_days = (date.max - SAS_EPOCH).days
    return expr(
        f"CASE WHEN `{column}` >= {min_days} AND `{column}` < {max_days + 1} "
        f"THEN date_add(DATE '{SAS_EPOCH}', CAST(floor(`{column}`) AS int)) END"
    )


def parse_compact_date(column: str, date_format: str) -> Column:
    """Parse an eight-digit date in a format such as ``yyyyMMdd`` or ``MMddyyyy``; null if invalid.

    Uses a cast instead of the datetime parser, so the result is independent of the session's time
    zone and parser policy.
    """
    year, month, day = (
        substring(column, date_format.index(field) + 1, len(field))
        for field in ("yyyy", "MM", "dd")
    )
    is_well_formed = col(column).rlike(r"\A[0-9]{8}\z") & (year != "0000")
    return when(is_well_formed, concat_ws("-", year, month, day).try_cast("date"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")
