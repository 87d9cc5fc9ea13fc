"""Ordered window calculations over groups that may be too large for a single task."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    when,
)

from landfall.functions.numbers import null_to_zero


@dataclass(frozen=True)
class Scan:
    """A window calculation over ordered rows that can be evaluated in blocks.

    ``over`` evaluates it over a window, ``merge`` combines a local result with one from more
    distant rows, and ``at_edge`` selects the boundary row whose result carries to other blocks.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    at_edge: Callable[[Column, str], Column]


def exclusive_prefix_sum(value: Column) -> Scan:
    """Build a scan that sums a non-null value over all preceding rows (zero for the first row)."""

    def sum_preceding(column: Column, window: WindowSpec) -> Column:
        return null_to_zero(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    return Scan(value, sum_preceding, operator.add, max_by)


def lag_scan(value: Column) -> Scan:
    """Build a scan that reads a non-null value from the previous row (null for the first row)."""
    return Scan(
        value, lambda column, window: lag(column).over(window), coalesce, max_by
    )


def lead_scan(value: Column) -> Scan:
    """Build a scan that reads a non-null value from the next row (null for the last row)."""
    return Scan(
        value, lambda column, window: lead(column).over(window), coalesce, min_by
    )


def scan_with_window(
    df: DataFrame, group_cols: Sequence[str], order_col: str, scans: Mapping[str, Scan]
) -> DataFrame:
    """Add a column per scan using a regular window. Each group must fit in a single task."""
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    return df.withColumns(
        {name: scan.over(scan.value, window) for name, scan in scans.items()}
    )


def scan_in_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_col: str,
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Add a column per scan, evaluated per group in ``block`` and ``order_col`` order.

    A regular window sorts a whole group in one task. Here each task sorts only a block, and one
    summary row per block propagates results across blocks. ``order_col`` must be unique within a
    block, and ``order_col``, ``group_cols`` and ``block`` must be non-null.
    """
    keys = [*group_cols, "_block"]
    cross_block_window = Window.partitionBy(*group_cols).orderBy("_block")
    df = scan_with_window(df.withColumn("_block", block), keys, order_col, scans)

    def summarize_block(name: str, scan: Scan) -> Column:
        return scan.at_edge(scan.merge(scan.value, col(name)), order_col).alias(
            f"_far_{name}"
        )

    blocks = df.groupBy(*keys).agg(
        *(summarize_block(name, scan) for name, scan in scans.items())
    )
    carry_df = blocks.withColumns(
        {
            f"_far_{name}": scan.over(col(f"_far_{name}"), cross_block_window)
            for name, scan in scans.items()
        }
    )
    merged = {
        name: scan.merge(col(name), col(f"_far_{name}")) for name, scan in scans.items()
    }
    return (
        df.join(carry_df, keys, "left")
        .withColumns(merged)
        .drop("_block", *(f"_far_{name}" for name in scans))
    )


def fill_missing_dates(
    df: DataFrame, key: str, value_cols: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Return one row per key and ``date``, filling ``value_cols`` with zeros on missing dates.

    ``df`` must have at most one row per key and date, all from ``start_date`` to ``end_date``. Each
    row is exploded to cover the gap until the next one, which avoids a join with a calendar table.
    """
    window = Window.partitionBy(key).orderBy("date")
    ranges_df = df.withColumns(
        {
            "_day": col("date"),
            "_from": when(row_number().over(window) == 1, start_date).otherwise(
                col("date")
            ),
            "_to": coalesce(date_sub(lead("date").over(window), 1), lit(end_date)),
        }
    )
    daily_df = ranges_df.withColumn("date", explode(sequence("_from", "_to")))
    is_original = col("date") == col("_day")
    filled_cols = (
        when(is_original, col(name)).otherwise(0).alias(name) for name in value_cols
    )
    return daily_df.select(key, "date", *filled_cols)
