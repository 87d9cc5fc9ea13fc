"""Compare a delivery with a stored table that may be thousands of times larger.

The stored side is first cut down by a semi-join, so a delivery that is small enough to broadcast
leaves the table unshuffled. Pass deliveries that are stored: they are read more than once, and
their known size decides between a broadcast and a shuffle.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from landfall.functions.dates import month_start
from landfall.model.calendar import FIRST_DAY, in_calendar
from landfall.operators.joins import join_null_safe, prefilter_by_key_hash
from landfall.storage.scratch import materialize

# Keys are gathered by this many leading bits, and the widest gaps part them into so many ranges.
_KEY_PREFIX_BITS = 10
_KEY_RANGES = 32


def filter_by_incoming_keys(
    stored: DataFrame, delivered: DataFrame, key: str
) -> DataFrame:
    """The stored rows whose integer key is delivered, and hardly any others. Null is no key."""
    return prefilter_by_key_hash(
        stored.filter(build_key_range_filter(delivered, key)), delivered, [key]
    )


def find_rows_with_new_keys(
    delivered: DataFrame, stored: DataFrame, key: str
) -> DataFrame:
    """The delivered rows, one per key, whose key no stored row has. Only keys are read."""
    known = filter_by_incoming_keys(stored.select(key), delivered, key).distinct()
    return delivered.join(known, key, "left_anti")


def find_duplicate_candidates(
    stored: DataFrame, delivered: DataFrame, key: str, day: str
) -> DataFrame:
    """The stored rows that agree with a delivered one in ``key`` and the date ``day``, or seem to.

    At first only these two columns are compared, over the delivery's months, nulls being equal.
    Whole rows are read just for the months with a match.
    """
    probe = [key, day]
    same_months = stored.filter(build_date_range_filter(delivered, day)).select(*probe)
    wanted = delivered.select(*probe).distinct()
    suspects = materialize(prefilter_by_key_hash(same_months, wanted, probe).distinct())
    return prefilter_by_key_hash(
        stored.filter(build_date_range_filter(suspects, day)), suspects, probe
    )


def find_new_rows(
    delivered: DataFrame, stored: DataFrame, key: str, day: str
) -> DataFrame:
    """The delivered rows, all distinct, that equal no stored row, nulls being equal.

    Equal rows agree in ``key`` and in the date ``day``, so only such rows are compared whole.
    """
    if stored.isEmpty():
        return delivered
    candidates = find_duplicate_candidates(stored, delivered, key, day)
    repeats = materialize(
        prefilter_by_key_hash(candidates, delivered, delivered.columns)
    )
    return join_null_safe(delivered, repeats, delivered.columns, "left_anti")


def build_date_range_filter(rows: DataFrame, day: str) -> Column:
    """A filter that passes at least the dates of ``rows``, in range tests that Parquet can use.

    There is a range for each of the calendar's months, and one on each side for stray dates.
    """
    month = when(in_calendar(day), month_start(day))
    return _build_range_filter(
        day, _collect_min_max(rows, day, month, col(day) < FIRST_DAY)
    )


def build_key_range_filter(rows: DataFrame, key: str) -> Column:
    """The same for the non-null values of an integer key. Files sorted by it skip the gaps."""
    dropped_bits = (
        f"greatest(int(log2(abs(double(`{key}`)) + 1)) + 1 - {_KEY_PREFIX_BITS}, 0)"
    )
    cell = expr(f"shiftleft(shiftright(`{key}`, {dropped_bits}), {dropped_bits})")
    cells = sorted(_collect_min_max(rows.dropna(subset=key), key, cell))
    by_gap = sorted(range(1, len(cells)), key=lambda i: cells[i - 1][1] - cells[i][0])
    cuts = sorted({0, *by_gap[: _KEY_RANGES - 1], len(cells)})
    return _build_range_filter(
        key, ((cells[a][0], cells[b - 1][1]) for a, b in zip(cuts, cuts[1:]))
    )


def _collect_min_max(rows: DataFrame, column: str, *by: Column) -> list[tuple]:
    return [
        row[-2:]
        for row in rows.groupBy(*by).agg(F.min(column), F.max(column)).collect()
    ]


def _build_range_filter(column: str, ranges: Iterable[tuple]) -> Column:
    def literal(value: date | int) -> str:
        return f"DATE '{value}'" if isinstance(value, date) else f"{value}L"

    def test(low: date | int | None, high: date | int | None) -> str:
        if low is None:
            return f"`{column}` IS NULL"
        return f"(`{column}` >= {literal(low)} AND `{column}` <= {literal(high)})"

    return expr(" OR ".join(test(*bounds) for bounds in ranges) or "false")
