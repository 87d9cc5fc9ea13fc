"""Per-group shares, top-N rows and quantiles."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from landfall.functions.numbers import safe_divide, total

# Extra buckets reduce hash collisions among the smallest values. They never affect the result.
_BUCKETS_PER_TOP_ROW = 4


def share_of_group_total(value_col: str, *group_cols: str) -> Column:
    """Return each row's share of its group total. Uses a window, so apply it to aggregated rows."""
    return safe_divide(
        value_col, F.sum(value_col).over(Window.partitionBy(*group_cols))
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in a ``rank`` column.

    Spark also applies the limit on the map side, so a large group shuffles only candidate rows.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def build_top_n_prefilter(df: DataFrame, column: str, limit: int) -> Column:
    """Build a predicate that keeps at least the first ``limit`` distinct rows by ``column``.

    Nulls sort last. One eager scan hashes the values into a few buckets and takes the minimum of
    each. The minimums are distinct, so ``limit`` of them exclude all greater values and nulls,
    regardless of duplicates in ``df``. With fewer minimums, the predicate keeps every row.
    """
    bucket = pmod(xxhash64(column), lit(_BUCKETS_PER_TOP_ROW * max(limit, 1)))
    bucket_mins = df.groupBy(bucket).agg(F.min(column).alias("value"))
    smallest_mins = bucket_mins.orderBy(asc_nulls_last("value")).limit(limit)
    n_values, upper_bound = smallest_mins.agg(count("value"), F.max("value")).first()
    return col(column) <= lit(upper_bound) if n_values == limit else lit(True)


def max_row_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return the maximum row per key by ``order_cols``, breaking ties on the remaining columns.

    Nulls sort lowest. Partial aggregation emits one row per key from each map task, even for
    hot keys.
    """
    other_cols = [name for name in df.columns if name != key and name not in order_cols]
    max_df = df.groupBy(key).agg(F.max(struct(*order_cols, *other_cols)).alias("best"))
    return max_df.select(key, "best.*").select(*df.columns)


def summarize_histogram(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute ``n_rows``, ``n_values``, ``mean``, the named exact quantiles and ``max`` per group.

    ``histogram`` holds ``n_rows`` per group and value, so cost scales with distinct values rather
    than rows. Quantile q of n values is the value at rank ceil(qn). Null values count only
    towards ``n_rows``.
    """
    n_values = when(isnotnull(value_col), col("n_rows"))
    window = Window.partitionBy(*group_cols)
    cumulative_df = histogram.withColumns(
        {
            "_up_to": F.sum(n_values).over(window.orderBy(value_col)),
            "_of": F.sum(n_values).over(window),
        }
    )

    def quantile(q: Fraction) -> Column:
        reaches_quantile = col("_up_to") * q.denominator >= col("_of") * q.numerator
        return F.min(when(reaches_quantile, col(value_col)))

    return cumulative_df.groupBy(*group_cols).agg(
        total("n_rows").alias("n_rows"),
        total(n_values).alias("n_values"),
        safe_divide(F.sum(col(value_col) * n_values), F.sum(n_values)).alias("mean"),
        *(quantile(q).alias(name) for name, q in quantiles.items()),
        F.max(value_col).alias("max"),
    )
