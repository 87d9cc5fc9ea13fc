"""Join and union helpers that the DataFrame API does not provide directly."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns from ``left``."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(*right_aliases.values())


def prefilter_by_key_hash(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on a hash of the ``on`` columns, with rare false positives.

    Use this to reduce a large table before an exact comparison. Only the key hashes are joined, so
    many more keys fit in a broadcast. If the join has to shuffle, no downstream step can rely on
    its partitioning, which lets adaptive query execution (AQE) split skewed partitions.
    """
    key_hash = xxhash64(*on)
    hashes_df = keys_df.select(key_hash.alias("_wanted"))
    return df.join(hashes_df, key_hash == col("_wanted"), "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
