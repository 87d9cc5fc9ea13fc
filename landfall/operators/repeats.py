"""Deduplicate rows with a bounded task size, regardless of input size.

When duplicates are rare, an aggregation holds nearly all rows in memory. Spark uses a fixed number
of tasks, so each would hold a fixed fraction of the input, or spill it. More shuffle partitions
don't help: adaptive query execution (AQE) coalesces them by compressed size, which is a fraction
of their in-memory size.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from landfall.storage.splits import get_input_bytes

TASK_COLUMN = "_task"

# The Parquet size of about 200,000 arrival records.
INPUT_BYTES_PER_TASK = 4 * 1024**2
# The input for this many tasks fits in one scan split, so a single task can hold all of it.
_MAX_MERGED_TASKS = 4

# A key with this many rows would cause a straggler task. A small sample is enough to detect it.
_HOT_KEY_THRESHOLD = 100_000
_SAMPLE_FRACTION = 1e-4
_MAX_HOT_KEYS = 1000


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Remove exact duplicate rows."""
    return group_in_small_tasks(rows, lambda df: df.distinct())


def group_in_small_tasks(
    rows: DataFrame, group: Callable[[DataFrame], DataFrame], key: Sequence[Column] = ()
) -> DataFrame:
    """Apply the aggregation ``group``, scaling the task count with the input file size of ``rows``.

    ``group`` may only merge rows with the same ``key``, which defaults to the whole row. Its input
    has an extra ``TASK_COLUMN``; if it also groups by that column, its steps share one shuffle.

    Small inputs use Spark's default plan. Larger inputs are hash-partitioned by key into partitions
    that AQE does not coalesce, and are sampled eagerly to detect hot keys. Rows with hot keys still
    use the default plan, which merges duplicates on the map side before the shuffle. Sampling never
    affects the result.
    """
    spark = rows.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_tasks = math.ceil(get_input_bytes(rows) / INPUT_BYTES_PER_TASK)
    if min_tasks <= min(n_partitions, _MAX_MERGED_TASKS):
        return group(rows.withColumn(TASK_COLUMN, lit(0))).drop(TASK_COLUMN)
    # Keep at least the parallelism of Spark's default plan.
    n_tasks = max(min_tasks, min(n_partitions, spark.sparkContext.defaultParallelism))
    key_hash = xxhash64(*(key or ["*"]))
    hot_hashes = _find_hot_keys(rows.select(key_hash.alias("value")))
    is_hot = key_hash.isin(hot_hashes)
    task_id = pmod(key_hash, lit(n_tasks)).cast("int")
    grouped = group(
        rows.filter(~is_hot)
        .withColumn(TASK_COLUMN, task_id)
        .repartitionById(n_tasks, TASK_COLUMN)
    )
    if hot_hashes:
        grouped = grouped.unionByName(
            group(rows.filter(is_hot).withColumn(TASK_COLUMN, task_id))
        )
    return grouped.drop(TASK_COLUMN)


def _find_hot_keys(hashes_df: DataFrame) -> list[int]:
    counts = hashes_df.sample(_SAMPLE_FRACTION, seed=0).groupBy("value").count()
    hot_keys = counts.filter(col("count") >= _HOT_KEY_THRESHOLD * _SAMPLE_FRACTION)
    return [row.value for row in hot_keys.orderBy(desc("count")).take(_MAX_HOT_KEYS)]
