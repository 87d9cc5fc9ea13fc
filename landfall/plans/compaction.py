"""Compact the small files that repeated loads leave in a partitioned table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from landfall.functions.numbers import total
from landfall.operators.joins import join_null_safe
from landfall.storage.scratch import materialize
from landfall.storage.table import StoredTable

ROWS_PER_FILE = 2_000_000

# A task sorts all salt buckets that hash to it. With this many tasks per full output file,
# large buckets rarely collide.
_TASKS_PER_FULL_FILE = 8


def count_files_per_partition(table: StoredTable) -> DataFrame:
    """Return ``n_rows`` and ``n_files`` per partition, reading only the file footers."""
    per_file = table.scan().groupBy(*table.partition_by, "_metadata.file_path").count()
    return per_file.groupBy(*table.partition_by).agg(
        F.sum("count").alias("n_rows"), count("*").cast("int").alias("n_files")
    )


def compact_table(table: StoredTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite fragmented partitions into files of about ``rows_per_file`` rows.

    A partition is rewritten only if that at least halves its file count, so a few small files never
    trigger a rewrite of a large partition. Large partitions are salted into one bucket per output
    file and written in parallel. Returns each partition's row count and its file counts before and
    after compaction.
    """
    table.recover()
    partition_cols = table.partition_by
    target_file_count = ceil(col("n_rows") / rows_per_file)
    stats_before = materialize(
        count_files_per_partition(table).withColumn("n_needed", target_file_count)
    )
    fragmented = stats_before.filter(2 * col("n_needed") <= col("n_files"))

    def repartition_with_salt(df: DataFrame) -> DataFrame:
        n_rows = fragmented.agg(total("n_rows")).first()[0]
        min_tasks = math.ceil(_TASKS_PER_FULL_FILE * n_rows / rows_per_file)
        n_tasks = max(table.spark.sparkContext.defaultParallelism, min_tasks)
        salt = pmod(xxhash64(*df.columns), "n_needed")
        joined = join_null_safe(
            df, fragmented.select(*partition_cols, "n_needed"), partition_cols
        )
        return joined.repartition(n_tasks, *partition_cols, salt)

    partitions = table.partitions_of(fragmented)
    df = table.read().filter(table.in_partitions(partitions))
    table.rewrite_partitions(df, partitions, repartition_with_salt)

    files_before = stats_before.select(
        *partition_cols, col("n_files").alias("files_before")
    )
    return join_null_safe(
        count_files_per_partition(table), files_before, partition_cols
    ).select(
        *partition_cols, "n_rows", "files_before", col("n_files").alias("files_after")
    )
