"""A Parquet table with Hive-style partitioning and crash-recoverable writes.

Concurrent writers to the same table are not supported.
"""

import secrets
from collections.abc import Callable, Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, lit, regexp_replace
from pyspark.sql.types import StructType

from landfall.parallel import run_in_parallel
from landfall.session import temporary_defaults
from landfall.storage import files
from landfall.storage.splits import read_with_small_splits

# Opening a file can cost more than writing its data, so even small writes are worth parallelizing.
WRITE_DEFAULTS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table defined by its location, schema and layout.

    ``sort_by`` sorts the rows within each file, enabling page skipping for filters on those columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table path exists, even if its data is incomplete."""
        return files.exists(self.spark, self.path)

    def read(self, partition_dir: str | None = None) -> DataFrame:
        """Read the table with its declared column order and types.

        Partitions whose rewrite was interrupted are read from the staged copy. When filtering on
        a single partition, pass ``partition_dir`` to avoid listing the others.
        """
        df = self.scan(partition_dir).select(*self.schema.names)
        for staging_dir in self._unfinished_stages():
            staged_df, partitions = self._open_stage(staging_dir)
            df = df.filter(~self.in_partitions(partitions)).unionByName(staged_df)
        return df

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self.read() if self.exists() else self.empty()

    def scan(self, partition_dir: str | None = None) -> DataFrame:
        """Scan the data files of the table or one partition directly, exposing ``_metadata``.

        The explicit schema prevents type inference on partition values such as ``07``.
        """
        reader = self.spark.read.schema(self.schema)
        if partition_dir is None:
            return reader.parquet(self.path)
        return reader.option("basePath", self.path).parquet(
            files.join(self.path, partition_dir)
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(1).select(*columns).filter(lit(False))

    def write(self, rows: DataFrame, mode: str = "error") -> None:
        """Write rows with the given Spark save mode; ``overwrite`` replaces the whole table.

        Rows are rebalanced by the partition columns. A small partition produces one file, and AQE
        splits a large one across tasks based on its runtime size.
        """
        with temporary_defaults(rows.sparkSession, WRITE_DEFAULTS):
            self.write_as_spread(self._rebalance(rows), mode)

    def write_as_spread(self, rows: DataFrame, mode: str = "error") -> None:
        """Write without a shuffle. Suitable when the rows span only a few table partitions."""
        self._writer(rows).mode(mode).save(self.path)

    def partition_key(self) -> Column:
        """Return a null-safe key that encodes a row's partition values as one hex string."""
        return expr(self._partition_key_sql)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition keys in ``rows``."""
        partitions_df = rows.select(*self.partition_by).distinct()
        return {key for (key,) in partitions_df.select(self.partition_key()).collect()}

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Build a filter on the given partition keys that Spark uses for partition pruning."""
        keys_sql = ", ".join(f"'{key}'" for key in partitions)
        return expr(
            f"{self._partition_key_sql} IN ({keys_sql})" if keys_sql else "false"
        )

    def rewrite_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, which may be derived from those same partitions.

        Spark replaces partitions one at a time, so a crash could lose a partition's only copy. The
        rows are therefore staged first, allowing :meth:`recover` to resume. ``repartition_fn``
        optionally controls how rows are distributed across tasks, and therefore output files.
        """
        if not partitions:
            return
        with files.working_folder(self.spark, self._stages) as staging_dir:
            files.parquet_writer(rows.select(*self.schema.names)).save(
                files.join(staging_dir, "rows")
            )
            files.write_record(
                self.spark,
                files.join(staging_dir, "partitions.json"),
                sorted(partitions),
            )
            self._overwrite(*self._open_stage(staging_dir), repartition_fn)
            files.write_record(self.spark, f"{staging_dir}.done", {})

    def recover(self) -> None:
        """Complete any rewrite interrupted after staging. Call this before modifying the table."""
        for staging_dir in self._unfinished_stages():
            self._overwrite(*self._open_stage(staging_dir))
            files.write_record(self.spark, f"{staging_dir}.done", {})

    @property
    def _partition_key_sql(self) -> str:
        values_sql = ", ".join(f"string(`{name}`)" for name in self.partition_by)
        return f"hex(to_json(array({values_sql})))"

    @property
    def _stages(self) -> str:
        return files.join(self.path, "_staged")

    def _unfinished_stages(self) -> list[str]:
        names = set(files.list_child_names(self.spark, self._stages))
        pending_names = (
            name for name in names if "." not in name and f"{name}.done" not in names
        )
        staging_dirs = (files.join(self._stages, name) for name in pending_names)
        return [
            d
            for d in staging_dirs
            if files.exists(self.spark, files.join(d, "partitions.json"))
        ]

    def _open_stage(self, staging_dir: str) -> tuple[DataFrame, list[str]]:
        path = files.join(staging_dir, "rows")
        staged_df = read_with_small_splits(
            self.spark, lambda reader: reader.schema(self.schema).parquet(path)
        )
        return staged_df, files.read_record(
            self.spark, files.join(staging_dir, "partitions.json")
        )

    def _overwrite(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        writer = self._writer((repartition_fn or self._rebalance)(rows))
        with temporary_defaults(self.spark, WRITE_DEFAULTS):
            writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(
                self.path
            )

        def truncate_partition(partition_path: str) -> None:
            empty_df = self.empty().drop(*self.partition_by)
            files.parquet_writer(empty_df).mode("overwrite").save(partition_path)

        # Dynamic overwrite skips partitions with no replacement rows, so truncate them explicitly.
        if empty_partitions := set(partitions) - self.partitions_of(rows):
            run_in_parallel(
                self.spark, truncate_partition, self._folders_of(empty_partitions)
            )

    def _folders_of(self, partitions: Collection[str]) -> list[str]:
        dir_uri = regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("uri")
        dirs_df = (
            self.scan()
            .filter(self.in_partitions(partitions))
            .select(dir_uri)
            .distinct()
        )
        return [unquote(row.uri) for row in dirs_df.collect()]

    def _rebalance(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = rows.select(*self.schema.names)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return (
            files.parquet_writer(rows, self.partition_by).option(
                "partitionOverwriteMode", "static"
            )
            # With a shared attempt ID, an append would also commit a killed job's task output.
            .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        )
