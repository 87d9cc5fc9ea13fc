"""Incrementally updated aggregates, backed by a ledger of the contributing entries.

Write volume scales with the batch size, not the size of the history. The ledger tracks what has
already been counted, replacing a streaming state store.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year
from pyspark.sql.types import StructType

from landfall.functions.numbers import null_to_zero
from landfall.sources.schemas import schema_of
from landfall.storage import files
from landfall.storage.scratch import materialize, temporary_steps
from landfall.storage.table import StoredTable

# Takes a batch's entries and the previously committed entries, and returns the entries to apply.
Reconcile = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class IncrementalAggregate:
    """Sums of ``figures`` by ``group``, stored in ``root/counts`` with entries in ``root/ledger``.

    ``group`` (the grouping columns) and ``details`` (an entry's other columns) map names to SQL
    types. The first grouping column must be a date; the counts are partitioned by its year.
    ``sort_by`` sorts rows within ledger files. An entry whose first measure in ``figures`` is
    negative is a reversal, which updates the counts but is not written to the ledger.

    Each aggregate row stores the ID of the last batch that updated it in ``delivery``. A batch is
    committed once its ID appears in the counts, so at least one of its groups must remain nonzero.
    Until then, its ledger partition is ignored and the next run overwrites it. This prevents
    double counting no matter where a run fails.
    """

    spark: SparkSession
    root: str
    group: Mapping[str, str]
    figures: Sequence[str]
    details: Mapping[str, str]
    sort_by: tuple[str, ...] = ()

    def counts(self) -> DataFrame:
        """Return the totals for each group. Groups whose totals are all zero are omitted."""
        return self._counts.read_or_empty().select(*self.group, *self.figures)

    def next_number(self) -> int:
        """Return the last committed batch ID plus one, or 0 if no batch has been committed."""
        if not self._counts.exists():
            return 0
        return self._counts.read().agg(null_to_zero(F.max("delivery") + 1)).first()[0]

    def posted(self, before_batch_id: int) -> DataFrame:
        """Return the ledger entries of batches with an ID lower than ``before_batch_id``."""
        return (
            self._ledger.read_or_empty()
            .filter(col("delivery") < before_batch_id)
            .drop("delivery")
        )

    def post(
        self, entries_df: DataFrame, reconcile: Reconcile, batch_id: int | None = None
    ) -> None:
        """Apply a batch, skipping it if ``batch_id`` is at or below the last committed ID."""
        next_batch_id = self.next_number()
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id < next_batch_id:
            return
        path = files.join(self._ledger.path, f"delivery={batch_id}")
        partition = StoredTable(
            self.spark, path, self._schema(**self.details), sort_by=self.sort_by
        )
        with temporary_steps(self.spark):
            if next_batch_id:
                entries_df = materialize(
                    reconcile(materialize(entries_df), self.posted(next_batch_id))
                )
            partition.write(entries_df.filter(col(self.figures[0]) >= 0), "overwrite")
            self._add(
                (entries_df if next_batch_id else partition.read()).withColumn(
                    "delivery", lit(batch_id)
                )
            )

    def _add(self, entries_df: DataFrame) -> None:
        counts_table = self._counts
        counts_table.recover()
        date_col, *_ = self.group
        changes_df = entries_df.withColumn("year", year(date_col)).select(
            *counts_table.schema.names
        )
        affected_partitions = counts_table.partitions_of(changes_df)
        sum_exprs = (F.sum(name).alias(name) for name in self.figures)
        updated_df = (
            counts_table.read_or_empty()
            .filter(counts_table.in_partitions(affected_partitions))
            .unionByName(changes_df)
            .groupBy(*self.group, "year")
            .agg(*sum_exprs, F.max("delivery").alias("delivery"))
            .filter(" OR ".join(f"{name} != 0" for name in self.figures))
        )
        counts_table.rewrite_partitions(updated_df, affected_partitions)

    @property
    def _ledger(self) -> StoredTable:
        schema = self._schema(**self.details, delivery="int")
        return StoredTable(
            self.spark, files.join(self.root, "ledger"), schema, ("delivery",)
        )

    @property
    def _counts(self) -> StoredTable:
        schema = self._schema(delivery="int", year="int")
        return StoredTable(
            self.spark, files.join(self.root, "counts"), schema, ("year",)
        )

    def _schema(self, **extra_cols: str) -> StructType:
        return schema_of(
            **{**self.group, **dict.fromkeys(self.figures, "bigint"), **extra_cols}
        )
