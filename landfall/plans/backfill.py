"""Incrementally load monthly extracts from the landing zone and publish the arrivals table.

A *load* ingests the unprocessed files of one extract, so a late-arriving file for an old month is
just another load. Each load writes the rows first seen in it to its own directory, and is committed
once it is recorded in the ledger. An uncommitted directory is ignored by readers and overwritten by
the next run, so a run can safely be interrupted at any point.

Deduplicating each extract against all earlier loads would shuffle the table once per month.
Instead, a single pass over a year of extracts finds the first extract that contains each row.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from landfall.model.arrivals import convert_raw_arrivals
from landfall.model.feed import FULL_ARRIVALS
from landfall.model.lake import COMPLETE, STARTED, Lake
from landfall.model.tables import ARRIVALS, PUBLISHED_ARRIVALS
from landfall.operators.changes import find_duplicate_candidates, find_new_rows
from landfall.plans.build import load_table
from landfall.quality.keys import KeyCheck, check_key
from landfall.sources.extracts import (
    EXTRACT_KEY,
    Extract,
    list_extracts,
    read_extracts_with_position,
)
from landfall.sources.schemas import schema_of
from landfall.storage import files
from landfall.storage.scratch import materialize, temporary_steps
from landfall.storage.splits import read_with_small_splits
from landfall.storage.table import StoredTable

EXTRACTS_PER_PASS = 12

LEDGER_SCHEMA = schema_of(
    file_year="int",
    file_month="int",
    n_read="bigint",
    n_added="bigint",
    n_total="bigint",
)


@dataclass(frozen=True)
class Backfill:
    """Manages the loaded rows, load ledger and publish log in a lake's ``backfill`` directory."""

    lake: Lake

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    @property
    def root(self) -> str:
        return self.lake.path("backfill")

    def run(self, landing_dir: str, max_extracts: int | None = None) -> int:
        """Load files not yet in the ledger, in month order, and return the number of extracts.

        ``max_extracts`` caps the run, so a long backfill can be split across short batch windows.
        """
        pending = self._pending(landing_dir)[:max_extracts]
        for extracts in batched(pending, EXTRACTS_PER_PASS):
            with temporary_steps(self.spark):
                self._load(landing_dir, extracts)
        return len(pending)

    def arrivals(self, first_load: int = 0) -> DataFrame:
        """Read the rows of all committed loads from ``first_load`` onwards."""
        load_ids = range(first_load, len(self._records("ledger")))
        if paths := [self._part(load_id).path for load_id in load_ids]:
            return read_with_small_splits(
                self.spark,
                lambda reader: reader.schema(ARRIVALS.schema).parquet(*paths),
            )
        return StoredTable(self.spark, self.root, ARRIVALS.schema).empty()

    def ledger(self) -> DataFrame:
        """Return each extract's read and added row counts, and the total after its last load."""
        loads = self.spark.read.schema(LEDGER_SCHEMA).json(self._records("ledger"))
        sums = (F.sum(name).alias(name) for name in ("n_read", "n_added"))
        return loads.groupBy(*EXTRACT_KEY).agg(*sums, F.max("n_total").alias("n_total"))

    def publish(self, delivery: int | None = None, *, strict: bool = False) -> KeyCheck:
        """Validate the key and append the unpublished loads to the lake's arrivals table.

        New rows get ``delivery`` as their ``first_delivery``; by default it increments from 1.
        Existing rows are skipped, so an interrupted call is safe to retry.
        """
        record_paths = self._records("published")
        last_publish = (
            files.read_record(self.spark, record_paths[-1]) if record_paths else {}
        )
        delivery = last_publish.get("delivery", 0) + 1 if delivery is None else delivery
        n_loads = len(self._records("ledger"))
        status = self.lake.status(ARRIVALS)
        if status == COMPLETE:
            check = self._append(
                self.arrivals(last_publish.get("n_loads", 0)), delivery, strict
            )
        else:
            df = self.arrivals().withColumn("first_delivery", lit(delivery))
            options = {"overwrite": status == STARTED, "strict": strict}
            check = load_table(
                self.lake, PUBLISHED_ARRIVALS, df, from_files=True, **options
            )
        if n_loads != last_publish.get("n_loads"):
            self._add_record(
                "published", delivery=delivery, n_loads=n_loads, **asdict(check)
            )
        return check

    def _append(self, df: DataFrame, delivery: int, strict: bool) -> KeyCheck:
        self.lake.table(FULL_ARRIVALS).recover()
        existing_df = self.lake.read(ARRIVALS)
        with temporary_steps(self.spark):
            new_df = find_new_rows(df, existing_df, ARRIVALS.key, "arrival_date")
            check = check_key(
                existing_df.unionByName(new_df),
                ARRIVALS.name,
                ARRIVALS.key,
                strict=strict,
            )
            output_df = new_df.withColumn("first_delivery", lit(delivery))
            self.lake.table(PUBLISHED_ARRIVALS).write(output_df, "append")
        return check

    def _pending(self, landing_dir: str) -> list[Extract]:
        """Return the extracts that have unprocessed files, each listing only those files."""
        processed = {
            (load["file_year"], load["file_month"], name)
            for load in self._loads()
            for name in load["file_names"]
        }
        pending = []
        for extract in list_extracts(self.spark, landing_dir):
            month = extract.file_year, extract.file_month
            if new_files := [
                name for name in extract.file_names if (*month, name) not in processed
            ]:
                pending.append(extract._replace(file_names=new_files))
        return pending

    def _load(self, landing_dir: str, extracts: Sequence[Extract]) -> None:
        incoming_df = convert_raw_arrivals(
            read_extracts_with_position(self.spark, landing_dir, extracts), "position"
        )
        previous_loads = self._loads()
        load_ids = range(len(previous_loads), len(previous_loads) + len(extracts))
        new_df = self._store(self._first_sightings(incoming_df), load_ids)
        n_read, n_added = (
            dict(df.groupBy("position").count().collect())
            for df in (incoming_df, new_df)
        )
        n_total = sum(load["n_added"] for load in previous_loads)
        for position, extract in enumerate(extracts):
            n_total += n_added.get(position, 0)
            self._add_record(
                "ledger",
                **extract._asdict(),
                n_read=n_read.get(position, 0),
                n_added=n_added.get(position, 0),
                n_total=n_total,
            )

    def _store(self, df: DataFrame, load_ids: range) -> DataFrame:
        """Write each row to the load partition for its ``position``, then read the rows back.

        Partitions left by an interrupted run are cleared first. A load with no rows gets an empty
        partition.
        """
        partitions = [self._part(load_id) for load_id in load_ids]
        for partition in partitions:
            if partition.exists():
                partition.write(partition.empty(), "overwrite")
        base_path = files.join(self.root, "arrivals")
        schema = schema_of(**ARRIVALS.types, load="int")
        table = StoredTable(self.spark, base_path, schema, ("load",), ARRIVALS.sort_by)
        table.write(df.withColumn("load", col("position") + load_ids.start), "append")
        for partition in partitions:
            if not partition.exists():
                partition.write(partition.empty())
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        written_df = reader.parquet(*(partition.path for partition in partitions))
        return written_df.withColumn("position", col("load") - load_ids.start)

    def _first_sightings(self, incoming_df: DataFrame) -> DataFrame:
        """Return the distinct new rows, each with the ``position`` of its first extract."""
        existing_df = self.arrivals()
        if not existing_df.isEmpty():
            # Spark underestimates two columns of a wide file and would broadcast millions of rows.
            keys_df = materialize(incoming_df.select(ARRIVALS.key, "arrival_date"))
            existing_df = find_duplicate_candidates(
                existing_df, keys_df, ARRIVALS.key, "arrival_date"
            )
        return (
            incoming_df.unionByName(existing_df.withColumn("position", lit(-1)))
            .groupBy(*ARRIVALS.schema.names)
            .agg(F.min("position").alias("position"))
            .filter(col("position") >= 0)
        )

    def _loads(self) -> list[dict]:
        return [files.read_record(self.spark, path) for path in self._records("ledger")]

    def _records(self, kind: str) -> list[str]:
        records_dir = files.join(self.root, kind)
        names = files.list_child_names(self.spark, records_dir)
        return [
            files.join(records_dir, name) for name in names if name.endswith(".json")
        ]

    def _add_record(self, kind: str, **record: object) -> None:
        name = f"{len(self._records(kind)):06d}.json"
        files.write_record(self.spark, files.join(self.root, kind, name), record)

    def _part(self, load_id: int) -> StoredTable:
        path = files.join(self.root, "arrivals", f"load={load_id}")
        return StoredTable(self.spark, path, ARRIVALS.schema, sort_by=ARRIVALS.sort_by)


def run_monthly_update(
    lake: Lake, landing_dir: str, delivery: int | None = None
) -> DataFrame:
    """Load and publish new files from the landing zone, and return the arrivals table."""
    backfill = Backfill(lake)
    backfill.run(landing_dir)
    backfill.publish(delivery)
    return lake.read(PUBLISHED_ARRIVALS)
