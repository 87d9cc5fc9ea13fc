"""A data lake with one directory per table and a journal that tracks load status."""

from dataclasses import dataclass
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from landfall.model.tables import Table
from landfall.storage import files
from landfall.storage.scratch import new_scratch_path
from landfall.storage.table import StoredTable

STARTED, COMPLETE = "started", "complete"


class IncompleteTableError(RuntimeError):
    """Raised when accessing a table whose load has not completed."""


@dataclass(frozen=True)
class Lake:
    """The tables under ``root``, which may be a local path or an object-store URI."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Self:
        """Return the lake at ``root``, defaulting to a new one in the shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "lake"))

    def exists(self) -> bool:
        """Return whether any load has been started in this lake."""
        return files.exists(self.spark, self.path("_journal"))

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return files.join(self.root, *parts)

    def rejected_lines_folder(self, table: Table) -> str:
        """Return a unique quarantine path for the malformed lines from one load of a table."""
        return self.path("quarantine", f"{table.name}_lines", uuid4().hex)

    def table(self, table: Table) -> StoredTable:
        """Return the stored table regardless of its load status."""
        path = self.path(table.name)
        return StoredTable(
            self.spark, path, table.schema, table.partition_by, table.sort_by
        )

    def complete_table(self, table: Table) -> StoredTable:
        """Return the stored table, or raise if its latest load has not completed."""
        if self.status(table) != COMPLETE:
            raise IncompleteTableError(
                f"{self.path(table.name)} has not been loaded completely"
            )
        return self.table(table)

    def read(self, table: Table) -> DataFrame:
        """Read a fully loaded table."""
        return self.complete_table(table).read()

    def store(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a job's result under the lake root and read it back."""
        table = StoredTable(self.spark, self.path(name), df.schema, partition_by)
        table.write(df)
        return table.read()

    def status(self, table: Table) -> str | None:
        """Return the table's latest journal status, ``started`` or ``complete``, if it has one."""
        entries = self._entries(table)
        return entries[-1].split(".")[1] if entries else None

    def record(self, table: Table, status: str, **details: Any) -> None:
        """Add an entry to the table's append-only journal."""
        filename = f"{len(self._entries(table)):06d}.{status}.json"
        files.write_record(
            self.spark, self.path("_journal", table.name, filename), details
        )

    def _entries(self, table: Table) -> list[str]:
        names = files.list_child_names(self.spark, self.path("_journal", table.name))
        return [name for name in names if name.endswith(".json")]
