"""Uniform table access for reports and checks, whether or not a lake has been built."""

from contextlib import AbstractContextManager, nullcontext
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from landfall.model import tables
from landfall.model.arrivals import convert_raw_arrivals
from landfall.model.codes import standardize_domains
from landfall.model.lake import Lake
from landfall.model.tables import Table
from landfall.sources.labels import get_label_table, parse_labels
from landfall.sources.readers import read_raw
from landfall.sources.schemas import ARRIVALS_RAW, LABEL_LINES
from landfall.storage import files
from landfall.storage.scratch import held, materialize


class Star:
    """The tables under ``data_dir``, either read from a built lake or derived from raw data.

    Deriving reruns the cleaning and its shuffle for every report, so it is best for exploring new
    data. Scheduled reports should run on the lake.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._lake = Lake(spark, data_dir)
        self._is_lake = self._lake.exists()

    def rows(self, table: Table) -> DataFrame:
        """Read one of the six tables from the lake, or derive it from raw data."""
        if self._is_lake:
            return self._lake.read(table)
        return table.derive(self.spark, partial(read_raw, self.spark, self.data_dir))

    def reused(self, table: Table) -> AbstractContextManager[DataFrame]:
        """Return a context manager to reuse a table across actions, materializing it if derived."""
        df = self.rows(table)
        return nullcontext(df) if self._is_lake else held(df)

    @cached_property
    def airport(self) -> DataFrame:
        return self.rows(tables.AIRPORT)

    @cached_property
    def country(self) -> DataFrame:
        return self.rows(tables.COUNTRY)

    @cached_property
    def region(self) -> DataFrame:
        return self.rows(tables.REGION)

    @cached_property
    def demographics(self) -> DataFrame:
        return self.rows(tables.DEMOGRAPHICS)

    @cached_property
    def arrivals(self) -> DataFrame:
        return self.rows(tables.ARRIVALS)

    @cached_property
    def arrivals_with_copies(self) -> DataFrame:
        """Arrivals with possible duplicates, for jobs that discard most rows before a shuffle."""
        if self._is_lake:
            return self.arrivals
        return convert_raw_arrivals(read_raw(self.spark, self.data_dir, ARRIVALS_RAW))

    @cached_property
    def calendar(self) -> DataFrame:
        return self.rows(tables.CALENDAR)

    def has_labels(self) -> bool:
        """Return whether the code dictionary exists."""
        if self._is_lake:
            return get_label_table(self.spark, self.data_dir).exists()
        return files.exists(self.spark, LABEL_LINES.path_in(self.data_dir))

    @cached_property
    def labels(self) -> DataFrame:
        """The code dictionary, always file-backed so Spark can use its size to plan broadcasts."""
        if self._is_lake:
            return standardize_domains(
                get_label_table(self.spark, self.data_dir).read()
            )
        lines_df = read_raw(self.spark, self.data_dir, LABEL_LINES)
        return standardize_domains(materialize(parse_labels(lines_df)))
