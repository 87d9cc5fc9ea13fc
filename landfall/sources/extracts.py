"""The landing zone for arrival records, with one partition per monthly extract."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when
from pyspark.sql.types import StructType

from landfall.functions.dates import parse_sas_date
from landfall.functions.numbers import floor_to_integer
from landfall.session import temporary_defaults
from landfall.sources.readers import read_raw
from landfall.sources.schemas import ARRIVALS_RAW, schema_of
from landfall.storage import files
from landfall.storage.scratch import new_scratch_path
from landfall.storage.splits import read_with_small_splits
from landfall.storage.table import StoredTable

EXTRACT_KEY = ("file_year", "file_month")

_LANDING_SCHEMA = StructType(
    [*ARRIVALS_RAW.schema, *schema_of(file_year="int", file_month="int")]
)

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# With one open writer per month, a task does not have to buffer and sort its rows before writing.
_LANDING_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class Extract(NamedTuple):
    """One extract in the landing zone. Year or month is ``None`` for a null partition value."""

    file_year: int | None
    file_month: int | None
    path: str
    file_names: Sequence[str]


def extract_key_columns() -> dict[str, Column]:
    """Return the partition column expressions for a raw row's extract year and month."""
    return dict(
        zip(EXTRACT_KEY, (floor_to_integer("i94yr"), floor_to_integer("i94mon")))
    )


def land_extracts(raw_df: DataFrame, landing: str, mode: str = "error") -> None:
    """Write raw rows partitioned by extract, without a shuffle, using the given Spark save mode."""
    landing_table = StoredTable(
        raw_df.sparkSession, landing, _LANDING_SCHEMA, EXTRACT_KEY
    )
    with temporary_defaults(raw_df.sparkSession, _LANDING_DEFAULTS):
        landing_table.write_as_spread(raw_df.withColumns(extract_key_columns()), mode)


def list_extracts(spark: SparkSession, landing: str) -> list[Extract]:
    """List the landed extracts in ascending year and month order, nulls last."""

    def list_partitions(parent: str, column: str) -> list[tuple[int | None, str]]:
        partitions = []
        for name in files.list_child_names(spark, parent):
            prefix, _, value = name.partition("=")
            if prefix == column:
                partition_value = None if value == _NULL_PARTITION else int(value)
                partitions.append((partition_value, files.join(parent, name)))
        return sorted(
            partitions, key=lambda partition: (partition[0] is None, partition[0])
        )

    def list_data_files(directory: str) -> list[str]:
        return [
            name
            for name in files.list_child_names(spark, directory)
            if name[0] not in "._"
        ]

    return [
        Extract(year, month, path, list_data_files(path))
        for year, year_path in list_partitions(landing, "file_year")
        for month, path in list_partitions(year_path, "file_month")
    ]


def read_extracts(spark: SparkSession, landing: str) -> DataFrame:
    """Read all landed extracts, including the partition columns and each row's ``source_file``."""
    pattern = files.join(landing, *(f"{column}=*" for column in EXTRACT_KEY))
    rows = _read_landed_files(
        spark.read, landing, [pattern if list_extracts(spark, landing) else landing]
    )
    return rows.withColumn("source_file", col("_metadata.file_path"))


def read_extracts_with_position(
    spark: SparkSession, landing: str, extracts: Sequence[Extract]
) -> DataFrame:
    """Read the files of ``extracts``, tagging each row with its extract's index as ``position``."""
    year, month = map(col, EXTRACT_KEY)
    positions = (
        when(
            year.eqNullSafe(extract.file_year) & month.eqNullSafe(extract.file_month),
            position,
        )
        for position, extract in enumerate(extracts)
    )
    paths = [
        files.join(extract.path, name)
        for extract in extracts
        for name in extract.file_names
    ]
    rows = read_with_small_splits(
        spark, lambda reader: _read_landed_files(reader, landing, paths)
    )
    return rows.withColumn("position", coalesce(*positions))


def summarize_files(rows: DataFrame) -> DataFrame:
    """Compute row counts and date ranges per landed file, to trace bad data to its source."""
    arrival_date, (year, month) = col("arrival_date"), map(col, EXTRACT_KEY)
    in_month = F.year(arrival_date).eqNullSafe(year) & F.month(arrival_date).eqNullSafe(
        month
    )
    return (
        rows.withColumn("arrival_date", parse_sas_date("arrdate"))
        .groupBy(*EXTRACT_KEY, "source_file")
        .agg(
            count("*").alias("n_rows"),
            F.min(arrival_date).alias("first_arrival"),
            F.max(arrival_date).alias("last_arrival"),
            count_if(arrival_date.isNull()).alias("n_undated"),
            count_if(arrival_date.isNotNull() & ~in_month).alias("n_other_month"),
        )
    )


def summarize_extracts(rows: DataFrame) -> DataFrame:
    """Aggregate the per-file summaries to one row per extract."""
    agg_funcs = {
        "n_rows": F.sum,
        "first_arrival": F.min,
        "last_arrival": F.max,
        "n_undated": F.sum,
        "n_other_month": F.sum,
    }
    by_extract = summarize_files(rows).groupBy(*EXTRACT_KEY)
    return by_extract.agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def read_monthly_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the extracts, then report each one's row count, date range and date anomalies."""
    landing = output or new_scratch_path(spark, "landing")
    land_extracts(read_raw(spark, data_dir, ARRIVALS_RAW), landing)
    return summarize_extracts(read_extracts(spark, landing))


def _read_landed_files(
    reader: DataFrameReader, landing: str, paths: Sequence[str]
) -> DataFrame:
    return reader.schema(_LANDING_SCHEMA).option("basePath", landing).parquet(*paths)
