"""Exports for downstream systems: delimited files with a manifest, and sorted Parquet files."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regexp_extract
from pyspark.sql.types import StructType

from landfall.functions.numbers import null_to_zero, total
from landfall.functions.rows import row_hash
from landfall.sources.readers import CSV_DIALECT
from landfall.storage import files

# Cap the file size: values may contain line breaks, so the files are not splittable.
ROWS_PER_TEXT_FILE = 1_000_000

_DIALECT = {**CSV_DIALECT, "lineSep": "\n"}


class TableStats(NamedTuple):
    """Table summary statistics. ``checksum`` is an order-independent sum of 64-bit row hashes."""

    n_rows: int
    n_null_cells: int
    n_text_chars: int
    checksum: int


def write_delimited(rows: DataFrame, path: str, separator: str = ",") -> None:
    """Write delimited files with a header, encoding nulls as empty fields."""
    writer = rows.write.options(
        **_DIALECT, sep=separator, maxRecordsPerFile=ROWS_PER_TEXT_FILE
    )
    writer.csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read files written by :func:`write_delimited`, failing on any type mismatch."""
    reader = spark.read.options(
        **_DIALECT, sep=separator, multiLine=True, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)


def measure(rows: DataFrame) -> TableStats:
    """Compute counts and a checksum in one scan, to compare table copies without a shuffle."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    null_count_sql = " + ".join(f"int(`{name}` IS NULL)" for name in rows.columns)
    char_count_sql = " + ".join(
        ["0L", *(f"coalesce(length(`{name}`), 0)" for name in string_cols)]
    )
    hashes = row_hash(rows.columns).cast("decimal(38)")
    totals_df = rows.agg(
        count("*"),
        total(expr(null_count_sql)),
        total(expr(char_count_sql)),
        total(hashes),
    )
    return TableStats(*map(int, totals_df.first()))


def write_sorted(rows: DataFrame, path: str, sort_cols: Sequence[str]) -> None:
    """Write Parquet files globally sorted by ``sort_cols``, with file names in the same order.

    The remaining columns act as tiebreakers, so Spark can split a skewed sort key across tasks.
    """
    tiebreaker_cols = (name for name in rows.columns if name not in sort_cols)
    files.parquet_writer(rows.orderBy(*sort_cols, *tiebreaker_cols)).save(path)


def read_with_row_numbers(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read sorted files and add a 1-based ``position`` column without re-sorting.

    The position is the row number within a file plus the row count of all preceding files. Only
    the per-file counts are processed in a single task.
    """
    df = (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(
            "*", "_metadata.file_name AS _file", "_metadata.row_index + 1 AS position"
        )
    )
    part_number = regexp_extract("_file", r"\Apart-([0-9]+)", 1).cast("int")
    preceding_window = Window.orderBy(part_number, "_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = df.groupBy("_file").count()
    offsets_df = offsets_df.select(
        "_file", null_to_zero(F.sum("count").over(preceding_window)).alias("_offset")
    )
    position = (col("position") + col("_offset")).alias("position")
    return df.join(offsets_df, "_file").select(position, *schema.names)
