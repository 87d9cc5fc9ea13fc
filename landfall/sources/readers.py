"""Read raw sources in any supported file format using their declared schemas."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    get,
    posexplode,
    split,
    trim,
    when,
)

from landfall.sources.lines import is_valid_record, split_fields, unquote
from landfall.sources.sas7bdat import read_sas7bdat
from landfall.sources.schemas import Source, schema_of
from landfall.storage.splits import read_with_small_splits

log = logging.getLogger(__name__)

# RFC 4180: quotes inside quoted fields are doubled, and backslashes and spaces are literal.
CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Spark's CSV parser can misparse doubled quotes when it skips a pruned quoted field.
    "columnPruning": False,
}


class MalformedLinesError(ValueError):
    """Raised when a text file has malformed lines and no quarantine path is provided."""


def read_raw(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source from ``<source>.parquet`` in the raw data directory."""
    return read_source(spark, source, source.path_in(data_dir))


def read_source(
    spark: SparkSession, source: Source, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read a file, directory or glob, using its extension or the source's default format.

    Malformed CSV lines are logged and written to ``quarantine_path``, which must not exist yet.
    Without a quarantine path they raise an error, so lines are never dropped silently.
    """
    extension = path.rstrip("/").rpartition(".")[2].lower()
    match (
        extension if extension in ("parquet", "csv", "sas7bdat") else source.file_format
    ):
        case "parquet":
            return read_with_small_splits(
                spark, lambda reader: reader.schema(source.schema).parquet(path)
            )
        case "sas7bdat":
            return read_sas7bdat(spark, path, source.schema)
        case "csv":
            return _read_csv(spark, source, path, quarantine_path)
        case _:
            return _read_numbered_lines(spark, source, path)


def column_name(header: str) -> str:
    """Convert a header such as ``Foreign-born`` or ``State Code`` to snake_case."""
    return re.sub(r"[ -]+", "_", header.strip()).lower()


def _read_csv(
    spark: SparkSession, source: Source, path: str, quarantine_path: str | None
) -> DataFrame:
    """Read the declared columns by header name, ignoring column order and extra columns."""
    options = {**CSV_DIALECT, "sep": source.separator, "multiLine": source.multi_line}
    headers = spark.read.options(**options).csv(path).columns
    column_names = [column_name(header) for header in headers]
    if missing_cols := [
        name for name in source.schema.names if name not in column_names
    ]:
        raise ValueError(f"{path} lacks the columns {missing_cols} of {source.name}")
    if source.multi_line:
        reader = spark.read.options(**options, enforceSchema=False, mode="FAILFAST")
        df = (
            reader.schema(schema_of(**dict.fromkeys(headers, "string")))
            .csv(path)
            .toDF(*column_names)
        )
    else:
        df = _read_validated_lines(spark, source, path, column_names, quarantine_path)
    return df.select(
        *(col(f.name).try_cast(f.dataType).alias(f.name) for f in source.schema)
    )


def _read_validated_lines(
    spark: SparkSession,
    source: Source,
    path: str,
    column_names: list[str],
    quarantine_path: str | None,
) -> DataFrame:
    """Validate each file's header and lines, then return the declared columns as strings."""
    column_indices = {name: column_names.index(name) for name in source.schema.names}
    line = col("line_text")
    separator = source.separator
    fields = when(
        is_valid_record(line, separator, len(column_names)),
        split_fields(line, separator),
    )
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file", "value AS line_text"
    )
    lines_df = lines_df.filter(trim(line) != "").withColumn("fields", fields)
    is_valid = is_header = col("fields").isNotNull()
    for name, index in column_indices.items():
        header_pattern = name.replace("_", "[ _-]+")
        is_header &= get("fields", index).rlike(rf'(?i)^[\s"]*{header_pattern}[\s"]*$')

    bad_header_file, n_malformed = (
        lines_df.groupBy("file")
        .agg(
            bool_or(is_header).alias("has_header"),
            count_if(~is_valid).alias("n_broken"),
        )
        .selectExpr("min(if(has_header, null, file))", "sum(n_broken)")
        .first()
    )
    if bad_header_file:
        raise ValueError(
            f"{bad_header_file} does not have the header of the other {source.name} files"
        )
    if n_malformed:
        malformed_df = lines_df.filter(~is_valid).drop("fields")
        if quarantine_path is None:
            raise MalformedLinesError(
                f"{path} has {n_malformed} broken lines, such as {malformed_df.first()}"
            )
        malformed_df.write.parquet(quarantine_path)
        log.warning(
            "%s has %d broken lines, which are set aside in %s",
            path,
            n_malformed,
            quarantine_path,
        )
    values = (
        unquote(get("fields", index)).alias(name)
        for name, index in column_indices.items()
    )
    return lines_df.filter(is_valid & ~is_header).select(*values)


def _read_numbered_lines(spark: SparkSession, source: Source, path: str) -> DataFrame:
    """Read a single order-sensitive text file with 1-based line numbers."""
    document_df = spark.read.text(path, wholetext=True)
    lines_df = document_df.select(
        posexplode(split("value", "\n")).alias("index", "text")
    )
    return lines_df.select((col("index") + 1).cast("bigint"), "text").toDF(
        *source.schema.names
    )
