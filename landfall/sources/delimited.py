"""Strict parsers for the yearly airport and city files. Malformed lines are quarantined."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, left, length, lit, replace, url_decode, when
from pyspark.sql.types import StructField, StructType

from landfall.functions.numbers import parse_double, parse_int
from landfall.sources import schemas
from landfall.sources.lines import is_valid_record, split_fields, unquote
from landfall.sources.readers import read_raw
from landfall.storage.scratch import new_scratch_path

_PARSERS = {"int": parse_int, "double": parse_double}
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class DelimitedFormat:
    """The schema and field separator of a delimited file format."""

    schema: StructType
    separator: str

    def read_files(self, spark: SparkSession, path: str, quarantine: str) -> DataFrame:
        """Parse the text files at a path or glob. Headers are detected by matching column names."""
        lines = spark.read.text(path, lineSep="\n").select(
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))),
            "value",
        )
        lines = _strip_carriage_return(lines.toDF("file_name", "line_text"))
        return self._parse(lines, self._names_the_fields(), quarantine)

    def read_lines(self, lines: DataFrame, quarantine: str) -> DataFrame:
        """Parse rows of ``file_name``, ``line_no`` and ``line_text``; line 1 is the header."""
        return self._parse(
            _strip_carriage_return(lines), col("line_no") == 1, quarantine
        )

    def _parse(self, lines: DataFrame, is_header: Column, quarantine: str) -> DataFrame:
        """Write malformed lines and unexpected headers to ``quarantine``; return valid records."""
        text = col("line_text")
        is_valid = is_valid_record(text, self.separator, len(self.schema))
        reason = when(
            is_header, when(~self._names_the_fields(), "unexpected_header")
        ).when((text != "") & ~is_valid, "broken_line")
        lines.withColumn("reason", reason).dropna(subset="reason").write.parquet(
            quarantine
        )

        fields = split_fields(text, self.separator).alias("fields")
        records = lines.filter(~is_header & is_valid).select("file_name", fields)
        string_cols = (
            unquote(get("fields", i)).alias(name)
            for i, name in enumerate(self.schema.names)
        )
        return records.select("file_name", *string_cols).select(
            "file_name", *cast_columns(self.schema)
        )

    def _names_the_fields(self) -> Column:
        """Check whether a line matches the expected header.

        Matching is case-insensitive and accepts spaces or hyphens in place of underscores.
        """
        name_patterns = (
            '"?' + name.replace("_", "[ _-]") + '"?' for name in self.schema.names
        )
        header_pattern = re.escape(self.separator).join(name_patterns)
        return col("line_text").rlike(rf"(?i)\A{_BYTE_ORDER_MARK}?{header_pattern}\z")


AIRPORT_FORMAT = DelimitedFormat(schemas.AIRPORT_FIELDS, schemas.AIRPORTS_RAW.separator)
CITY_FORMAT = DelimitedFormat(schemas.CITY_FIELDS, schemas.DEMOGRAPHICS_RAW.separator)


def cast_columns(schema: StructType) -> list[Column]:
    """Cast string columns to the schema's types; unparseable numbers become null."""
    return [_cast_column(field).alias(field.name) for field in schema]


def read_airport_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the new airport files, quarantining malformed lines under ``output``."""
    lines = read_raw(spark, data_dir, schemas.AIRPORT_LINES)
    return AIRPORT_FORMAT.read_lines(
        lines, output or new_scratch_path(spark, "quarantine")
    )


def read_demographics_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the new city files, quarantining malformed lines under ``output``."""
    lines = read_raw(spark, data_dir, schemas.DEMOGRAPHICS_LINES)
    return CITY_FORMAT.read_lines(
        lines, output or new_scratch_path(spark, "quarantine")
    )


def _cast_column(field: StructField) -> Column:
    parse = _PARSERS.get(field.dataType.simpleString())
    return parse(col(field.name)) if parse else col(field.name)


def _strip_carriage_return(lines: DataFrame) -> DataFrame:
    text = col("line_text")
    stripped = left(text, length(text) - 1)
    return lines.withColumn(
        "line_text", when(text.endswith("\r"), stripped).otherwise(text)
    )
