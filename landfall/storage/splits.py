"""Parquet scans with a bounded split size, regardless of input size.

Records of codes and dates expand to about 20 times their Parquet size in memory. With Spark's
default 128 MB splits, a task that groups or sorts full rows would use gigabytes or spill to disk.
"""

import re
from collections.abc import Callable
from contextlib import suppress
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

MAX_SPLIT_BYTES = 16 * 1024**2

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Return the plain file scan built by ``read_fn``, with splits capped at ``MAX_SPLIT_BYTES``.

    Spark has no read option for this and never splits a row group. A scan takes its split size
    from the session that defined it, so large scans are defined in a separate session and then
    rebound to the caller's. This leaves the caller's config and other scans unaffected.
    """
    df = read_fn(spark.read)
    split_bytes = min(
        _get_relation(df).sizeInBytes(),
        _parse_byte_size(spark.conf.get(_SPLIT_SETTING)),
    )
    if split_bytes <= MAX_SPLIT_BYTES:
        return df
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # A reused session may list application-level configs, which cannot be set per session.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    scan_session.conf.set(_SPLIT_SETTING, MAX_SPLIT_BYTES)
    jdf = spark._jsparkSession.baseRelationToDataFrame(
        _get_relation(read_fn(scan_session.read))
    )
    return DataFrame(jdf, spark)


def get_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of a DataFrame's inputs, excluding those of unknown size."""
    default_size = _parse_byte_size(
        df.sparkSession.conf.get("spark.sql.defaultSizeInBytes")
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(size for size in sizes if size != default_size)


def _get_relation(scan_df: DataFrame) -> Any:
    return scan_df._jdf.queryExecution().analyzed().relation()


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``4096``, ``512k`` or ``1GB``, into bytes."""
    number, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
