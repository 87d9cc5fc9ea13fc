"""Utilities for directories, Parquet files and small JSON records on any Hadoop file system."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Disable Hadoop's .crc sidecar files on local and mounted disks. Parquet has its own checksums.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def join(folder: str, *segments: str) -> str:
    """Join path segments onto a local path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_mtime_millis(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in milliseconds, according to the file system's clock."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def parquet_writer(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a Parquet writer partitioned by the ``partition_by`` columns."""
    return (
        rows.write.format("parquet")
        .options(**_NO_CHECKSUM_FILES)
        .partitionBy(*partition_by)
    )


def write_record(spark: SparkSession, path: str, record: Any) -> None:
    """Atomically write a record to a new JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.getParent().suffix(f"/.draft-{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not put {path} in place")


def read_record(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by :func:`write_record`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique working directory and delete it when the context exits successfully.

    The directory is retained on failure so that a later run can recover from its contents.
    """
    path = join(parent, uuid4().hex)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique temporary directory that Hadoop deletes when the application exits."""
    path = join(parent, uuid4().hex)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
