"""Helpers to inject faults into a job and inspect the files it leaves on disk."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopped_at(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Inject a crash just before the nth call of a function and assert that the block raises."""
    original = getattr(owner, function)
    call_counter = count(1)

    def crash_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(owner, function, crash_on_nth_call)
        yield


def crash_before_write(write_number: int):
    """Inject a crash just before the nth Spark write and assert that the block raises."""
    return stopped_at(DataFrameWriter, "save", write_number)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle outputs and cached blocks to simulate losing the only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def list_data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of the Parquet files that Spark would read under ``folder``."""
    paths = (path.relative_to(folder) for path in Path(folder).rglob("*.parquet"))
    return {
        str(path) for path in paths if not any(part[0] in "._" for part in path.parts)
    }
