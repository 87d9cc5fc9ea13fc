"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from landfall.storage import files

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)
# Maps each shared directory used so far to this run's subdirectory for intermediate results.
_run_folders: dict[str, str] = {}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with no separate executors."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return files.join(get_shared_folder(spark), f"{prefix}-{uuid4().hex}")


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result.

    It is scoped to the innermost :func:`temporary_steps` context, or otherwise to the application.
    """
    step_dir = _step_folder.get()
    if step_dir is None:
        shared_dir = get_shared_folder(spark)
        if shared_dir not in _run_folders:
            _run_folders[shared_dir] = files.create_temp_folder(spark, shared_dir)
        step_dir = _run_folders[shared_dir]
    return files.join(step_dir, f"step-{uuid4().hex}")


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), path: str | None = None
) -> DataFrame:
    """Write a DataFrame to the shared directory, or to a new ``path``, and read it back.

    This truncates the lineage and gives the planner an accurate size. The result is broadcast in
    joins only if that size is below ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides
    are plain shuffles, which is the plan shape that AQE's skew join optimization requires.
    """
    spark = rows.sparkSession
    path = path or new_intermediate_path(spark)
    files.parquet_writer(rows, partition_by).save(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Scope materialized results to a temporary directory that is deleted on successful exit.

    DataFrames derived from those results must be written or consumed inside the context.
    """
    with files.working_folder(spark, get_shared_folder(spark)) as step_dir:
        token = _step_folder.set(step_dir)
        try:
            yield
        finally:
            _step_folder.reset(token)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for reuse across actions, deleting its files on successful exit."""
    with files.working_folder(
        rows.sparkSession, get_shared_folder(rows.sparkSession)
    ) as temp_dir:
        yield materialize(rows, path=files.join(temp_dir, "rows"))
