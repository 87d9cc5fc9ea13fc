"""Read a landing folder as a stream and process all available data."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from landfall.session import temporary_defaults
from landfall.sources.schemas import Source
from landfall.storage import files
from landfall.storage.scratch import is_local_mode, temporary_steps

Sink = Callable[[DataFrame, int], None]

MAX_BYTES_PER_BATCH = 256 * 1024**3

# State never expires, so use RocksDB to keep it on executor disks instead of the JVM heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(spark: SparkSession, source: Source, landing: str) -> DataFrame:
    """Stream Parquet files recursively from ``landing`` using the source's declared schema."""
    reader = spark.readStream.schema(source.schema)
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": MAX_BYTES_PER_BATCH,
        # By default Spark silently skips files over a week older than the newest it has seen.
        "maxFileAge": "36500d",
    }
    return reader.options(**options).parquet(landing)


def catch_up(stream: DataFrame, sink: Sink, output: str, job_name: str) -> None:
    """Pass each available micro-batch (updated rows, for an aggregation) to ``sink``, then stop.

    Progress and state are checkpointed under ``output``. An interrupted batch is retried on the
    next run with the same batch ID, so ``sink`` must be idempotent.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The stream's session may have adaptive query execution disabled, but the sinks need it to
        # split skewed keys and partitions. A global temp view exposes the batch to the caller's
        # session.
        view_name = f"batch_{uuid4().hex}"
        batch_df.createGlobalTempView(view_name)
        try:
            with temporary_steps(spark):
                sink(spark.table(f"global_temp.{view_name}"), batch_id)
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", files.join(output, "checkpoints", job_name))
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
    )
    with temporary_defaults(spark, _state_defaults(spark)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, with one shuffle partition per core in local mode.

    Each shuffle partition has its own state store, and the default of 200 overloads one machine.
    """
    if not is_local_mode(spark):
        return STATE_DEFAULTS
    cores = spark.sparkContext.defaultParallelism
    return {**STATE_DEFAULTS, "spark.sql.shuffle.partitions": str(cores)}
