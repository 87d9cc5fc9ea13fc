"""Helpers for reading, joining, sampling and materializing corpus data in multi-step operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

from landfall.session import SQL_DEFAULTS, temporary_defaults
from landfall.storage import files
from landfall.storage.scratch import materialize, new_intermediate_path, temporary_steps

KEY_TYPE = "struct<nameless: boolean, doc_id: long, checksum: long>"

_STEP_SETTINGS = {
    **SQL_DEFAULTS,
    # Shuffle files are no longer needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each text batch sent to Python is held in several copies, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``benchmark`` from a corpus directory."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, since crawled data may contain invalid bytes."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id since they cannot be joined."""
    return docs.select(col("doc_id").cast("long"), sanitized_text()).filter(
        "doc_id IS NOT NULL"
    )


def text_key() -> Column:
    """Build a composite ``key`` from the nullable id and a hash of the text.

    Keys sort by id, with nulls last.
    """
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.isNull(), doc_id, xxhash64("text")).cast(KEY_TYPE).alias("key")


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once per row."""
    temp_col = _unused_column_name(rows)
    with_struct = rows.withColumn(temp_col, struct_col)
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def join_results_by_doc_id(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``doc_id``."""
    result_cols = [name for name in results.columns if name != "doc_id"]
    return docs.drop(*result_cols).join(results, "doc_id", "left")


def join_results_by_text_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join materialized ``results``, which must be unique by ``key``, and drop the key."""
    # Precompute the join key so that text is shuffled only if the caller selects it.
    key = _unused_column_name(docs)
    keyed = docs.drop(*results.drop("key").columns).withColumn(key, text_key())
    return keyed.join(results.withColumnRenamed("key", key), key, "left").drop(key)


def join_summary(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join rows to an aggregate on an integer ``key``, allowing skew join optimization.

    Adaptive query execution only splits skewed partitions in a join between two plain shuffles.
    Joining on the bitwise complement of the key forces a separate shuffle after the aggregate.
    """
    rekeyed = summary.withColumn("_flipped", bitwise_not(key)).drop(key)
    return rows.join(rekeyed, bitwise_not(key) == col("_flipped")).drop("_flipped")


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage, clean up its shuffle files and read it back."""
    with temporary_defaults(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows, path=path)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate outputs."""
    path = new_intermediate_path(spark)
    with temporary_steps(spark):
        return store(build(), path)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by key hash, keeping all rows if they fit the limit."""
    sample_key = uniform(lit("sample"), *keys)
    # Prefilter to keep the sort small regardless of the number of partitions.
    candidates = rows.filter(sample_key < 2 * max_rows / max(rows.count(), 1))
    return candidates.orderBy(sample_key, *keys).limit(max_rows)


def _unused_column_name(rows: DataFrame) -> str:
    return "_" * (1 + max(map(len, rows.columns)))
