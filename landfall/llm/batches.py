"""Run vectorized functions over text columns in Spark tasks, in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.llm.corpus import sanitized_text

SLICE_BYTES = 1 << 20

Columns = Mapping[str, Any]


def compute_text_struct(compute: Callable[[pa.Array], Columns], schema: str) -> Column:
    """Apply ``compute`` to ``text`` in an Arrow UDF and return its output as a struct column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.fill_null("")
            for row_slice in slice_by_bytes(texts):
                yield to_record_batch(
                    compute(texts[row_slice]), arrow_schema
                ).to_struct_array()

    return compute_udf(sanitized_text())


def map_text_batches(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each batch slice to any number of rows, replacing null ``text`` with "" first."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null("")
            filled_batch = batch.drop_columns("text").append_column("text", texts)
            for row_slice in slice_by_bytes(texts, slice_bytes):
                yield to_record_batch(compute(filled_batch[row_slice]), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``slice_bytes`` each. An individual text is never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from a mapping of column names to lists, NumPy or Arrow arrays."""
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a NumPy array at ``offsets`` into an Arrow binary array that shares its memory."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
