"""Read SAS7BDAT files in parallel, splitting large files across tasks.

A file consists of a header followed by fixed-size pages. The leading pages hold column metadata,
and rows never span pages. Spark lists the files and splits them into byte ranges, and each task
passes the metadata pages, followed by the pages that start in its range, to the pandas decoder.
"""

import io
import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pandas.io.sas.sas7bdat import SAS7BDATReader
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPLIT_BYTES = 64 * 1024 * 1024
BATCH_ROWS = 20_000

_CASE_INSENSITIVE_GLOB = "*.[sS][aA][sS]7[bB][dD][aA][tT]"

# Header byte offsets of the padding flag and page count. Padding shifts the latter by four bytes.
_PADDING_FLAG, _PAGE_COUNT = 35, 204


def read_sas7bdat(
    spark: SparkSession, path: str, schema: StructType, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all ``.sas7bdat`` files matching a path or glob, raising an error if there are none.

    ``schema`` selects the double and string columns to read, matched case-insensitively. Missing
    numbers and blank strings become null, and SAS's trailing space padding is stripped.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", _CASE_INSENSITIVE_GLOB)
        .load(path)
    )
    start_offsets = sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(split_bytes)
    )
    splits_df = files_df.select("path", explode(start_offsets).alias("start"))
    arrow_schema = to_arrow_schema(schema)

    def decode_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_split(
                    split["path"], split["start"], split_bytes, arrow_schema
                )

    if not (n_splits := splits_df.count()):
        raise FileNotFoundError(f"There is no SAS7BDAT file at {path}")
    return splits_df.repartition(n_splits).mapInArrow(decode_splits, schema)


class _PageDecoder(SAS7BDATReader):
    """A pandas SAS reader that accepts input with fewer rows than the file header declares."""

    def __init__(self, stream: io.IOBase) -> None:
        super().__init__(
            stream, convert_dates=False, convert_text=False, compression=None
        )

    @property
    def page_length(self) -> int:
        return self._page_length

    @property
    def text_encoding(self) -> str:
        return (
            "latin-1"
            if self.inferred_encoding.startswith("unknown")
            else self.inferred_encoding
        )

    def chunks(self, skip_rows: int = 0) -> Iterator[pd.DataFrame]:
        if skip_rows:
            self.read(skip_rows)
        while self._cached_page and not (chunk := self.read(BATCH_ROWS)).empty:
            yield chunk

    def _chunk_to_dataframe(self) -> pd.DataFrame:
        n_rows = self._current_row_in_chunk_index
        self._string_chunk = self._string_chunk[:, :n_rows]
        self._byte_chunk = self._byte_chunk[:, : 8 * n_rows]
        return super()._chunk_to_dataframe()


def _read_split(
    path: str, start: int, length: int, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, file_path = FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), "/:@"))
    with fs.open_input_file(file_path) as file:
        metadata = _PageDecoder(file)
        metadata_bytes = file.read_at(file.tell(), 0)
        if file.size() < _declared_size(metadata_bytes, metadata):
            raise ValueError(f"{path} is shorter than its header says")

        def align_to_page(offset: int) -> int:
            offset = max(offset, len(metadata_bytes))
            return min(
                offset + (len(metadata_bytes) - offset) % metadata.page_length,
                file.size(),
            )

        aligned_start = align_to_page(start)
        aligned_end = align_to_page(start + length)
        page_bytes = file.read_at(aligned_end - aligned_start, aligned_start)

    # The last metadata page may also contain rows. Only the first split should emit them.
    skip_rows = (
        sum(map(len, _PageDecoder(io.BytesIO(metadata_bytes)).chunks())) if start else 0
    )
    for chunk in _PageDecoder(io.BytesIO(metadata_bytes + page_bytes)).chunks(
        skip_rows
    ):
        chunk.columns = chunk.columns.str.lower()
        if missing_cols := [
            name for name in arrow_schema.names if name.lower() not in chunk
        ]:
            raise ValueError(f"{path} lacks the columns {missing_cols}")
        arrays = [
            _to_arrow(chunk[f.name.lower()], f.type, metadata.text_encoding)
            for f in arrow_schema
        ]
        yield pa.record_batch(arrays, schema=arrow_schema)


def _declared_size(header: bytes, metadata: _PageDecoder) -> int:
    offset = _PAGE_COUNT + (4 if header[_PADDING_FLAG] == ord("3") else 0)
    page_count_bytes = header[offset : offset + (8 if metadata.U64 else 4)]
    n_pages = int.from_bytes(
        page_count_bytes, "little" if metadata.byte_order == "<" else "big"
    )
    return metadata.header_length + n_pages * metadata.page_length


def _to_arrow(values: pd.Series, data_type: pa.DataType, encoding: str) -> pa.Array:
    if not pa.types.is_string(data_type):
        return pa.array(values, data_type, from_pandas=True)
    dict_array = pa.array(values, pa.binary(), from_pandas=True).dictionary_encode()
    decoded_values = [
        raw.decode(encoding, "replace") for raw in dict_array.dictionary.to_pylist()
    ]
    return pa.array(decoded_values, data_type).take(dict_array.indices)


# Pickle this module by value so executors need pandas and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
