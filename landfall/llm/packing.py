"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Best-fit decreasing bin packing treats pieces of equal length as interchangeable, so it runs on the
length histogram. The plan's size is bounded by the sequence length, regardless of corpus size.
Each piece is then assigned a planned slot by its rank among pieces of the same length.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    get,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from landfall.llm.batches import (
    Columns,
    to_binary_array,
    map_text_batches,
    sizes_to_offsets,
    concat_ranges,
)
from landfall.llm.corpus import read_table, store, sanitized_text
from landfall.llm.tokens import Encoder, default_tokenizer_file

SEQUENCE_TOKENS = 1024
END_ID = 2

# Larger slices contain more repeated words, but encoding a slice takes roughly 20 times its size
# in memory.
_SLICE_BYTES = 2 << 20
_BLOCKS_PER_PARTITION = 4


class SlotRange(NamedTuple):
    """Slots for ``n_pieces`` pieces of equal length, starting at rank ``first_rank``.

    Consecutive sequences each hold ``per_sequence`` contiguous pieces starting at ``first_offset``.
    """

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    The output columns are only ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.
    ``end_id`` is appended to every document, so a null or empty text yields one single-token piece.
    Documents over ``capacity`` are split so that all pieces but the first are full. ``ids`` holds
    little-endian unsigned 32-bit integers. Duplicate rows and rows with a null id are included.
    """
    encoder = Encoder(tokenizer_file or default_tokenizer_file())
    return map_text_batches(
        docs.select(col("doc_id").cast("long"), sanitized_text()),
        partial(_tokenize_and_split, encoder=encoder, capacity=capacity, end_id=end_id),
        "doc_id long, piece int, start long, length long, ids binary",
        _SLICE_BYTES,
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Apply best-fit decreasing to a length histogram, using runs of identically filled sequences.

    Each length splits at most one run into three and opens at most two new runs, so there are only
    a few runs per possible length.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens")
    runs_by_free_space: dict[int, list[range]] = defaultdict(list)
    plan, n_sequences = [], 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := n_pieces - rank:
            free_space = next(
                (n for n in range(length, capacity) if runs_by_free_space[n]), capacity
            )
            per_sequence = min(free_space // length, remaining)
            if free_space == capacity:
                run = range(n_sequences, n_sequences + remaining // per_sequence)
                n_sequences = run.stop
            else:
                run = runs_by_free_space[free_space].pop()
            filled = run[: remaining // per_sequence]
            unchanged = run[remaining // per_sequence :]
            plan.append(
                SlotRange(
                    length,
                    rank,
                    per_sequence * len(filled),
                    run.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += per_sequence * len(filled)
            runs_by_free_space[free_space - per_sequence * length].append(filled)
            if unchanged:
                runs_by_free_space[free_space].append(unchanged)
    return plan


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add a ``sequence_id`` and a gapless ``offset`` to rows of ``doc_id``, ``piece``, ``length``.

    Pieces of equal length are ranked in hash-partitioned blocks, so no single task sorts all pieces
    of a frequent length. Duplicate rows each get their own slot.
    """
    spark = pieces.sparkSession
    pieces = store(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().collect())
    columns = (
        np.array(plan_slots(histogram, capacity), np.int64)
        .reshape(-1, len(SlotRange._fields))
        .T
    )
    slots = spark.createDataFrame(pa.table(list(columns), SlotRange._fields))

    slot_idx = col("rank") - col("first_rank")
    assignments = _rank_within_length(pieces, histogram).join(
        broadcast(slots), "length"
    )
    assignments = assignments.withColumn("place", slot_idx).filter(
        "place >= 0 AND place < n_pieces"
    )
    return assignments.selectExpr(
        "row.*",
        "first_sequence + place DIV per_sequence AS sequence_id",
        "first_offset + place % per_sequence * length AS offset",
    )


def assemble_sequences(assignments: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = assignments.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def pack_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum of its token ids."""
    pieces = split_into_pieces(read_table(spark, data_dir, "documents"))
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def _tokenize_and_split(
    rows: pa.RecordBatch, encoder: Encoder, capacity: int, end_id: int
) -> Columns:
    ids, offsets = encoder.encode(rows["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    n_full, remainder = np.divmod(np.diff(offsets), capacity)
    row_idx = np.repeat(np.arange(len(rows)), n_full + 1)
    piece_idx = concat_ranges(np.zeros_like(n_full), n_full + 1)
    first_length = (remainder + 1)[row_idx]
    length = np.where(piece_idx == 0, first_length, capacity)
    return {
        "doc_id": rows["doc_id"].take(row_idx),
        "piece": piece_idx,
        "start": first_length + piece_idx * capacity - length,
        "length": length,
        "ids": to_binary_array(ids, sizes_to_offsets(length)),
    }


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each piece as a ``row`` struct with its ``length`` and zero-based ``rank`` per length.

    A few blocks per shuffle partition are allocated to lengths in proportion to their piece counts,
    plus one block per length. This bounds the broadcast block table regardless of input size.
    """
    counts = np.array(
        [histogram.get(length, 0) for length in range(max(histogram, default=0) + 1)]
    )
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = 1 + counts * (_BLOCKS_PER_PARTITION * n_partitions) // max(
        counts.sum(), 1
    )
    block = pmod(xxhash64("doc_id", "piece"), get(lit(n_blocks), "length")).alias(
        "block"
    )
    salted = pieces.select(struct("*").alias("row"), "length", block)
    offset_window = Window.partitionBy("length").orderBy("block")
    blocks = salted.groupBy("length", "block").count()
    blocks = broadcast(
        blocks.withColumn("before", F.sum("count").over(offset_window) - col("count"))
    )
    rank_window = Window.partitionBy("length", "block").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("before") + row_number().over(rank_window) - 1
    return salted.join(blocks, ["length", "block"]).select(
        "row", "length", rank.alias("rank")
    )
