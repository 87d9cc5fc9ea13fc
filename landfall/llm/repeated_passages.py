"""Remove every passage that occurs more than once in a corpus.

Recompression assigns each word window an anchor, a high-level symbol shared by all identical
windows. Spark counts the anchors, which are roughly a tenth as numerous as the windows. If an
anchor is unique, so are all its windows. The remaining candidates are verified by counting 96-bit
fingerprints of their full word sequences.

Both aggregations look only for *unique* keys, whose single location is carried through the
aggregation. Counts are therefore never joined back on their key, which avoids skew: a passage
found in a third of all documents costs one row per task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)

from landfall.llm.batches import Columns, coverage_mask, map_text_batches
from landfall.llm.corpus import read_table, store, sanitized_text
from landfall.llm.recompression import find_anchors
from landfall.llm.words import Words, combine, window_hashes

WINDOW_WORDS = 35
ANCHOR_WORDS = 6

# A span of consecutive windows is packed into one long: first start (high bits), count (low bits).
_SPAN_BITS = 32
# The checksum prevents a span from being applied to a different text with the same id.
_DOC_KEY_COLUMNS = ["owner", "checksum"]
_LOCATION_SCHEMA = "owner long, checksum int, stretch long"


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Return only ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for each input row.

    A word is removed if it lies in a window of ``width`` words that also occurs elsewhere in the
    input, including in the same document. All occurrences are removed, so no tie-breaking is
    needed. The remaining text keeps its line breaks and spacing. ``anchor_words`` affects
    performance only, never the result.

    Null text has no words. Duplicate rows count as repeats of each other. Different texts with the
    same id, or a null id, are treated as separate documents.
    """
    rows = docs.select(col("doc_id").cast("long"), sanitized_text())
    doc_key = coalesce("doc_id", xxhash64("text"))
    rows = rows.withColumns({"owner": doc_key, "checksum": F.hash("text")})
    anchor_fn = partial(_anchor_windows, width=width, anchor_words=anchor_words)
    anchors = map_text_batches(rows, anchor_fn, f"symbol long, {_LOCATION_SCHEMA}")
    unique_by_anchor = store(_find_unique_spans(anchors, "symbol"))

    # Both consumers of this DataFrame reuse the same shuffle of the texts.
    annotated = rows.join(
        unique_by_anchor.hint("shuffle_hash"), _DOC_KEY_COLUMNS, "left"
    )
    fingerprint_fn = partial(_fingerprint_windows, width=width)
    candidates = map_text_batches(
        annotated, fingerprint_fn, f"high long, low int, {_LOCATION_SCHEMA}"
    )
    verified = _find_unique_spans(candidates, "high", "low").withColumnRenamed(
        "single", "verified"
    )
    unique_spans = flatten(array_compact(array("single", "verified"))).alias("single")
    return map_text_batches(
        annotated.join(verified.hint("shuffle_hash"), _DOC_KEY_COLUMNS, "left").select(
            *rows.columns, unique_spans
        ),
        partial(_remove_repeated_windows, width=width),
        "doc_id long, n_words long, n_removed long, kept_text string",
    )


def repeated_passage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def _find_unique_spans(spans: DataFrame, *key_cols: str) -> DataFrame:
    """Collect each document's spans with a globally unique key into the ``single`` column."""
    location_aggs = (F.min(name).alias(name) for name in (*_DOC_KEY_COLUMNS, "stretch"))
    key_counts = spans.groupBy(*key_cols).agg(count("*").alias("n"), *location_aggs)
    # A document's spans are spread across partitions, so map-side aggregation would not help.
    unique_spans = (
        key_counts.filter("n = 1")
        .select(*_DOC_KEY_COLUMNS, "stretch")
        .repartition(*_DOC_KEY_COLUMNS)
    )
    return unique_spans.groupBy(*_DOC_KEY_COLUMNS).agg(
        collect_list("stretch").alias("single")
    )


def _anchor_windows(rows: pa.RecordBatch, width: int, anchor_words: int) -> Columns:
    words = Words(rows["text"])
    starts = words.window_starts(width)
    symbol_ids, positions = find_anchors(words.hashes(), starts, width, anchor_words)
    run_starts = np.flatnonzero(np.diff(positions, prepend=-2))
    sizes = np.diff(run_starts, append=len(positions))
    run_starts, sizes = (
        run_starts[positions[run_starts] >= 0],
        sizes[positions[run_starts] >= 0],
    )
    return {
        "symbol": symbol_ids[run_starts].view(np.int64),
        **_locate_windows(rows, words, starts[run_starts], sizes),
    }


def _fingerprint_windows(rows: pa.RecordBatch, width: int) -> Columns:
    words = Words(rows["text"])
    starts = _find_candidate_windows(rows, words, width)
    hashes = words.hashes()
    high, low = (window_hashes(combine(hashes, seed), width)[starts] for seed in (1, 2))
    return {
        "high": high.view(np.int64),
        "low": low.astype("i4"),
        **_locate_windows(rows, words, starts),
    }


def _remove_repeated_windows(rows: pa.RecordBatch, width: int) -> Columns:
    words = Words(rows["text"])
    starts = _find_candidate_windows(rows, words, width)
    is_removed = coverage_mask(starts, starts + width, len(words))
    return {
        "doc_id": rows["doc_id"],
        "n_words": words.counts,
        "n_removed": words.sum_by_text(is_removed),
        "kept_text": words.texts_without(is_removed),
    }


def _locate_windows(
    rows: pa.RecordBatch, words: Words, starts: np.ndarray, sizes: np.ndarray | int = 1
) -> Columns:
    """Return the document key and packed span for each run of ``sizes`` windows at ``starts``."""
    row_ids = words.owners()[starts]
    relative_starts = starts - words.first[row_ids]
    packed_spans = relative_starts << _SPAN_BITS | sizes
    return {
        **{name: rows[name].take(row_ids) for name in _DOC_KEY_COLUMNS},
        "stretch": packed_spans,
    }


def _find_candidate_windows(
    rows: pa.RecordBatch, words: Words, width: int
) -> np.ndarray:
    """Return the start positions of windows outside the spans known to be unique."""
    span_starts, sizes = np.divmod(rows["single"].flatten().to_numpy(), 1 << _SPAN_BITS)
    n_spans = pc.list_value_length(rows["single"]).fill_null(0).to_numpy()
    span_starts += np.repeat(words.first[:-1], n_spans)
    starts = words.window_starts(width)
    return starts[~coverage_mask(span_starts, span_starts + sizes, len(words))[starts]]
