"""Filter out repetitive and incompressible text by its Zstandard compression ratio.

The ratio of compressed to original size decreases slowly with length for prose. A much lower ratio
indicates repetition, and a much higher one noise or encoded data. Fixed-size chunks are checked as
well as the full text, because a repetitive half and a noisy half average out to a normal ratio.
The normal range is fitted to a histogram of the corpus's own ratios. No text is shuffled.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from landfall.llm.batches import (
    Columns,
    coverage_mask,
    map_text_batches,
    compute_text_struct,
)
from landfall.llm.corpus import read_table, store, sanitized_text, with_struct_fields
from landfall.llm.words import Words, combine, window_hashes
from landfall.storage.scratch import temporary_steps

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5

# (size in bytes, min ratio, max ratio) for prose at compression level 3.
# These wide limits are the fallback for sizes with too few documents to fit a band.
PROSE_LIMITS = (
    (16, 0.70, 2.00),
    (64, 0.60, 1.30),
    (128, 0.50, 1.12),
    (256, 0.42, 0.97),
    (512, 0.36, 0.84),
    (1024, 0.31, 0.75),
    (2048, 0.27, 0.71),
    (4096, 0.24, 0.68),
    (16384, 0.21, 0.64),
    (131072, 0.17, 0.60),
)

_BINS_PER_DOUBLING = 2
_RATIO_STEPS = 2048
# Sentinel bin shared by all chunks. Full texts are binned by size.
_CHUNK_BIN = -1
# Scales the median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_SCALE = 1.4826
# Very short texts hardly vary in ratio, but one repeated word saves about this many bytes.
_MIN_SPREAD_BYTES = 4

_HISTOGRAM_SCHEMA = "family long, size_bin int, step int, weight double"
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    ratio double, min_ratio double, max_ratio double,
    n_chunks long, n_low_chunks long, n_high_chunks long
"""


@dataclass(frozen=True)
class QualityBands:
    """Quality thresholds that a document must satisfy.

    Bounds are interpolated in log size between the entries of ``limits`` and clamped outside them.
    ``max_odd_chunks`` is the maximum fraction of a document's chunks that may fall outside
    ``chunk_limits``, which defaults to the band for ``chunk_bytes``.
    """

    limits: tuple[tuple[int, float, float], ...] = PROSE_LIMITS
    level: int = 3
    chunk_bytes: int = 2048
    max_odd_chunks: float = 0.3
    min_words: int = 10
    max_repeat_percent: int = 20
    chunk_limits: tuple[float, float] | None = None

    def band(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed ratio for texts of the given sizes."""
        sizes, lows, highs = np.array(self.limits).T
        log_size = np.log(np.maximum(n_bytes, 1))
        return np.interp(log_size, np.log(sizes), lows), np.interp(
            log_size, np.log(sizes), highs
        )

    def chunk_band(self) -> tuple[float, float]:
        """Return the minimum and maximum allowed ratio for a chunk."""
        return self.chunk_limits or tuple(map(float, self.band(self.chunk_bytes)))


def fit_bands(
    docs: DataFrame,
    bands: QualityBands = QualityBands(),
    sigmas_below: float = 3.5,
    sigmas_above: float = 7.0,
    min_documents: int = 30,
) -> QualityBands:
    """Return ``bands`` with limits fitted to all documents that pass its word-level checks.

    Each size band, and the chunk band, extends ``sigmas_below`` and ``sigmas_above`` from the
    median ratio. Sigma is estimated from the median absolute deviation, so most texts in a bin must
    be prose. The upper tolerance is wider because names, numbers and accents raise the ratio of
    good text. Bins with fewer than ``min_documents`` keep their existing limits.

    A document's chunks have a total weight of one. Documents with the same MinHash over five-word
    windows, size bin and ratio are deduplicated, so that mass duplicates do not skew the limits.
    """
    binned = map_text_batches(
        docs.select(sanitized_text()),
        partial(_compute_ratio_bins, bands=bands),
        _HISTOGRAM_SCHEMA,
    )
    deduped = binned.groupBy("family", "size_bin", "step").agg(
        F.max("weight").alias("weight")
    )
    # Sum as decimals so the result does not depend on row order.
    total = F.sum(col("weight").cast("decimal(13, 12)")).cast("double").alias("weight")
    with temporary_steps(docs.sparkSession):
        histogram = (
            store(deduped.groupBy("size_bin", "step").agg(total))
            .toArrow()
            .sort_by("step")
        )
    size_bins, ratio_bins, weights = (column.to_numpy() for column in histogram.columns)

    def fit_limits(size_bin: int, size: int, fallback: tuple) -> tuple[float, float]:
        ratios = ratio_bins[size_bins == size_bin] / _RATIO_STEPS
        counts = weights[size_bins == size_bin]
        if round(counts.sum()) < max(min_documents, 1):
            return tuple(map(float, fallback))
        median = _weighted_median(ratios, counts)
        sigma = max(
            _MAD_SCALE * _weighted_median(abs(ratios - median), counts),
            _MIN_SPREAD_BYTES / size,
        )
        return median - sigmas_below * sigma, median + sigmas_above * sigma

    # Cover sizes from 8 bytes up to Spark's maximum string length.
    all_bins = range(3 * _BINS_PER_DOUBLING, 31 * _BINS_PER_DOUBLING)
    centers = {n: round(2 ** ((n + 0.5) / _BINS_PER_DOUBLING)) for n in all_bins}
    limits = tuple(
        (size, *fit_limits(n, size, bands.band(size))) for n, size in centers.items()
    )
    chunk_limits = fit_limits(_CHUNK_BIN, bands.chunk_bytes, bands.chunk_band())
    return replace(bands, limits=limits, chunk_limits=chunk_limits)


def judge_compression(docs: DataFrame, bands: QualityBands | None = None) -> DataFrame:
    """Add word counts, compression metrics, a ``kept`` flag and the rejection ``reason``.

    ``base_failed`` flags texts with too few words, including null and empty texts, or with too many
    words in repeated five-word windows. The rest are checked against their bands, with inclusive
    bounds. An empty text has a ratio of 1. Duplicate rows are evaluated independently.
    If ``bands`` is omitted, it is first fitted to ``docs``, which requires an extra scan.
    """
    bands = bands or fit_bands(docs)
    with_metrics = with_struct_fields(
        docs,
        compute_text_struct(
            partial(_compute_text_metrics, bands=bands), _METRICS_SCHEMA
        ),
    )
    n_words, ratio = col("n_words"), col("ratio")
    too_short = n_words < bands.min_words
    too_many_repeats = 100 * col("n_repeat_words") > bands.max_repeat_percent * n_words
    n_outlier_chunks = col("n_low_chunks") + col("n_high_chunks")
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(ratio < col("min_ratio"), "repetitive")
        .when(ratio > col("max_ratio"), "incompressible")
        .when(n_outlier_chunks > bands.max_odd_chunks * col("n_chunks"), "odd_chunks")
    )
    return with_metrics.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def evaluate_compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratio and quality check results."""
    return judge_compression(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "reason",
            "ratio",
            "n_chunks",
            "n_low_chunks",
            "n_high_chunks",
        ),
    )


def _compute_text_metrics(texts: pa.Array, bands: QualityBands) -> Columns:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    n_bytes = pc.binary_length(texts).to_numpy()
    words = Words(texts)
    n_spaces = n_bytes - words.sum_by_text(words.ends - words.starts)
    text_ratios, chunk_ratios = _compute_compression_ratios(encoded, bands)
    chunk_low, chunk_high = bands.chunk_band()
    min_ratio, max_ratio = bands.band(n_bytes)
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_spaces,
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_repeated_lines(text) for text in encoded],
        "n_repeat_words": _count_repeated_words(words, *_hash_word_windows(words)),
        "ratio": text_ratios,
        "min_ratio": min_ratio,
        "max_ratio": max_ratio,
        "n_chunks": [len(ratios) for ratios in chunk_ratios],
        "n_low_chunks": [sum(r < chunk_low for r in ratios) for ratios in chunk_ratios],
        "n_high_chunks": [
            sum(r > chunk_high for r in ratios) for ratios in chunk_ratios
        ],
    }


def _compute_ratio_bins(rows: pa.RecordBatch, bands: QualityBands) -> Columns:
    """Assign histogram bins to each text that passes the word-level checks, and to its chunks."""
    words = Words(rows["text"])
    starts, hashes = _hash_word_windows(words)
    min_hashes = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, words.owners()[starts], hashes.view(np.int64))
    n_repeats = _count_repeated_words(words, starts, hashes)
    is_valid = words.counts >= bands.min_words
    is_valid &= 100 * n_repeats <= bands.max_repeat_percent * words.counts

    texts = rows["text"].filter(is_valid)
    min_hashes = min_hashes[is_valid]
    n_bytes = np.maximum(pc.binary_length(texts).to_numpy(), 1)
    size_bins = (np.log2(n_bytes) * _BINS_PER_DOUBLING).astype(np.int64)
    text_ratios, chunk_ratios = _compute_compression_ratios(
        texts.cast(pa.large_binary()).to_pylist(), bands
    )
    n_chunks = np.array([len(ratios) for ratios in chunk_ratios], np.int64)
    ratios = np.concatenate([text_ratios, *chunk_ratios])
    return {
        "family": np.concatenate([min_hashes, np.repeat(min_hashes, n_chunks)]),
        "size_bin": np.concatenate([size_bins, np.full(n_chunks.sum(), _CHUNK_BIN)]),
        "step": np.rint(ratios * _RATIO_STEPS).astype(np.int32),
        "weight": np.concatenate(
            [np.ones(len(texts)), 1 / np.repeat(n_chunks, n_chunks)]
        ),
    }


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))


def _compute_compression_ratios(
    texts: list[bytes], bands: QualityBands
) -> tuple[list[float], list[list[float]]]:
    """Return the compression ratios of each text and of its chunks."""
    compress = zstandard.ZstdCompressor(level=bands.level).compress

    def compute_ratio(data: bytes) -> float:
        return len(compress(data)) / len(data) if data else 1.0

    chunk_ratios = [
        [compute_ratio(c) for c in _split_into_chunks(text, bands.chunk_bytes)]
        for text in texts
    ]
    return [compute_ratio(text) for text in texts], chunk_ratios


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split a text longer than ``size`` into fixed-size chunks. The last two may overlap."""
    if len(text) <= size:
        return []
    return [
        *(text[i : i + size] for i in range(0, len(text) - size, size)),
        text[-size:],
    ]


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _hash_word_windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each five-word window."""
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    return starts, window_hashes(words.hashes(), REPEAT_WINDOW_WORDS)[starts]


def _count_repeated_words(
    words: Words, starts: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    keys = combine(hashes, words.owners()[starts].astype(np.uint64))
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = starts[order[np.concatenate([duplicate_indices, duplicate_indices + 1])]]
    return words.sum_by_text(
        coverage_mask(repeated, repeated + REPEAT_WINDOW_WORDS, len(words))
    )
