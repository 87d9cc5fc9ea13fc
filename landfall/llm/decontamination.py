"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by corpus frequency. A document
can contain the window only if it has every shingle, so the prefix filter needs only the rarest
one. For each occurrence of that shingle, its offset and the window length determine a single
candidate span in the document, which is then compared word for word.

Only built-in Spark functions are used. The corpus is scanned in place: of its shingles, only
counts and the context around prefix matches are shuffled.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from landfall.llm.corpus import (
    read_table,
    store,
    materialize_result,
    text_key,
    sanitized_text,
    join_results_by_text_key,
)
from landfall.operators.joins import union_all

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Number of 8-byte hashes per broadcast. Larger benchmarks are joined in multiple blocks.
BLOCK_SHINGLES = 4_000_000

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (matched word positions), ``item_ids`` and ``contaminated``.

    Text is tokenized on non-alphanumeric ASCII characters, and ASCII letters are lowercased. A word
    is a hit if it is part of a match with ``window_words`` consecutive words of an item, or with an
    entire shorter item. ``item_ids`` are sorted, deduplicated strings.

    Null texts and texts without words never match. Items with a null id produce hits but are not
    listed. Each row is checked on its own text, including duplicates and null or non-unique ids.
    """

    def find_hits() -> DataFrame:
        windows = store(_distinct_windows(benchmark, window_words))
        texts = docs.select(text_key(), normalized_words().alias("words"))
        return _aggregate_hits(
            _find_windows(texts, windows, window_words, block_shingles)
        )

    # Count words before the join so that text is shuffled only if the caller selects it.
    with_counts = docs.withColumn("n_words", F.size(normalized_words()).cast("long"))
    joined = join_results_by_text_key(
        with_counts, materialize_result(docs.sparkSession, find_hits)
    )
    return joined.withColumns(
        {
            "hit_words": coalesce("hit_words", array()),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": col("hit_words").isNotNull(),
        }
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap counts and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def normalized_words() -> Column:
    """Tokenize ``text`` into normalized words for matching. Null text yields an empty array."""
    normalized = translate(
        coalesce(sanitized_text(), lit("")),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _distinct_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct word window as ``phrase``, with the ``item_ids`` that contain it."""
    items = benchmark.select(
        col("item_id").cast("string"), normalized_words().alias("words")
    )
    starts = items.filter(F.size("words") > 0).withColumn(
        "start", _explode_window_starts("words", width)
    )
    phrase = F.slice("words", col("start") + 1, width)
    return starts.groupBy(phrase.alias("phrase")).agg(
        collect_set("item_id").alias("item_ids")
    )


def _find_windows(
    texts: DataFrame, windows: DataFrame, width: int, block_size: int
) -> DataFrame:
    """Return ``key``, ``hit_words`` and ``item_ids`` for every occurrence of a window."""
    offsets = windows.withColumn(
        "offset", _explode_window_starts("phrase", SHINGLE_WORDS)
    )
    shingles = offsets.withColumn(
        "shingle", _hash_shingle("phrase", "offset", SHINGLE_WORDS)
    )
    size = least(F.size("phrase"), lit(SHINGLE_WORDS))
    sizes = sorted(windows.agg(collect_set(size)).first()[0]) or [1]

    counts = (
        _find_shingle_occurrences(texts, shingles, sizes, block_size)
        .groupBy("shingle")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "offset", "shingle")
    prefixes = store(
        shingles.join(counts, "shingle", "left")
        .groupBy("phrase", "item_ids")
        .agg(F.min(sort_key).alias("rarest"))
        .select("phrase", "item_ids", "rarest.*")
        .filter("count > 0")
    )

    context_start = greatest(col("place") - (width - 1), lit(0))
    candidates = _find_shingle_occurrences(texts, prefixes, sizes, block_size).select(
        "key",
        "shingle",
        "place",
        F.size("words").alias("n_words"),
        context_start.alias("around"),
        F.slice("words", context_start + 1, 2 * width - 1).alias("nearby"),
    )
    start = col("place") - col("offset")
    length = F.size("phrase")
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    candidate_span = when(
        in_bounds, F.slice("nearby", start - col("around") + 1, length)
    )
    matches = candidates.join(prefixes, "shingle").filter(
        candidate_span == col("phrase")
    )
    positions = sequence(start, start + length - 1)
    return matches.select("key", positions.alias("hit_words"), "item_ids")


def _find_shingle_occurrences(
    texts: DataFrame, target_shingles: DataFrame, sizes: Sequence[int], block_size: int
) -> DataFrame:
    """Return one row per occurrence of a target ``shingle``, with its position in ``place``."""
    shingles = array(*(_hash_shingle("words", "place", size) for size in sizes))
    exploded = texts.withColumn("place", _explode_window_starts("words", sizes[0]))
    exploded = exploded.withColumn("shingle", explode(shingles))
    hashes = target_shingles.select("shingle").distinct()
    n_blocks = max(math.ceil(hashes.count() / block_size), 1)
    blocks = (
        hashes.filter(pmod("shingle", lit(n_blocks)) == i) for i in range(n_blocks)
    )
    return union_all(
        exploded.join(broadcast(block), "shingle", "left_semi") for block in blocks
    )


def _aggregate_hits(hits: DataFrame) -> DataFrame:
    def union_arrays(name: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(name)))).alias(name)

    return hits.groupBy("key").agg(union_arrays("hit_words"), union_arrays("item_ids"))


def _explode_window_starts(words_col: str, width: int) -> Column:
    """Explode the start positions of all ``width``-word windows. Shorter arrays yield only 0."""
    return explode(sequence(lit(0), greatest(F.size(words_col) - width, lit(0))))


def _hash_shingle(words_col: str, start_col: str, size: int) -> Column:
    """Hash up to ``size`` words. Out-of-bounds positions are null, which ``xxhash64`` ignores."""
    return xxhash64(
        *(get(words_col, col(start_col) + offset) for offset in range(size))
    )
