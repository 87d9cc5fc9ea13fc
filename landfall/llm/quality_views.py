"""Two separate feature views of a document: text content and page metadata."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    floor,
    lit,
    log1p,
    pmod,
    regexp_count,
    regexp_extract,
    struct,
    substring_index,
    zip_with,
)
from pyspark.sql.types import NumericType

from landfall.llm.batches import (
    Columns,
    to_byte_buffer,
    to_list_array,
    compute_text_struct,
)
from landfall.llm.url_filter import parse_host_and_path
from landfall.llm.words import Words, combine, window_hashes

WORD_HASH_BUCKETS = 64
MAX_WORD_LENGTH = 16

# Character classes for byte counts. All other bytes fall into one extra class.
_BYTE_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, *" \n")
_BYTE_CLASSES += tuple(string.punctuation)
_CLASS_OF_BYTE = np.array(
    [
        next((i + 1 for i, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars), 0)
        for byte in range(256)
    ]
)
_N_SUMMARY_FEATURES = 4


@dataclass(frozen=True)
class ContentView:
    """Byte class, word length and hashed word frequencies, plus length and repetition features."""

    name = "content"
    width = (
        len(_BYTE_CLASSES)
        + 1
        + MAX_WORD_LENGTH
        + WORD_HASH_BUCKETS
        + _N_SUMMARY_FEATURES
    )
    ridge = 0.01

    def features(self, docs: DataFrame) -> Column:
        """Return a dense feature vector for each row's ``text``."""
        return compute_text_struct(_extract_content_features, "features array<float>")[
            "features"
        ]

    def matrix(self, features: pa.Array) -> np.ndarray:
        """Convert collected features to a matrix with one row per document."""
        return features.flatten().to_numpy().reshape(-1, self.width)

    def product(self, weights: np.ndarray) -> Column:
        """Return the dot product of each row's features and ``weights``."""
        terms = zip_with(self.name, lit(weights), lambda value, weight: value * weight)
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


@dataclass(frozen=True)
class MetadataView:
    """Hashed metadata features, one bucket per column value. Numbers are binned on a log scale."""

    name = "metadata"
    ridge = 3.0
    width: int = 512

    def features(self, metadata: DataFrame) -> Column:
        """Return hash buckets for all columns except ``doc_id``. Null is its own category."""
        buckets = []
        for field in metadata.drop("doc_id").schema:
            value = metadata[f"`{field.name}`"]
            if isinstance(field.dataType, NumericType):
                value = floor(2 * log1p(F.abs(value.cast("double"))))
            buckets.append(
                pmod(F.hash(lit(field.name), value.cast("string")), lit(self.width))
            )
        return array_distinct(array(*buckets).cast("array<int>"))

    def matrix(self, features: pa.Array) -> np.ndarray:
        """Convert collected features to a multi-hot matrix with one row per document."""
        matrix = np.zeros((len(features), self.width), np.float32)
        matrix[
            features.value_parent_indices().to_numpy(), features.flatten().to_numpy()
        ] = 1
        return matrix

    def product(self, weights: np.ndarray) -> Column:
        """Sum the weights of each row's active hash buckets."""
        return aggregate(
            self.name, lit(0.0), lambda acc, bucket: acc + lit(weights)[bucket]
        )


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Extract the host, TLD, section and HTML tag counts from each document's first page.

    The document id is parsed from the end of the URL path, as in ``/en/123.html``.
    """
    host, path = parse_host_and_path()
    page_metadata = struct(
        "page_id",
        host.alias("host"),
        substring_index(host, ".", -1).alias("top_domain"),
        regexp_extract(path, "^/([^/]*)/", 1).alias("section"),
        regexp_count("html", lit("<")).alias("n_tags"),
        regexp_count("html", lit("<a ")).alias("n_links"),
        regexp_count("html", lit("<script")).alias("n_scripts"),
    )
    doc_id = regexp_extract(path, r"/([0-9]++)(?:\.html|/)?\z", 1).try_cast("long")
    first_pages = pages.groupBy(doc_id.alias("doc_id")).agg(
        F.min(page_metadata).alias("page")
    )
    return first_pages.select("doc_id", "page.*").drop("page_id")


def _extract_content_features(texts: pa.Array) -> Columns:
    def sqrt_frequencies(
        row_ids: np.ndarray, classes: np.ndarray, n_classes: int
    ) -> np.ndarray:
        flat_counts = np.bincount(
            row_ids * n_classes + classes, minlength=len(texts) * n_classes
        )
        counts = flat_counts.reshape(len(texts), n_classes)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        starts = words.window_starts(n)
        keys = combine(
            window_hashes(hashes, n)[starts], row_ids[starts].astype(np.uint64)
        )
        order = np.argsort(keys)
        duplicates = starts[order[1:][np.diff(keys[order]) == 0]]
        return np.bincount(row_ids[duplicates], minlength=len(texts)) / np.maximum(
            words.counts, 1
        )

    data, offsets = to_byte_buffer(texts)
    byte_row_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    words = Words(texts)
    row_ids, hashes = words.owners(), words.hashes()
    features = [
        sqrt_frequencies(byte_row_ids, _CLASS_OF_BYTE[data], len(_BYTE_CLASSES) + 1),
        sqrt_frequencies(
            row_ids,
            np.minimum(words.ends - words.starts, MAX_WORD_LENGTH) - 1,
            MAX_WORD_LENGTH,
        ),
        sqrt_frequencies(
            row_ids, (hashes % WORD_HASH_BUCKETS).astype(np.int64), WORD_HASH_BUCKETS
        ),
        np.log1p(words.counts) / 10,
        1 / np.sqrt(1 + words.counts),
        duplicate_ngram_ratio(1),
        duplicate_ngram_ratio(3),
    ]
    return {"features": to_list_array(np.column_stack(features).astype(np.float32))}
