"""Identify a text's language from its words, backing off to character n-grams.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary (OOV)
word gets the mean score of its longest known n-grams, down to unigrams. This is the HeLI method
(Jauhiainen, Lindén and Jauhiainen, 2016). A word is a lowercased sequence of letters.

The model retains every word and n-gram seen in training. If some are rare, only common words are
looked up in memory and the rest are looked up by joins, so no machine holds the full vocabulary.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    crc32,
    exp,
    get,
    lit,
    log,
    map_from_entries,
    md5,
    monotonically_increasing_id,
    nvl,
    posexplode,
    struct,
    transform,
    unhex,
    when,
)

from landfall.llm.batches import (
    Columns,
    to_list_array,
    map_text_batches,
    sizes_to_offsets,
    concat_ranges,
    compute_text_struct,
)
from landfall.llm.corpus import (
    read_table,
    store,
    materialize_result,
    sanitized_text,
    with_struct_fields,
)
from landfall.llm.words import Words, combine, mix64, window_hashes

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
MIN_FREQUENCY = 2e-6
MAX_ENTRIES = 10_000_000

# Features are grouped by n-gram size; this sentinel size marks whole words.
_WORD = 0
# Larger slices contain more repeated words, which makes pre-aggregation more effective.
_SLICE_BYTES = 4 << 20
_DIGEST_COLUMN = "_text_digest"


@dataclass(frozen=True)
class CommonFeatures:
    """In-memory lookup table of sorted feature hashes, in compressed sparse row (CSR) layout.

    The entries of feature ``i`` span ``offsets[i]`` up to ``offsets[i + 1]``. Each holds a language
    and a gain: the feature's log frequency in that language minus the floor used for languages
    that lack the feature.
    """

    languages: list[str]
    features: np.ndarray
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def mean_gains(
        self, features: np.ndarray, group_ids: np.ndarray, n_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Average the gains of known features by group and language.

        Also return a mask of the groups that have at least one known feature.
        """
        indices = np.searchsorted(self.features, features)
        is_known = indices < len(self.features)
        is_known[is_known] = self.features[indices[is_known]] == features[is_known]
        indices = indices[is_known]
        group_ids = group_ids[is_known]
        n_langs = len(self.languages)
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], sizes)
        bins = np.repeat(group_ids, sizes) * n_langs + self.entry_languages[entries]
        sums = np.bincount(bins, self.entry_gains[entries], n_groups * n_langs).reshape(
            -1, n_langs
        )
        n_known = np.bincount(group_ids, minlength=n_groups)
        return sums / np.maximum(n_known, 1)[:, None], n_known > 0


@dataclass(frozen=True)
class LanguageModel:
    """In-memory common features, plus a table of all ``entries`` if any features are rare.

    The table has the columns ``size``, ``feature``, ``language`` (an index) and ``gain``.
    """

    common: CommonFeatures
    entries: DataFrame | None

    @property
    def languages(self) -> list[str]:
        """The languages seen in training, sorted by name."""
        return self.common.languages


def train_language_model(
    docs: DataFrame,
    min_frequency: float = MIN_FREQUENCY,
    max_entries: int = MAX_ENTRIES,
) -> LanguageModel:
    """Train a model on word and n-gram counts from rows with non-null ``text`` and ``lang``.

    All counts are materialized, and the model is valid only while that data exists. Features with
    a relative frequency of at least ``min_frequency`` in any language are also sent to every
    executor; ``ValueError`` is raised if they have more than ``max_entries`` entries. Neither
    setting affects predictions.
    """
    labelled = docs.select(col("lang").cast("string"), sanitized_text()).dropna()
    words = map_text_batches(
        labelled, _count_words, "lang string, text string, n long", _SLICE_BYTES
    )
    vocabulary = words.groupBy("lang", "text").agg(F.sum("n").alias("n"))
    features = map_text_batches(
        vocabulary, _count_features, "lang string, size int, feature long, n long"
    )
    counts = store(
        features.groupBy("lang", "size", "feature").agg(F.sum("n").alias("n"))
    )
    totals = store(
        counts.groupBy("lang", "size").agg(
            F.sum("n").alias("total"), F.min("n").alias("least")
        )
    )

    min_frequencies = totals.selectExpr("lang", "least / total AS frequency").collect()
    languages = sorted({row.lang for row in min_frequencies})
    floor = min((row.frequency for row in min_frequencies), default=1) / 2
    frequency = col("n") / col("total")
    entries = counts.join(broadcast(totals), ["lang", "size"]).select(
        *("size", "feature", frequency.alias("frequency")),
        (array_position(_language_names_array(languages), col("lang")) - 1)
        .cast("int")
        .alias("language"),
        log(frequency / floor).cast("float").alias("gain"),
    )
    frequent = entries.filter(col("frequency") >= min_frequency).select("feature")
    common = entries.join(frequent, "feature", "left_semi").select(
        "feature", "language", "gain"
    )
    n_common = common.count()
    if n_common > max_entries:
        raise ValueError(
            f"The model has over {max_entries} common entries; raise min_frequency"
        )
    lookup_table = entries.drop("frequency") if n_common < counts.count() else None
    return LanguageModel(_to_common_features(common.toArrow(), languages), lookup_table)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its normalized likelihood as ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties are broken by language name. Only ``text`` is read. Rows are scored directly if the
    whole model is in memory; otherwise predictions are materialized and joined back to the input.
    """
    if model.entries is None:
        predict = partial(_predict, model=model.common)
        return with_struct_fields(
            docs, compute_text_struct(predict, "lang_pred string, score double")
        )
    digest = unhex(md5(coalesce(sanitized_text(), lit(""))))
    keyed_docs = docs.drop("lang_pred", "score").withColumn(_DIGEST_COLUMN, digest)
    predictions = materialize_result(
        docs.sparkSession, partial(_predict_by_joins, keyed_docs, model)
    )
    return keyed_docs.join(predictions, _DIGEST_COLUMN, "left").drop(_DIGEST_COLUMN)


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding a 20% ``held_out`` split from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _language_names_array(languages: list[str]) -> Column:
    return lit(languages).cast("array<string>")


def _to_common_features(entries: pa.Table, languages: list[str]) -> CommonFeatures:
    hashes = entries["feature"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    features, sizes = np.unique(hashes, return_counts=True)
    language_ids, gains = (
        entries[name].to_numpy()[order] for name in ("language", "gain")
    )
    return CommonFeatures(
        languages, features, sizes_to_offsets(sizes), language_ids, gains
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets of the text boundaries."""
    codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    return codes, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    codes, offsets = _to_code_points(pc.utf8_lower(texts))
    letter_or_space = np.arange(codes.max(initial=0) + 1, dtype="<u4")
    letter_or_space[~np.char.isalpha(letter_or_space.view("<U1"))] = ord(" ")
    cleaned = letter_or_space[codes].tobytes().decode("utf-32-le")
    return Words(
        pa.array([cleaned[start:end] for start, end in pairwise(offsets)], pa.string())
    )


def _hash_ngrams(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and their word indices. Words are space-padded if ``size > 1``."""
    codes, offsets = _to_code_points(
        pc.binary_join_element_wise("", words, "", " " * (size > 1))
    )
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    hashes = window_hashes(mix64(codes.astype(np.uint64)), size)[
        concat_ranges(offsets[:-1], counts)
    ]
    return hashes, np.repeat(np.arange(len(words)), counts)


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, and the inverse indices."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    unique_idx = np.zeros(len(unique_keys), np.int64)
    unique_idx[inverse] = np.arange(len(keys))
    return unique_idx, inverse


def _encode_languages(rows: pa.RecordBatch) -> np.ndarray:
    return rows["lang"].dictionary_encode().indices.to_numpy().astype(np.uint64)


def _count_words(rows: pa.RecordBatch) -> Columns:
    words = _extract_alphabetic_words(rows["text"])
    row_idx = words.owners()
    unique_idx, inverse = _factorize_keys(
        combine(words.hashes(), _encode_languages(rows)[row_idx])
    )
    lang = rows["lang"].take(row_idx[unique_idx])
    return {"lang": lang, "text": words.strings(unique_idx), "n": np.bincount(inverse)}


def _count_features(rows: pa.RecordBatch) -> Columns:
    words = rows["text"].cast(pa.string())
    by_size = {_WORD: (Words(words).hashes(), np.arange(len(rows)))}
    by_size |= {
        size: _hash_ngrams(words, size) for size in range(1, MAX_NGRAM_SIZE + 1)
    }
    hashes, row_idx = map(np.concatenate, zip(*by_size.values()))
    sizes = np.repeat(
        list(by_size), [len(features) for features, _ in by_size.values()]
    )
    unique_idx, inverse = _factorize_keys(
        combine(hashes, _encode_languages(rows)[row_idx])
    )
    return {
        "lang": rows["lang"].take(row_idx[unique_idx]),
        "size": sizes[unique_idx],
        "feature": hashes[unique_idx].view(np.int64),
        "n": np.bincount(inverse, rows["n"].to_numpy()[row_idx]).astype(np.int64),
    }


def _predict(texts: pa.Array, model: CommonFeatures) -> Columns:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    words = _extract_alphabetic_words(texts)
    hashes = words.hashes()
    unique_idx, inverse = _factorize_keys(hashes)
    gains, is_known = model.mean_gains(
        hashes[unique_idx], np.arange(len(unique_idx)), len(unique_idx)
    )
    oov_idx = np.flatnonzero(~is_known)
    for size in range(MAX_NGRAM_SIZE, 0, -1):
        ngrams = _hash_ngrams(words.strings(unique_idx[oov_idx]), size)
        means, is_known = model.mean_gains(*ngrams, len(oov_idx))
        # Round to float32 so the float64 sums match the join-based path in any summation order.
        gains[oov_idx] = means.astype(np.float32)
        oov_idx = oov_idx[~is_known]

    row_idx = words.owners()
    totals = np.stack(
        [np.bincount(row_idx, column[inverse], len(texts)) for column in gains.T]
    )
    scores = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
    predicted_idx = np.where(
        words.counts > 0, totals.argmax(axis=0), len(model.languages)
    )
    return {
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(predicted_idx),
        "score": np.where(words.counts > 0, scores, 0.0),
    }


def _predict_by_joins(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``lang_pred`` and ``score`` for each distinct text digest."""
    common_scores = compute_text_struct(
        partial(_score_common_words, common=model.common),
        "has_words boolean, totals array<double>, text string",
    )
    # From here on, the text column contains only words missing from the in-memory lookup table.
    scored = with_struct_fields(docs.select(_DIGEST_COLUMN, "text"), common_scores)
    texts = store(scored.withColumn("row", monotonically_increasing_id()))

    known_words = model.entries.filter(col("size") == _WORD).drop("size")
    words = map_text_batches(
        texts.select("text"),
        _extract_distinct_words,
        "feature long, text string",
        _SLICE_BYTES,
    )
    oov_words = store(
        words.dropDuplicates(["feature"]).join(known_words, "feature", "left_anti")
    )
    gains = known_words.unionByName(store(_back_off_to_ngrams(oov_words, model)))
    word_counts = map_text_batches(
        texts.select("row", "text"),
        _count_word_occurrences,
        "row long, feature long, n long",
    )
    rare_word_gains = store(
        word_counts.join(gains, "feature")
        .groupBy("row", "language")
        .agg(F.sum(col("n") * col("gain").cast("double")).alias("gain"))
        .groupBy("row")
        .agg(map_from_entries(collect_list(struct("language", "gain"))).alias("added"))
    )

    totals = transform(
        "totals", lambda total, i: total + nvl(col("added")[i], lit(0.0))
    )
    summed = texts.join(rare_word_gains, "row", "left").withColumn("totals", totals)
    max_total = col("top")
    has_words = col("has_words")
    lang_pred = get(
        _language_names_array(model.languages),
        array_position("totals", max_total).cast("int") - 1,
    )
    score = 1 / aggregate(
        "totals", lit(0.0), lambda acc, total: acc + exp(total - max_total)
    )
    predictions = summed.withColumn("top", array_max("totals")).select(
        _DIGEST_COLUMN,
        when(has_words, lang_pred).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_words, score).otherwise(0.0).alias("score"),
    )
    return predictions.dropDuplicates([_DIGEST_COLUMN])


def _back_off_to_ngrams(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Build entries for OOV words from the mean gain of their longest known n-grams."""
    known_ngrams = store(
        model.entries.filter(col("size") != _WORD)
        .groupBy("size", col("feature").alias("gram"))
        .agg(collect_list(struct("language", "gain")).alias("entries"))
    )
    gains_by_size = []
    for size in range(MAX_NGRAM_SIZE, 0, -1):
        if gains_by_size:
            words = words.join(gains_by_size[-1], "feature", "left_anti")
        count_ngrams = partial(_count_ngrams, size=size)
        ngrams = map_text_batches(
            words, count_ngrams, "feature long, gram long, n long"
        )
        matches = ngrams.join(known_ngrams.filter(col("size") == size), "gram")
        gains_by_size.append(store(_mean_gains(matches)))
    return reduce(DataFrame.unionByName, gains_by_size)


def _mean_gains(matches: DataFrame) -> DataFrame:
    by_language = matches.select(
        "feature", "n", posexplode("entries").alias("place", "entry")
    )
    sums = by_language.groupBy("feature", col("entry.language").alias("language")).agg(
        F.sum(col("n") * col("entry.gain").cast("double")).alias("gain"),
        # Count each n-gram occurrence once, regardless of how many languages contain it.
        F.sum(when(col("place") == 0, col("n"))).alias("n"),
    )
    mean = col("gain") / F.sum("n").over(Window.partitionBy("feature"))
    return sums.select("feature", "language", mean.cast("float").alias("gain"))


def _score_common_words(texts: pa.Array, common: CommonFeatures) -> Columns:
    words = _extract_alphabetic_words(texts)
    hashes, row_idx = words.hashes(), words.owners()
    unique_idx, inverse = _factorize_keys(hashes)
    gains, is_known = common.mean_gains(
        hashes[unique_idx], np.arange(len(unique_idx)), len(unique_idx)
    )
    totals = np.stack(
        [np.bincount(row_idx, column[inverse], len(texts)) for column in gains.T]
    )
    is_rare = ~is_known[inverse]
    offsets = sizes_to_offsets(words.sum_by_text(is_rare))
    rare_words = pa.LargeListArray.from_arrays(
        offsets, words.strings(np.flatnonzero(is_rare))
    )
    return {
        "has_words": words.counts > 0,
        "totals": to_list_array(totals.T.astype(np.float64)),
        "text": pc.binary_join(rare_words, " "),
    }


def _extract_distinct_words(rows: pa.RecordBatch) -> Columns:
    words = Words(rows["text"])
    hashes = words.hashes()
    unique_idx, _ = _factorize_keys(hashes)
    return {
        "feature": hashes[unique_idx].view(np.int64),
        "text": words.strings(unique_idx),
    }


def _count_pairs(hashes: np.ndarray, row_idx: np.ndarray, keys: pa.Array) -> tuple:
    """Return the row key, hash and count for each distinct (row, hash) pair."""
    unique_idx, inverse = _factorize_keys(combine(hashes, row_idx.astype(np.uint64)))
    return (
        keys.take(row_idx[unique_idx]),
        hashes[unique_idx].view(np.int64),
        np.bincount(inverse),
    )


def _count_word_occurrences(rows: pa.RecordBatch) -> Columns:
    words = Words(rows["text"])
    pairs = _count_pairs(words.hashes(), words.owners(), rows["row"])
    return dict(zip(("row", "feature", "n"), pairs))


def _count_ngrams(rows: pa.RecordBatch, size: int) -> Columns:
    pairs = _count_pairs(
        *_hash_ngrams(rows["text"].cast(pa.string()), size), rows["feature"]
    )
    return dict(zip(("feature", "gram", "n"), pairs))
