"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

High-recall regexes generate overlapping candidate spans. Candidates that pass strict validation
are always accepted. The rest are scored by boosted trees on format and context features and
compared with a calibrated threshold per kind. The trees compile to a SQL expression, so scanning a
corpus uses only built-in functions and needs no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    create_map,
    expr,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from landfall.llm.boosting import BoostedTrees, fit_boosted_trees
from landfall.llm.corpus import (
    bounded_sample,
    read_table,
    store,
    uniform,
    sanitized_text,
)
from landfall.llm.examples.personal_data import generate_labelled_sentences
from landfall.llm.logistic import Calibration, calibrate, sigmoid_column, sigmoid
from landfall.llm.pii_candidates import KINDS, find_candidates
from landfall.llm.spans import (
    count_spans_of_kind,
    let,
    redact,
    format_spans,
    with_running_max_end,
)

MAX_CANDIDATES = 50_000
HELD_OUT_SHARE = 0.3


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: boosted trees, their calibration and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]


def train_span_model(
    labelled_df: DataFrame,
    min_precision: float = 0.98,
    max_candidates: int = MAX_CANDIDATES,
) -> SpanModel:
    """Train on up to ``max_candidates`` candidates from rows of ``text`` and labelled ``spans``.

    A candidate is positive if it lies within a labelled span of the same kind. A held-out set of
    texts is used to calibrate the scores and to select, for each kind, the lowest threshold of at
    least 0.5 that achieves ``min_precision``.
    """
    candidates = labelled_df.select(
        "text", "spans", inline(find_candidates(sanitized_text()))
    )
    is_positive = expr(
        "exists(spans, s -> s.kind = kind AND s.start <= start AND s.end >= `end`)"
    )
    examples = candidates.filter("NOT proven").select(
        "kind",
        "features",
        coalesce(is_positive, lit(False)).alias("label"),
        (uniform("text") < HELD_OUT_SHARE).alias("held_out"),
        xxhash64("text", "start", "features").alias("key"),
    )
    sample = bounded_sample(store(examples), max_candidates, "key").collect()
    if len({row.held_out for row in sample}) < 2:
        raise ValueError(
            "The labelled texts give too few proposals to train and calibrate on"
        )
    kinds, features, labels, held_out, _ = map(np.array, zip(*sample))

    trees = fit_boosted_trees(features[~held_out], labels[~held_out])
    margins, kinds, labels = (
        trees.margins(features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    calibration = calibrate(margins, labels)
    scores = sigmoid(calibration.log_odds(margins))
    thresholds = {
        k: _threshold(scores[kinds == k], labels[kinds == k], min_precision)
        for k in KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add ``personal_data`` (spans sorted by start offset) and ``redacted_text`` columns.

    Spans that pass strict validation are flagged ``proven`` and always kept. Other spans carry the
    model's ``score`` and are dropped if contained in a retained span. Among spans with identical
    offsets, the validated or higher-scoring one takes precedence. By default the model is trained
    on the built-in examples.

    Null text yields no spans and stays null. Rows are scanned independently.
    """
    model = model or train_span_model(generate_labelled_sentences(docs.sparkSession))
    text = sanitized_text()
    thresholds = create_map(
        *(lit(part) for pair in model.thresholds.items() for part in pair)
    )

    def add_score(prediction: Column) -> Column:
        span = prediction.span.dropFields("features")
        return span.withField(
            "score", sigmoid_column(model.calibration.log_odds(prediction.margin))
        )

    def is_accepted(span: Column) -> Column:
        return span.proven | (span.score >= thresholds[span.kind])

    def drop_nested_spans(spans: Column) -> Column:
        return with_running_max_end(
            spans,
            lambda max_ends: F.filter(
                spans, lambda s, i: s.proven | (s.end > max_ends[i])
            ),
        )

    margin = f"if(span.proven, null, {model.trees.sql('span.features')})"
    predictions = expr(
        f"transform(personal_data, span -> struct(span AS span, {margin} AS margin))"
    )
    accepted = F.filter(transform(predictions, add_score), is_accepted)
    sorted_spans = _sort_spans(accepted, lambda s: [s.start, -s.end, -s.score])
    return (
        docs.withColumn("personal_data", find_candidates(text))
        .withColumn("personal_data", let(sorted_spans, drop_nested_spans))
        .withColumn("redacted_text", redact(text, col("personal_data")))
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the validated spans, plus all spans."""
    findings = find_personal_data(read_table(spark, data_dir, "documents"))
    spans_by_kind = _sort_spans(
        col("personal_data"),
        lambda s: [array_position(lit(list(KINDS)), s.kind), s.start],
    )
    validated = F.filter("spans", lambda span: span.proven)
    return findings.select("doc_id", spans_by_kind.alias("spans")).select(
        "doc_id",
        *(count_spans_of_kind(validated, kind) for kind in KINDS),
        sha2(format_spans(validated), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(validated)).cast("long").alias("n_added"),
    )


def _threshold(scores: np.ndarray, labels: np.ndarray, min_precision: float) -> float:
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[scores >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return float(threshold)
    return 1.0


def _sort_spans(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(
        spans, lambda s: struct(struct(*key_fn(s)).alias("key"), s.alias("span"))
    )
    return sort_array(keyed)["span"]
