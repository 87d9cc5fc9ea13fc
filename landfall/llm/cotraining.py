"""Score the quality of all documents from a few labels, by co-training (Blum and Mitchell, 1998).

One classifier uses the text and another the page metadata. In each round, both score every
unlabelled document and provide high-confidence pseudo-labels for each other. Confidence is
calibrated on held-out labels, so an uninformative view produces no pseudo-labels. The final score
combines the calibrated log-odds of both views.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from landfall.llm.corpus import (
    bounded_sample,
    select_texts_with_id,
    read_table,
    store,
    materialize_result,
    uniform,
    join_results_by_doc_id,
)
from landfall.llm.logistic import Calibration, calibrate, fit_logistic, sigmoid_column
from landfall.llm.quality_views import ContentView, MetadataView, extract_page_metadata

VIEWS = CONTENT, METADATA = ContentView(), MetadataView()
# Hold out every nth labelled row of each class for calibration.
_HOLD_OUT_EVERY = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    The classifiers are fitted on at most ``max_labelled`` labelled rows. In each of the ``rounds``,
    a view's pseudo-label quota grows by about ``per_round``. Pseudo-labels are sampled from all
    documents whose predicted class has a probability of at least ``confidence``.
    """

    rounds: int = 3
    per_round: int = 1000
    confidence: float = 0.95
    max_labelled: int = 10_000


@dataclass(frozen=True)
class _Classifier:
    view: ContentView | MetadataView
    weights: np.ndarray
    calibration: Calibration

    def log_odds(self) -> Column:
        return self.calibration.log_odds(self.view.product(self.weights))


def score_quality(
    docs: DataFrame,
    metadata: DataFrame,
    labels: DataFrame,
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Add ``content_score``, ``metadata_score``, their joint ``quality_score`` and ``kept``.

    ``metadata`` has a ``doc_id`` and any columns that describe the page. ``labels`` has a
    ``doc_id`` and a ``quality`` of 0 or 1; null and conflicting labels are ignored. Scores are
    probabilities of good quality, and documents scoring at least 0.5 are kept. Without labels,
    every score is 0.5.

    Null text is scored as empty, and metadata is optional for a document. Rows with the same id are
    treated as one document and share its scores. Rows with a null id get null scores.
    """

    def compute_scores() -> DataFrame:
        examples = store(_build_examples(docs, metadata, labels))
        classifiers, prior = _train_classifiers(examples, training)
        logits = examples.select(
            "doc_id", *(c.log_odds().alias(c.view.name) for c in classifiers)
        )
        joint_logit = (
            col(CONTENT.name) + col(METADATA.name) - math.log(prior / (1 - prior))
        )
        return logits.select(
            "doc_id",
            *(
                sigmoid_column(col(view.name)).alias(f"{view.name}_score")
                for view in VIEWS
            ),
            sigmoid_column(joint_logit).alias("quality_score"),
            (joint_logit >= 0).alias("kept"),
        )

    return join_results_by_doc_id(
        docs, materialize_result(docs.sparkSession, compute_scores)
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and score each document from its text and page metadata."""
    docs, pages, labels = (
        read_table(spark, data_dir, n) for n in ("documents", "pages", "labels")
    )
    doc_metadata = docs.select("doc_id", "source", "lang", "n_chars")
    scored = score_quality(
        docs, join_results_by_doc_id(doc_metadata, extract_page_metadata(pages)), labels
    )
    return scored.select(
        "doc_id", "content_score", "metadata_score", "quality_score", "kept"
    )


def _build_examples(
    docs: DataFrame, metadata: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build one row per document with the features of both views and a nullable ``label``."""

    def extract_features(df: DataFrame, view: ContentView | MetadataView) -> DataFrame:
        features = df.select("doc_id", view.features(df).alias(view.name))
        return features.groupBy("doc_id").agg(F.min(view.name).alias(view.name))

    is_good = col("quality").try_cast("boolean")
    consensus_label = when(F.min(is_good) == F.max(is_good), F.min(is_good))
    return (
        extract_features(select_texts_with_id(docs), CONTENT)
        .join(extract_features(metadata, METADATA), "doc_id", "left")
        .join(
            labels.groupBy("doc_id").agg(consensus_label.alias("label")),
            "doc_id",
            "left",
        )
        .withColumn(METADATA.name, coalesce(METADATA.name, array()))
    )


def _train_classifiers(
    examples: DataFrame, training: CoTrainingConfig
) -> tuple[list[_Classifier], float]:
    """Run co-training and return both final classifiers and the positive class prior."""
    labelled = examples.filter("label IS NOT NULL")
    sample = (
        bounded_sample(labelled, training.max_labelled, "doc_id")
        .toArrow()
        .sort_by("label")
    )
    is_held_out = np.arange(len(sample)) % _HOLD_OUT_EVERY == 0
    train = sample.filter(~is_held_out)
    held_out = sample.filter(is_held_out)
    prior = (pc.sum(held_out["label"], min_count=0).as_py() + 1) / (len(held_out) + 2)

    classifiers = [_fit_classifier(view, [train], held_out) for view in VIEWS]
    for round_index in range(training.rounds):
        target_count = (round_index + 1) * training.per_round
        quotas = {True: target_count * prior, False: target_count * (1 - prior)}
        pseudo_labels = _pseudo_label(
            examples, classifiers, training.confidence, quotas
        )
        classifiers = [
            _fit_classifier(
                view,
                [train, pseudo_labels.filter(pc.field("teacher") != view.name)],
                held_out,
            )
            for view in VIEWS
        ]
    return classifiers, prior


def _pseudo_label(
    examples: DataFrame,
    classifiers: Sequence[_Classifier],
    confidence: float,
    quotas: dict[bool, float],
) -> pa.Table:
    """Sample about ``quotas[label]`` confident predictions per ``teacher`` view and ``label``."""
    predictions = (
        struct(lit(c.view.name).alias("teacher"), c.log_odds().alias("log_odds"))
        for c in classifiers
    )
    confident = (
        examples.filter("label IS NULL")
        .select("*", inline(array(*predictions)))
        .filter(F.abs("log_odds") >= math.log(confidence / (1 - confidence)))
        .withColumn("label", col("log_odds") > 0)
    )
    rates = (
        when(
            (col("teacher") == teacher) & (col("label") == label), quotas[label] / count
        )
        for teacher, label, count in confident.groupBy("teacher", "label")
        .count()
        .collect()
    )
    return confident.filter(
        uniform("teacher", "doc_id") < coalesce(*rates, lit(0.0))
    ).toArrow()


def _fit_classifier(
    view: ContentView | MetadataView,
    train_tables: Sequence[pa.Table],
    held_out: pa.Table,
) -> _Classifier:
    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return view.matrix(table[view.name].combine_chunks()), table["label"].to_numpy()

    features, labels = map(np.concatenate, zip(*map(to_arrays, train_tables)))
    weights, _ = fit_logistic(features, labels, view.ridge)
    features, labels = to_arrays(held_out)
    return _Classifier(view, weights, calibrate(features @ weights, labels))
