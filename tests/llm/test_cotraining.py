"""Tests for the quality classifier, including co-training and calibration."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from landfall.llm.corpus import read_table
from landfall.llm.cotraining import (
    CoTrainingConfig,
    score_document_quality,
    score_quality,
)
from landfall.llm.logistic import calibrate, fit_logistic, sigmoid
from landfall.llm.quality_views import extract_page_metadata
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_prose,
    read_document_texts,
)
from tests.raw_data import create_df

LABELS = "doc_id bigint, quality int"
METADATA = "doc_id bigint, site string"


def test_regression_and_calibration_recover_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    weights, bias = fit_logistic(features, labels)
    assert [*weights, bias] == pytest.approx([2, -1, 0.5], abs=0.1)
    assert calibrate(features @ [8, -4], labels) == pytest.approx((0.25, 0.5), abs=0.05)


def test_cotraining_extends_metadata_view_to_unlabelled_sites(spark):
    rng = Random(0)
    true_labels = {doc_id: rng.random() < 0.5 for doc_id in range(600)}
    texts = {
        i: generate_prose(i, 80).replace(" ", " " if true_labels[i] else "$$ ")
        for i in true_labels
    }
    sites = [
        (i, f"{'known' if i < 200 else 'new'}-{is_good}")
        for i, is_good in true_labels.items()
    ]
    labels = [(i, int(true_labels[i])) for i in range(200)]
    inputs = (
        create_documents_df(spark, texts),
        create_df(spark, METADATA, sites),
        create_df(spark, LABELS, labels),
    )

    def compute_metadata_accuracy(rounds: int) -> float:
        scored_rows = (
            score_quality(*inputs, CoTrainingConfig(rounds=rounds))
            .filter("doc_id >= 200")
            .collect()
        )
        assert all(row.kept == true_labels[row.doc_id] for row in scored_rows)
        return np.mean(
            [
                abs(row.metadata_score - true_labels[row.doc_id]) < 0.2
                for row in scored_rows
            ]
        )

    assert (compute_metadata_accuracy(0), compute_metadata_accuracy(2)) == (0, 1)


def test_keeps_all_documents_when_no_labels_are_usable(spark):
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, generate_prose(1, 200_000)])
    first_id, second_id, *_ = texts
    labels = create_df(
        spark,
        LABELS,
        [(first_id, 0), (first_id, 1), (second_id, None), (None, 0), (12345, 0)],
    )
    scored_df = score_quality(
        create_documents_df(spark, texts),
        create_df(spark, METADATA, [(first_id, None)]),
        labels,
    )
    assert_rows(
        scored_df.select("doc_id", "quality_score", "kept"),
        [(i, 0.5, True) for i in texts],
    )


def test_document_metadata_comes_from_first_page(spark):
    pages = [
        (2, "https://b.example.org/de/7/", None),
        (1, "https://A.example.net/en/7.html?page=2", '<p><a href="/">x</a>'),
    ]
    metadata_df = extract_page_metadata(
        create_df(spark, "page_id bigint, url string, html string", pages)
    )
    assert_rows(metadata_df, [(7, "a.example.net", "net", "en", 3, 1, 0)])


def test_predicts_held_out_labels(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    labels = read_table(spark, odd_dir, "labels")
    scored_df = score_quality(docs, docs.drop("text"), labels.filter("doc_id % 3 != 0"))
    held_out_df = scored_df.join(
        labels.filter("doc_id % 3 = 0").dropna(subset="quality"), "doc_id"
    )
    keep_rate = dict(
        collect_sorted_rows(
            held_out_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert keep_rate[1] > 0.97 and keep_rate[0] < 0.15


def test_scores_every_document_in_corpus(spark, odd_dir):
    scores = dict(
        collect_sorted_rows(
            score_document_quality(spark, odd_dir).select("doc_id", "quality_score")
        )
    )
    assert scores.keys() == read_document_texts(odd_dir).keys()
    assert all(0 <= score <= 1 for score in scores.values())
