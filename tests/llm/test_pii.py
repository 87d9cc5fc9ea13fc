"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from landfall.llm.boosting import fit_boosted_trees
from landfall.llm.examples.personal_data import generate_labelled_sentences
from landfall.llm.pii import (
    SpanModel,
    find_personal_data,
    personal_data_findings,
    train_span_model,
)
from landfall.llm.pii_candidates import KINDS
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    PROSE,
    create_documents_df,
    assign_doc_ids,
    read_document_texts,
)
from tests.raw_data import create_df

CARD_NUMBER = "4111 1111 1111 1111"


@pytest.fixture(scope="module")
def model(spark) -> SpanModel:
    return train_span_model(generate_labelled_sentences(spark))


def test_boosted_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(0, 9, (400, 3)).astype(float)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 5)
    trees = fit_boosted_trees(features[:300], labels[:300])
    margins = trees.margins(features[300:])
    assert np.array_equal(margins > 0, labels[300:])
    features_df = create_df(
        spark, "x array<double>", [(row,) for row in features[300:].tolist()]
    )
    assert_rows(
        features_df.selectExpr(trees.sql("x")),
        [(margin,) for margin in margins.tolist()],
    )


def test_validated_spans_match_brute_force(spark, model):
    rng = Random(0)
    fragments = [
        *"@@..--  +()_é\n\U0001f6eb",
        "a",
        "b.c",
        "1",
        "00255",
        "256",
        "1.2",
        "555 0100",
        CARD_NUMBER,
    ]
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    long_texts = [
        "1 " * 20_000,
        "7" * 4_000,
        "a@b" + ".c" * 20_000,
        "a@b.c, 10 " * 2_000,
    ]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *random_texts, *long_texts, "a@b.c_d@e.f", "999.1.2.3.4"]
    )
    result_df = find_personal_data(create_documents_df(spark, texts), model)
    detected_kinds = set()
    for text, spans in result_df.select("text", "personal_data").collect():
        validated_spans = [(s.kind, s.start, s.end) for s in spans if s.proven]
        assert sorted(validated_spans) == sorted(brute_force.find_validated_pii(text))
        detected_kinds.update(kind for kind, _, _ in validated_spans)
    assert detected_kinds == set(KINDS)


def test_redacts_pii_based_on_format_and_context(spark, model):
    benign_text = (
        f"{PROSE} Order 2025550142 of 2016-04-15, 12:30:45, total 1 250 000 USD."
    )
    cases = {
        "\U0001f6eb ann@example.org, 192.0.2.1": "\U0001f6eb [EMAIL], [IP]",
        "write to ann [at] example [dot] org today": "write to [EMAIL] today",
        "server 2001:db8::8a2e:370:7334 is up": "server [IP] is up",
        f"card {CARD_NUMBER} 12 28": "card [CARD] 12 28",
        "+1 (202) 555-0142 or (202) 555-0143": "[PHONE] or [PHONE]",
        "please call 2025550142 now": "please call [PHONE] now",
        benign_text: benign_text,
        "": "",
        None: None,
    }
    result_df = find_personal_data(
        create_documents_df(spark, assign_doc_ids(list(cases))), model
    )
    assert dict(collect_sorted_rows(result_df.select("text", "redacted_text"))) == cases


def test_precision_and_recall_on_held_out_sentences(spark, model):
    predictions_df = find_personal_data(
        generate_labelled_sentences(spark, 1000, seed=99), model
    )
    n_actual = n_predicted = n_true_positives = 0
    for row in predictions_df.select("spans", "personal_data").collect():
        actual, predicted = (
            {offset for s in spans for offset in range(s.start, s.end)} for spans in row
        )
        n_actual += len(actual)
        n_predicted += len(predicted)
        n_true_positives += len(actual & predicted)
    assert n_true_positives / n_actual > 0.93
    assert n_true_positives / n_predicted > 0.93


def test_training_rejects_too_few_candidates(spark):
    with pytest.raises(ValueError, match="too few proposals"):
        train_span_model(
            generate_labelled_sentences(spark, 10).withColumn("text", lit("no numbers"))
        )


def test_corpus_findings_match_brute_force_and_clean_documents_are_not_flagged(
    spark, odd_dir
):
    texts = read_document_texts(odd_dir)
    findings = collect_sorted_rows(personal_data_findings(spark, odd_dir))
    assert [row[0] for row in findings] == sorted(texts)
    for doc_id, *counts, digest, spans, _ in findings:
        validated_spans = brute_force.format_spans(
            brute_force.find_validated_pii(texts[doc_id])
        )
        assert (counts, digest) == (
            [validated_spans.count(k) for k in KINDS],
            brute_force.sha256(validated_spans),
        )
        assert set(validated_spans.split(",")) - {""} <= set(spans.split(","))
        assert not spans or any(character.isdigit() for character in texts[doc_id])
