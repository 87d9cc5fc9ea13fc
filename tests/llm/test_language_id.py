"""Tests for language identification using words and character n-grams."""

import zlib

import pytest

from landfall.llm.language_id import (
    identify_languages,
    predict_document_languages,
    train_language_model,
)
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    read_table_rows,
)
from tests.raw_data import create_df

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    (
        "en",
        "the children are walking and singing through the evening with their neighbours",
    ),
    (
        "de",
        "die Kinder gehen mit ihren Nachbarn durch die schöne Landschaft zur Schule",
    ),
    ("el", "τα παιδιά πηγαίνουν στο σχολείο"),
    ("xx", "12 34"),
    (None, "the the the"),
    ("de", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS))


def predict(spark, model, texts):
    return identify_languages(
        create_documents_df(spark, assign_doc_ids(list(texts))), model
    )


def test_uses_known_words_and_backs_off_to_ngrams_for_unknown_words(spark, model):
    cases = {
        "THE children!": "en",
        "die_kinder2": "de",
        "talking": "en",
        "Mannschaft": "de",
        "qöq": "de",
        "πόλη": "el",
        "the " * 10 + "die " * 300_000: "de",
    }
    assert (
        dict(
            collect_sorted_rows(
                predict(spark, model, cases).select("text", "lang_pred")
            )
        )
        == cases
    )


def test_known_word_takes_precedence_over_its_ngrams(spark):
    training_rows = [("aa", "abab " + "xyz " * 50), ("bb", "ababab " * 50)]
    trained_model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, training_rows)
    )
    predictions = predict(spark, trained_model, ["abab", "abababab"]).select(
        "text", "lang_pred"
    )
    assert_rows(predictions, [("abab", "aa"), ("abababab", "bb")])


def test_word_or_letter_seen_once_in_large_corpus_stays_in_vocabulary(spark):
    training_rows = [("zz", "abab ж " + "xyz " * 600_000), ("bb", "ababab " * 50)]
    trained_model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, training_rows)
    )
    predictions = predict(spark, trained_model, ["abab", "жж", "abababab"]).select(
        "text", "lang_pred"
    )
    assert_rows(predictions, [("abab", "zz"), ("жж", "zz"), ("abababab", "bb")])


def test_scores_are_independent_of_in_memory_vocabulary(spark):
    training_df = create_df(spark, LABELLED_SCHEMA, [*TRAINING_ROWS, ("en", "die")])
    texts = [
        "die",
        "die",
        "the Kinder Kinder talking",
        "Mannschaft στο qöq",
        "日本",
        *EDGE_CASE_TEXTS,
    ]
    in_memory_model, *other_models = (
        train_language_model(training_df, min_frequency)
        for min_frequency in (0, 0.1, 2)
    )
    expected = collect_sorted_rows(predict(spark, in_memory_model, texts))
    for trained_model in other_models:
        assert_rows(predict(spark, trained_model, texts), expected)
    assert not predict(spark, other_models[0], []).collect()


def test_only_texts_without_letters_are_undetermined(spark, model):
    for row in predict(spark, model, [*EDGE_CASE_TEXTS, "12 ½ + \U0001f6eb"]).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (["de", "el", "en"] if has_letter else ["und"])
        assert 1 / 3 <= row.score <= 1 if has_letter else row.score == 0


def test_ties_resolve_to_first_language(spark, model):
    assert_rows(
        predict(spark, model, ["日本"]).select("lang_pred", "score"), [("de", 1 / 3)]
    )


def test_allows_empty_model_and_rejects_oversized_model(spark):
    empty_model = train_language_model(create_df(spark, LABELLED_SCHEMA, []))
    assert_rows(
        predict(spark, empty_model, ["word"]).select("lang_pred", "score"),
        [("und", 0.0)],
    )
    with pytest.raises(ValueError, match="raise min_frequency"):
        train_language_model(
            create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS), max_entries=10
        )


def test_identifies_language_of_held_out_documents(spark, odd_dir):
    docs = read_table_rows(odd_dir, "documents", "doc_id", "lang", "text")
    true_labels = {doc_id: lang for doc_id, lang, text in docs if text}
    correct = []
    for doc_id, held_out, predicted, _ in collect_sorted_rows(
        predict_document_languages(spark, odd_dir)
    ):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        if held_out and true_labels.get(doc_id):
            correct.append(predicted == true_labels[doc_id])
    assert len(correct) > 150 and sum(correct) / len(correct) > 0.98
