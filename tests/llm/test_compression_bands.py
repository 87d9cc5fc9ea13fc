"""Tests for quality filtering by word statistics and compression bands."""

import base64
from random import Random

from corpus_pipeline import drop_low_quality
from landfall.llm.compression_bands import (
    QualityBands,
    evaluate_compression_quality,
    judge_compression,
)
from landfall.llm.corpus import read_table
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    PROSE,
    create_documents_df,
    assign_doc_ids,
    generate_prose,
    read_table_rows,
    read_document_texts,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def generate_random_text(n_lines: int) -> str:
    return base64.encodebytes(Random(0).randbytes(57 * n_lines)).decode()


def generate_templated_text(n_lines: int) -> str:
    """Generate nearly identical lines with no repeated word 5-grams."""
    return "\n".join(
        f"product-listing-placeholder-entry number-{n}" for n in range(n_lines)
    )


def test_word_stats_match_brute_force_on_edge_cases(spark):
    five_gram = "one two three four five"
    boundary_texts = [
        f"{five_gram} {generate_prose(1, n)} {five_gram}" for n in (39, 40)
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            "a a a a a a",
            "#*$%&|<>!?",
            generate_prose(2, 200_000),
        ]
    )
    result_df = judge_compression(create_documents_df(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows(
        result_df,
        [(i, *brute_force.compute_word_stats(text)) for i, text in texts.items()],
    )


def test_low_quality_texts_get_expected_rejection_reason(spark):
    cases = {
        PROSE: None,
        PROSE[:70]: None,
        generate_prose(1, 5_000): None,
        None: "too_short",
        PROSE * 2: "repeated_words",
        generate_templated_text(100): "repetitive",
        generate_random_text(100): "incompressible",
        generate_templated_text(150) + "\n" + generate_random_text(100): "odd_chunks",
    }
    result_df = judge_compression(
        create_documents_df(spark, assign_doc_ids(list(cases)))
    )
    expected = [(text, reason, reason is None) for text, reason in cases.items()]
    assert_rows(result_df.select("text", "reason", "kept"), expected)


def test_band_bounds_decrease_with_length():
    (short_low, short_high), (long_low, long_high) = QualityBands().band(
        100
    ), QualityBands().band(10**9)
    assert long_low < short_low < long_high < short_high


def test_corpus_stats_match_brute_force_and_good_documents_are_in_band(spark, odd_dir):
    result_df = evaluate_compression_quality(spark, odd_dir)
    expected = [
        (i, *brute_force.compute_word_stats(text))
        for i, text in read_document_texts(odd_dir).items()
    ]
    assert_rows(result_df.select("doc_id", *COUNT_COLUMNS), expected)
    out_of_band = collect_sorted_rows(
        result_df.filter("NOT kept AND NOT base_failed").selectExpr("doc_id", "1")
    )
    assert not set(out_of_band) & set(
        read_table_rows(odd_dir, "labels", "doc_id", "quality")
    )


def test_drops_most_junk_missed_by_word_rules_and_keeps_good_documents(
    spark, medium_dir
):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    result_df = evaluate_compression_quality(spark, medium_dir).filter(
        "NOT base_failed"
    )
    kept_by_id = dict(collect_sorted_rows(result_df.select("doc_id", "kept")))
    junk_kept, good_kept = (
        [kept_by_id[i] for i in kept_by_id if labels.get(i) == label]
        for label in (0, 1)
    )
    assert len(junk_kept) > 20 and sum(junk_kept) < len(junk_kept) / 2
    assert len(good_kept) > 300 and all(good_kept)
    filtered_df = drop_low_quality(
        spark, read_table(spark, medium_dir, "documents"), medium_dir
    )
    assert_rows(
        filtered_df.select("doc_id"), [(i,) for i in kept_by_id if kept_by_id[i]]
    )


def test_thresholds_adapt_to_corpus_and_are_robust_to_duplicates(spark):
    good_texts = [
        *(generate_prose(seed, 400 + 3 * seed) for seed in range(100)),
        generate_prose(100, 50_000),
    ]
    # Synthetic low-quality text: prose with a run of symbols after every word.
    short_junk, long_junk = (
        generate_prose(101, n).replace(" ", "#### ") for n in (300, 5_000)
    )
    duplicates = [f"{short_junk} {n % 100}" for n in range(500)]
    result_df = judge_compression(
        create_documents_df(
            spark, assign_doc_ids([*good_texts, long_junk, *duplicates])
        )
    )
    assert not result_df.filter("base_failed").count()
    assert_rows(
        result_df.filter("kept").select("text"), [(text,) for text in good_texts]
    )
