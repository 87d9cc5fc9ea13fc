"""Tests for benchmark contamination detection."""

import re
from random import Random

import pytest

from landfall.llm.decontamination import benchmark_overlap, find_contamination
from tests.comparison import assert_rows, get_query_plan
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_prose,
    read_table_rows,
    read_document_texts,
)
from tests.raw_data import create_df

RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids")


def run_contamination_search(spark, texts, items, **options):
    benchmark = create_df(spark, "item_id bigint, text string", items)
    return find_contamination(
        create_documents_df(spark, texts), benchmark, **options
    ).select(*RESULT_COLUMNS)


def test_partial_overlaps_short_items_and_edge_cases_match_brute_force(spark):
    question = generate_prose(1, 25)
    words = question.split()
    items = [
        (10, question),
        (9, " ".join(words[5:15])),
        (9, "É é"),
        (3, "WORD"),
        (3, "WORD"),
    ]
    items += [
        (4, None),
        (5, " ?! "),
        (None, "nameless item"),
        (6, "never seen anywhere"),
    ]
    overlap_cases = [
        f"Before: {question.upper().replace(' ', ', ')}; after",
        " ".join(words[:9]),
        " ".join(words[15:]),
        " ".join(reversed(words)),
        " ".join([*words[:5], "inserted", *words[5:14]]),
        "é É, a nameless_item",
        f"{generate_prose(2, 100_000)} {question} {question}",
    ]
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, *overlap_cases])
    assert_rows(
        run_contamination_search(spark, texts, items),
        brute_force.find_contaminated_words(texts, items),
    )


@pytest.mark.parametrize("block_shingles", [12, 1000])
def test_small_vocabulary_texts_match_brute_force(spark, block_shingles):
    rng = Random(0)

    def generate_text(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices("abc", k=rng.randint(min_words, max_words)))

    texts = assign_doc_ids([generate_text(0, 60) for _ in range(60)])
    items = [(n, generate_text(4, 9)) for n in range(15)]
    result_df = run_contamination_search(
        spark, texts, items, window_words=6, block_shingles=block_shingles
    )
    assert_rows(result_df, brute_force.find_contaminated_words(texts, items, 6))


def test_documents_with_null_or_duplicate_ids_are_checked_independently(spark):
    rows = [
        (1, "the quoted item"),
        (1, "clean"),
        (None, "quoted item"),
        (None, "clean"),
    ] * 2
    benchmark = create_df(spark, "item_id bigint, text string", [(7, "quoted item")])
    result_df = find_contamination(
        create_df(spark, "doc_id bigint, text string", rows), benchmark
    )
    expected = [
        (1, 3, [1, 2], ["7"]),
        (1, 1, [], []),
        (None, 2, [0, 1], ["7"]),
        (None, 1, [], []),
    ]
    assert_rows(result_df.select(*RESULT_COLUMNS), expected * 2)


def test_empty_benchmark_yields_no_matches(spark):
    assert_rows(run_contamination_search(spark, {1: "two words"}, []), [(1, 2, [], [])])


def test_text_column_is_not_shuffled_when_auto_broadcast_is_disabled(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", get_query_plan(benchmark_overlap(session, small_dir))
    )
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "text#" in columns
    ]


def test_corpus_matches_brute_force(spark, odd_dir):
    items = read_table_rows(odd_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, item_ids in brute_force.find_contaminated_words(
            read_document_texts(odd_dir), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(benchmark_overlap(spark, odd_dir), expected)
