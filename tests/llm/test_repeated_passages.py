"""Tests for recompression and repeated passage removal."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.recompression import find_anchors
from landfall.llm.repeated_passages import (
    remove_repeated_passages,
    repeated_passage_counts,
)
from landfall.llm.words import Words
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    assign_doc_ids,
    generate_prose,
    read_document_texts,
)
from tests.raw_data import create_df

LETTERS_STRATEGY = st.text("aabcd", max_size=30)


@settings(deadline=None, max_examples=300)
@given(
    st.text("aabcd", min_size=20, max_size=40),
    st.lists(LETTERS_STRATEGY, min_size=3, max_size=6),
)
def test_equal_windows_share_anchor_regardless_of_context(passage, contexts):
    letters = passage.join(contexts)
    words = Words(pa.array([" ".join(letters)]))
    starts = words.window_starts(20)
    anchors_by_window = defaultdict(set)
    for start, anchor_hash, position in zip(
        starts, *find_anchors(words.hashes(), starts, 20, 3)
    ):
        anchors_by_window[letters[start : start + 20]].add(
            (anchor_hash, position - start if position >= 0 else None)
        )
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_anchors_are_sparse_and_cover_most_prose_windows():
    words = Words(pa.array([generate_prose(0, 20_000)]))
    _, positions = find_anchors(words.hashes(), words.window_starts(35), 35, 6)
    assert np.mean(positions >= 0) > 0.9
    assert len(set(positions)) < len(positions) / 10


def test_removes_repeated_passages_of_at_least_window_length(spark):
    at_threshold = generate_prose(1, 35)
    below_threshold = generate_prose(2, 34)
    repeated_within_doc = generate_prose(3, 60)
    shared_passage = generate_prose(4, 300)
    texts_with_repeats = [
        f"first {at_threshold} second {below_threshold} third",
        f"{below_threshold}\n\t{at_threshold}",
        at_threshold.upper(),
        f"{repeated_within_doc} between {repeated_within_doc}",
        *("la " * n for n in (35, 34)),
        *("ho " * 36, "tick tock " * 40),
        *(replace_random_words(shared_passage, 0.02, seed) for seed in range(40)),
        f"{generate_prose(5, 200_000)} {shared_passage}",
    ]
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, *texts_with_repeats])
    cleaned_df = remove_repeated_passages(create_documents_df(spark, texts))
    assert_rows(cleaned_df, brute_force.without_repeats(texts, 35))


@pytest.mark.parametrize(("width", "anchor_words"), [(1, 6), (12, 2), (14, 4)])
def test_binary_alphabet_matches_brute_force_across_anchor_lengths(
    spark, width, anchor_words
):
    rng = Random(width)
    texts = assign_doc_ids(
        [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)]
    )
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, texts), width, anchor_words
    )
    assert_rows(cleaned_df, brute_force.without_repeats(texts, width))


def test_detects_repeats_in_duplicate_rows_and_rows_with_null_ids(spark):
    text, passage, unique_suffix, unique_text = (
        generate_prose(seed, 50) for seed in range(4)
    )
    rows = [
        (1, text),
        (1, text),
        (None, passage),
        (None, f"{passage} {unique_suffix}"),
        (None, unique_text),
    ]
    cleaned_df = remove_repeated_passages(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    expected_null_id_rows = [
        (None, 50, 50, ""),
        (None, 100, 50, unique_suffix),
        (None, 50, 0, unique_text),
    ]
    assert_rows(cleaned_df, [(1, 50, 50, "")] * 2 + expected_null_id_rows)


def test_corpus_passage_counts_match_brute_force(spark, odd_dir):
    reference_rows = brute_force.without_repeats(read_document_texts(odd_dir), 35)
    expected = [
        (*fields, brute_force.sha256(" ".join(brute_force.split_words(cleaned_text))))
        for *fields, cleaned_text in reference_rows
    ]
    assert_rows(repeated_passage_counts(spark, odd_dir), expected)


def test_distinct_texts_with_same_id_are_processed_separately(spark):
    passage = generate_prose(1, 40)
    unique_suffix = generate_prose(2, 60)
    long_text = generate_prose(3, 5_000)
    rows = [(1, long_text), (1, passage), (2, f"{passage} {unique_suffix}")]
    cleaned_df = remove_repeated_passages(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    assert_rows(
        cleaned_df,
        [(1, 5_000, 0, long_text), (1, 40, 40, ""), (2, 100, 40, unique_suffix)],
    )
