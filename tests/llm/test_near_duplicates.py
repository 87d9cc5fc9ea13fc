"""Tests for MinHash with Bayesian pruning and near-duplicate grouping."""

import re

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import near_duplicates
from landfall.llm.corpus import read_table
from landfall.llm.minhash import SimilarityConfig, Sketches
from landfall.llm.near_duplicates import (
    group_near_duplicates,
    keep_one_per_group,
    near_duplicate_groups,
)
from tests.comparison import assert_rows, get_query_plan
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

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def make_word_sequence(prefix: object, start: int, end: int) -> str:
    return " ".join(f"{prefix}-{number}" for number in range(start, end))


def unpruned_pair_fraction(n_common: int, n_pairs: int = 1500) -> float:
    """Return the fraction of pairs sharing ``n_common`` of 100 words that are not pruned."""
    texts = [
        make_word_sequence(pair, 0, size)
        for pair in range(n_pairs)
        for size in (n_common, 100)
    ]
    sketches = Sketches(pa.array(texts), SimilarityConfig(shingle_words=1))
    return np.mean(
        [len(sketches.survivors(i, np.array([i + 1]))) for i in range(0, len(texts), 2)]
    )


def test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    assert unpruned_pair_fraction(80) == 1
    assert unpruned_pair_fraction(50) == 0


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**24 * (1 - grid) ** 8
    tail = density[grid > 0.8].sum() / density.sum()
    assert SimilarityConfig().posteriors(32)[24] == pytest.approx(tail)


def test_lower_miss_probability_uses_more_bands_and_prunes_later():
    loose = SimilarityConfig(miss_probability=1e-2)
    strict = SimilarityConfig(miss_probability=1e-9)
    assert len(loose.multipliers) < len(strict.multipliers)
    assert loose.pruning_steps[0][1] > strict.pruning_steps[0][1]


@pytest.mark.parametrize(("width", "block_shingles"), [(2, 1_000_000), (5, 9_000)])
def test_groups_match_brute_force(spark, width, block_shingles):
    original = generate_prose(1, 120)
    variants = [
        replace_random_words(original, seed % 12 * 0.02 / width, seed)
        for seed in range(150)
    ]
    chain = [
        make_word_sequence("chain", start, start + 100) for start in range(0, 200, 8)
    ]
    at_threshold = [make_word_sequence("at", 0, size + width - 1) for size in (80, 100)]
    below_threshold = [
        make_word_sequence("below", 0, size + width - 1) for size in (79, 100)
    ]
    long_text = generate_prose(2, 50_000)
    similarity_cases = [
        *variants,
        *chain,
        *at_threshold,
        *below_threshold,
        long_text,
        long_text + " more",
    ]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "WORD", "É", "é", *similarity_cases]
    )
    grouped_df = group_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(width), block_shingles
    )
    assert_rows(
        grouped_df.select(*RESULT_COLUMNS),
        brute_force.find_near_duplicates(texts, width),
    )


def test_large_cluster_is_resolved_by_leader_without_extra_edges(spark, monkeypatch):
    edge_counts = []
    original_components = near_duplicates.connected_components

    def spy_connected_components(edges):
        edge_counts.append(edges.count())
        return original_components(edges)

    monkeypatch.setattr(
        near_duplicates, "connected_components", spy_connected_components
    )
    original = generate_prose(1, 200)
    texts = {doc_id: f"{original} copy-{doc_id}" for doc_id in range(3000)}
    grouped_df = group_near_duplicates(create_documents_df(spark, texts))
    assert_rows(grouped_df.groupBy("component_id").count(), [(0, 3000)])
    assert edge_counts == [0]


def test_multi_block_cluster_skips_internal_and_dissimilar_candidate_pairs(
    spark, monkeypatch
):
    join_row_counts, compared_ids = [], set()
    original_join = near_duplicates.join_summary
    original_link = near_duplicates._link_in_tiles

    def spy_join_summary(rows, summary, key):
        join_row_counts.append(
            (original_join(rows, summary, key).count(), rows.count())
        )
        return original_join(rows, summary, key)

    def spy_link_in_tiles(tile_assignments, followers, similarity):
        compared_ids.update(
            row.key.doc_id for row in tile_assignments.join(followers, "node").collect()
        )
        return original_link(tile_assignments, followers, similarity)

    monkeypatch.setattr(near_duplicates, "join_summary", spy_join_summary)
    monkeypatch.setattr(near_duplicates, "_link_in_tiles", spy_link_in_tiles)
    cluster_texts = {
        doc_id: f"{make_word_sequence('a', 0, 200)} copy-{doc_id}"
        for doc_id in range(400)
    }
    dissimilar_texts = {
        400: make_word_sequence("a", 0, 145),
        401: make_word_sequence("a", 0, 150),
    }
    grouped_df = group_near_duplicates(
        create_documents_df(spark, cluster_texts | dissimilar_texts),
        block_shingles=5_000,
    )
    assert_rows(grouped_df.groupBy("component_id").count(), [(0, 400), (400, 2)])
    assert compared_ids == dissimilar_texts.keys()
    assert all(n_out <= 2 * n_in for n_out, n_in in join_row_counts)


def test_documents_with_null_or_duplicate_ids_are_grouped_by_content(spark):
    a, b, c, d, e = (generate_prose(seed, 100) for seed in range(5))
    rows = [(5, a, "a"), (9, f"{a} more", "a"), (None, f"{a} again", "a")]
    rows += [(5, b, "b"), (2, f"{b} more", "b")]
    rows += [(None, c, "c"), (None, f"{c} more", "c"), (None, d, "d")]
    rows += [(5, e, "e"), (5, f"{e} more", "e")]
    grouped_df = group_near_duplicates(
        create_df(spark, "doc_id bigint, text string, key string", rows)
    )
    min_id_by_key = {"a": 5, "b": 2, "c": None, "d": None, "e": 5}
    assert_rows(
        grouped_df.select("key", "component_id"),
        [(key, min_id_by_key[key]) for *_, key in rows],
    )
    assert_rows(
        grouped_df.filter("kept").select("key", "doc_id"), list(min_id_by_key.items())
    )


def test_retained_rows_are_shuffled_once(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_query_plan(
        keep_one_per_group(read_table(session, small_dir, "documents"))
    )
    assert (
        len(re.findall(r"\) Exchange\n", plan))
        == len(re.findall(r"\) Scan parquet", plan))
        == 2
    )


def test_corpus_matches_brute_force(spark, odd_dir):
    expected = brute_force.find_near_duplicates(read_document_texts(odd_dir), 2)
    assert_rows(near_duplicate_groups(spark, odd_dir), expected)
