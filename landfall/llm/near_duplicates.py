"""Group near-duplicate documents without enumerating all pairs in a group.

1. Documents with identical shingle sets are collapsed into one *node* with a numeric id.
2. MinHash LSH assigns nodes to buckets. Only nodes that share a bucket remain candidates.
3. Each candidate is compared with its *leader*, the node in its buckets with the most bucket
   collisions. This resolves a cluster of duplicates of any size in one comparison per member.
4. Candidate pairs not yet known to be connected are compared in *tiles* (pairs of bounded-size
   blocks), unless their distances from the leader rule out a match. Each tile emits only the
   edges that add a new connection.
5. The groups are the connected components of these edges, with each cluster as a single node.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from landfall.llm.batches import Columns, to_list_array, map_text_batches
from landfall.llm.corpus import (
    KEY_TYPE,
    join_summary,
    read_table,
    store,
    materialize_result,
    text_key,
    sanitized_text,
    join_results_by_text_key,
)
from landfall.llm.minhash import SimilarityConfig, Sketches
from landfall.operators.graph import connected_components

BLOCK_SHINGLES = 1_000_000
# Minimum weight of a document in a block, which bounds the number of pairs per tile.
_MIN_WEIGHT = 1_000
# Allow for floating-point error so that pairs exactly at the threshold are not pruned.
_ROUNDING_TOLERANCE = 1e-9


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum id in the row's group) and ``kept``.

    Shingles are ASCII-lowercased word n-grams; a text with too few words forms a single shingle.
    Null texts and texts without words match nothing. Duplicate rows get the same results.
    Different texts with the same id, or a null id, are separate documents: each group keeps its
    minimum id, with ties broken by text hash, and ``component_id`` is null if no member has an id.
    ``block_shingles`` affects only performance.
    """
    groups = materialize_result(
        docs.sparkSession,
        lambda: _assign_duplicate_groups(docs, similarity, block_shingles),
    )
    return join_results_by_text_key(docs, groups)


def keep_one_per_group(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, deduplicated by id and text."""
    groups = materialize_result(
        docs.sparkSession,
        lambda: _assign_duplicate_groups(docs, similarity, block_shingles),
    )
    # Duplicates are combined map-side, and the join then needs no second shuffle of the texts.
    rows = docs.select(text_key(), struct("*").alias("row")).dropDuplicates(["key"])
    return rows.join(groups.filter("kept"), "key").select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles and a 0.8 threshold."""
    docs = read_table(spark, data_dir, "documents")
    grouped = group_near_duplicates(docs, SimilarityConfig(shingle_words=2))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    texts = docs.select(text_key(), sanitized_text())
    schema = f"key {KEY_TYPE}, n_shingles long, digest binary, bands array<long>"
    sketches = store(
        map_text_batches(
            texts, partial(_compute_sketches, similarity=similarity), schema
        )
    )
    # Materialize node ids as they are assigned, so a task retry cannot change an id in use.
    nodes = store(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("key"), first("bands").alias("bands"))
        .withColumn("node", monotonically_increasing_id())
    )
    memberships = _find_shared_buckets(nodes)
    followers = _assign_leaders(
        memberships, nodes.select("node", "key"), texts, similarity
    )
    labels = followers.select(col("label").alias("node"))
    # A leader may itself match another leader, which connects their clusters.
    leader_edges = followers.filter("label != node").join(labels, "node", "left_semi")
    tile_assignments = _plan_comparison_tiles(
        _assign_blocks(memberships, followers, block_shingles), similarity
    )
    tile_edges = _link_in_tiles(tile_assignments, followers, similarity)
    components = connected_components(
        tile_edges.union(leader_edges.select("label", "node"))
    )

    members = followers.join(
        components.withColumnRenamed("node", "label"), "label", "left"
    )
    members = members.selectExpr(
        "node", "key", "coalesce(component, label) AS component"
    )
    component_keys = members.groupBy("component").agg(F.min("key").alias("least"))
    by_node = join_summary(members.drop("key"), component_keys, "component")
    min_key = coalesce("least", "key")
    by_digest = nodes.join(by_node, "node", "left").select(
        "digest", min_key.alias("least")
    )
    return (
        sketches.join(by_digest, "digest", "left")
        .withColumns({"component_id": min_key["doc_id"], "kept": min_key == col("key")})
        .select("key", "n_shingles", "component_id", "kept")
        .distinct()
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the (``bucket``, ``node``) memberships of buckets with at least two nodes.

    ``n_mates`` is the total size of the node's shared buckets.
    """
    memberships = nodes.select("node", explode("bands").alias("bucket"))
    shared = join_summary(
        memberships, memberships.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    return store(shared.select("bucket", "node", total_bucket_size.alias("n_mates")))


def _assign_leaders(
    memberships: DataFrame,
    keys: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each candidate node with its key, text, ``distance`` from its leader and ``label``.

    The label is the leader's id if the two match, and the node's own id otherwise.
    """
    bucket_leaders = memberships.groupBy("bucket").agg(
        F.max(struct("n_mates", "node")).alias("best")
    )
    by_node = join_summary(memberships, bucket_leaders, "bucket").groupBy("node")
    leaders = by_node.agg(F.max("best").node.alias("leader")).join(keys, "node")
    candidates = store(
        texts.join(leaders.hint("shuffle_hash"), "key").dropDuplicates(["key"])
    )
    pairs = candidates.join(
        candidates.selectExpr("node AS leader", "text AS leader_text"), "leader"
    )
    schema = f"node long, key {KEY_TYPE}, leader long, label long, distance double, weight long"
    compare = partial(_compare_to_leaders, similarity=similarity)
    return store(map_text_batches(pairs, compare, f"{schema}, text string"))


def _assign_blocks(
    memberships: DataFrame, followers: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign a ``block`` and a ``bench`` to each bucket membership.

    Each leader's followers form two subgroups (``camp``): those that match it and those that do
    not. Each subgroup is hash-partitioned into blocks according to its total weight. ``bench``
    identifies a (bucket, subgroup) pair.
    """
    followers = followers.withColumn("camp", xxhash64("leader", expr("label = leader")))
    n_blocks = ceil(F.sum("weight") / block_shingles).alias("n_blocks")
    subgroups = followers.groupBy("camp").agg(n_blocks)
    block = xxhash64("camp", pmod(xxhash64("node"), "n_blocks"))
    node_blocks = join_summary(followers, subgroups, "camp").withColumn("block", block)
    assignments = memberships.join(node_blocks, "node").withColumn(
        "bench", xxhash64("bucket", "camp")
    )
    return store(
        assignments.select(
            "bucket", "bench", "block", "node", "label", "leader", "distance"
        )
    )


def _plan_comparison_tiles(
    assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each node to the tiles (``one``, ``two``) in which it may have a new match.

    Each subgroup in a bucket (``bench``) is paired with the bucket's blocks that contain a
    different label, so a cluster prunes each of its own blocks once rather than once per member.
    Jaccard distance obeys the triangle inequality, so the difference between two documents'
    distances from a shared leader is a lower bound on the distance between them.
    """
    max_distance = 1 - similarity.threshold + _ROUNDING_TOLERANCE
    other_block = col("block").alias("other")
    other_leader = col("leader").alias("centre")
    block_bounds = assignments.groupBy("bucket", other_block, other_leader).agg(
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
        (F.min("distance") - max_distance).alias("nearest"),
        (F.max("distance") + max_distance).alias("farthest"),
    )
    subgroup_bounds = assignments.groupBy("bucket", "bench").agg(
        F.min("label").alias("own_lowest"), F.max("label").alias("own_highest")
    )
    labels_differ = "least(lowest, own_lowest) < greatest(highest, own_highest)"
    candidate_blocks = (
        join_summary(block_bounds, subgroup_bounds, "bucket")
        .filter(labels_differ)
        .drop("bucket")
    )
    pair = "block", "other"
    return (
        join_summary(assignments, candidate_blocks, "bench")
        .filter("lowest != label OR highest != label")
        .filter("centre != leader OR distance BETWEEN nearest AND farthest")
        .select(
            "node", "block", least(*pair).alias("one"), greatest(*pair).alias("two")
        )
        .distinct()
    )


def _link_in_tiles(
    trips: DataFrame, followers: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough label edges (``a``, ``b``) to connect all near-duplicates sharing a bucket.

    ``trips`` holds the node-to-tile assignments from :func:`_plan_comparison_tiles`.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity)

    tiles = trips.join(followers.select("node", "label", "text"), "node").groupBy(
        "one", "two"
    )
    return tiles.applyInArrow(find_edges, "a long, b long")


def _compute_sketches(rows: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    sketches = Sketches(rows["text"], similarity)
    return {
        "key": rows["key"],
        "n_shingles": [len(shingles) for shingles in sketches.sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sketches.sets],
        "bands": to_list_array(sketches.bands.view(np.int64)),
    }


def _compare_to_leaders(rows: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    encoded = pa.concat_arrays(
        [rows["text"], rows["leader_text"].fill_null("")]
    ).dictionary_encode()
    sketches = Sketches(encoded.dictionary, similarity)
    text_idx, leader_idx = encoded.indices.to_numpy().reshape(2, -1)
    matches_leader = [
        len(sketches.linked(*pair)) for pair in zip(text_idx, leader_idx[:, None])
    ]
    return {
        "node": rows["node"],
        "key": rows["key"],
        "leader": rows["leader"],
        "label": np.where(matches_leader, rows["leader"], rows["node"]),
        "distance": [sketches.distance(*pair) for pair in zip(text_idx, leader_idx)],
        "weight": [max(len(sketches.sets[i]), _MIN_WEIGHT) for i in text_idx],
        "text": rows["text"],
    }


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of matches between a tile's two blocks, or within its only block."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    sketches = Sketches(tile["text"].combine_chunks().fill_null(""), similarity)
    blocks = tile["block"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    smaller, larger = sorted(
        (np.flatnonzero(blocks == block) for block in blocks[[0, -1]]), key=len
    )
    edges = []
    for query in smaller:
        candidates = larger[query + 1 :] if blocks[0] == blocks[-1] else larger
        matches = sketches.linked(
            query, candidates[labels[candidates] != labels[query]]
        )
        for label in np.unique(labels[matches]):
            edges.append((labels[query], label))
            labels[labels == label] = labels[query]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
