"""Graph algorithms whose iteration count is logarithmic in the length of the longest chain.

Each iteration is materialized to the shared scratch directory, so losing an executor costs at most
one iteration. Join inputs are stored tables, which Spark broadcasts or splits by their actual size.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from landfall.operators.joins import union_all
from landfall.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a ``component``, a member node's id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration every node
    merges into its lowest-ranked neighbour, and completed components are dropped. The first
    iteration ranks by node id, so stars centred on a low id contract immediately. Later iterations
    rank by a newly seeded hash, which shortens any chain by a constant factor.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    for iteration in count():
        mappings.append(materialize(_find_min_neighbours(edges, iteration)))
        contracted_df = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialize(
            contracted_df.filter(col("a") != col("b")).select(*endpoints).distinct()
        )
        if edges.isEmpty():
            break

    components_df = mappings.pop()
    while mappings:
        components_df = materialize(
            _relabel(mappings.pop(), "component", components_df)
        )
    return components_df


def resolve_pointer_chains(nodes_df: DataFrame) -> DataFrame:
    """Resolve each node's pointer chain to its terminal node (``end``) and distance (``hops``).

    ``nodes_df`` has a unique ``node``, an ``is_end`` flag and, for non-terminal nodes, a ``target``.
    Nodes that lead to a cycle or a dangling pointer are dropped. Pointer jumping doubles the distance
    covered in each iteration; once an iteration resolves no nodes, no later one can.
    """
    is_end = col("is_end")
    paths_df = materialize(
        nodes_df.select(
            "node",
            when(is_end, col("node")).otherwise(col("target")).alias("end"),
            (~is_end).cast("int").alias("hops"),
            is_end.alias("arrived"),
        )
    )
    resolved_dfs = []
    while True:
        resolved_dfs.append(paths_df.filter("arrived"))
        unresolved_df = paths_df.filter("NOT arrived")
        if resolved_dfs[-1].isEmpty():
            return union_all(resolved_dfs).drop("arrived")
        successors_df = union_all([*resolved_dfs, unresolved_df]).toDF(
            "end", "next", "more_hops", "arrived"
        )
        paths_df = materialize(
            unresolved_df.drop("arrived")
            .join(successors_df, "end")
            .selectExpr("node", "next AS end", "hops + more_hops AS hops", "arrived")
        )


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours; hubs aggregate map-side."""

    def build_sort_key(node_col: str) -> Column:
        rank = xxhash64(lit(iteration), node_col) if iteration else lit(0)
        return struct(rank.alias("rank"), col(node_col).alias("id"))

    min_endpoint = least(build_sort_key("a"), build_sort_key("b"))
    candidates_df = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("to")
    )
    return candidates_df.groupBy("node").agg(F.min("to")["id"].alias("component"))


def _relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df.toDF(column, "_merged"), column, "left")
    return joined_df.withColumn(column, coalesce("_merged", column)).select(*df.columns)
