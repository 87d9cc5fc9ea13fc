"""Deterministic k-means that is independent of row order and partitioning.

MLlib initialises k-means from per-partition samples, so the same table can cluster differently
after compaction. Here the initial centres come from a coarse, fixed-size histogram, and each Lloyd
iteration is a single aggregation over all rows that returns k rows.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    transform,
    when,
)

Centres = list[list[float]]

# Cell count of the initialisation grid, and its extent from the mean in standard deviations.
HISTOGRAM_CELLS = 8_000
HISTOGRAM_SPAN = 4.0
SEED_TRIALS = 10
MAX_STEPS = 200
# Convergence threshold: stop once at most this fraction of rows would be reassigned.
TOLERANCE = 0.001


def standardize_features(rows: DataFrame, features: Sequence[str]) -> Column:
    """Return an array of features scaled to mean 0 and variance 1. Constant features become 0."""
    stddev_exprs = (when(F.min(f) < F.max(f), stddev_pop(f)) for f in features)
    means, stddevs = rows.agg(array(*map(avg, features)), array(*stddev_exprs)).first()
    return array(
        *(
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(features, means, stddevs)
        )
    )


def assign_clusters(rows: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add a ``cluster`` column (0 to k - 1) by distance over the standardised, non-null features.

    ``rows`` is scanned once per iteration, so it should be materialised. All k clusters are used if
    there are at least k distinct points. Raises ``RuntimeError`` if k-means does not converge.
    """
    points = rows.withColumn("_point", standardize_features(rows, features))
    centres = _init_centres(_build_histogram(points, len(features)), k)
    cluster = (
        _nearest(_run_lloyd_iterations(points, centres, k))["cluster"]
        if centres
        else lit(0)
    )
    return points.withColumn("cluster", cluster).drop("_point")


def _run_lloyd_iterations(
    points: DataFrame, initial_centres: Centres, k: int
) -> Centres:
    """Run Lloyd iterations until the cluster assignments converge within ``TOLERANCE``."""
    previous_centres, centres = None, initial_centres
    for _ in range(MAX_STEPS):
        stats = _compute_cluster_stats(points, centres, previous_centres)
        distance, farthest_point = max(row.farthest for row in stats)
        # Reseed an empty cluster with the point that is farthest from its centre.
        reseeded_centres = [farthest_point] if len(stats) < k and distance > 0 else []
        reassigned_fraction = sum(row.n_moved for row in stats) / sum(
            row.n for row in stats
        )
        if reassigned_fraction <= TOLERANCE and not reseeded_centres:
            return previous_centres
        previous_centres = centres
        centres = [row.mean for row in stats] + reseeded_centres
    raise RuntimeError(f"The clusters have not settled after {MAX_STEPS} steps")


def _compute_cluster_stats(
    points: DataFrame, centres: Centres, before: Centres | None
) -> list[Row]:
    """Return each cluster's size, reassigned point count, mean and farthest point."""
    cluster = col("_nearest.cluster")
    is_reassigned = cluster != _nearest(before)["cluster"] if before else lit(True)
    stats_df = (
        points.withColumn("_nearest", _nearest(centres))
        .groupBy(cluster)
        .agg(
            count("*").alias("n"),
            count_if(is_reassigned).alias("n_moved"),
            _mean_vector(len(centres[0])),
            F.max(struct("_nearest.distance", "_point")).alias("farthest"),
        )
    )
    return sorted(stats_df.collect())


def _mean_vector(n_dims: int) -> Column:
    return array(*(avg(get("_point", axis)) for axis in range(n_dims))).alias("mean")


def _nearest(centres: Centres) -> Column:
    """Return a struct of the nearest centre's squared ``distance`` and ``cluster`` index."""

    def build_candidate_sql(cluster_id: int, centre: list[float]) -> str:
        squares = (
            f"pow(_point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centre)
        )
        return (
            f"named_struct('distance', {' + '.join(squares)}, 'cluster', {cluster_id})"
        )

    return expr(
        f"array_min(array({', '.join(build_candidate_sql(*item) for item in enumerate(centres))}))"
    )


def _build_histogram(points: DataFrame, n_dims: int) -> list[tuple[list[float], int]]:
    """Return the mean and count of each non-empty grid cell, clamping outliers to edge cells."""
    bins_per_axis = max(int(HISTOGRAM_CELLS ** (1 / n_dims)), 1)

    def to_bin(value: Column) -> Column:
        bin_index = floor(
            (value + HISTOGRAM_SPAN) * bins_per_axis / (2 * HISTOGRAM_SPAN)
        )
        return least(greatest(bin_index, lit(0)), lit(bins_per_axis - 1))

    cells = points.groupBy(transform("_point", to_bin)).agg(
        _mean_vector(n_dims), count("*").alias("n")
    )
    return [(row.mean, row.n) for row in sorted(cells.collect())]


def _init_centres(cells: list[tuple[list[float], int]], k: int) -> Centres:
    """Return the centres from the best of several weighted k-means++ runs on the histogram."""
    if len(cells) <= k:
        return [mean for mean, _ in cells]
    means, counts = (np.array(column, dtype=float) for column in zip(*cells))
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.square(means[:, None] - centres).sum(axis=2)

    def run_trial() -> np.ndarray:
        centres = means[[rng.choice(len(means), p=counts / counts.sum())]]
        while len(centres) < k:
            weights = counts * squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [centres, means[rng.choice(len(means), p=weights / weights.sum())]]
            )
        for _ in range(MAX_STEPS):
            labels = squared_distances(centres).argmin(axis=1)
            masks = (labels == cluster for cluster in np.unique(labels))
            new_centres = np.array(
                [np.average(means[m], axis=0, weights=counts[m]) for m in masks]
            )
            if np.array_equal(new_centres, centres):
                break
            centres = new_centres
        return centres

    trials = (run_trial() for _ in range(SEED_TRIALS))
    return sorted(
        min(
            trials, key=lambda centres: counts @ squared_distances(centres).min(axis=1)
        ).tolist()
    )
