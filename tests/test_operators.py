"""Tests for DataFrame operators against brute-force implementations on small random inputs."""

import math
import random
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr

from landfall.functions.geo import EARTH_RADIUS_KM
from landfall.operators import changes, kmeans
from landfall.operators.graph import connected_components, resolve_pointer_chains
from landfall.operators.groups import (
    max_row_per_key,
    summarize_histogram,
    top_n_per_group,
)
from landfall.operators.itemsets import mine_association_rules
from landfall.operators.kmeans import assign_clusters
from landfall.operators.nearest import find_nearest_neighbour
from landfall.operators.ordered import (
    fill_missing_dates,
    lead_scan,
    lag_scan,
    scan_in_blocks,
    exclusive_prefix_sum,
)
from landfall.storage.scratch import materialize
from tests.comparison import assert_rows, get_query_plan, collect_sorted_rows
from tests.raw_data import create_df


def group_by_label(pairs) -> set[frozenset]:
    """Group ``(member, label)`` pairs by label and return the member sets without their labels."""
    members = {}
    for member, label in pairs:
        members.setdefault(label, set()).add(member)
    return set(map(frozenset, members.values()))


def test_connected_components_of_chain_star_cycle_and_self_loop(spark):
    chain = random.Random(1).sample(range(100), 100)
    star_edges = [(999, leaf) for leaf in range(200, 300)]
    edges = [
        *pairwise(chain),
        *star_edges,
        *star_edges,
        (400, 401),
        (401, 402),
        (402, 400),
        (500, 500),
    ]
    components_df = connected_components(create_df(spark, "a int, b int", edges))
    expected = (range(100), [999, *range(200, 300)], range(400, 403), [500])
    assert group_by_label(collect_sorted_rows(components_df)) == set(
        map(frozenset, expected)
    )
    assert components_df.count() == sum(map(len, expected))


def test_resolves_long_pointer_chains_and_excludes_cycles(spark):
    chain = [(0, True, None), *((node, False, node - 1) for node in range(1, 38))]
    unresolvable = [
        (50, False, 51),
        (51, False, 50),
        (52, False, 50),
        (53, False, 99),
        (54, False, None),
    ]
    paths_df = resolve_pointer_chains(
        create_df(spark, "node int, is_end boolean, target int", chain + unresolvable)
    )
    assert_rows(paths_df, [(node, 0, node) for node in range(38)])


class TestNearest:
    SCHEMA = "id string, lon double, lat double"

    @staticmethod
    def distance(a: tuple, b: tuple) -> float:
        lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a[1:], *b[1:]))
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        )
        lat_term = math.sin((lat_b - lat_a) / 2) ** 2
        return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(lat_term + lon_term))

    def test_matches_brute_force_search(self, spark):
        rng = random.Random(2)
        bounding_boxes = [
            (-180, 180, -90, 90),
            (10, 10.1, 50, 50.1),
            (179, 180, 0, 1),
            (-180, -179, 0, 1),
        ]
        positions = [
            (rng.uniform(*box[:2]), rng.uniform(*box[2:]))
            for box in bounding_boxes
            for _ in range(80)
        ]
        positions += [(5.0, 5.0)] * 30 + [(0.0, 90.0), (180.0, 90.0), (-180.0, -90.0)]
        points = [(f"K{rng.randrange(300)}", *position) for position in positions]
        sites = rng.sample(points, 90)

        expected = {}
        for point in points:
            candidate = min(
                (self.distance(point, s), s[0]) for s in sites if s[0] != point[0]
            )
            expected[point[0]] = min(candidate, expected.get(point[0], candidate))
        input_dfs = (create_df(spark, self.SCHEMA, rows) for rows in (points, sites))
        nearest_df = find_nearest_neighbour(*input_dfs, leaf_sites=4)
        assert_rows(
            nearest_df,
            [(key, site, distance) for key, (distance, site) in expected.items()],
        )

    def test_single_site_matches_antipodal_point_but_not_itself(self, spark):
        points_df = create_df(
            spark, self.SCHEMA, [("hub", 0.0, 0.0), ("far", 180.0, 0.0)]
        )
        nearest_df = find_nearest_neighbour(points_df, points_df.filter("id = 'hub'"))
        assert_rows(nearest_df, [("far", "hub", math.pi * EARTH_RADIUS_KM)])


def test_scans_carry_state_across_block_boundaries(spark):
    rng = random.Random(3)
    series = {
        "hot": sorted(rng.sample(range(-200, 200), 90)),
        "sparse": [-150, 170],
        "lone": [5],
    }
    df = create_df(
        spark, "key string, n bigint", [(k, n) for k, ns in series.items() for n in ns]
    )
    n = col("n")
    scans = {
        "before": lag_scan(n),
        "after": lead_scan(n),
        "total": exclusive_prefix_sum(n),
    }
    expected = [
        (key, value, prev_value, next_value, sum(values[:index]))
        for key, values in series.items()
        for index, (prev_value, value, next_value) in enumerate(
            zip([None, *values], values, [*values[1:], None])
        )
    ]
    assert_rows(scan_in_blocks(df, ["key"], expr("n div 10"), "n", scans), expected)


def test_missing_dates_are_filled_with_zeros(spark):
    days = [date(2016, 3, day) for day in range(1, 6)]
    df = create_df(
        spark, "key string, date date, n int", [("a", days[1], 7), ("a", days[3], 9)]
    )
    filled_df = fill_missing_dates(df, "key", ["n"], days[0], days[-1])
    assert_rows(filled_df, [("a", day, n) for day, n in zip(days, (0, 7, 0, 9, 0))])


def test_max_row_and_top_n_per_group(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "x"),
        ("a", None, "y"),
        (None, None, None),
    ]
    rows = create_df(spark, "key string, n int, note string", rows)
    assert_rows(
        max_row_per_key(rows, "key", ["n"]), [("a", 2, "x"), (None, None, None)]
    )
    top_n_df = top_n_per_group(rows, ["key"], [desc("n"), "note"], limit=2)
    assert_rows(top_n_df, [("a", 2, None, 1), ("a", 2, "x", 2), (None, None, None, 1)])


def test_histogram_quantiles_match_exact_quantiles(spark):
    rng = random.Random(4)
    samples = {
        size: sorted(rng.choices(range(12), k=size)) for size in (1, 2, 10, 11, 70)
    }
    buckets = [
        (n, *bucket)
        for n, v in samples.items()
        for bucket in Counter([*v, None]).items()
    ]
    histogram_df = create_df(
        spark, "key int, value int, n_rows bigint", [*buckets, (0, None, 3)]
    )
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    expected = [
        (
            n,
            n + 1,
            n,
            sum(v) / n,
            *(v[math.ceil(q * n) - 1] for q in quantiles.values()),
            v[-1],
        )
        for n, v in samples.items()
    ]
    summary_df = summarize_histogram(histogram_df, ["key"], "value", quantiles)
    assert_rows(summary_df, [*expected, (0, 3, 0, None, None, None, None)])


def test_association_rules_match_brute_force_counts(spark):
    rng = random.Random(5)
    rows = [tuple(rng.choices([1, 1, 1, 2, 3, None], k=3)) for _ in range(200)]
    baskets = [
        [f"{c}={v}" for c, v in zip("abc", row) if v is not None] for row in rows
    ]
    counts = Counter(
        itemset for b in baskets for k in (1, 2, 3) for itemset in combinations(b, k)
    )
    expected = [
        (
            list(antecedent),
            item,
            n,
            n / counts[antecedent],
            n / counts[antecedent] / (counts[item,] / len(rows)),
        )
        for itemset, n in counts.items()
        for item in itemset
        if (antecedent := tuple(i for i in itemset if i != item))
        and n >= 10
        and 2 * n >= counts[antecedent]
    ]
    df = create_df(spark, "a int, b int, c int", rows)
    assert expected
    assert_rows(
        mine_association_rules(df, "abc", Fraction(1, 20), Fraction(1, 2)), expected
    )


class TestClusters:
    SCHEMA = "id int, x double, y double"

    def cluster(self, df, k: int) -> set[frozenset]:
        return group_by_label(
            collect_sorted_rows(
                assign_clusters(df, ["x", "y"], k).select("id", "cluster")
            )
        )

    def test_finds_well_separated_clusters_regardless_of_partitioning(self, spark):
        centroids = np.array([(0, 0), (10, 0), (0, 1000)])
        noise = np.random.default_rng(6).normal(size=(90, 2)) * (0.3, 30)
        points = [(n, *map(float, centroids[n % 3] + noise[n])) for n in range(90)]
        df = create_df(spark, self.SCHEMA, points)
        expected = group_by_label((n, n % 3) for n in range(90))
        assert self.cluster(df, 3) == self.cluster(df.repartition(5), 3) == expected

    def test_no_empty_clusters_with_extreme_outlier(self, spark):
        points = [(n, float(n % 4), 7.0) for n in range(40)] + [(40, 1e9, 7.0)]
        assert len(self.cluster(create_df(spark, self.SCHEMA, points), 5)) == 5

    def test_fewer_points_than_clusters(self, spark):
        df = create_df(
            spark, self.SCHEMA, [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 1.0, 0.0)]
        )
        assert self.cluster(df, 5) == {frozenset({1, 2}), frozenset({3})}
        assert self.cluster(df.limit(0), 5) == set()

    def test_raises_when_not_converged(self, spark, monkeypatch):
        monkeypatch.setattr(kmeans, "MAX_STEPS", 1)
        with pytest.raises(RuntimeError, match="not settled"):
            self.cluster(
                create_df(spark, self.SCHEMA, [(n, float(n), 0.0) for n in range(9)]), 2
            )


def test_find_new_rows_uses_null_safe_equality(spark):
    schema = "day date, a int, b int"
    existing_rows = [
        (None, None, 1),
        (date(2016, 2, 29), 1, 1),
        (date.max, 1, 1),
        (date.min, None, None),
    ]
    new_rows = [
        (None, 1, None),
        (None, None, 2),
        (date(2016, 2, 28), 1, 1),
        (date(2016, 2, 29), 1, 2),
    ]
    incoming_df = create_df(spark, schema, existing_rows + new_rows)
    stored_df = create_df(spark, schema, existing_rows)
    assert_rows(changes.find_new_rows(incoming_df, stored_df, "a", "day"), new_rows)


def test_date_range_filter_prunes_calendar_months_despite_many_outliers(spark):
    months_df = spark.range(12_000).selectExpr(
        "id", "add_months(DATE '1570-01-31', int(id)) AS day"
    )
    stored_df = materialize(months_df)
    incoming_df = stored_df.filter("id % 2 = 1")
    filtered_df = stored_df.filter(changes.build_date_range_filter(incoming_df, "day"))
    assert set(collect_sorted_rows(incoming_df)) <= set(
        collect_sorted_rows(filtered_df)
    )
    in_calendar = "year(day) BETWEEN 2016 AND 2021"
    assert_rows(
        filtered_df.filter(in_calendar),
        collect_sorted_rows(incoming_df.filter(in_calendar)),
    )


def test_key_range_filter_is_pushed_down_and_skips_largest_gaps(spark):
    boundary_keys = [-(2**63), -1, 0, 2**63 - 1]
    keys = [*boundary_keys, *range(10**6, 2 * 10**6, 5_000), *range(10**10, 10**10 + 9)]
    gap_keys = [-5_000, 500_000, 10**9, 10**12]
    stored_df = materialize(
        create_df(spark, "id bigint", [(key,) for key in [*keys, *gap_keys, None]])
    )
    incoming_df = create_df(spark, "id bigint", [(key,) for key in [*keys, None]])
    filtered_df = stored_df.filter(changes.build_key_range_filter(incoming_df, "id"))
    assert_rows(filtered_df, [(key,) for key in keys])
    assert "PushedFilters: [Or(" in get_query_plan(filtered_df)
    assert stored_df.filter(
        changes.build_key_range_filter(incoming_df.limit(0), "id")
    ).isEmpty()
