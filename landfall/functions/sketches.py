"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
PRECISION = 14


def build_distinct_sketch(values: Column | str) -> Column:
    """Aggregate integers or strings into a sketch, ignoring nulls."""
    return hll_sketch_agg(values, PRECISION)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate the number of distinct values in a sketch.

    The estimate from an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
