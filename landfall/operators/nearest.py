"""Exact nearest-neighbour join on the sphere, with no distance limit.

Sites are indexed in a hierarchical grid in which each cell stores the bounding box of its sites.
Each point starts with all top-level cells as candidates and descends one level per equi-join. At
each level, cells are pruned if their bounding box lies outside the search radius (``reach``), the
distance to the nearest site found so far. A point therefore visits only a few cells per level,
however dense or distant the surrounding sites are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from landfall.functions.geo import great_circle_km, to_unit_vector
from landfall.operators.groups import top_n_per_group
from landfall.storage.scratch import materialize

# Each level splits a cell into a 4 x 4 grid; the deepest cells are about 4 cm wide.
BITS_PER_LEVEL = 2
LEVELS = 15
MAX_LEAF_SITES = 32
# Levels up to this one have at most 65,536 cells. Broadcast them, because most points fall in a
# few cells and a shuffle by cell would be skewed.
BROADCAST_LEVELS = 4

_AXES = ("x", "y", "z")
_DIAMETER = 2.0
# Tolerance for floating-point error in the bounds, so that tied sites are not pruned.
_EPSILON = 1e-12


def find_nearest_neighbour(
    points: DataFrame, sites: DataFrame, leaf_sites: int = MAX_LEAF_SITES
) -> DataFrame:
    """Find the nearest site with a different id for each point ``id``.

    Returns ``id``, ``site_id`` and ``distance_km``. Both inputs need non-null ``id``, ``lon`` and
    ``lat`` columns, and an id may have several positions. Ties go to the lowest site id. An id is
    omitted if no site has a different id. The search stops at the first level where no cell has
    more than ``leaf_sites`` sites.
    """
    # Among sites at the same position, only the two lowest ids can be a nearest neighbour.
    sites = top_n_per_group(sites.distinct(), ["lon", "lat"], ["id"], limit=2)
    sites = materialize(_with_unit_vector(sites.drop("rank")))
    cells = materialize(_summarize_cells(sites))
    max_overfull_level = (
        cells.filter(col("n_sites") > leaf_sites).agg(F.max("level")).first()[0]
    )
    depth = min((max_overfull_level or 0) + 1, LEVELS)

    top_cells = sequence(lit(0), lit(4**BITS_PER_LEVEL - 1))
    initial_cols = {"parent": explode(top_cells), "reach": lit(_DIAMETER + _EPSILON)}
    candidates = _with_unit_vector(points.distinct()).withColumns(initial_cols)
    for level in range(1, depth + 1):
        grid = cells.filter(col("level") == level)
        candidates = _expand_candidate_cells(
            candidates, broadcast(grid) if level <= BROADCAST_LEVELS else grid
        )

    leaves = sites.select(
        _cell_id(lit(depth)).alias("parent"), struct(*sites.columns).alias("site")
    )
    distance = great_circle_km(*map(col, ("lon", "lat", "site.lon", "site.lat")))
    neighbour = struct(distance.alias("distance_km"), col("site.id").alias("site_id"))
    return (
        candidates.join(leaves, "parent")
        .filter(_chord_distance("site") <= col("reach"))
        .groupBy("id")
        .agg(F.min(neighbour).alias("nearest"))
        .select("id", "nearest.site_id", "nearest.distance_km")
    )


def _with_unit_vector(df: DataFrame) -> DataFrame:
    return df.withColumns(dict(zip(_AXES, to_unit_vector("lon", "lat"))))


def _cell_id(level: Column) -> Column:
    """Return the id of the grid cell that contains the row's position at ``level``."""
    cells_per_axis = F.pow(lit(2**BITS_PER_LEVEL), level).cast("bigint")
    lon_index = least(
        floor((col("lon") + 180) / 360 * cells_per_axis), cells_per_axis - 1
    )
    lat_index = least(
        floor((col("lat") + 90) / 180 * cells_per_axis), cells_per_axis - 1
    )
    return lon_index * cells_per_axis + lat_index


def _summarize_cells(sites: DataFrame) -> DataFrame:
    """Return each non-empty cell with its site count, bounding box and two representative sites.

    The representatives have the lowest and highest id. A top-level cell is its own parent.
    """
    level = col("level")
    site = struct("id", *_AXES)
    parent = _cell_id(greatest(level - 1, lit(1)))
    return (
        sites.withColumn("level", explode(sequence(lit(1), lit(LEVELS))))
        .groupBy(level, parent.alias("parent"), _cell_id(level).alias("cell"))
        .agg(
            count("*").alias("n_sites"),
            struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
            struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
            F.min(site).alias("first_site"),
            F.max(site).alias("last_site"),
        )
    )


def _expand_candidate_cells(candidates: DataFrame, cells: DataFrame) -> DataFrame:
    """Replace each point's candidate cells with the children that may contain its nearest site."""
    bbox_distance = _vector_norm(
        "greatest(low.{axis} - {axis}, {axis} - high.{axis}, 0D)"
    )
    site_distance = least(_chord_distance("first_site"), _chord_distance("last_site"))
    point_window = Window.partitionBy("id", "lon", "lat")
    return (
        candidates.join(cells, "parent")
        .withColumn("parent", col("cell"))
        .select(
            *candidates.columns,
            bbox_distance.alias("to_box"),
            site_distance.alias("to_witness"),
        )
        .filter("to_box <= reach AND to_witness IS NOT NULL")
        .withColumn(
            "reach", least("reach", F.min("to_witness").over(point_window) + _EPSILON)
        )
        .filter("to_box <= reach")
        .select(*candidates.columns)
    )


def _chord_distance(site_col: str) -> Column:
    """Return the straight-line distance from a point to a site, or null if they share an id."""
    return when(
        col(f"{site_col}.id") != col("id"), _vector_norm(site_col + ".{axis} - {axis}")
    )


def _vector_norm(component_template: str) -> Column:
    """Return the Euclidean norm of a vector, given a SQL template for each ``{axis}`` component."""
    squares = (f"pow({component_template.format(axis=axis)}, 2)" for axis in _AXES)
    return expr(f"sqrt({' + '.join(squares)})")
