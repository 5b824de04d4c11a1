"""Nearest-neighbour search from points to polygon boundaries, with no distance limit."""

import math

from pyspark.sql import DataFrame

from headroom.functions import geometry
from headroom.operators.grid import CELL_COLUMNS, Grid, prevent_broadcast
from headroom.operators.keyed import aggregate, skew_safe_join, columns_except
from headroom.operators.outlines import BBOX_COLUMNS, EDGE, explode_band_edges, to_bands
from headroom.operators.spatial_join import BOX_DISTANCE, join_nearby_bands
from headroom.workspace import materialize

# Radius of the initial search, as a fraction of the grid cell size.
NEAR_RADIUS_FRACTION = 1 / 32
# Each level of the branch-and-bound search splits a region into this many parts per axis.
FAN_OUT = 8


def find_nearest_features(
    points: DataFrame,
    key_col: str,
    layer: DataFrame,
    tolerance: float,
    grid: Grid | None = None,
) -> DataFrame:
    """Return the nearest features and the minimum edge ``distance`` for each point's ``key_col``.

    All features within ``tolerance`` of the minimum distance are returned. A single join resolves
    the points that have a boundary nearby; only the rest need the more expensive global search.
    """
    grid = grid or Grid.fit(layer)
    points = materialize(points.select(key_col, "x", "y"))
    feature_cols = columns_except(layer, "geom")
    tolerance_sql = f"{float(tolerance)!r}D"

    def select_nearest(candidates: DataFrame) -> DataFrame:
        distances = aggregate(
            explode_band_edges(candidates),
            [key_col, *feature_cols],
            f"min({EDGE.distance('x', 'y')}) AS gap",
        )
        with_min_distance = distances.selectExpr(
            "*", f"min(gap) OVER (PARTITION BY {key_col}) AS distance"
        )
        return with_min_distance.filter(f"gap <= distance + {tolerance_sql}").drop(
            "gap"
        )

    radius = grid.cell * NEAR_RADIUS_FRACTION
    nearby = select_nearest(join_nearby_bands(points, layer, radius + tolerance, grid))
    matched = materialize(nearby.filter(f"distance <= {radius!r}D"))
    unmatched = materialize(points.join(matched, key_col, "left_anti"))
    if unmatched.isEmpty():
        return matched
    return matched.unionByName(
        select_nearest(
            _branch_and_bound(
                unmatched, key_col, layer, grid.cell / FAN_OUT, tolerance_sql
            )
        )
    )


def _branch_and_bound(
    points: DataFrame,
    key_col: str,
    layer: DataFrame,
    leaf_size: float,
    tolerance_sql: str,
) -> DataFrame:
    """Join points to their candidate nearest bands by branch and bound over nested regions.

    Each region stores the bounding box of its bands and one of their vertices. At each level a
    point prunes the regions whose box is farther away than some region's vertex, leaving only a few.
    """
    bands = to_bands(layer).selectExpr(
        "*",
        "array(edges[0].x0, edges[0].y0) AS vertex",
        f"floor(edges[0].x0 / {leaf_size!r}D) AS cell_x",
        f"floor(edges[0].y0 / {leaf_size!r}D) AS cell_y",
    )
    region_aggs = [f"{col[:3]}({col}) AS {col}" for col in BBOX_COLUMNS] + [
        "min(vertex) AS vertex"
    ]
    leaves = materialize(aggregate(bands, CELL_COLUMNS, *region_aggs))
    extent = (
        leaves.selectExpr("max(greatest(abs(cell_x), abs(cell_y)))").first()[0] or 0
    )
    # After coarsening by this many levels, every cell is in one of the four around the origin.
    depth = math.floor(math.log(extent + 1, FAN_OUT)) + 1
    for axis in CELL_COLUMNS:
        points = points.selectExpr("*", f"explode(array(-1L, 0L)) AS {axis}")
    for level in reversed(range(depth)):
        scaled = leaves.selectExpr(
            *BBOX_COLUMNS,
            "vertex",
            *(f"floor({axis} / {FAN_OUT**level}) AS {axis}" for axis in CELL_COLUMNS),
        )
        regions = aggregate(scaled, CELL_COLUMNS, *region_aggs).selectExpr(
            *BBOX_COLUMNS,
            "vertex",
            "struct(cell_x, cell_y) AS region",
            *(f"floor({axis} / {FAN_OUT}) AS {axis}" for axis in CELL_COLUMNS),
        )
        vertex_distance = geometry.norm("vertex[0] - x", "vertex[1] - y")
        points = (
            skew_safe_join(points.drop("bound"), regions, list(CELL_COLUMNS))
            .selectExpr(
                "*",
                f"min({vertex_distance}) OVER (PARTITION BY {key_col}) + {tolerance_sql} AS bound",
            )
            .filter(f"{BOX_DISTANCE} <= bound")
            .select(key_col, "x", "y", "bound", "region.*")
        )
    return points.join(prevent_broadcast(bands), list(CELL_COLUMNS)).filter(
        f"{BOX_DISTANCE} <= bound"
    )
