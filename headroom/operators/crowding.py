"""Mitigate spatial join skew by subdividing hot grid cells that hold many small polygons.

A dense urban area may fit in one cell of a grid that suits the rest of the map. That cell is small
in bytes, so adaptive execution does not split it, yet each of its points would be compared with
each of its polygons. It gets its own subgrid, with a spacing (``_pitch``) suited to those polygons.
Subgrid indices wrap modulo ``_lanes``, so a large polygon covering the area is replicated in
proportion to the cell's polygon count, however fine the spacing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.operators.grid import (
    CELL_COLUMNS,
    FEATURES_PER_CELL,
    Grid,
    explode_to_wrapped_lanes,
    explode_shells,
)
from headroom.operators.keyed import aggregate
from headroom.workspace import stage

# A cell is subdivided if it holds more small polygons than this.
HOT_CELL_THRESHOLD = 512


def find_hot_cells(layers: Sequence[DataFrame], grid: Grid) -> DataFrame:
    """Return the cells with over ``HOT_CELL_THRESHOLD`` small polygons, each with its subgrid.

    A polygon counts in the cell of its first vertex. The result is staged so that its size is
    known and Spark broadcasts it only if it is small.
    """
    small_polygons = (
        explode_shells(*layers)
        .selectExpr(
            "get(shell, 0) AS start", "get(shell, int(size(shell) div 2)) AS opposite"
        )
        .selectExpr("start[0] AS x", "start[1] AS y", "opposite")
        .selectExpr(
            "x", "y", "greatest(abs(opposite[0] - x), abs(opposite[1] - y)) AS width"
        )
        .filter(f"width > 0 AND width <= {grid.speck!r}D")
    )
    cell_stats = aggregate(
        grid.place(small_polygons),
        CELL_COLUMNS,
        "count(*) AS n",
        "exp(avg(ln(width))) AS typical",
    )
    return stage(
        cell_stats.filter(f"n > {HOT_CELL_THRESHOLD}").selectExpr(
            *CELL_COLUMNS,
            f"ceil(sqrt(n) / {FEATURES_PER_CELL}) AS _lanes",
            f"least(typical * {FEATURES_PER_CELL}, {grid.cell!r}D / _lanes) AS _pitch",
        )
    )


def subdivide_hot_cells(
    df: DataFrame, bbox_cols: Sequence[str], hot_cells: DataFrame
) -> DataFrame:
    """Replicate cell-indexed rows to each ``subcell`` their bounding box covers (0 if not hot).

    ``bbox_cols`` names the columns of the west, south, east and north bounds. A point remains one
    row, and shares its subcell with exactly one copy of each box that contains it.
    """
    west, south, east, north = (f"nvl2(_pitch, {col}, 0D)" for col in bbox_cols)
    subgrid_args = "coalesce(_pitch, 1D)", "coalesce(_lanes, 1)"
    df = df.join(hot_cells, list(CELL_COLUMNS), "left")
    df = explode_to_wrapped_lanes(df, "_across", west, east, *subgrid_args)
    df = explode_to_wrapped_lanes(df, "_up", south, north, *subgrid_args)
    subcell = expr("_across * coalesce(_lanes, 1) + _up")
    return df.withColumn("subcell", subcell).drop("_across", "_up", "_pitch", "_lanes")
