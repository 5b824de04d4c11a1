"""Spatial joins between points and polygon layers.

Points have the columns ``x`` and ``y``. They are equi-joined to the bands of a layer (see
``outlines``) on grid cells. Bounding boxes are checked first, and edges only where those match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from headroom.functions import geometry
from headroom.operators.crowding import (
    HOT_CELL_THRESHOLD,
    find_hot_cells,
    subdivide_hot_cells,
)
from headroom.operators.grid import (
    BOX_WIDTH,
    CELL_COLUMNS,
    Grid,
    explode_to_cells,
    explode_shells,
    prevent_broadcast,
)
from headroom.operators.keyed import columns_except
from headroom.operators.outlines import BBOX_COLUMNS, EDGE, explode_band_edges
from headroom.workspace import stage

_POINT_IN_BBOX = "x > min_x AND x < max_x AND y >= min_y AND y < max_y"
_POINT_IN_BAND = (
    f"({_POINT_IN_BBOX} AND {geometry.edges_contain_point('edges', 'x', 'y')})"
)

# Distance from a point to a bounding box; 0 if the point is inside.
BOX_DISTANCE = geometry.norm(
    *(f"greatest(min_{v} - {v}, {v} - max_{v}, 0D)" for v in "xy")
)


def join_points_to_polygons(
    points: DataFrame,
    *layers: DataFrame,
    how: str = "left",
    grid: Grid | None = None,
    few_points: bool = False,
) -> DataFrame:
    """Join each point to the features that contain it, one layer at a time.

    Containment excludes the boundary. Multiple matches produce multiple rows. ``how`` is the join
    type: with ``left`` a point without a match, or without coordinates, gets nulls; ``inner``
    drops it; ``left_anti`` keeps only such points. All layers share one grid, so the points are
    shuffled once. Hot cells, which contain many small polygons, are subdivided first.

    Set ``few_points`` when the points cover a small part of the map, such as a batch of changes.
    The result is the same, but polygons far from every point are only scanned, not split and
    shuffled.
    """
    grid = grid or Grid.fit(*layers)
    if few_points:
        layers = _filter_polygons_by_tile(points, layers, grid.widest)
    point_cells = joined = grid.place(points)
    indexes, cell_keys = [
        grid.index(layer, point_cells) for layer in layers
    ], CELL_COLUMNS
    if grid.specks > HOT_CELL_THRESHOLD:
        hot_cells, cell_keys = find_hot_cells(layers, grid), (*CELL_COLUMNS, "subcell")
        joined = subdivide_hot_cells(point_cells, ("x", "y", "x", "y"), hot_cells)
        indexes = [
            subdivide_hot_cells(index, BBOX_COLUMNS, hot_cells) for index in indexes
        ]
    band_aliases = {name: f"band_{name}" for name in cell_keys}
    join_condition = expr(
        " AND ".join([*map(" = ".join, band_aliases.items()), _POINT_IN_BAND])
    )
    for index in indexes:
        joined = joined.join(
            prevent_broadcast(index.withColumnsRenamed(band_aliases)),
            join_condition,
            how,
        )
        joined = joined.drop(*band_aliases.values(), *BBOX_COLUMNS, "edges")
    return joined.drop(*cell_keys)


def filter_candidate_polygons(
    points: DataFrame, layer: DataFrame, grid: Grid
) -> DataFrame:
    """Filter the layer to the polygons that may contain a point.

    ``join_points_to_polygons`` gives the same result on the filtered layer. Use this when polygons
    far outnumber points. Only a bounding box and a hash per polygon are joined to the points, and
    only polygons whose box contains a point are split into bands afterwards. Polygons too wide for
    the grid are always kept.
    """
    bbox_expr = f"inline(array({geometry.bounding_box('shell')}))"
    bboxes = explode_shells(layer).selectExpr(
        "xxhash64(shell) AS shell_hash", bbox_expr
    )
    is_wide, cell_keys = f"{BOX_WIDTH} > {grid.reach!r}D", CELL_COLUMNS
    point_cells = grid.place(points)
    index = explode_to_cells(bboxes.filter(f"NOT ({is_wide})"), f"{grid.cell!r}D")
    if grid.specks > HOT_CELL_THRESHOLD:
        hot_cells, cell_keys = find_hot_cells([layer], grid), (*CELL_COLUMNS, "subcell")
        point_cells = subdivide_hot_cells(point_cells, ("x", "y", "x", "y"), hot_cells)
        index = subdivide_hot_cells(index, BBOX_COLUMNS, hot_cells)
    join_condition = expr(
        " AND ".join(
            [*(f"box.{name} = point.{name}" for name in cell_keys), _POINT_IN_BBOX]
        )
    )
    point_coords = point_cells.select(*cell_keys, "x", "y").alias("point")
    hashes = (
        index.alias("box")
        .join(point_coords, join_condition, "left_semi")
        .select("shell_hash")
    )
    if grid.top_level:
        hashes = hashes.union(bboxes.filter(is_wide).select("shell_hash"))
    # Staging gives the hashes a known size, so Spark broadcasts them only if the table is small.
    is_candidate = expr("xxhash64(get(geom[0], 0)) = shell_hash")
    return _explode_polygons(layer).join(
        stage(hashes.distinct()), is_candidate, "left_semi"
    )


def _explode_polygons(layer: DataFrame) -> DataFrame:
    return layer.withColumn("geom", explode("geom")).withColumn("geom", array("geom"))


def _filter_polygons_by_tile(
    points: DataFrame, layers: Sequence[DataFrame], tile_size: float
) -> list:
    """Filter each layer to polygons whose first vertex is in a point's tile or an adjacent one."""
    size_literal = f"{tile_size!r}D"
    for axis in "xy":
        tile = f"floor({axis} / {size_literal})"
        points = points.selectExpr(
            "*", f"explode(sequence({tile} - 1, {tile} + 1)) AS tile_{axis}"
        )
    # Staging gives the tiles a known size, so Spark broadcasts them if the table really is small.
    tiles = stage(points.select("tile_x", "tile_y").distinct())
    first_vertex = "get(get(geom[0], 0), 0)"
    in_tile = expr(
        f"floor({first_vertex}[0] / {size_literal}) = tile_x AND floor({first_vertex}[1] / {size_literal}) = tile_y"
    )
    return [
        _explode_polygons(layer).join(tiles, in_tile, "left_semi") for layer in layers
    ]


def join_nearby_bands(
    points: DataFrame, layer: DataFrame, radius: float, grid: Grid
) -> DataFrame:
    """Join each point to the bands whose bounding box is within ``radius`` of it."""
    grid = grid.padded(radius)
    point_cells = grid.place(points)
    pairs = point_cells.join(
        prevent_broadcast(grid.index(layer, point_cells, radius)), list(CELL_COLUMNS)
    )
    return pairs.filter(f"{BOX_DISTANCE} <= {float(radius)!r}D").drop(*CELL_COLUMNS)


def join_within_distance(
    points: DataFrame, key: Sequence[str], layer: DataFrame, radius: float
) -> DataFrame:
    """Return distinct pairs of a point's ``key`` and the columns of a feature within ``radius``.

    A feature matches if it contains the point or has an edge at most ``radius`` from it.
    """
    output_columns = [*key, *columns_except(layer, "geom")]
    max_distance = f"{float(radius)!r}D"
    # A contained point near the left or right side of the bounding box is also near an edge, so
    # it needs no containment test.
    is_deep_inside = f"x - min_x > {max_distance} AND max_x - x > {max_distance} AND {_POINT_IN_BAND}"
    candidates = join_nearby_bands(points, layer, radius, Grid.fit(layer)).selectExpr(
        *output_columns, "x", "y", "edges", f"explode(array({is_deep_inside})) AS held"
    )
    matches = explode_band_edges(candidates).filter(
        f"held OR {EDGE.distance('x', 'y')} <= {max_distance}"
    )
    return matches.select(*output_columns).distinct()
