"""Detection and repair of self-intersecting polygons.

A feature's edges are exploded into rows and self-joined on a per-feature grid, so a long shoreline
needs no all-pairs comparison and is not processed by a single task. The cell size is derived from
the edge lengths and the grid wraps around, so a distant outlier vertex neither coarsens the grid
nor adds cells to it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.functions import geometry
from headroom.operators.dissolve import assemble_polygons
from headroom.operators.grid import (
    CELL_COLUMNS,
    explode_to_wrapped_lanes,
    prevent_broadcast,
)
from headroom.operators.keyed import aggregate
from headroom.operators.outlines import (
    EDGE,
    explode_line_edges,
    reverse_edges_unless,
    normalize_edge_direction,
)
from headroom.workspace import materialize

OTHER_EDGE = geometry.Edge.of("other_")

_EDGES_CROSS = f"""{EDGE.side(OTHER_EDGE.x0, OTHER_EDGE.y0)} * {EDGE.side(OTHER_EDGE.x1, OTHER_EDGE.y1)} < 0
    AND {OTHER_EDGE.side(EDGE.x0, EDGE.y0)} * {OTHER_EDGE.side(EDGE.x1, EDGE.y1)} < 0"""

# New vertices are snapped to 1/2^20 of a foot, so that edges crossing at one point share a vertex.
_SNAP_SCALE = 2.0**20
# Number of longest edges ignored when sizing a feature's cells, capped at a quarter of its edges.
_STRAY_EDGES = 16

_GRID_COLUMNS = ("pitch", "lanes")


def find_self_intersections(features: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``key`` of each feature with two edges that cross at a point interior to both."""
    return (
        _candidate_edge_pairs(_extract_edges(features, key), key)
        .filter(_EDGES_CROSS)
        .select(*key)
        .distinct()
    )


def repair_geometries(features: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a valid ``geom`` for each ``key`` whose rings enclose a non-zero area.

    Open rings are closed. The interior follows the non-zero winding rule: the area a shell winds
    around, minus the area that polygon's holes wind around, so both loops of a bow tie are kept.
    Edges are split at intersections, and the segments with the interior on exactly one side form
    the boundary.
    """
    closed_geom = """transform(geom, polygon -> transform(polygon, ring ->
        concat(ring, slice(ring, 1, 1))))"""
    edges = _extract_edges(features.withColumn("geom", expr(closed_geom)), key)
    segments = materialize(_split_at_intersections(edges, key))
    return assemble_polygons(_extract_boundary_edges(segments, key), key)


def _extract_edges(features: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all edges, smaller endpoint first, with ``part``, ``ring``, ``sense`` and the grid."""
    rings = (
        features.selectExpr(*key, "geom", f"inline(array({_feature_grid('geom')}))")
        .selectExpr(*key, *_GRID_COLUMNS, "posexplode(geom) AS (part, rings)")
        .selectExpr(*key, *_GRID_COLUMNS, "part", "posexplode(rings) AS (ring, line)")
    )
    return normalize_edge_direction(explode_line_edges(rings))


def _feature_grid(geom: str) -> str:
    """Build SQL for ``struct(pitch, lanes)``, a grid with about one cell per edge of ``geom``.

    The cell size, ``pitch``, is twice the root mean square of the edge extents, so an edge covers
    about two cells on average regardless of the length distribution.
    """
    edges = geometry.ring_edges(f"array_compact(flatten(array_compact({geom})))")
    extents = (
        f"transform({edges}, _e -> greatest(abs(_e.x1 - _e.x0), abs(_e.y1 - _e.y0)))"
    )
    trimmed_count = f"size(_all) - int(least({_STRAY_EDGES}, size(_all) div 4))"
    sum_of_squares = (
        f"aggregate(slice(_all, 1, {trimmed_count}), 0D, (_sum, _x) -> _sum + _x * _x)"
    )
    cell_size = f"greatest(2 * sqrt(try_divide({sum_of_squares}, {trimmed_count})), 1 / {_SNAP_SCALE}D)"
    grid = f"struct({cell_size} AS pitch, ceil(sqrt(size(_all) + 1)) AS lanes)"
    sorted_extents = f"coalesce(sort_array(filter({extents}, _x -> _x > 0)), array())"
    return geometry.let_binding("_all", sorted_extents, grid)


def _explode_edges_to_strips(edges: DataFrame, output_column: str) -> DataFrame:
    """Explode each edge to one row per horizontal strip of its feature's grid that it overlaps."""
    return explode_to_wrapped_lanes(
        edges, output_column, "least(y0, y1)", "greatest(y0, y1)", *_GRID_COLUMNS
    )


def _explode_edges_to_cells(edges: DataFrame) -> DataFrame:
    """Explode each edge to one row per cell of its feature's grid that its bounding box covers."""
    return _explode_edges_to_strips(
        explode_to_wrapped_lanes(edges, "cell_x", "x0", "x1", *_GRID_COLUMNS), "cell_y"
    )


def _candidate_edge_pairs(edges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pair up a feature's edges whose bounding boxes intersect, once per shared grid cell."""
    edge_cells = _explode_edges_to_cells(edges).select(*key, *CELL_COLUMNS, *EDGE)
    other_cells = edge_cells.toDF(*key, *CELL_COLUMNS, *OTHER_EDGE)
    return edge_cells.join(
        prevent_broadcast(other_cells), [*key, *CELL_COLUMNS]
    ).filter(
        f"""other_x0 BETWEEN x0 AND x1
        AND least(other_y0, other_y1) <= greatest(y0, y1)
        AND least(y0, y1) <= greatest(other_y0, other_y1)
        AND array({', '.join(EDGE)}) < array({', '.join(OTHER_EDGE)})"""
    )


def _split_at_intersections(edges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Split edges at crossings and at other edges' endpoints, so segments meet only end to end."""
    start_side = OTHER_EDGE.side("x0", "y0")
    end_side = OTHER_EDGE.side("x1", "y1")
    fraction = f"try_divide({start_side}, {start_side} - {end_side})"
    x, y = (
        f"rint(({v}0 + ({v}1 - {v}0) * {fraction}) * {_SNAP_SCALE}D) / {_SNAP_SCALE}D"
        for v in "xy"
    )
    # Each split is an edge and a point on it: the crossing, or an endpoint of the other edge.
    split_exprs = []
    for edge, other_edge in ((EDGE, OTHER_EDGE), (OTHER_EDGE, EDGE)):
        endpoints = (other_edge[:2], other_edge[2:])
        for condition, point in [
            (_EDGES_CROSS, (x, y)),
            *((edge.touches(*p), p) for p in endpoints),
        ]:
            split_exprs.append(
                f"IF({condition}, array({', '.join((*edge, *point))}), NULL)"
            )
    split_points = (
        _candidate_edge_pairs(edges, key)
        .selectExpr(
            *key, f"explode(array_compact(array({', '.join(split_exprs)}))) AS cut"
        )
        .selectExpr(
            *key, *(f"cut[{k}] AS {name}" for k, name in enumerate([*EDGE, "x", "y"]))
        )
    )
    splits_per_edge = aggregate(
        split_points,
        [*key, *EDGE],
        "sort_array(collect_set(array(hypot(x - x0, y - y0), x, y))) AS stops",
    )
    inner_vertices = "transform(coalesce(stops, array()), stop -> slice(stop, 2, 2))"
    polylines = edges.join(splits_per_edge, [*key, *EDGE], "left").selectExpr(
        *key,
        *_GRID_COLUMNS,
        "part",
        "ring",
        "sense AS drawn_sense",
        f"concat(array(array(x0, y0)), {inner_vertices}, array(array(x1, y1))) AS line",
    )
    segments = normalize_edge_direction(explode_line_edges(polylines))
    return segments.withColumn("sense", expr("sense * drawn_sense")).drop("drawn_sense")


def _extract_boundary_edges(segments: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the segments with the interior on exactly one side, oriented to have it on the left.

    Casting a ray east from a segment's midpoint gives each ring's winding number east of the
    segment, or above it if it is horizontal. The winding number on the opposite side differs by
    the signed number of times the ring traverses the segment.
    """
    midpoints = (
        segments.select(*key, *_GRID_COLUMNS, *EDGE)
        .distinct()
        .selectExpr("*", "(x0 + x1) / 2 AS x", "(y0 + y1) / 2 AS y")
        .selectExpr(*key, *EDGE, "x", "y", "pmod(floor(y / pitch), lanes) AS strip")
    )
    aliases = (f"{name} AS {other_name}" for name, other_name in zip(EDGE, OTHER_EDGE))
    strips = _explode_edges_to_strips(segments, "strip").selectExpr(
        *key, "strip", "part", "ring", "sense", *aliases
    )
    is_same_edge = " AND ".join(
        f"{name} = {other_name}" for name, other_name in zip(EDGE, OTHER_EDGE)
    )
    crosses_ray = f"NOT ({is_same_edge}) AND {OTHER_EDGE.passes_east_of('x', 'y')}"
    winding_numbers = aggregate(
        midpoints.join(prevent_broadcast(strips), [*key, "strip"]),
        [*key, *EDGE, "part", "ring"],
        f"sum(IF({crosses_ray}, IF(other_y1 > other_y0, sense, -sense), 0)) AS seen",
        f"sum(IF({is_same_edge}, sense, 0)) AS runs",
    ).selectExpr(
        "*", "IF(y1 > y0, seen + runs, seen) AS on_left", "on_left - runs AS on_right"
    )
    # A side is inside a polygon if only the shell (ring 0) has a non-zero winding number there.
    part_sides = aggregate(
        winding_numbers,
        [*key, *EDGE, "part"],
        "max(IF(on_left != 0, ring, NULL)) <=> 0 AS on_left",
        "max(IF(on_right != 0, ring, NULL)) <=> 0 AS on_right",
    )
    feature_sides = aggregate(
        part_sides,
        [*key, *EDGE],
        "bool_or(on_left) AS on_left",
        "bool_or(on_right) AS on_right",
    )
    return feature_sides.filter("on_left != on_right").selectExpr(
        *key, *reverse_edges_unless("on_left")
    )
