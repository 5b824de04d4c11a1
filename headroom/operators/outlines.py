"""Decompose polygon layers into centroids, horizontal bands and edges.

A *layer* is a DataFrame with a ``geom`` column. Its other columns are passed through.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions import geometry
from headroom.operators.keyed import columns_except

BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")
EDGE = geometry.Edge()

# A band with more than MAX_BAND_EDGES edges is split, into at most MAX_SPLITS_PER_PASS per pass.
MAX_BAND_EDGES = 64
MAX_SPLITS_PER_PASS = 24


def with_centroid(layer: DataFrame) -> DataFrame:
    """Add ``area`` and the centroid ``x``, ``y``, which is null for an empty geometry.

    The generator makes Spark evaluate the expression once; a plain projection would be inlined into
    every filter and field that references it.
    """
    return layer.selectExpr("*", f"inline(array({geometry.centroid('geom')}))")


def to_centroids(layer: DataFrame) -> DataFrame:
    """Convert the layer to points, replacing ``geom`` with ``area``, ``x`` and ``y``."""
    return with_centroid(layer).drop("geom")


def non_empty_features(layer: DataFrame, ground_on_left: bool = False) -> DataFrame:
    """Return the features that have a positive area, adding the ``area`` column.

    Rings keep their winding order unless ``ground_on_left`` is set, which orients them so that the
    interior is on the left of every edge.
    """
    with_area = layer.selectExpr(
        "*", f"explode(array({geometry.area('geom')})) AS area"
    )
    non_empty = with_area.filter("area > 0")
    return (
        non_empty.withColumn("geom", F.expr(geometry.orient_rings("geom")))
        if ground_on_left
        else non_empty
    )


def to_bands(layer: DataFrame) -> DataFrame:
    """Return one row per horizontal band of a polygon, with its bounding box and its ``edges``.

    A band covers the half-open range ``[min_y, max_y)`` and holds the edges that intersect it. Most
    polygons are a single band. A coastline with thousands of vertices is split, in two passes, into
    bands of about ``MAX_BAND_EDGES`` edges, so that joins neither copy nor scan the whole boundary
    for each match. Parts of a multipolygon get separate bands, however far apart they are, and
    empty geometries have none.
    """
    return split_into_bands(non_empty_features(layer)).drop("area")


def split_into_bands(layer: DataFrame) -> DataFrame:
    """Like ``to_bands``, for a layer that is known to have no empty geometries."""
    passthrough_cols = columns_except(layer, "geom")
    part_edges = f"transform(geom, _part -> {geometry.ring_edges('_part')})"
    initial_bands = layer.selectExpr(
        *passthrough_cols, f"explode({part_edges}) AS edges"
    ).selectExpr("*", "array_min(edges.y0) AS min_y", "array_max(edges.y0) AS max_y")
    x_bounds = """struct(least(array_min(edges.x0), array_min(edges.x1)) AS min_x,
                      greatest(array_max(edges.x0), array_max(edges.x1)) AS max_x)"""
    return _split_large_bands(
        _split_large_bands(initial_bands, passthrough_cols), passthrough_cols
    ).selectExpr("*", f"inline(array({x_bounds}))")


def _split_large_bands(bands: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Split each band that has too many edges into thinner bands of equal height.

    Bands are no thinner than the mean edge height; otherwise each would contain most of the edges.
    """
    height = "(max_y - min_y)"
    total_edge_height = f"aggregate(edges, 0D, (_sum, _e) -> _sum + least(abs(_e.y1 - _e.y0), {height}))"
    num_splits = f"""IF(size(edges) <= {MAX_BAND_EDGES}, 1, ceil(least(
        {MAX_SPLITS_PER_PASS}, size(edges) * least(1 / {MAX_BAND_EDGES}, try_divide({height}, {total_edge_height})))))"""
    y_ranges = f"""transform(sequence(1, _cuts), _k -> struct(
        min_y + {height} * (_k - 1) / _cuts AS _low,
        IF(_k = _cuts, max_y, min_y + {height} * _k / _cuts) AS _high))"""
    slices = geometry.let_binding("_cuts", num_splits, y_ranges)
    intersecting_edges = """filter(edges, _e ->
        (_e.y0 >= _low OR _e.y1 >= _low) AND (_e.y0 <= _high OR _e.y1 <= _high))"""
    return bands.selectExpr(*passthrough_cols, "edges", f"inline({slices})").selectExpr(
        *passthrough_cols,
        f"explode(array(IF(size(edges) > {MAX_BAND_EDGES}, {intersecting_edges}, edges))) AS edges",
        "_low AS min_y",
        "_high AS max_y",
    )


def explode_band_edges(
    df: DataFrame, array_col: str = "edges", edge_cols: geometry.Edge = EDGE
) -> DataFrame:
    """Explode a band's edge array into one row per edge, with its coordinates in ``edge_cols``."""
    return df.selectExpr(
        *columns_except(df, array_col),
        f"inline({array_col}) AS ({', '.join(edge_cols)})",
    )


def explode_line_edges(df: DataFrame) -> DataFrame:
    """Explode ``line``, an array of vertices, into one row per edge, dropping zero-length edges."""
    endpoints = geometry.edge_from_vertices("get(line, _at - 1)", "_vertex")
    return (
        df.selectExpr("*", "posexplode(line) AS (_at, _vertex)")
        .selectExpr(
            *columns_except(df, "line"),
            *(f"{expr} AS {name}" for expr, name in zip(endpoints, EDGE)),
        )
        .filter("x0 != x1 OR y0 != y1")
    )


def edges(layer: DataFrame, ground_on_left: bool = False) -> DataFrame:
    """Return one row per edge of the layer's ``non_empty_features``."""
    select_exprs = [*columns_except(layer, "geom"), "explode(flatten(geom)) AS line"]
    return explode_line_edges(
        non_empty_features(layer, ground_on_left).selectExpr(*select_exprs)
    )


def normalize_edge_direction(edges_df: DataFrame) -> DataFrame:
    """Put each edge's smaller endpoint first; ``sense`` is -1 if that reversed the edge, else 1."""
    is_forward = "(x0 < x1 OR (x0 = x1 AND y0 < y1))"
    return edges_df.selectExpr(
        *columns_except(edges_df, *EDGE),
        *reverse_edges_unless(is_forward),
        f"IF({is_forward}, 1, -1) AS sense",
    )


def reverse_edges_unless(condition: str) -> list[str]:
    """Return edge column expressions that swap the endpoints where ``condition`` is false."""
    swapped_cols = (EDGE.x1, EDGE.y1, EDGE.x0, EDGE.y0)
    return [
        f"IF({condition}, {col}, {swapped_col}) AS {col}"
        for col, swapped_col in zip(EDGE, swapped_cols)
    ]
