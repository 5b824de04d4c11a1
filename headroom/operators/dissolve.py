"""Dissolve the features of a polygon coverage into larger geometries."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from headroom.functions.geometry import GEOM_TYPE
from headroom.operators import rings
from headroom.operators.keyed import aggregate
from headroom.operators.outlines import (
    EDGE,
    edges,
    reverse_edges_unless,
    normalize_edge_direction,
)
from headroom.sources.decoding import decode_rows


def dissolve(layer: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Union the geometries of each key. Adjacent features must share their boundary vertices.

    An interior edge is traversed in both directions, so the union is an aggregation by edge, which
    distributes even a very large group evenly. Duplicate geometries count once.
    """
    normalized_edges = normalize_edge_direction(
        edges(layer.select(*key_cols, "geom"), ground_on_left=True)
    )
    net_directions = aggregate(
        normalized_edges, [*key_cols, *EDGE], "min(sense) + max(sense) AS balance"
    )
    outline = net_directions.filter("balance != 0").selectExpr(
        *key_cols, *reverse_edges_unless("balance > 0")
    )
    return assemble_polygons(outline, key_cols)


def assemble_polygons(outline: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build one valid ``geom`` per key from boundary edges that have the interior on their left.

    Only the edges that make up the output row are collected.
    """
    edge_lists = aggregate(
        outline, key_cols, f"collect_list(array({', '.join(EDGE)})) AS outline"
    )
    return decode_rows(edge_lists, ["outline"], _stitch_rings, f"geom {GEOM_TYPE}")


def _stitch_rings(outline: list[list[float]]) -> Iterator[tuple]:
    yield (rings.stitch(((x0, y0), (x1, y1)) for x0, y0, x1, y1 in outline),)
