"""Polygon intersection area, computed as a sum over edge pairs.

With the interior on the left of every edge, a horizontal scanline is inside a polygon from each
downward edge to the next upward one. Expanding the product of two such indicator functions gives
the intersection length on the scanline: minus half the sum, over all pairs with one edge from each
polygon, of their horizontal distance, signed by whether they have the same direction. The gap is
linear in y, so its integral has a closed form. No clipping is involved, so shared borders, touching
corners and holes are not special cases, and the whole computation is a join, two explodes and an
aggregate.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.functions import geometry
from headroom.operators.grid import Grid
from headroom.operators.keyed import aggregate, columns_except
from headroom.operators.outlines import (
    explode_band_edges,
    split_into_bands,
    non_empty_features,
)

# Intersections of up to this many square feet are digitizing artifacts, not real overlaps.
SLIVER_SQFT = 100.0


def overlay(
    left: DataFrame, right: DataFrame, sliver_area: float = SLIVER_SQFT
) -> DataFrame:
    """Return the feature pairs whose intersection area, ``overlap``, exceeds ``sliver_area``.

    The structs ``a`` and ``b`` hold each side's columns, which must uniquely identify a feature,
    and its computed ``area``.
    """
    pairs = Grid.fit(left, right).overlapping(
        _bands_with_area(left), _bands_with_area(right)
    )
    return _compute_overlap_area(pairs, (), sliver_area)


def self_overlay(
    layer: DataFrame,
    key: str,
    within: tuple[str, ...] = (),
    sliver_area: float = SLIVER_SQFT,
) -> DataFrame:
    """Overlay a layer with itself per ``within`` group; ``a`` has the smaller ``key``."""
    bands = _bands_with_area(layer, within)
    pairs = Grid.fit(layer).overlapping(bands, bands, within)
    return _compute_overlap_area(
        pairs.filter(f"a.feature.{key} < b.feature.{key}"), within, sliver_area
    )


def _bands_with_area(layer: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    feature_struct = (
        f"struct({', '.join(columns_except(layer, 'geom', *within))}, area) AS feature"
    )
    return split_into_bands(
        non_empty_features(layer, ground_on_left=True).selectExpr(
            *within, feature_struct, "geom"
        )
    )


def _compute_overlap_area(
    band_pairs: DataFrame, within: tuple[str, ...], sliver_area: float
) -> DataFrame:
    a = geometry.Edge.of("a_")
    b = geometry.Edge.of("b_")
    pairs = band_pairs.selectExpr(
        *within,
        "a.feature AS a",
        "b.feature AS b",
        "a.edges AS a_edges",
        "b.edges AS b_edges",
        "greatest(a.min_y, b.min_y) AS low",
        "least(a.max_y, b.max_y) AS high",
    )
    for column, edge in (("a_edges", a), ("b_edges", b)):
        y_bounds = {
            "low": expr(f"greatest(low, least({edge.y0}, {edge.y1}))"),
            "high": expr(f"least(high, greatest({edge.y0}, {edge.y1}))"),
        }
        pairs = (
            explode_band_edges(pairs, column, edge)
            .withColumns(y_bounds)
            .filter("low < high")
        )
    gaps = pairs.selectExpr(
        *within,
        "a",
        "b",
        f"IF(({a.y1} > {a.y0}) = ({b.y1} > {b.y0}), -0.5D, 0.5D) * (high - low) AS weight",
        f"{a.x_at('low')} - {b.x_at('low')} AS below",
        f"{a.x_at('high')} - {b.x_at('high')} AS above",
    )
    mean_gap = """IF(below * above >= 0, abs(below + above),
        try_divide(below * below + above * above, abs(below - above))) / 2"""
    overlaps = aggregate(
        gaps, [*within, "a", "b"], f"sum(weight * {mean_gap}) AS overlap"
    )
    # Round off floating-point error in the sum so that it cannot push a sliver over the threshold.
    rounded_overlap = expr("least(round(overlap, 7), a.area, b.area)")
    return overlaps.withColumn("overlap", rounded_overlap).filter(
        f"overlap > {float(sliver_area)!r}D"
    )
