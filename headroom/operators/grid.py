"""A square grid index that turns spatial proximity into an equi-join on cell coordinates."""

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from headroom.functions import geometry
from headroom.operators.keyed import columns_except
from headroom.operators.outlines import BBOX_COLUMNS, to_bands

CELL_COLUMNS = ("cell_x", "cell_y")

# Cell width in small features. Comparing bounding boxes is far cheaper than replicating geometry.
FEATURES_PER_CELL = 8
# Maximum box width in cells. Wider boxes move to a grid level that is coarser by this factor.
MAX_SPAN = 16
# A polygon counts as small if this many of its width fit along the side of a cell.
SMALL_POLYGONS_PER_CELL = 32

BOX_WIDTH = "greatest(max_x - min_x, max_y - min_y)"


@dataclass(frozen=True)
class Grid:
    """A grid with cell size ``cell``, for bounding boxes whose sides are at most ``widest``.

    ``specks`` is the number of polygons that are small enough to cause a hot cell.
    """

    cell: float
    widest: float
    specks: int = 0

    @classmethod
    def fit(cls, *layers: DataFrame) -> "Grid":
        """Derive the cell size from the layers' smaller features, so dense areas span many cells.

        Sizes are estimated from the distance of each shell's vertices to its first vertex and
        bucketed by powers of two. This collects at most 200 rows and costs one scan of the layers.
        """
        distance_expr = (
            "greatest(abs(vertex[0] - shell[0][0]), abs(vertex[1] - shell[0][1]))"
        )
        size_histogram = sorted(
            explode_shells(*layers)
            .selectExpr("*", "posexplode(shell) AS (k, vertex)")
            .selectExpr(
                f"{distance_expr} AS away",
                "part",
                "k = size(shell) div 2 AS is_opposite",
            )
            .filter("away BETWEEN 1e-30 AND 1e30")
            .groupBy(expr("ceil(log2(away))"))
            .agg(expr("count_if(is_opposite AND part = 0)"), count_if("is_opposite"))
            .collect()
        ) or [(0, 0, 0)]
        exponents, feature_counts, polygon_counts = zip(*size_histogram)
        cumulative_counts = list(accumulate(feature_counts))
        cell_size = (
            FEATURES_PER_CELL
            * 2.0
            ** exponents[bisect_left(cumulative_counts, cumulative_counts[-1] / 4)]
        )
        num_small_polygons = sum(
            n
            for k, n in zip(exponents, polygon_counts)
            if 2.0**k <= cell_size / SMALL_POLYGONS_PER_CELL
        )
        return cls(cell_size, 2 * 2.0 ** exponents[-1], num_small_polygons)

    @property
    def speck(self) -> float:
        """The maximum width of a polygon that counts as small."""
        return self.cell / SMALL_POLYGONS_PER_CELL

    @property
    def reach(self) -> float:
        """The maximum side length of a bounding box on the finest grid level."""
        return self.cell * MAX_SPAN

    @property
    def top_level(self) -> int:
        """The number of coarser grid levels that the widest bounding box needs."""
        return math.ceil(math.log(max(self.widest / self.reach, 1), MAX_SPAN))

    def padded(self, margin: float) -> "Grid":
        """Return a grid for the same bounding boxes, expanded by ``margin`` on every side."""
        return Grid(max(self.cell, 2 * margin), self.widest + 2 * margin)

    def place(self, points: DataFrame) -> DataFrame:
        """Add the cell coordinates of each point ``x``, ``y``."""
        cell_size = f"{self.cell!r}D"
        return points.selectExpr(
            "*",
            f"floor(x / {cell_size}) AS cell_x",
            f"floor(y / {cell_size}) AS cell_y",
        )

    def index(
        self, layer: DataFrame, indexed_points: DataFrame, margin: float = 0.0
    ) -> DataFrame:
        """Replicate a layer's bands to the cells where ``indexed_points`` can be within ``margin``.

        A band far wider than a cell is replicated only to cells that contain a point, so that one
        huge polygon neither inflates the shuffle nor forces a large cell size on all the others.
        """
        cell_size = f"{self.cell!r}D"
        if self.top_level == 0:
            return explode_to_cells(to_bands(layer), cell_size, margin)
        is_wide = f"{BOX_WIDTH} > {self.reach!r}D"
        has_wide_part = (
            f"exists(geom, part -> {geometry.width('get(part, 0)')} > {self.reach!r}D)"
        )
        wide_bands = to_bands(layer.filter(has_wide_part)).filter(is_wide)
        # In cell coordinates an occupied cell is a point, so the comparison is exact.
        occupied_cells = (
            indexed_points.select(*CELL_COLUMNS)
            .dropna()
            .distinct()
            .select(*CELL_COLUMNS, *CELL_COLUMNS)
            .toDF(*BBOX_COLUMNS)
        )
        cell_ranges = wide_bands.selectExpr(
            "struct(*)", *_cell_bounds(cell_size, margin)
        ).toDF("band", *BBOX_COLUMNS)
        matches = Grid(1.0, self.widest / self.cell + 1).overlapping(
            occupied_cells, cell_ranges
        )
        return explode_to_cells(
            to_bands(layer).filter(f"NOT ({is_wide})"), cell_size, margin
        ).unionByName(
            matches.selectExpr("b.band.*", "a.min_x AS cell_x", "a.min_y AS cell_y")
        )

    def overlapping(
        self, left: DataFrame, right: DataFrame, on: tuple[str, ...] = ()
    ) -> DataFrame:
        """Return pairs of boxes that overlap or touch and match ``on``, as structs ``a`` and ``b``.

        A pair is joined at the grid level of its wider box. To avoid duplicates, it is kept only in
        the cell that contains the lower left corner of the intersection.
        """
        max_level = self.top_level
        # A slot is a grid level plus a flag for whether it is the left box's own level.
        # The flag is true when both boxes have the same level.
        left_slots = (
            f"transform(sequence(_own, {max_level}), k -> struct(k, k = _own AS home))"
        )
        right_slots = f"""concat(transform(sequence(_own, {max_level}), k -> struct(k, true AS home)),
            IF(_own > 0, array(struct(_own AS k, false AS home)), array()))"""
        if max_level == 0:
            # Use the same expression on both sides so that a self-join reuses one shuffle.
            left_slots = right_slots = "array(struct(0, true))"
        a = self._slots(left, left_slots)
        b = self._slots(right, right_slots)
        join_keys = ["_size", "_left_at_home", *CELL_COLUMNS, *on]
        a = a.selectExpr(
            *join_keys, f"struct({', '.join(columns_except(left, *on))}) AS a"
        )
        b = b.selectExpr(
            *join_keys, f"struct({', '.join(columns_except(right, *on))}) AS b"
        )
        return (
            a.join(prevent_broadcast(b), join_keys)
            .filter("""a.min_x <= b.max_x AND b.min_x <= a.max_x
                AND a.min_y <= b.max_y AND b.min_y <= a.max_y
                AND floor(greatest(a.min_x, b.min_x) / _size) = cell_x
                AND floor(greatest(a.min_y, b.min_y) / _size) = cell_y""")
            .select(*on, "a", "b")
        )

    def _slots(self, boxes: DataFrame, slots_expr: str) -> DataFrame:
        width_ratio = f"{BOX_WIDTH} / {self.reach!r}D"
        level_expr = f"least(ceil(log({MAX_SPAN}, greatest({width_ratio}, 1D))), {self.top_level})"
        boxes_by_level = (
            boxes.selectExpr("*", f"{level_expr} AS _own")
            .selectExpr("*", f"inline({slots_expr}) AS (_level, _left_at_home)")
            .withColumn("_size", expr(f"{self.cell!r}D * pow({MAX_SPAN}, _level)"))
        )
        return explode_to_cells(boxes_by_level, "_size")


def explode_shells(*layers: DataFrame) -> DataFrame:
    """Return each polygon's exterior ring, ``shell``, and its ``part`` index within its feature."""
    geoms = reduce(DataFrame.union, (layer.select("geom") for layer in layers))
    polygons = geoms.selectExpr("posexplode(geom) AS (part, rings)")
    return polygons.selectExpr("part", "get(rings, 0) AS shell")


def _cell_bounds(cell_size: str, margin: float) -> list[str]:
    """Return expressions for the cell indices of a box's four bounds, expanded by ``margin``."""
    padded_bounds = (
        f"({col} {sign} {float(margin)!r}D)" for col, sign in zip(BBOX_COLUMNS, "--++")
    )
    return [f"floor({bound} / {cell_size})" for bound in padded_bounds]


def explode_to_cells(
    boxes: DataFrame, cell_size: str, margin: float = 0.0
) -> DataFrame:
    """Explode each bounding box into one row per grid cell within ``margin`` of it."""
    west, south, east, north = _cell_bounds(cell_size, margin)
    return boxes.selectExpr(
        "*", f"explode(sequence({west}, {east})) AS cell_x"
    ).selectExpr("*", f"explode(sequence({south}, {north})) AS cell_y")


def explode_to_wrapped_lanes(
    df: DataFrame, output_col: str, low: str, high: str, lane_width: str, num_lanes: str
) -> DataFrame:
    """Explode the interval ``low`` to ``high`` into one row per lane it touches, in ``output_col``.

    Lanes are buckets of ``lane_width`` numbered modulo ``num_lanes``, which caps how often a row is
    replicated. Overlapping intervals always share a lane, but disjoint ones may share one too.
    """
    first_lane, last_lane = (f"floor({bound} / {lane_width})" for bound in (low, high))
    max_offset = f"least(try_subtract({last_lane}, {first_lane}), {num_lanes} - 1)"
    return df.selectExpr(
        "*", f"explode(sequence(0, {max_offset})) AS {output_col}"
    ).withColumn(
        output_col,
        expr(f"(pmod({first_lane}, {num_lanes}) + {output_col}) % {num_lanes}"),
    )


def prevent_broadcast(geometry_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that geometry is not broadcast.

    Spark estimates its size from the compressed source file, which is too low by orders of
    magnitude. A sort-merge join can spill, and adaptive execution splits its skewed partitions.
    """
    return geometry_df.hint("merge")
