"""Tests for spatial joins and overlays against brute-force reference results."""

import random

import pytest

from headroom.functions.geometry import GEOM_TYPE
from headroom.operators.grid import Grid
from headroom.operators.nearest import find_nearest_features
from headroom.operators.outlines import MAX_BAND_EDGES, to_bands
from headroom.operators.overlay import overlay, self_overlay
from headroom.operators.spatial_join import (
    join_points_to_polygons,
    join_within_distance,
)
from tests.support import shapes
from tests.support.compare import assert_same_rows
from tests.support.shapes import box, ring, square, random_star_ring
from tests.test_functions import DEGENERATE_GEOMETRIES

LAYER_SCHEMA = f"fid bigint, geom {GEOM_TYPE}"
POINT_SCHEMA = "id bigint, x double, y double"


@pytest.fixture(scope="module")
def geoms() -> list:
    rng = random.Random(2)
    return [
        *(
            [
                [
                    random_star_ring(
                        rng, rng.uniform(-900, 900), rng.uniform(-900, 900), 150, 9
                    )
                ]
            ]
            for _ in range(25)
        ),
        [[random_star_ring(rng, 0, 0, 800, 700), random_star_ring(rng, 0, 0, 200, 12)]],
        square(0, 0, 256) + square(3e6, -3e6, 64),
        square(0, 0, 256),
        [[ring((-2e5, -2e5), (2e5, -2e5), (-2e5, 2e5))]],
        *DEGENERATE_GEOMETRIES,
    ]


@pytest.fixture(scope="module")
def spots(geoms) -> list:
    rng = random.Random(3)
    random_points = [
        (rng.uniform(-1000, 1000), rng.uniform(-1000, 1000)) for _ in range(120)
    ]
    sampled_edges = shapes.edges(geoms[25])[::40]
    on_edges = [a for a, _ in sampled_edges] + [
        ((a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for a, b in sampled_edges
    ]
    at_vertex_y = [(a[0] - 3, a[1]) for a, _ in sampled_edges]
    special_cases = [
        (0, 0),
        (128, 128),
        (256, 10),
        (0.5, 1),
        (3e6 + 1, -3e6 + 1),
        (9e6, 8e6),
        (-5, 5),
    ]
    return [
        (float(x), float(y))
        for x, y in random_points + on_edges + at_vertex_y + special_cases
    ]


@pytest.fixture(scope="module")
def layer(spark, geoms):
    return spark.createDataFrame(list(enumerate(geoms)), LAYER_SCHEMA).checkpoint()


@pytest.fixture(scope="module")
def points(spark, spots):
    return spark.createDataFrame(
        [(k, *point) for k, point in enumerate(spots)], POINT_SCHEMA
    ).checkpoint()


@pytest.mark.parametrize("cell", [None, 8.0, 128.0, 1e7])
def test_point_in_polygon_join_is_exact_at_any_cell_size(
    layer, points, geoms, spots, cell
):
    expected = []
    for k, point in enumerate(spots):
        containing_fids = [
            fid for fid, geom in enumerate(geoms) if shapes.holds(geom, point)
        ]
        expected += [(k, fid) for fid in containing_fids or [None]]
    grid = cell and Grid(cell, Grid.fit(layer).widest)
    assert_same_rows(
        join_points_to_polygons(points, layer, grid=grid).select("id", "fid"), expected
    )


def test_few_points_option_matches_containing_polygons(spark):
    rng = random.Random(15)
    centres = [(1000.0 * k - 20_000, 937.0 * k - 9_000) for k in range(40)]
    geoms = [
        [[random_star_ring(rng, *centre, 400, 7)]] + square(9e5, 0, 9)
        for centre in centres
    ] + DEGENERATE_GEOMETRIES
    point_rows = [
        (k, x + rng.uniform(-99, 99), y)
        for k, (x, y) in enumerate(centres)
        if k % 7 == 0
    ]
    layer_df = spark.createDataFrame(list(enumerate(geoms)), LAYER_SCHEMA)
    result_df = join_points_to_polygons(
        spark.createDataFrame(point_rows, POINT_SCHEMA), layer_df, few_points=True
    )
    assert_same_rows(result_df.select("id", "fid"), [(k, k) for k, _, _ in point_rows])


def test_points_with_null_coordinates_stay_unmatched(spark, layer):
    null_points_df = spark.createDataFrame([(1, None, None)], POINT_SCHEMA)
    assert_same_rows(
        join_points_to_polygons(null_points_df, layer), [(1, None, None, None)]
    )


def test_to_bands_splits_long_boundary_into_small_bands(spark):
    zigzag = [(k % 2, k) for k in range(10_000)]
    layer_df = spark.createDataFrame(
        [(1, [[ring(*zigzag, (50, 9_999), (50, 0))]])], LAYER_SCHEMA
    )
    band_sizes = [
        row[0] for row in to_bands(layer_df).selectExpr("size(edges)").collect()
    ]
    assert max(band_sizes) < 1.1 * MAX_BAND_EDGES and sum(band_sizes) < 11_000


def test_to_bands_limits_replication_of_tall_edges(spark):
    zigzag = [(k, 1 + 999 * (k % 2)) for k in range(5_001)]
    layer_df = spark.createDataFrame(
        [(1, [[ring(*zigzag, (5_000, 0), (0, 0))]])], LAYER_SCHEMA
    )
    assert (
        to_bands(layer_df).selectExpr("sum(size(edges))").first()[0]
        <= 4 * len(zigzag) + 12
    )


def test_bbox_join_has_no_duplicate_pairs_for_mixed_sizes(spark):
    rng = random.Random(4)

    def random_box(box_id):
        x = float(rng.randrange(-300, 300))
        y = float(rng.randrange(-300, 300))
        return (
            box_id,
            x,
            y,
            x + round(10 ** rng.uniform(-1, 4)),
            y + round(10 ** rng.uniform(-1, 3)),
        )

    left, right = ([random_box(k) for k in range(80)] for _ in "lr")
    schema = "id int, min_x double, min_y double, max_x double, max_y double"
    pairs_df = Grid(2.0, 1e4).overlapping(
        *(spark.createDataFrame(s, schema) for s in (left, right))
    )
    expected = [
        (a[0], b[0])
        for a in left
        for b in right
        if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    ]
    assert_same_rows(pairs_df.select("a.id", "b.id").toDF("a", "b"), expected)


def test_distance_join_matches_brute_force(layer, points, geoms, spots):
    expected = [
        (k, fid)
        for k, point in enumerate(spots)
        for fid, geom in enumerate(geoms)
        if shapes.area(geom) > 0
        and (shapes.holds(geom, point) or shapes.distance(geom, point) <= 5)
    ]
    assert_same_rows(join_within_distance(points, ["id"], layer, 5), expected)


def test_nearest_features_at_any_distance(layer, points, geoms, spots):
    expected = []
    for k, point in enumerate(spots):
        distances = {
            f: shapes.distance(g, point)
            for f, g in enumerate(geoms)
            if shapes.area(g) > 0
        }
        min_distance = min(distances.values())
        expected += [
            (k, fid, min_distance)
            for fid, distance in distances.items()
            if distance <= min_distance + 0.001
        ]
    assert_same_rows(find_nearest_features(points, "id", layer, 0.001), expected)


def test_nearest_features_returns_no_rows_for_empty_layer(layer, points):
    assert (
        find_nearest_features(points, "id", layer.filter("geom IS NULL"), 0.001).count()
        == 0
    )


def test_overlay_matches_exact_clipping(spark):
    rng = random.Random(5)
    left = [[[random_star_ring(rng, 2e6 + 150 * k, -1e6, 200, 8)]] for k in range(4)]
    left += [
        [
            [
                random_star_ring(rng, 2e6, -1e6, 500, 300),
                random_star_ring(rng, 2e6, -1e6, 150, 5),
            ]
        ]
    ]
    right = [
        [[random_star_ring(rng, 2e6 + 170 * k, -1e6 + 90, 250, 6)]] for k in range(3)
    ]
    right += [square(2e6, -1e6, 100) + square(0, 0, 10), square(1e6, -2e6, 3e6)]
    areas = {
        (a, b): shapes.intersection_area(g, h)
        for a, g in enumerate(left)
        for b, h in enumerate(right)
    }
    result_df = overlay(
        *(
            spark.createDataFrame(list(enumerate(s)), LAYER_SCHEMA)
            for s in (left, right)
        )
    )
    assert_same_rows(
        result_df.selectExpr("a.fid AS a", "b.fid AS b", "overlap"),
        [(*pair, area) for pair, area in areas.items() if area > 100],
    )


def test_self_overlay_excludes_touching_polygons(spark):
    polygon_with_hole = [[box(0, 0, 300, 300), box(100, 100, 200, 200)]]
    reversed_polygon = [[r[::-1] for r in polygon_with_hole[0]]]
    neighbours = [
        square(100, 100, 100),
        square(300, 0, 300),
        square(-50, -50, 50),
        square(-90, 290, 100),
    ]
    layer_df = spark.createDataFrame(
        list(
            enumerate(
                [
                    polygon_with_hole,
                    reversed_polygon,
                    *neighbours,
                    *DEGENERATE_GEOMETRIES,
                ]
            )
        ),
        LAYER_SCHEMA,
    )
    result_df = self_overlay(layer_df, "fid").selectExpr(
        "a.fid AS a", "b.fid AS b", "overlap"
    )
    assert_same_rows(result_df, [(0, 1, 80000.0)])
