"""Tests that spatial skew and outlier vertices do not affect results or overload grid cells."""

import math

import pytest

from headroom.functions.geometry import GEOM_TYPE, area
from headroom.operators import validity
from headroom.operators.crowding import find_hot_cells, subdivide_hot_cells
from headroom.operators.grid import CELL_COLUMNS, Grid
from headroom.operators.outlines import BBOX_COLUMNS
from headroom.operators.spatial_join import (
    filter_candidate_polygons,
    join_points_to_polygons,
)
from tests.support.compare import assert_same_rows
from tests.support.shapes import ring, square

LAYER_SCHEMA = f"fid bigint, geom {GEOM_TYPE}"
DENSE_ORIGINS = [(x - 90.0, y + 10.0) for x in range(40) for y in range(40)]
SPARSE_ORIGINS = [(1000.0 * x, 1000.0 * y) for x in range(-1, 74) for y in range(75)]
UNDERLYING_FEATURE_ID = len(DENSE_ORIGINS)


@pytest.fixture(scope="module")
def countryside(spark):
    """Return a skewed layer of 1,000-foot squares, with one-foot squares clustered on the first."""
    geoms = [square(*origin, 1) for origin in DENSE_ORIGINS] + [
        square(*origin, 1000) for origin in SPARSE_ORIGINS
    ]
    return spark.createDataFrame(list(enumerate(geoms)), LAYER_SCHEMA).checkpoint()


def max_rows_per_cell(df, *cell_columns: str) -> int:
    return df.groupBy(*cell_columns).count().selectExpr("max(count)").first()[0]


def test_subdivides_hot_cells(countryside):
    grid = Grid.fit(countryside)
    index_df = grid.index(
        countryside, grid.place(countryside.selectExpr("0D AS x", "0D AS y"))
    )
    subdivided_df = subdivide_hot_cells(
        index_df, BBOX_COLUMNS, find_hot_cells([countryside], grid)
    )
    assert max_rows_per_cell(index_df, *CELL_COLUMNS) > len(DENSE_ORIGINS)
    assert max_rows_per_cell(subdivided_df, *CELL_COLUMNS, "subcell") < 200
    assert subdivided_df.count() < 1.5 * index_df.count()


def test_points_in_hot_cells_match_each_containing_polygon_once(spark, countryside):
    point_rows = [
        (k, x + 0.5, y + 0.5) for k, (x, y) in enumerate(DENSE_ORIGINS + SPARSE_ORIGINS)
    ]
    edge_cases = [(-1, None, None), (-2, -80.0, 16.0), (-3, -9e6, 0.0)]
    points_df = spark.createDataFrame(
        point_rows + edge_cases, "id bigint, x double, y double"
    )
    expected = [(k, k) for k, _, _ in point_rows] + [(-1, None), (-3, None)]
    expected += [(k, UNDERLYING_FEATURE_ID) for k in (-2, *range(len(DENSE_ORIGINS)))]
    joined_df = join_points_to_polygons(points_df, countryside)
    assert joined_df.columns == ["id", "x", "y", "fid"]
    assert_same_rows(joined_df.select("id", "fid"), expected)
    assert_same_rows(
        join_points_to_polygons(points_df, countryside, how="left_anti").select("id"),
        [(-1,), (-3,)],
    )


def test_candidate_polygons_are_filtered_by_bbox(spark, countryside):
    point_rows = [(-89.5, 10.5), (-89.5, 10.5), (None, None), (-9e6, 0.0)]
    points_df = spark.createDataFrame(point_rows, "x double, y double")
    edge_cases = [(-1, square(-1e6, -1e6, 3e6)), (-2, None), (-3, []), (-4, [[]])]
    layer_df = countryside.union(spark.createDataFrame(edge_cases, LAYER_SCHEMA))
    candidates_df = filter_candidate_polygons(points_df, layer_df, Grid.fit(layer_df))
    assert_same_rows(
        candidates_df.select("fid"), [(-1,), (0,), (UNDERLYING_FEATURE_ID,)]
    )


def test_outlier_vertex_does_not_skew_edges_into_one_cell(spark):
    angles = [2 * math.pi * k / 4000 for k in range(1, 4000)]
    vertices = [(5000 * math.cos(angle), 5000 * math.sin(angle)) for angle in angles]
    spiked_rows = [
        (1, [[ring((1e9, 0), *vertices)]]),
        (2, [[ring((-1e9, 7e8), *vertices)]]),
    ]
    features_df = spark.createDataFrame(spiked_rows, LAYER_SCHEMA)
    cells_df = validity._explode_edges_to_cells(
        validity._extract_edges(features_df, ["fid"])
    )
    assert max_rows_per_cell(
        cells_df, "fid", *CELL_COLUMNS
    ) < 50 and cells_df.count() < 6 * len(vertices)
    assert_same_rows(validity.find_self_intersections(features_df, ["fid"]), [(2,)])


def test_distant_parts_sharing_cells_are_repaired_independently(spark):
    corners = [(0, 0), (10, 10), (10, 0), (0, 10)]
    bow_ties = [
        [ring(*((x + 7 * k, y + 100 * k) for x, y in corners))] for k in range(30)
    ]
    repaired_df = validity.repair_geometries(
        spark.createDataFrame([(1, bow_ties)], LAYER_SCHEMA), ["fid"]
    )
    assert_same_rows(
        repaired_df.selectExpr("size(geom) AS n", f"{area('geom')} AS a"),
        [(60, 1500.0)],
    )
