"""Tests for row-level SQL expressions against hand-computed values."""

import math
import random

import pytest

from headroom.functions import codes, geometry, metrics
from headroom.functions.geometry import GEOM_TYPE
from headroom.functions.projection import LONG_ISLAND_FEET, LambertConformalConic
from tests.support import shapes
from tests.support.shapes import box, moved, ring, square

POLYGON_WITH_HOLE = [[box(0, 0, 10, 10), box(1, 1, 3, 3)]]
DISJOINT_SQUARES = square(0, 0, 2) + square(10, 0, 4)
U_SHAPED_POLYGON = [
    [ring((0, 0), (6, 0), (6, 6), (4, 6), (4, 2), (2, 2), (2, 6), (0, 6))]
]
TRIANGLE = [[ring((0, 0), (6, 0), (0, 6))]]
DEGENERATE_GEOMETRIES = [
    None,
    [],
    [[]],
    [[[]]],
    [[[[1.0, 1.0]]]],
    [[ring((0, 0), (4, 4), (2, 2))]],
    [[ring((0, 0), (2, 2), (2, 0), (0, 2))]],
    [[box(0, 0, 5, 5), box(0, 0, 5, 5)]],
]


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: str, schema: str, rows: list) -> list:
        df = spark.createDataFrame(
            [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


def test_centroid_follows_translation_and_ignores_vertex_order(evaluate):
    cases = [
        (POLYGON_WITH_HOLE, 96, 5.125, 5.125),
        (DISJOINT_SQUARES, 20, 9.8, 1.8),
        (U_SHAPED_POLYGON, 28, 3, 19 / 7),
    ]
    geoms, expected = [], []
    for geom, area, x, y in cases:
        reversed_geom = [[[r[-1], *r[::-1]] for r in part] for part in geom]
        geoms += [geom, reversed_geom, moved(geom, 3e6, -2e6)]
        expected += [(area, x, y), (area, x, y), (area, x + 3e6, y - 2e6)]
    actual = evaluate(geometry.centroid("geom"), f"geom {GEOM_TYPE}", geoms)
    assert [tuple(row) for row in actual] == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_degenerate_geometries_have_no_area_or_centroid(evaluate):
    assert set(
        evaluate(geometry.centroid("geom"), f"geom {GEOM_TYPE}", DEGENERATE_GEOMETRIES)
    ) == {(0, None, None)}
    assert not any(
        evaluate(geometry.has_area("geom"), f"geom {GEOM_TYPE}", DEGENERATE_GEOMETRIES)
    )


def test_contains_point_matches_only_interior_points(evaluate):
    inside = [
        (POLYGON_WITH_HOLE, 5, 5),
        (POLYGON_WITH_HOLE, 0.5, 1),
        (DISJOINT_SQUARES, 12, 2),
        (U_SHAPED_POLYGON, 1, 2),
        (TRIANGLE, 2, 2),
    ]
    outside = [
        (POLYGON_WITH_HOLE, *p)
        for p in [(0, 5), (10, 10), (11, 5), (2, 2), (1, 2), (5, 0), (-1, 10)]
    ]
    outside += [
        (DISJOINT_SQUARES, 9.8, 1.8),
        (U_SHAPED_POLYGON, 3, 2),
        (TRIANGLE, 3, 3),
        (TRIANGLE, 5, 5),
    ]
    rows = [(geom, float(x), float(y)) for geom, x, y in inside + outside]
    actual = evaluate(
        geometry.contains_point("geom", "x", "y"),
        f"geom {GEOM_TYPE}, x double, y double",
        rows,
    )
    assert actual == [True] * len(inside) + [False] * len(outside)


def test_perimeter_ring_count_and_vertex_count(evaluate):
    measures = (geometry.perimeter, geometry.ring_count, geometry.vertex_count)
    expression = f"struct({', '.join(measure('geom') for measure in measures)})"
    actual = evaluate(
        expression, f"geom {GEOM_TYPE}", [POLYGON_WITH_HOLE, DISJOINT_SQUARES, None]
    )
    assert actual == [(48, 2, 10), (24, 2, 10), (0, 0, 0)]


def test_orients_shells_counterclockwise_and_holes_clockwise(evaluate):
    [[[shell, hole]]] = evaluate(
        geometry.orient_rings("geom"), f"geom {GEOM_TYPE}", [POLYGON_WITH_HOLE]
    )
    assert (shapes.signed_area(shell), shapes.signed_area(hole)) == (100, -4)


def test_interior_point_is_inside_polygon(evaluate):
    rng = random.Random(1)
    frame = [[box(0, 0, 9, 9), box(1, 1, 8, 8)]]
    spiked = [[ring((0, 0), (4, 0), (4, 1), (2, 1), (2, 50), (2, 1), (0, 1))]]
    hourglass = [[ring((0, 0), (4, 0), (2, 2), (4, 4), (0, 4), (2, 2))]]
    geoms = [U_SHAPED_POLYGON, frame, spiked, hourglass]
    geoms += [
        [
            [
                shapes.random_star_ring(rng, 1e6, 0, 500, 30),
                shapes.random_star_ring(rng, 1e6, 0, 200, 9),
            ]
        ]
        for _ in "123"
    ]
    points = evaluate(geometry.interior_point("geom[0]"), f"geom {GEOM_TYPE}", geoms)
    assert all(
        shapes.holds(geom, (point.x, point.y)) for geom, point in zip(geoms, points)
    )


def test_inverse_projection_matches_published_example(evaluate):
    # Snyder (1987), appendix A: Clarke 1866 ellipsoid, 35 north and 75 west.
    projection = LambertConformalConic(
        (33, 45), 23, -96.0, 0.0, 0.0, 1.0, 6378206.4, 294.978698214
    )
    [point] = evaluate(
        projection.lonlat("x", "y"), "x double, y double", [(1894410.9, 1564649.5)]
    )
    assert point == pytest.approx([-75, 35], abs=1e-6)


def test_projection_round_trip(evaluate):
    e = math.sqrt(1 - (1 - 1 / 298.257222101) ** 2)

    def m(latitude):
        return math.cos(latitude) / math.sqrt(1 - (e * math.sin(latitude)) ** 2)

    def t(latitude):
        ellipsoid_ratio = (1 - e * math.sin(latitude)) / (1 + e * math.sin(latitude))
        return math.tan(math.pi / 4 - latitude / 2) / ellipsoid_ratio ** (e / 2)

    origin_lat, south_lat, north_lat = (
        math.radians(40 + minutes / 60) for minutes in (10, 40, 62)
    )
    n = math.log(m(south_lat) / m(north_lat)) / math.log(t(south_lat) / t(north_lat))

    def project(longitude, latitude):
        scale = 6378137 * 3937 / 1200 * m(south_lat) / n / t(south_lat) ** n
        radius = scale * t(math.radians(latitude)) ** n
        angle = n * math.radians(longitude + 74)
        return 984250 + radius * math.sin(angle), scale * t(
            origin_lat
        ) ** n - radius * math.cos(angle)

    lonlats = [[-74, 40 + 1 / 6], [-73.98, 40.75], [-95.5, 22.0], [-50.0, 61.0]]
    expression = LONG_ISLAND_FEET.lonlat("x", "y")
    actual = evaluate(
        expression, "x double, y double", [project(*lonlat) for lonlat in lonlats]
    )
    assert actual == [pytest.approx(lonlat, abs=1e-9) for lonlat in lonlats]


def test_parses_district_codes(evaluate):
    expr_builders = (
        codes.district_label,
        codes.district_number,
        codes.borough_name,
        codes.is_excluded,
    )
    expression = f"struct({', '.join(builder('code') for builder in expr_builders)})"
    assert evaluate(expression, "code bigint", [101, 612, 595000003, None]) == [
        ("Manhattan Community District 01", 1, "Manhattan", False),
        ("Unknown Community District 12", 12, "Unknown", False),
        ("Staten Island Community District 95", 95, "Staten Island", True),
        (None, None, "Unknown", False),
    ]
    assert evaluate(codes.is_excluded("code", []), "code bigint", [164]) == [False]


def test_parses_census_block_geoids(evaluate):
    expression = f"struct({codes.census_tract('geoid')}, {codes.census_id('geoid')})"
    actual = evaluate(
        expression, "geoid string", ["360610007001000", "060010000011000", "n/a"]
    )
    assert actual == [("000700", 36061000700), ("000001", 6001000001), ("", None)]


def test_units_added_treats_nulls_as_zero(evaluate):
    rows = [(5, -7, 100), (None, None, 100)]
    schema = "comp2019 bigint, comp2020 bigint, comp2020ap bigint"
    assert evaluate(metrics.units_added([2019, 2020]), schema, rows) == [-2, 0]


def test_job_access_truncates_toward_zero(evaluate):
    values = [2.7, -2.7, 999999999.9, math.nan, None]
    assert evaluate(metrics.job_access("j"), "j double", values) == [
        2,
        -2,
        999999999,
        None,
        None,
    ]


def test_enrollment_status_boundary_values(evaluate):
    seats = [None, -1000001, -1000000, 1000, 1001]
    actual = evaluate(metrics.enrollment_status("seats"), "seats bigint", seats)
    assert actual == [
        "Default",
        "Default",
        "Over enrolled",
        "Over enrolled",
        "Under enrolled",
    ]
