"""Tests for dissolving, repairing and simplifying geometries."""

import random
from collections import Counter, defaultdict

import pytest

from headroom.functions.geometry import GEOM_TYPE
from headroom.operators.dissolve import dissolve
from headroom.operators.simplify import simplify_geometry
from headroom.operators.validity import repair_geometries, find_self_intersections
from headroom.plans import boundaries
from headroom.plans import shapes as shape_jobs
from tests.support import graphs, shapes
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.plans import settings
from tests.support.shapes import box, moved, ring, square

LAYER_SCHEMA = f"key bigint, geom {GEOM_TYPE}"


def test_dissolve_merges_random_grid_cells(spark):
    rng = random.Random(6)
    grid = [(x, y) for x in range(7) for y in range(7)]
    patterns = [
        {cell for cell in grid if rng.random() < density / 30}
        for density in range(8, 30)
    ]
    patterns.append({(x, y) for x, y in grid if max(abs(x - 3), abs(y - 3)) % 2})
    rows = [
        (key, [[box(x, y, x + 1, y + 1)[:: rng.choice([1, -1])]]])
        for key, cells in enumerate(patterns)
        for x, y in [*cells, *sorted(cells)[:3]]
    ]
    dissolved = dict(
        dissolve(spark.createDataFrame(rows, LAYER_SCHEMA), ["key"]).collect()
    )
    for key, cells in enumerate(patterns):
        adjacent_pairs = [
            (c, n)
            for c in cells
            for n in [(c[0] + 1, c[1]), (c[0], c[1] + 1)]
            if n in cells
        ]
        components = graphs.reference_components(
            adjacent_pairs + [(cell, cell) for cell in cells]
        )
        shapes.assert_valid_geometry(dissolved[key])
        assert len(dissolved[key]) == len(set(components.values()))
        assert shapes.perimeter(dissolved[key]) == 4 * len(cells) - 2 * len(
            adjacent_pairs
        )
        assert {
            (x, y) for x, y in grid if shapes.holds(dissolved[key], (x + 0.5, y + 0.5))
        } == cells


def test_tract_dissolve_matches_union_of_blocks(spark, tables_dir, tmp_path, written):
    blocks_by_tract = defaultdict(list)
    for tract, geom in to_tuples(
        run_sql(tables_dir, "SELECT geoid[1:11]::bigint, geom FROM census_blocks")
    ):
        if shapes.area(geom) > 0:
            blocks_by_tract[tract].append(geom)
    expected = []
    for tract, geoms in blocks_by_tract.items():
        parts = {
            frozenset(map(frozenset, shapes.edges([p]))): [p]
            for geom in geoms
            for p in geom
        }
        boundary_edges = [
            edge
            for edge, n in Counter(e for part in parts for e in part).items()
            if n == 1
        ]
        adjacent_pairs = graphs.find_adjacent_pairs(enumerate(parts.values())) | {
            (k, k) for k in range(len(parts))
        }
        num_components = len(set(graphs.reference_components(adjacent_pairs).values()))
        perimeter = sum(shapes.perimeter([[list(edge)]]) for edge in boundary_edges)
        expected.append(
            (
                tract,
                len(geoms),
                num_components,
                sum(map(shapes.area, parts.values())),
                perimeter,
            )
        )
    assert_same_rows(
        shape_jobs.tract_dissolve(spark, tables_dir, str(tmp_path)), expected
    )
    for (geom,) in to_tuples(written("census_tracts").select("geom")):
        shapes.assert_valid_geometry(geom)


def _generate_random_rings(count: int) -> list:
    """Generate geometries with random rings on a small lattice, so edges also touch and coincide."""
    rng = random.Random(7)

    def random_ring():
        return ring(
            *((rng.randrange(9), rng.randrange(9)) for _ in range(rng.randrange(3, 8)))
        )

    ring_counts = [[1], [1], [1], [2], [1, 1], [2, 1]]
    return [
        [[random_ring() for _ in range(n)] for n in rng.choice(ring_counts)]
        for _ in range(count)
    ]


def test_self_intersections_include_crossings_but_not_touches(spark):
    rng = random.Random(8)
    simple_ring = shapes.random_star_ring(rng, 1e6, 1e6, 5000, 400)
    twisted_ring = [
        *simple_ring[:100],
        simple_ring[103],
        simple_ring[101],
        simple_ring[102],
        simple_ring[100],
        *simple_ring[104:],
    ]
    touching = [[box(0, 0, 8, 8), ring((0, 4), (4, 2), (4, 6))]] + square(8, 8, 2)
    geoms = [[[simple_ring]], [[twisted_ring]], touching, *_generate_random_rings(80)]
    result_df = find_self_intersections(
        spark.createDataFrame(list(enumerate(geoms)), LAYER_SCHEMA), ["key"]
    )
    assert_same_rows(
        result_df,
        [(k,) for k, geom in enumerate(geoms) if shapes.is_self_intersecting(geom)],
    )


def test_repair_follows_nonzero_winding_rule(spark):
    bow_tie = [[ring((0, 0), (8, 8), (8, 0), (0, 8))]]
    pentagram = [[ring((1, 0), (4, 8), (7, 0), (0, 5), (8, 5))]]
    geoms = [
        moved(g, 1e6, -2e5, 100)
        for g in [bow_tie, pentagram, *_generate_random_rings(80)]
    ]
    unclosed = [[[r[:-1] for r in part] for part in geom] for geom in geoms]
    repaired = dict(
        repair_geometries(
            spark.createDataFrame(list(enumerate(unclosed)), LAYER_SCHEMA), ["key"]
        ).collect()
    )
    assert (len(repaired[0]), shapes.area(repaired[0]), len(repaired[1])) == (
        2,
        320_000,
        1,
    )
    rng = random.Random(9)
    for key, geom in enumerate(geoms):
        shapes.assert_valid_geometry(repaired.get(key, []))
        for _ in range(100):
            point = 1e6 + rng.uniform(0, 800), -2e5 + rng.uniform(0, 800)
            winding_numbers = [
                [shapes.winding_number(r, point) for r in part] for part in geom
            ]
            expected_inside = any(
                shell and not any(holes) for shell, *holes in winding_numbers
            )
            assert shapes.holds(repaired.get(key), point) == expected_inside, (
                key,
                point,
            )


def test_boundary_repair_fixes_open_and_self_intersecting_rings(spark, tables_dir):
    validation_df = boundaries.boundary_validation(spark, tables_dir)
    invalid_df = validation_df.filter("verdict IN ('open_ring', 'crossing')").drop(
        "accepted"
    )
    repaired_df = boundaries.boundary_repair(spark, tables_dir)
    assert_same_rows(
        repaired_df.select("update_id", "feature_no", "boro_cd", "fault"), invalid_df
    )
    for row in repaired_df.collect():
        shapes.assert_valid_geometry(row.geom)
        assert row.repaired and row.area_sqft == pytest.approx(shapes.area(row.geom))


def _douglas_peucker_count(line: list, tolerance: float) -> int:
    vertex_count, segments = 2, [line]
    for points in segments:
        chord = [[[points[0], points[-1]]]]
        distances = [
            (
                shapes.distance(chord, p)
                if points[0] != points[-1]
                else shapes.perimeter([[[points[0], p]]])
            )
            for p in points[1:-1]
        ]
        if distances and max(distances) > tolerance:
            split_index = distances.index(max(distances)) + 1
            vertex_count += 1
            segments += [points[: split_index + 1], points[split_index:]]
    return max(vertex_count, 4)


def _assert_valid_simplification(
    geom: list, simplified: list, tolerance: float
) -> None:
    assert list(map(len, simplified)) == list(map(len, geom))
    for before, after in zip(sum(geom, []), sum(simplified, [])):
        remaining = iter(before)
        assert (
            len(after) >= 4
            and after[0] == after[-1]
            and all(p in remaining for p in after)
        )
        assert max(shapes.distance([[after]], p) for p in before) <= tolerance
        assert len(after) <= _douglas_peucker_count(before, tolerance) + 1


def test_simplify_stays_within_tolerance(spark):
    rng = random.Random(10)
    geoms = [
        [[shapes.random_star_ring(rng, 0, 0, radius, 60)]]
        for radius in range(5, 200, 3)
    ]
    geoms += [
        [[shapes.random_star_ring(rng, 1e6, 0, 900, 200), box(1e6, 0, 1e6 + 3, 3)]]
        + square(0, 0, 1)
    ]
    geoms += [[[ring((0, 0), (0, 0), (500, 1), (1000, 0), (1000, 0), (500, -1))]], []]
    layer_df = spark.createDataFrame(
        [*enumerate(geoms), (-1, None)], LAYER_SCHEMA
    ).coalesce(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        simplified = dict(
            layer_df.select("key", simplify_geometry("geom", 25)).collect()
        )
    assert simplified[-1] is None
    for key, geom in enumerate(geoms):
        _assert_valid_simplification(geom, simplified[key], 25)


@pytest.fixture(scope="module")
def solid_districts(tables_dir) -> dict:
    rows = to_tuples(run_sql(tables_dir, "SELECT fid, geom FROM community_districts"))
    return {fid: geom for fid, geom in rows if shapes.area(geom) > 0}


def test_districts_are_simplified(spark, tables_dir, solid_districts):
    rows = shape_jobs.simplify_boundaries(spark, tables_dir).collect()
    assert sorted(row.fid for row in rows) == sorted(solid_districts)
    for row in rows:
        _assert_valid_simplification(solid_districts[row.fid], row.simple_geom, 25)
        assert (
            row.vertices_after
            == sum(map(len, sum(row.simple_geom, [])))
            <= row.vertices_before
        )


def test_every_district_has_an_interior_point(spark, tables_dir, solid_districts):
    rows = shape_jobs.district_interior_points(spark, tables_dir).collect()
    assert sorted(row.fid for row in rows) == sorted(solid_districts)
    for row in rows:
        geom, centroid = solid_districts[row.fid], (row.centroid_x, row.centroid_y)
        assert row.moved != shapes.holds(geom, centroid)
        if row.moved:
            largest = max(([part] for part in geom), key=shapes.area)
            largest_parts = [
                part for part in geom if shapes.area([part]) == shapes.area(largest)
            ]
            assert shapes.holds(largest_parts, (row.point_x, row.point_y))
        else:
            assert (row.point_x, row.point_y) == centroid
