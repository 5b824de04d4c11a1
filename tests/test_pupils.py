"""Test seat demand and allocation against a hand-computed case and a sequential reference."""

import math
import random
from collections import Counter

from headroom.operators.turns import allocate_greedily
from headroom.plans import pupils
from headroom.plans.blocks import read_block_centroids
from tests.support import shapes, town
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.plans import logged_events


def allocate_sequentially(edges: list[tuple], capacity: dict) -> list[tuple]:
    capacity, allocations = dict(capacity), []
    for cost, a, b in sorted(edges):
        if amount := min(capacity[a], capacity[b]):
            capacity[a], capacity[b] = capacity[a] - amount, capacity[b] - amount
            allocations.append((cost, a, b, amount))
    return allocations


def test_partitioned_allocation_matches_sequential_allocation(spark):
    rng = random.Random(20)
    capacity = {node: rng.randint(1, 9) for node in range(16)}
    pairs = {(rng.randrange(8), rng.randrange(8, 16)) for _ in range(24)}
    edges = [(rng.randrange(4), *pair) for pair in sorted(pairs)]
    nodes_df = spark.createDataFrame(capacity.items(), "node bigint, stock bigint")
    edges_df = spark.createDataFrame(edges, "cost bigint, a bigint, b bigint")
    result_df = allocate_greedily(
        edges_df, nodes_df.selectExpr("*", "node % 8 AS position"), block_nodes=6
    )
    assert_same_rows(result_df, allocate_sequentially(edges, capacity))


def test_seat_allocation_matches_brute_force(spark, tables_dir, tmp_path, written):
    sql = "SELECT printf('%015d', block_id), sum(pupils)::bigint n FROM block_pupils GROUP BY 1"
    demand = dict(to_tuples(run_sql(tables_dir, f"{sql} HAVING n > 0")))
    sql = "SELECT bldg_id, seats, x, y FROM school_sites WHERE seats > 0 AND isfinite(x + y)"
    sites = to_tuples(run_sql(tables_dir, sql))
    centroids = read_block_centroids(spark, tables_dir).dropna().collect()
    coords_by_geoid = {
        point.geoid: (point.x, point.y) for point in centroids if point.geoid in demand
    }
    edges = [
        (distance_ft, geoid, site[0])
        for geoid, point in coords_by_geoid.items()
        for site in sites
        if (distance_ft := int(math.dist(point, site[2:]) + 0.5)) <= 2640
    ]
    expected = allocate_sequentially(
        edges, demand | {site[0]: site[1] for site in sites}
    )
    seated = Counter()
    for _, geoid, _, amount in expected:
        seated[geoid] += amount
    result_df = pupils.school_seat_allocation(spark, tables_dir, tmp_path)
    expected_counts = [
        (geoid, seated[geoid], demand[geoid] - seated[geoid])
        for geoid in coords_by_geoid
    ]
    assert_same_rows(result_df.select("geoid", "seated", "unseated"), expected_counts)
    stored_df = written("seat_allocation").select(
        "distance_ft", "geoid", "bldg_id", "pupils"
    )
    assert_same_rows(stored_df, expected)


def test_seat_allocation_uses_no_broadcast_joins(spark, tables, tmp_path):
    blocks = [town.block(1, k, shapes.square(100 * k, 0, 100)) for k in range(3)]
    data_dir = tables(
        census_blocks=blocks,
        block_pupils=[
            {"block_id": int(block["geoid"]), "pupils": 40} for block in blocks
        ],
        school_sites=[{"bldg_id": 1, "x": 50.0, "y": 50.0, "seats": 50}],
    )
    with logged_events(spark, tmp_path) as events:
        rows = sorted(pupils.school_seat_allocation(spark, data_dir).collect())
    assert [row.seated for row in rows] == [40, 10, 0]
    physical_plans = [
        plan for event in events if (plan := event.get("physicalPlanDescription"))
    ]
    assert physical_plans and not any(
        "BroadcastExchange" in plan for plan in physical_plans
    )


def test_small_edge_set_uses_few_tasks_regardless_of_block_count(spark, tmp_path):
    num_edges = 20 * spark.sparkContext.defaultParallelism
    edges_df = spark.range(num_edges).selectExpr(
        "0L AS cost", "2 * id AS a", "2 * id + 1 AS b"
    )
    nodes_df = spark.range(2 * num_edges).selectExpr(
        "id AS node", "3L AS stock", "id AS position"
    )
    with logged_events(spark, tmp_path) as events:
        result_df = allocate_greedily(edges_df, nodes_df, block_nodes=2)
    assert_same_rows(result_df, [(0, 2 * k, 2 * k + 1, 3) for k in range(num_edges)])
    tasks_per_stage = Counter(
        event["Stage ID"] for event in events if "Task Metrics" in event
    )
    assert max(tasks_per_stage.values()) < num_edges / 2


def test_planned_housing_reduces_spare_seats(spark, tables):
    geoms = [shapes.square(100 * k, 0, 100) for k in range(3)]
    blocks = [town.block(1, k, geom) for k, geom in enumerate(geoms)]
    data_dir = tables(
        census_blocks=blocks,
        community_districts=town.layer("boro_cd", (102, geoms[0]), (101, geoms[0])),
        school_districts=town.layer(
            "school_dist", *zip((1, 1, 2), geoms), (9, geoms[0])
        ),
        housing_units=[
            {"commntydst": 101, "cenunits20": 100, "filed": 20, "permitted": 5},
            {"commntydst": 101, "cenunits20": 100, "approved": 1},
            {"commntydst": 101, "cenunits20": 0, "filed": 99},
        ],
        block_pupils=[
            {"block_id": int(blocks[k]["geoid"]), "pupils": 40} for k in (0, 0, 1)
        ],
        enrollment_reports=[town.make_report(1, 1, 10, 100, 1120)],
    )
    assert_same_rows(
        pupils.planned_housing_seat_demand(spark, data_dir),
        [(1, 120, 20.0, 1020, 1000.0, True), (2, 0, 0.0, None, None, False)],
    )
