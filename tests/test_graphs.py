"""Test single-block and multi-block graph operators against reference algorithms."""

import random
from collections import Counter, defaultdict
from statistics import pvariance

import pyarrow as pa
import pytest
from pyspark import TaskContext

from headroom.operators.adjacency import to_bidirectional_edges
from headroom.operators.components import (
    LINKS_PER_NODE,
    connected_components,
    apply_per_block,
    partition_graph,
)
from headroom.operators.gap_fill import fill_gaps
from headroom.operators.hops import find_nearest_sources
from headroom.operators.transport import solve_max_flow
from headroom.operators.zoning import rebalance_zones
from headroom.plans import regions, rezoning
from headroom.plans.schools_sql import SCHOOL_CAPACITY_EXTRACT
from headroom.plans.transit_sql import TRACT_JOBS
from tests.support import graphs, shapes, town
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.plans import logged_events, count_shuffled_or_written_rows, settings

EDGE_SCHEMA = "a bigint, b bigint"


@pytest.mark.parametrize("few_tasks", ["true", "false"])
def test_connected_components_handles_chains_hubs_and_cycles(spark, few_tasks):
    rng = random.Random(13)
    chain = rng.sample(range(10_000, 20_000), 3000)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, 4000 + k) for k in range(60)),
        (-7, -7),
        (8, 9),
        (9, 8),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(50)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": few_tasks}):
        result_df = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert_same_rows(result_df, graphs.reference_components(edges).items())


def test_small_components_are_distributed_unsplit_across_one_task_per_core(spark):
    def add_partition_id(block: pa.Table) -> pa.Table:
        partition_ids = pa.array([TaskContext.get().partitionId()] * len(block))
        return block.select(["component"]).append_column("task", partition_ids)

    num_cores = spark.sparkContext.defaultParallelism
    nodes_df = spark.range(15 * num_cores).selectExpr(
        "id AS node", "id - id % 5 AS component"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitioned_df, num_blocks = partition_graph(
            nodes_df, to_bidirectional_edges(nodes_df.toDF("a", "b"))
        )
    rows = apply_per_block(
        partitioned_df, num_blocks, add_partition_id, "component bigint, task bigint"
    ).collect()
    assert Counter(row.task for row in set(rows)) == dict.fromkeys(range(num_cores), 3)


def test_dense_component_is_partitioned_by_edge_count(spark):
    nodes_df = spark.range(200).selectExpr("id AS node", "0L AS component")
    edges_df = to_bidirectional_edges(
        spark.range(10_000).selectExpr("id div 100 AS a", "100 + id % 100 AS b")
    )
    partitioned_df, _ = partition_graph(nodes_df, edges_df, size=250)
    edges_per_block = Counter(
        row.block for row in edges_df.join(partitioned_df, "node").collect()
    )
    assert (
        edges_per_block.total() == 20_000
        and max(edges_per_block.values()) <= 250 * LINKS_PER_NODE
    )


def test_nearest_sources_counts_hops_on_long_chain(spark):
    edges_df = spark.range(2000).selectExpr("id AS a", "id + 1 AS b")
    result_df = find_nearest_sources(edges_df, spark.range(1)).select(
        "node", "hops", "source"
    )
    assert_same_rows(result_df, [(k, k, 0) for k in range(2001)])


@pytest.mark.parametrize("block_nodes", [1000, 4])
def test_nearest_sources_breaks_ties_by_smallest_id(spark, block_nodes):
    edges = [(k, k + 1) for k in range(1, 9)] + [(5, 20), (20, 21), (21, 4), (30, 31)]
    sources = [9, 1, 77]
    adjacency = graphs.build_adjacency(edges)
    routes = [
        (n, hops, s)
        for s in sources
        for n, hops in graphs.bfs_distances(adjacency, s).items()
    ]
    expected = [
        min(r for r in routes if r[0] == node)
        for node in {route[0] for route in routes}
    ]
    sources_df = spark.createDataFrame([(source,) for source in sources], "node bigint")
    result_df = find_nearest_sources(
        spark.createDataFrame(edges, EDGE_SCHEMA), sources_df, block_nodes
    )
    assert_same_rows(result_df.select("node", "hops", "source"), expected)


@pytest.mark.parametrize("block_nodes", [1000, 2])
def test_fill_gaps_imputes_mean_of_neighbours(spark, block_nodes):
    edges = [
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
        (2, 6),
        (6, 4),
        (5, 7),
        (10, 11),
        (12, 13),
        (13, 14),
    ]
    edges += [(k, k + 1) for k in range(20, 26)]
    known_values = {1: 10.0, 5: 9e8, 12: 0.0, 99: 1.0}
    known_df = spark.createDataFrame(
        list(known_values.items()), "node bigint, value double"
    )
    result_df = fill_gaps(
        spark.createDataFrame(edges, EDGE_SCHEMA), known_df, block_nodes
    )
    assert_same_rows(result_df, graphs.solve_harmonic(edges, known_values).items())


def test_fill_gaps_interpolates_long_chain_linearly(spark):
    edges_df = spark.range(2000).selectExpr("id AS a", "id + 1 AS b")
    endpoints_df = spark.createDataFrame(
        [(0, 0.0), (2000, 2000.0)], "node bigint, value double"
    )
    assert_same_rows(
        fill_gaps(edges_df, endpoints_df), [(k, float(k)) for k in range(1, 2000)]
    )


def _assert_optimal_transport_plan(
    flows: list[tuple], edges: set, supply: dict, capacity: dict
) -> None:
    sent, received = Counter(), Counter()
    for sender, receiver, amount in flows:
        assert (sender, receiver) in edges and amount > 0
        sent[sender] += amount
        received[receiver] += amount
    assert all(sent[s] <= supply[s] for s in sent) and all(
        received[r] <= capacity[r] for r in received
    )
    assert sent.total() == graphs.reference_max_flow(edges, supply, capacity)


def test_max_flow_is_feasible_and_optimal(spark):
    rng, num_groups = random.Random(14), 60
    amounts = {node: rng.randrange(1, 12) for node in range(100 * num_groups)}
    edges = {
        (100 * g + rng.randrange(4), 100 * g + 50 + rng.randrange(4))
        for g in range(1, num_groups)
        for _ in range(9)
    }
    # Add a case where greedy assignment is suboptimal, whichever end the search starts from.
    amounts |= dict.fromkeys([0, 1, 2, 3, 50, 51, 52, 53], 5)
    edges |= {(0, 50), (0, 51), (1, 50), (2, 53), (3, 52), (3, 53)}
    rows = [(s // 100, s, amounts[s], r, amounts[r]) for s, r in edges]
    schema = (
        "component bigint, sender bigint, supply bigint, receiver bigint, room bigint"
    )
    plan_df = solve_max_flow(spark.createDataFrame(rows, schema))
    _assert_optimal_transport_plan(
        to_tuples(plan_df.drop("component")), edges, amounts, amounts
    )


def test_seat_transfer_plan_matches_reference_max_flow(
    spark, tables_dir, tmp_path, written
):
    spare_seats = {
        row[0]: row[3] or 0
        for row in to_tuples(run_sql(tables_dir, SCHOOL_CAPACITY_EXTRACT))
    }
    adjacent_pairs = graphs.find_adjacent_pairs(
        to_tuples(run_sql(tables_dir, "SELECT school_dist, geom FROM school_districts"))
    )
    ordered_pairs = (
        sorted(pair, key=lambda code: spare_seats.get(code, 0))
        for pair in adjacent_pairs
    )
    edges = {
        (s, r)
        for s, r in ordered_pairs
        if spare_seats.get(s, 0) < 0 < spare_seats.get(r, 0)
    }
    amounts = {code: abs(n) for code, n in spare_seats.items()}
    labels = graphs.reference_components(edges)
    expected = []
    for component in set(labels.values()):
        component_edges = [edge for edge in edges if labels[edge[0]] == component]
        sides = [set(side) for side in zip(*component_edges)]
        totals = [sum(amounts[code] for code in side) for side in sides]
        expected.append(
            (
                component,
                *map(len, sides),
                *totals,
                graphs.reference_max_flow(component_edges, amounts, amounts),
            )
        )
    assert_same_rows(
        regions.seat_transfer_plan(spark, tables_dir, str(tmp_path)), expected
    )
    plan_df = written("transfer_plan").select("sender", "receiver", "pupils")
    _assert_optimal_transport_plan(to_tuples(plan_df), edges, amounts, amounts)


def test_job_access_is_imputed_for_unmeasured_tracts(spark, tables_dir):
    blocks = to_tuples(
        run_sql(tables_dir, "SELECT geoid[1:11]::bigint, geom FROM census_blocks")
    )
    measured = dict(to_tuples(run_sql(tables_dir, TRACT_JOBS)))
    imputed = graphs.solve_harmonic(graphs.find_adjacent_pairs(blocks), measured)
    access_by_tract = {t: ("filled", j) for t, j in imputed.items()}
    access_by_tract |= {t: ("measured", j) for t, j in measured.items()}
    tracts = {tract for tract, geom in blocks if shapes.area(geom) > 0}
    expected = [
        (tract, *access_by_tract.get(tract, ("unknown", None))) for tract in tracts
    ]
    assert_same_rows(regions.job_access_gap_fill(spark, tables_dir), expected)


def _count_components_per_district(edges: set, district_by_geoid: dict) -> Counter:
    internal_edges = [
        (a, b)
        for a, b in edges
        if a in district_by_geoid and district_by_geoid[a] == district_by_geoid.get(b)
    ]
    labels = graphs.reference_components(
        internal_edges + [(geoid, geoid) for geoid in district_by_geoid]
    )
    return Counter(district_by_geoid[root] for root in set(labels.values()))


def test_rezoning_balances_seats_and_preserves_contiguity(spark, tables_dir):
    rows = rezoning.school_rezoning(spark, tables_dir).collect()
    blocks = to_tuples(run_sql(tables_dir, "SELECT geoid, geom FROM census_blocks"))
    edges = graphs.find_adjacent_pairs(blocks)
    old_zones = {row.geoid: row.old_school_dist for row in rows}
    new_zones = {row.geoid: row.new_school_dist for row in rows}
    assert len(old_zones) == len(rows) == len(blocks) and set(
        new_zones.values()
    ) == set(old_zones.values())
    assert _count_components_per_district(
        edges, new_zones
    ) <= _count_components_per_district(edges, old_zones)
    cut_edges_before, cut_edges_after = (
        sum(zones.get(a) != zones.get(b) for a, b in edges)
        for zones in (old_zones, new_zones)
    )
    assert cut_edges_after <= 1.25 * cut_edges_before

    eligible_rows = [row for row in rows if row.pupils is not None]
    spare_before = {
        row.old_school_dist: row.spare_seats_before for row in eligible_rows
    }
    spare_after = {row.new_school_dist: row.spare_seats_after for row in eligible_rows}
    seat_delta = defaultdict(float)
    for row in eligible_rows:
        seat_delta[row.old_school_dist] += row.pupils
        seat_delta[row.new_school_dist] -= row.pupils
    assert spare_after == pytest.approx(
        {code: spare_before[code] + seat_delta[code] for code in spare_before}, abs=1e-3
    )
    assert pvariance(spare_after.values()) < 0.75 * pvariance(spare_before.values())


def test_rezoning_shifts_straight_boundary_until_seats_are_balanced(spark, tables):
    data_dir = tables(
        census_blocks=[
            town.block(1, k, shapes.square(100 * k, 0, 100)) for k in range(4)
        ],
        school_districts=town.layer(
            "school_dist",
            (1, [[shapes.box(0, 0, 300, 100)]]),
            (2, shapes.square(300, 0, 100)),
        ),
        enrollment_reports=[
            town.make_report(1, 1, 10, 300, 200),
            town.make_report(2, 2, 20, 100, 200),
        ],
    )
    plan_df = rezoning.school_rezoning(spark, data_dir, stretch=2.0).orderBy("geoid")
    assert to_tuples(plan_df.select("new_school_dist", "spare_seats_after")) == [
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 0),
    ]


def test_rezoning_iterates_until_convergence(spark, tables):
    # With a single row of blocks, each iteration reassigns one block, and nine must be reassigned.
    data_dir = tables(
        census_blocks=[
            town.block(1, k, shapes.square(100 * k, 0, 100)) for k in range(20)
        ],
        school_districts=town.layer(
            "school_dist",
            (1, [[shapes.box(0, 0, 1900, 100)]]),
            (2, shapes.square(1900, 0, 100)),
        ),
        enrollment_reports=[
            town.make_report(1, 1, 10, 1900, 1000),
            town.make_report(2, 2, 20, 100, 1000),
        ],
    )
    plan_df = rezoning.school_rezoning(spark, data_dir, stretch=100.0).orderBy("geoid")
    actual = to_tuples(plan_df.select("new_school_dist", "spare_seats_after"))
    assert actual == [(1, 0)] * 10 + [(2, 0)] * 10


def test_later_iterations_do_not_shuffle_or_rewrite_converged_zones(spark, tmp_path):
    # Zone 0 transfers one unit per iteration to zone 1. All other zones start out balanced.
    num_units = 10_000
    units_df = spark.range(num_units).selectExpr(
        "id AS node",
        "IF(id < 19, 0, id div 10) AS zone",
        "100D * id AS x",
        "0D AS y",
        "1e4 AS area",
        "1L AS load",
    )
    edges_df = (
        spark.range(num_units - 1)
        .filter("id != 19")
        .selectExpr("id AS a", "id + 1 AS b")
    )

    def measure_io_rows(num_moves: int) -> int:
        capacity_expr = f"CASE id WHEN 0 THEN {19 - num_moves} WHEN 1 THEN {1 + num_moves} ELSE 10 END"
        capacities_df = spark.range(num_units // 10).selectExpr(
            "id AS zone", f"{capacity_expr} AS capacity"
        )
        with logged_events(spark, tmp_path) as events:
            plan_df = rebalance_zones(units_df, edges_df, capacities_df, stretch=100.0)
        reassigned_df = plan_df.exceptAll(units_df.select("node", "zone"))
        assert_same_rows(reassigned_df, [(18 - k, 1) for k in range(num_moves)])
        return count_shuffled_or_written_rows(events)

    tables_before = spark.catalog.listTables()
    assert measure_io_rows(4) - measure_io_rows(1) < num_units / 10
    assert spark.catalog.listTables() == tables_before
