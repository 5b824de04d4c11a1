"""Balance spare capacity across zones by iteratively moving border units to adjacent zones.

*Contiguity.* Each zone is a spanning forest in which a unit's parent is a same-zone neighbour
closer to the zone's centre. Only a leaf may move, and it is reparented to a neighbour in its new
zone. Roots, and the units where two trees of a zone touch, never move.

*Compactness.* A unit's ``remoteness`` is its distance from a zone's centre, divided by the radius
of a circle with the zone's area. A unit joins a zone only if its remoteness there is at most
``stretch`` or no greater than in its current zone.

*Convergence.* A move must narrow the spare capacity gap between its two zones even if all
higher-priority moves are applied too, so the sum of squared spare capacity decreases on every
iteration and assignments cannot oscillate.

*Incremental updates.* An iteration shuffles and writes only the data affected by its moves. Units
and zones are written once, to two tables bucketed by zone, and each iteration (``turn``) appends
delta rows. Aggregating the rows gives the current state:

- A unit is in a zone if ``present`` sums to 1 there, and may move if ``holds`` sums to 0.
  ``around`` records each neighbour (``anchor``), its zone (``target``) and the ``turn`` it joined.
- A zone's rows sum to its ``spare`` capacity, and ``border`` lists every zone it has been adjacent
  to. Only zones with a row from the latest ``turn`` are evaluated; no other can propose a move.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame

from headroom.operators.adjacency import to_bidirectional_edges
from headroom.operators.components import connected_components
from headroom.operators.keyed import (
    aggregate,
    hint_shuffle_hash_join,
    hint_merge_join,
    last_per_key,
)
from headroom.workspace import (
    bucketed,
    run_concurrently,
    scratch,
    stage,
    estimate_num_tasks,
)

# A unit row with its neighbour list is about the size of this many narrow rows.
ROWS_PER_UNIT = 4

_SHAPE_COLUMNS = ["centre_x", "centre_y", "radius"]


def rebalance_zones(
    units: DataFrame, edges: DataFrame, capacities: DataFrame, stretch: float
) -> DataFrame:
    """Rebalance the zones until convergence and return the new ``zone`` of each ``node``.

    ``units`` has a ``node``, its ``zone``, centre ``x``, ``y``, ``area`` and exact ``load``;
    ``edges`` lists the pairs of adjacent nodes; ``capacities`` has ``zone`` and ``capacity``.
    """
    spark = units.sparkSession
    zones = aggregate(
        units,
        ["zone"],
        "rint(sum(x * area) / sum(area)) AS centre_x",
        "rint(sum(y * area) / sum(area)) AS centre_y",
        "ceil(sqrt(sum(area) / pi())) AS radius",
        "sum(load) AS used",
    ).join(hint_shuffle_hash_join(capacities), "zone")
    with scratch(spark) as materialize_temp:
        zones = materialize_temp(
            zones.selectExpr(
                "zone", *_SHAPE_COLUMNS, "capacity - used AS spare", "0 AS turn"
            )
        )
        tree_nodes = _build_spanning_trees(
            units, to_bidirectional_edges(edges), zones, materialize_temp
        )
        pinned = (
            tree_nodes.selectExpr("zone", "unit.parent AS node")
            .dropna()
            .union(_find_tree_boundary_units(tree_nodes, materialize_temp))
        )
        movable = tree_nodes.filter("unit.parent IS NOT NULL AND unit.load > 0")
        initial_rows = _union_by_name(
            movable.selectExpr("*", "1 AS present"),
            pinned.selectExpr("*", "1 AS holds"),
        )
        zones = _union_by_name(zones, _adjacent_zones(tree_nodes).distinct())
        num_buckets, iteration = (
            estimate_num_tasks(spark, ROWS_PER_UNIT * tree_nodes.count()),
            0,
        )
        with (
            bucketed(initial_rows, "zone", num_buckets) as (read_units, append_units),
            bucketed(zones, "zone", num_buckets) as (read_zones, append_zones),
        ):
            while not (
                proposals := materialize_temp(
                    _propose_moves(read_units(), read_zones(), iteration, stretch)
                )
            ).isEmpty():
                iteration += 1
                unit_deltas = materialize_temp(
                    _unit_changes(proposals.filter("accepted"), iteration)
                )
                zone_deltas = _zone_changes(
                    read_zones(), unit_deltas, proposals, iteration
                )
                run_concurrently(
                    spark,
                    partial(append_units, unit_deltas),
                    partial(append_zones, zone_deltas),
                )
            arrivals = read_units().filter("present = 1 AND unit.turn > 0")
            moved = aggregate(arrivals, ["node"], "max_by(zone, unit.turn) AS target")
            reassigned = units.join(hint_shuffle_hash_join(moved), "node", "left")
            return stage(
                reassigned.selectExpr("node", "coalesce(target, zone) AS zone")
            )


def _relative_distance(zone_col: str, unit_prefix: str = "") -> str:
    return f"hypot({unit_prefix}x - {zone_col}.centre_x, {unit_prefix}y - {zone_col}.centre_y) / {zone_col}.radius"


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _adjacent_zones(unit_rows: DataFrame) -> DataFrame:
    return unit_rows.selectExpr("zone", "explode(around.target) AS border").filter(
        "border != zone"
    )


def _build_spanning_trees(
    units: DataFrame,
    edges: DataFrame,
    zones: DataFrame,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each non-isolated ``unit`` with its tree ``parent`` and neighbours (``around``)."""
    units_with_zone = units.join(
        hint_shuffle_hash_join(zones.selectExpr("zone", "struct(*) AS own")), "zone"
    )
    ranked = materialize_temp(
        units_with_zone.selectExpr(
            "zone",
            "node",
            "x",
            "y",
            "load",
            f"{_relative_distance('own')} AS remoteness",
        )
    )
    rank_expr = "struct(remoteness, node, zone)"
    neighbour_ranks = hint_shuffle_hash_join(
        ranked.selectExpr("node AS neighbour", f"{rank_expr} AS rank")
    )
    adjacency_lists = aggregate(
        edges.join(neighbour_ranks, "neighbour"),
        ["node"],
        "collect_list(rank) AS around",
    )
    parent_expr = (
        f"array_min(filter(around, n -> n.zone = zone AND n < {rank_expr})).node"
    )
    return materialize_temp(
        ranked.join(hint_merge_join(adjacency_lists), "node").selectExpr(
            "zone",
            "node",
            f"struct(0 AS turn, x, y, load, {parent_expr} AS parent) AS unit",
            "transform(around, n -> struct(n.node AS anchor, 0 AS turn, n.zone AS target)) around",
        )
    )


def _find_tree_boundary_units(
    tree_nodes: DataFrame, materialize_temp: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the ``zone`` and ``node`` of units adjacent to another tree in the same zone."""
    root_counts = aggregate(
        tree_nodes.filter("unit.parent IS NULL"), ["zone"], "count(*) AS roots"
    )
    same_zone_neighbours_expr = "filter(around, n -> n.target = zone).anchor AS inner"
    parent_edges = tree_nodes.selectExpr(
        "zone",
        "node",
        "coalesce(unit.parent, node) AS parent",
        same_zone_neighbours_expr,
    )
    forests = materialize_temp(
        parent_edges.join(
            hint_shuffle_hash_join(root_counts.filter("roots > 1").select("zone")),
            "zone",
        )
    )
    components = hint_merge_join(
        connected_components(forests.selectExpr("node AS a", "parent AS b"))
    )
    return (
        forests.join(components, "node")
        .selectExpr("zone", "explode(inner) AS node", "component AS other")
        .join(components, "node")
        .filter("component != other")
        .select("zone", "node")
    )


def _propose_moves(
    unit_rows: DataFrame, zone_rows: DataFrame, iteration: int, stretch: float
) -> DataFrame:
    """Return the best ``target`` zone for each eligible unit, with an ``accepted`` flag."""
    shape_aggs = ", ".join(f"max({name}) AS {name}" for name in _SHAPE_COLUMNS)
    # Cast back to the input type: sum() widens it, and Spark would round when subtracting.
    spare_agg = f"CAST(sum(spare) AS {dict(zone_rows.dtypes)['spare']}) AS spare"
    zones = aggregate(
        zone_rows,
        ["zone"],
        "max(turn) AS turn",
        f"struct({shape_aggs}, {spare_agg}) AS own",
    )
    units = aggregate(
        unit_rows.join(
            hint_shuffle_hash_join(zones.filter(f"turn = {iteration}")), "zone"
        ),
        ["zone", "node"],
        "first(own) AS own",
        "max(unit) AS unit",
        "sort_array(flatten(collect_list(around))) AS seen",
        "sum(present) = 1 AND coalesce(sum(holds), 0) = 0 AS free",
    )
    latest_neighbours_expr = (
        "filter(seen, (n, k) -> NOT n.anchor <=> get(seen, k + 1).anchor)"
    )
    candidates = (
        units.filter("free")
        .selectExpr(
            "zone", "node", "own", "unit", f"{latest_neighbours_expr} AS around"
        )
        .selectExpr("*", "inline(filter(around, n -> n.target != zone))")
        .join(
            hint_shuffle_hash_join(zones.selectExpr("zone AS target", "own AS other")),
            "target",
        )
        .selectExpr("*", "other.spare - own.spare AS gap")
        .selectExpr("*", f"{_relative_distance('other', 'unit.')} AS remoteness")
        .filter("gap > unit.load")
        .filter(
            f"remoteness <= greatest({float(stretch)!r}D, {_relative_distance('own', 'unit.')})"
        )
        .select(
            "zone", "node", "unit", "around", "target", "anchor", "gap", "remoteness"
        )
    )

    def cumulative_load(partition_col: str) -> str:
        return f"sum(unit.load) OVER (PARTITION BY {partition_col} ORDER BY gap DESC, remoteness, node)"

    return (
        last_per_key(
            candidates.repartition("zone"), ["zone", "node"], ["gap", "anchor"]
        )
        .selectExpr(
            "*",
            f"{cumulative_load('zone')} + {cumulative_load('target')} - unit.load < gap AS accepted",
        )
        .drop("gap", "remoteness")
    )


def _unit_changes(moves: DataFrame, iteration: int) -> DataFrame:
    """Return the delta rows that move each unit to its target zone and update its neighbours."""
    # Drop moves whose new parent is also moving. The move into the zone with the most spare
    # capacity is never dropped.
    valid_moves = moves.join(
        hint_shuffle_hash_join(moves.selectExpr("node AS anchor")),
        "anchor",
        "left_anti",
    )
    departures = valid_moves.selectExpr("zone", "node", "unit", "-1 AS present")
    reparented_expr = f"struct({iteration} AS turn, unit.x, unit.y, unit.load, anchor AS parent) AS unit"
    arrivals = valid_moves.selectExpr(
        "target AS zone", "node", reparented_expr, "around", "1 AS present"
    )
    moving_neighbours = hint_shuffle_hash_join(
        valid_moves.selectExpr("node AS neighbour", "target AS goes_to")
    )
    neighbour_updates = (
        valid_moves.selectExpr("*", "inline(around) AS (neighbour, since, stays_in)")
        .join(moving_neighbours, "neighbour", "left")
        .selectExpr(
            "coalesce(goes_to, stays_in) AS zone",
            f"array(struct(node AS anchor, {iteration} AS turn, target)) AS around",
            "neighbour AS node",
            "int(neighbour = anchor) - int(neighbour = unit.parent) AS holds",
        )
    )
    return _union_by_name(arrivals, departures, neighbour_updates)


def _zone_changes(
    zone_rows: DataFrame, unit_deltas: DataFrame, proposals: DataFrame, iteration: int
) -> DataFrame:
    """Return the spare capacity and border deltas, with a row for each zone to evaluate next.

    A zone is evaluated next if it changed, proposed a move, or borders a zone that lost a unit.
    """
    spare_deltas = unit_deltas.filter("present != 0").selectExpr(
        "zone", "IF(present = 1, -unit.load, unit.load) AS spare"
    )
    neighbour_updates = unit_deltas.filter("present IS NULL")
    new_borders = to_bidirectional_edges(
        _adjacent_zones(neighbour_updates).toDF("a", "b")
    ).toDF("zone", "border")
    source_zones = hint_shuffle_hash_join(
        unit_deltas.filter("present = -1").select("zone")
    )
    source_borders = zone_rows.filter("border IS NOT NULL").join(
        source_zones, "zone", "left_semi"
    )
    deltas = _union_by_name(
        spare_deltas,
        new_borders,
        proposals.select("zone"),
        source_borders.selectExpr("border AS zone"),
    )
    return aggregate(
        deltas, ["zone", "border"], "sum(spare) AS spare", f"{iteration} AS turn"
    )
