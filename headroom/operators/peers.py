"""Exact k-nearest-neighbour search over 3D points with non-negative integer coordinates.

1. Among points with identical coordinates, only the first k + 1 by id can be neighbours, so the
   search runs on distinct locations rather than on points.
2. Locations are sorted along a Z-order curve and split into short runs. The distance to the k-th
   nearest location in the same run is an upper bound on the search radius.
3. Each location searches that radius on a grid with a similar cell size, so the number of
   candidates is a small multiple of k in both dense and sparse regions.
"""

from pyspark.sql import DataFrame

from headroom.operators.grid import prevent_broadcast
from headroom.operators.keyed import aggregate, top_n_per_key, skew_safe_join
from headroom.operators.ranking import with_running_aggregate
from headroom.workspace import materialize

_COORDINATE_COLUMNS = ["u", "v", "w"]
_NEAREST_FIRST = ["squared_distance", "peer"]
_CURVE_BITS = 20


def k_nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest other points per ``id``: ``place``, ``peer``, ``squared_distance``.

    ``points`` has a unique id followed by the three coordinates. Ties go to the smaller id.
    """
    points = materialize(points.toDF("id", *_COORDINATE_COLUMNS))
    first_ids = top_n_per_key(points, _COORDINATE_COLUMNS, ["id"], k + 1)
    locations = materialize(
        aggregate(first_ids, _COORDINATE_COLUMNS, "collect_list(id) AS ids")
    )
    num_locations, extent = locations.selectExpr(
        "count(*)", "coalesce(max(greatest(u, v, w)), 0)"
    ).first()
    candidates = _find_peers_within_bound(
        materialize(_with_search_bound(locations, k, num_locations, extent)), locations
    )
    top_candidates = top_n_per_key(
        candidates, _COORDINATE_COLUMNS, _NEAREST_FIRST, k + 1
    ).drop("place")
    neighbours = skew_safe_join(points, top_candidates, _COORDINATE_COLUMNS).filter(
        "peer != id"
    )
    nearest = top_n_per_key(neighbours, ["id"], _NEAREST_FIRST, k)
    return nearest.select("id", "place", "peer", "squared_distance")


def _squared_distance(other: str) -> str:
    return " + ".join(
        f"({axis} - {other}.{axis}) * ({axis} - {other}.{axis})"
        for axis in _COORDINATE_COLUMNS
    )


def _with_search_bound(
    locations: DataFrame, k: int, num_locations: int, extent: int
) -> DataFrame:
    """Add ``bound``, a squared distance that covers ``k`` other locations, or all if fewer."""
    num_bits = max(extent.bit_length(), 1)
    lowest_bit = max(num_bits - _CURVE_BITS, 0)
    z_order = " + ".join(
        f"shiftleft(bigint(getbit({axis}, {bit})), {3 * (bit - lowest_bit) + axis_index})"
        for bit in range(lowest_bit, num_bits)
        for axis_index, axis in enumerate(_COORDINATE_COLUMNS)
    )
    z_indexed = locations.selectExpr(*_COORDINATE_COLUMNS, f"{z_order} AS z")
    z_offsets = with_running_aggregate(
        aggregate(z_indexed, ["z"], "count(*) AS spots"), [], "z", "spots"
    )
    run_length = 4 * (k + 1)
    row_index = "earlier + row_number() OVER (PARTITION BY z ORDER BY u, v, w) - 1"
    runs = z_indexed.join(z_offsets, "z").selectExpr(
        *_COORDINATE_COLUMNS,
        f"least(({row_index}) div {run_length}, {max(num_locations // run_length - 1, 0)}) AS run",
    )
    distances = f"sort_array(transform(mates, mate -> {_squared_distance('mate')}))"
    return (
        runs.selectExpr(
            *_COORDINATE_COLUMNS,
            "collect_list(struct(u, v, w)) OVER (PARTITION BY run) AS mates",
        )
        .selectExpr(
            *_COORDINATE_COLUMNS, f"{distances}[least({k}, size(mates) - 1)] AS bound"
        )
        .selectExpr("*", "ceil(sqrt(bound)) AS radius")
        .selectExpr("*", "int(round(log2(greatest(radius, 1)))) AS level")
    )


def _find_peers_within_bound(queries: DataFrame, locations: DataFrame) -> DataFrame:
    """Pair each query location with every ``peer`` within its bound, including its own points."""
    levels = queries.selectExpr("collect_set(level)").first()[0] or [0]
    targets = locations.selectExpr(
        "struct(*) AS other", f"explode(array({', '.join(map(str, levels))})) AS level"
    )
    for axis in _COORDINATE_COLUMNS:
        cell_range = f"sequence(shiftright({axis} - radius, level), shiftright({axis} + radius, level))"
        queries = queries.selectExpr("*", f"explode({cell_range}) AS cell_{axis}")
        targets = targets.selectExpr(
            "*", f"shiftright(other.{axis}, level) AS cell_{axis}"
        )
    return (
        queries.join(
            prevent_broadcast(targets),
            ["level", *(f"cell_{axis}" for axis in _COORDINATE_COLUMNS)],
        )
        .selectExpr(
            *_COORDINATE_COLUMNS,
            "bound",
            "other.ids",
            f"{_squared_distance('other')} AS squared_distance",
        )
        .filter("squared_distance <= bound")
        .selectExpr(*_COORDINATE_COLUMNS, "squared_distance", "explode(ids) AS peer")
    )
