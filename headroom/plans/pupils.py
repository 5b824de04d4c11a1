"""Jobs that compare school capacity with current and projected pupil counts by residence."""

from pyspark.sql import DataFrame, SparkSession

from headroom import rules
from headroom.operators.keyed import aggregate, hint_merge_join, skew_safe_join
from headroom.operators.spatial_join import join_points_to_polygons
from headroom.operators.turns import allocate_greedily
from headroom.plans.blocks import (
    HALF_MILE_FT,
    read_block_centroids,
    read_coded_features,
)
from headroom.plans.schools import latest_report_capacity
from headroom.sources.outputs import write_table
from headroom.sources.tables import read_table
from headroom.workspace import new_temp_path, stage


def _add_pupil_counts(
    spark: SparkSession, data_dir: str, blocks: DataFrame
) -> DataFrame:
    """Add ``block_id`` and total ``pupils`` across age bands to each block, defaulting to 0 pupils."""
    pupils_by_age = read_table(spark, data_dir, "block_pupils")
    totals = aggregate(pupils_by_age, ["block_id"], "sum(pupils) AS pupils")
    blocks_with_id = blocks.selectExpr("*", "CAST(geoid AS bigint) AS block_id")
    return blocks_with_id.join(hint_merge_join(totals), "block_id", "left").fillna(
        {"pupils": 0}
    )


def planned_housing_seat_demand(
    spark: SparkSession, data_dir: str, margin: int = rules.SEAT_MARGIN
) -> DataFrame:
    """Project each school district's spare seats after all planned housing is built.

    A block's pupil count grows at its community district's housing growth rate: filed, approved
    and permitted units divided by census units. ``loses_room`` flags districts whose spare seats
    drop from above ``margin`` to ``margin`` or below.
    """
    layers = (
        read_coded_features(spark, data_dir, f"{kind}_districts")
        for kind in ("community", "school")
    )
    matched_blocks = join_points_to_polygons(
        read_block_centroids(spark, data_dir), *layers
    ).filter("school_dist IS NOT NULL")
    block_districts = aggregate(
        matched_blocks,
        ["geoid"],
        "min(boro_cd) commntydst",
        "min(school_dist) school_dist",
    )
    planned_units_expr = " + ".join(
        f"coalesce({status}, 0)" for status in ("filed", "approved", "permitted")
    )
    housing = read_table(spark, data_dir, "housing_units").filter("cenunits20 > 0")
    growth = aggregate(
        housing, ["commntydst"], f"max(({planned_units_expr}) / cenunits20) AS growth"
    )
    demand = aggregate(
        skew_safe_join(
            _add_pupil_counts(spark, data_dir, block_districts),
            growth,
            "commntydst",
            "left",
        ),
        ["school_dist"],
        "sum(pupils) AS pupils",
        "sum(pupils * coalesce(growth, 0D)) AS new_pupils",
    )
    seats = latest_report_capacity(spark, data_dir)
    seats = seats.selectExpr("geo_dist AS school_dist", "school_capacity")
    drops_to_margin = (
        f"school_capacity > {int(margin)} AND projected_capacity <= {int(margin)}"
    )
    return (
        demand.join(seats, "school_dist", "left")
        .selectExpr("*", "school_capacity - new_pupils AS projected_capacity")
        .selectExpr("*", f"({drops_to_margin}) <=> true AS loses_room")
    )


def school_seat_allocation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius_ft: float = HALF_MILE_FT,
) -> DataFrame:
    """Allocate each block's pupils to the nearest buildings with free seats and count the unseated.

    Block-building pairs within ``radius_ft`` are processed greedily, ordered by distance in whole
    feet, then by block and building. Pupil counts per pair are written to ``seat_allocation``.
    """
    centroids = read_block_centroids(spark, data_dir).filter("x IS NOT NULL")
    blocks = stage(_add_pupil_counts(spark, data_dir, centroids).filter("pupils > 0"))
    is_valid_site = "seats > 0 AND abs(x) < double('inf') AND abs(y) < double('inf')"
    sites = read_table(spark, data_dir, "school_sites").filter(is_valid_site)
    # Blocks get even node IDs and buildings odd ones, which preserves the ID order within each type.
    block_nodes = blocks.selectExpr("2 * block_id AS node", "pupils AS stock", "x", "y")
    school_nodes = sites.selectExpr(
        "2 * bldg_id + 1 AS node", "seats AS stock", "x", "y"
    )
    nodes = block_nodes.union(school_nodes).withColumnRenamed("x", "position")
    assignments = allocate_greedily(
        _pairs(block_nodes, school_nodes, radius_ft), nodes
    ).selectExpr(
        "a div 2 block_id",
        "(b - 1) div 2 bldg_id",
        "amount AS pupils",
        "cost AS distance_ft",
    )
    path = f"{output_dir or new_temp_path(spark, 'school_seat_allocation')}/seat_allocation"
    geoids = hint_merge_join(blocks.select("block_id", "geoid"))
    allocation = write_table(assignments.join(geoids, "block_id"), path)
    totals = aggregate(
        allocation,
        ["geoid"],
        "sum(pupils) AS seated",
        "count(*) AS sites",
        "sum(pupils * distance_ft) / sum(pupils) AS mean_distance_ft",
    )
    block_results = blocks.join(hint_merge_join(totals), "geoid", "left").fillna(
        0, ["seated", "sites"]
    )
    return block_results.selectExpr(
        "geoid",
        "pupils",
        "seated",
        "pupils - seated AS unseated",
        "sites",
        "mean_distance_ft",
    )


def _pairs(blocks: DataFrame, schools: DataFrame, radius: float) -> DataFrame:
    """Return block ``a`` and school ``b`` pairs whose rounded distance, ``cost``, is within ``radius``."""
    cell_size = f"{float(radius) + 1!r}D"
    schools = schools.selectExpr("node AS b", "x AS school_x", "y AS school_y")
    for axis in "xy":
        school_cell = (
            f"floor(greatest(least(school_{axis} / {cell_size}, 1e18), -1e18))"
        )
        schools = schools.selectExpr(
            "*", f"explode(sequence({school_cell} - 1, {school_cell} + 1)) cell_{axis}"
        )
        blocks = blocks.selectExpr("*", f"floor({axis} / {cell_size}) AS cell_{axis}")
    cost_expr = "floor(hypot(x - school_x, y - school_y) + 0.5D) AS cost"
    pairs = blocks.join(hint_merge_join(schools), ["cell_x", "cell_y"]).selectExpr(
        "node AS a", "b", cost_expr
    )
    return pairs.filter(f"cost <= {float(radius)!r}D")


JOBS = (planned_housing_seat_demand, school_seat_allocation)
