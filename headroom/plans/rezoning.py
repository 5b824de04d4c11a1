"""Rezone school districts by reassigning census blocks."""

from pyspark.sql import DataFrame, SparkSession

from headroom.operators.adjacency import find_adjacent_pairs
from headroom.operators.keyed import aggregate, hint_shuffle_hash_join, hint_merge_join
from headroom.operators.outlines import to_centroids
from headroom.operators.zoning import rebalance_zones
from headroom.plans.blocks import read_coded_features, assign_school_districts
from headroom.plans.schools import aggregate_capacity_by_district
from headroom.sources.outputs import write_table
from headroom.sources.tables import read_table
from headroom.workspace import new_temp_path, run_concurrently, stage

_NODE_ID_EXPR = "CAST(geoid AS bigint) AS node"


def _build_zones(blocks: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the districts that report both enrollment and capacity.

    ``load``, the pupils per block, is a decimal so that sums are exact.
    """
    zone_capacity = (
        aggregate_capacity_by_district(reports)
        .dropna()
        .withColumnRenamed("geo_dist", "zone")
    )
    block_counts = aggregate(blocks, ["zone"], "count(*) AS blocks_before")
    return block_counts.join(zone_capacity, "zone").selectExpr(
        "zone",
        "blocks_before",
        "org_target_cap AS capacity",
        "school_capacity AS spare_seats_before",
        "CAST(org_enroll / blocks_before AS decimal(24, 9)) AS load",
    )


def _summarize_rezoning(plan: DataFrame, zones: DataFrame) -> DataFrame:
    rezoned_totals = aggregate(
        plan, ["school_dist"], "count(*) AS blocks_after", "sum(load) AS pupils"
    )
    return rezoned_totals.join(
        zones.withColumnRenamed("zone", "school_dist"), "school_dist"
    ).selectExpr(
        "school_dist",
        "blocks_before",
        "blocks_after",
        "spare_seats_before",
        "double(capacity - pupils) AS spare_seats_after",
    )


def school_rezoning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stretch: float = 1.5,
) -> DataFrame:
    """Reassign boundary blocks from crowded school districts to neighbours with more spare seats.

    Each iteration reduces the variance of spare seats until no valid move remains. No move may
    disconnect, empty or heavily distort a district. Reports do not say where pupils live, so a
    district's pupils are distributed evenly over its blocks and move with them; capacity is fixed.
    Districts missing enrollment or capacity are left unchanged.

    Returns one row per block with its old and new district and their spare seats before and after,
    all null for blocks outside every district. A per-district summary is written to
    ``rezoned_districts``.
    """
    census_blocks = read_table(spark, data_dir, "census_blocks").selectExpr(
        "geoid", _NODE_ID_EXPR, "geom"
    )
    school_districts = read_coded_features(spark, data_dir, "school_districts")
    block_districts = assign_school_districts(
        to_centroids(census_blocks.drop("geoid")), school_districts
    )
    blocks, edges = run_concurrently(
        spark,
        lambda: stage(block_districts.withColumnRenamed("school_dist", "zone")),
        lambda: stage(find_adjacent_pairs(census_blocks, "node").select("a", "b")),
    )
    zones = stage(
        _build_zones(blocks, read_table(spark, data_dir, "enrollment_reports"))
    )
    blocks_with_load = blocks.join(
        hint_shuffle_hash_join(zones.select("zone", "load")), "zone"
    )
    new_assignments = rebalance_zones(
        blocks_with_load, edges, zones.select("zone", "capacity"), stretch
    )
    plan = stage(
        blocks.join(
            hint_merge_join(new_assignments.toDF("node", "new_zone")), "node", "left"
        )
        .join(hint_shuffle_hash_join(zones), "zone", "left")
        .selectExpr(
            "node",
            "zone AS old_school_dist",
            "coalesce(new_zone, zone) AS school_dist",
            "load",
            "spare_seats_before",
        )
    )
    output_dir = output_dir or new_temp_path(spark, "school_rezoning")
    district_summary = write_table(
        _summarize_rezoning(plan, zones), f"{output_dir}/rezoned_districts"
    )
    spare_seats = hint_shuffle_hash_join(
        district_summary.select("school_dist", "spare_seats_after")
    )
    block_results = plan.join(spare_seats, "school_dist", "left")
    return census_blocks.join(
        hint_merge_join(block_results), "node", "left"
    ).selectExpr(
        "geoid",
        "old_school_dist",
        "school_dist AS new_school_dist",
        "NOT school_dist <=> old_school_dist AS moved",
        "double(load) AS pupils",
        "spare_seats_before",
        "spare_seats_after",
    )


JOBS = (school_rezoning,)
