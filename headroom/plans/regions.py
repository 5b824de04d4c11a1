"""Graph jobs that traverse the adjacency of districts, tracts and blocks to any depth."""

from pyspark.sql import DataFrame, SparkSession

from headroom import rules
from headroom.functions import metrics, scores
from headroom.operators.adjacency import find_adjacent_pairs, to_bidirectional_edges
from headroom.operators.components import connected_components
from headroom.operators.gap_fill import fill_gaps
from headroom.operators.hops import find_nearest_sources
from headroom.operators.keyed import aggregate, skew_safe_join
from headroom.operators.outlines import non_empty_features
from headroom.operators.ranking import with_rank_stats
from headroom.operators.transport import solve_max_flow
from headroom.plans.schools import spare_seats
from headroom.plans.scorecard import district_metrics, add_ready_flag
from headroom.plans.shapes import read_blocks_with_tract
from headroom.plans.transit import get_tract_jobs
from headroom.sources.outputs import write_table
from headroom.sources.tables import read_table
from headroom.workspace import materialize, new_temp_path


def _assign_regions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``region``: the smallest ``node`` in the connected component, or the node itself if isolated."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.selectExpr(*nodes.columns, "coalesce(component, node) AS region")


def ready_district_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent housing-ready districts into contiguous clusters.

    A school district's spare seats count once per cluster, however many members it serves.
    """
    ready_metrics = add_ready_flag(district_metrics(spark, data_dir)).filter("ready")
    ready_districts = materialize(
        ready_metrics.select("boro_cd", "school_dist", "school_capacity").distinct()
    )
    layer = read_table(spark, data_dir, "community_districts")
    edges = find_adjacent_pairs(
        layer.join(ready_districts, "boro_cd", "left_semi"), "boro_cd"
    )
    members = materialize(
        _assign_regions(ready_districts.withColumnRenamed("boro_cd", "node"), edges)
    )
    seats = members.select("region", "school_dist", "school_capacity").distinct()
    districts = members.select("region", "node").distinct()
    clusters = aggregate(
        districts.unionByName(seats, allowMissingColumns=True),
        ["region"],
        "count(node) AS cluster_districts",
        "sum(school_capacity) AS cluster_seats",
    )
    return skew_safe_join(districts, clusters, "region").selectExpr(
        "node AS boro_cd", "region AS cluster_id", "cluster_districts", "cluster_seats"
    )


def transit_desert_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of blocks whose tracts are in the bottom tercile of job access."""
    tracts = get_tract_jobs(spark, data_dir).selectExpr(
        "census_id", f"{metrics.job_access('jobs')} AS jobs"
    )
    low_access_tracts = with_rank_stats(tracts, ["jobs"]).filter(
        f"{scores.quantile_bin('jobs_standing', 3)} = 1"
    )
    blocks = skew_safe_join(
        read_blocks_with_tract(spark, data_dir),
        low_access_tracts.select("census_id"),
        "census_id",
        "semi",
    )
    blocks = materialize(
        non_empty_features(blocks).selectExpr("*", "CAST(geoid AS bigint) AS node")
    )
    members = materialize(
        _assign_regions(blocks.drop("geom"), find_adjacent_pairs(blocks, "node"))
    )
    regions = aggregate(
        members,
        ["region"],
        "min(geoid) AS region_id",
        "count(*) AS region_blocks",
        "count(DISTINCT census_id) AS region_tracts",
    )
    return skew_safe_join(members, regions, "region").select(
        "geoid", *regions.columns[1:]
    )


def hops_to_spare_seats(
    spark: SparkSession, data_dir: str, margin: int = rules.SEAT_MARGIN
) -> DataFrame:
    """Count the hops from each school district to the nearest one with over ``margin`` spare seats."""
    layer = read_table(spark, data_dir, "school_districts")
    districts = layer.selectExpr("school_dist AS node").dropna().distinct()
    surplus_districts = spare_seats(spark, data_dir).filter(
        f"school_capacity > {int(margin)}"
    )
    nearest_sources = find_nearest_sources(
        find_adjacent_pairs(layer, "school_dist"),
        surplus_districts.select("school_dist"),
    )
    return districts.join(nearest_sources, "node", "left").selectExpr(
        "node AS school_dist", "hops", "source AS nearest_school_dist"
    )


def job_access_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing tract job counts so that each equals the mean of its adjacent tracts."""
    blocks = read_blocks_with_tract(spark, data_dir)
    tracts = non_empty_features(blocks).select("census_id").distinct()
    measured = materialize(get_tract_jobs(spark, data_dir))
    imputed = fill_gaps(find_adjacent_pairs(blocks, "census_id"), measured).toDF(
        "census_id", "estimate"
    )
    origin_expr = """CASE WHEN jobs IS NOT NULL THEN 'measured'
        WHEN estimate IS NOT NULL THEN 'filled' ELSE 'unknown' END"""
    return (
        tracts.join(measured, "census_id", "left")
        .join(imputed, "census_id", "left")
        .selectExpr(
            "census_id", f"{origin_expr} AS origin", "coalesce(jobs, estimate) AS jobs"
        )
    )


def seat_transfer_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the max flow of pupils from overcrowded school districts to adjacent spare seats.

    Writes an optimal plan to ``transfer_plan`` and returns its totals per connected component.
    """
    seats = materialize(spare_seats(spark, data_dir))
    senders = seats.selectExpr(
        "school_dist AS sender", "-school_capacity AS supply"
    ).filter("supply > 0")
    receivers = seats.toDF("receiver", "room").filter("room > 0")
    adjacent_pairs = to_bidirectional_edges(
        find_adjacent_pairs(
            read_table(spark, data_dir, "school_districts"), "school_dist"
        )
    )
    edges = materialize(
        adjacent_pairs.toDF("sender", "receiver")
        .join(senders, "sender")
        .join(receivers, "receiver")
    )
    components = connected_components(edges.selectExpr("sender AS a", "receiver AS b"))
    flows = solve_max_flow(
        edges.join(components.withColumnRenamed("node", "sender"), "sender")
    )
    plan = write_table(
        flows.selectExpr(
            "component AS group_id", "sender", "receiver", "amount AS pupils"
        ),
        f"{output_dir or new_temp_path(spark, 'seat_transfer_plan')}/transfer_plan",
    )
    members = components.toDF("school_dist", "group_id").join(seats, "school_dist")
    return aggregate(
        members.unionByName(
            plan.select("group_id", "pupils"), allowMissingColumns=True
        ),
        ["group_id"],
        "count_if(school_capacity < 0) AS senders",
        "count_if(school_capacity > 0) AS receivers",
        "-sum(least(school_capacity, 0)) AS excess_pupils",
        "sum(greatest(school_capacity, 0)) AS spare_seats",
        "sum(pupils) AS moved_pupils",
    )


JOBS = (
    ready_district_clusters,
    transit_desert_regions,
    hops_to_spare_seats,
    job_access_gap_fill,
    seat_transfer_plan,
)
