"""Rollups and shortlists derived from the scorecard for planners."""

from pyspark.sql import DataFrame, SparkSession

from headroom.operators.keyed import aggregate, top_n_per_key, last_per_key
from headroom.operators.peers import k_nearest_neighbours
from headroom.operators.skyline import skyline
from headroom.plans.scorecard import (
    METRIC_COLUMNS,
    district_metrics,
    compute_metric_positions,
    add_ready_flag,
)
from headroom.workspace import materialize


def borough_council_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the scorecard by council district, by borough and overall.

    Within each group, housing units are counted once per community district and seats once per
    school district, so the totals are not additive across grains.
    """
    group_keys = ["grain", "boro", "coun_dist"]
    grains_expr = """stack(3, 'council', boro, coun_dist, 'boro', boro, NULL, 'total', NULL, NULL)
        AS (grain, boro, coun_dist)"""
    rows_by_grain = add_ready_flag(district_metrics(spark, data_dir)).selectExpr(
        "boro_cd", "school_dist", "ready", *METRIC_COLUMNS, grains_expr
    )
    # Emit each row twice: once keyed by community district and once by school district.
    stacked = rows_by_grain.selectExpr(
        "*", "stack(2, true, boro_cd, false, school_dist) AS (community, code)"
    )
    district_aggregates = aggregate(
        stacked,
        [*group_keys, "community", "code"],
        "count(*) AS copies",
        "bool_or(ready) AS ready",
        "max(IF(community, units_15_24, school_capacity)) AS figure",
        "sum(job_access) AS jobs",
        "count(job_access) AS rows_with_jobs",
    )
    return aggregate(
        district_aggregates,
        group_keys,
        "sum(copies) FILTER (WHERE community) AS scorecard_rows",
        "count_if(community) AS districts",
        "count_if(community AND ready) AS ready_districts",
        "sum(figure) FILTER (WHERE community) AS units_15_24",
        "sum(figure) FILTER (WHERE NOT community) AS school_capacity",
        "try_divide(sum(jobs), sum(rows_with_jobs)) AS mean_job_access",
    )


def underbuilt_ready_districts(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Shortlist the housing-ready districts with the fewest new housing units in each borough."""
    sort_exprs = ["units_15_24", "-job_access", "-school_capacity", "boro_cd"]
    output_columns = [
        "boro_cd",
        "interpretable_district",
        "units_15_24",
        "job_access",
        "school_capacity",
    ]
    ready_districts = (
        add_ready_flag(district_metrics(spark, data_dir))
        .filter("ready")
        .select("boro", *output_columns)
    )
    deduplicated = last_per_key(
        ready_districts, ["boro_cd"], [f"-({expr})" for expr in sort_exprs]
    )
    return top_n_per_key(deduplicated, ["boro"], sort_exprs, places).select(
        "boro", "place", *output_columns
    )


def readiness_pareto_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto front of districts: more spare seats, more job access, fewer units built.

    For any weighting of the three metrics, the best district is in this set.
    """
    candidates = (
        district_metrics(spark, data_dir)
        .select("boro_cd", *METRIC_COLUMNS)
        .dropna()
        .distinct()
    )
    return skyline(
        materialize(candidates), ("-units_15_24", "school_capacity", "job_access")
    )


def similar_districts(spark: SparkSession, data_dir: str, peers: int = 5) -> DataFrame:
    """Find each district's nearest neighbours by its ranks on the three metrics.

    Ranks are used instead of raw values so that no metric dominates because of its scale.
    """
    metric_ranks = compute_metric_positions(district_metrics(spark, data_dir)).drop(
        "districts"
    )
    return k_nearest_neighbours(metric_ranks, peers).toDF(
        "boro_cd", "place", "peer_boro_cd", "squared_distance"
    )


JOBS = (
    borough_council_rollup,
    underbuilt_ready_districts,
    readiness_pareto_front,
    similar_districts,
)
