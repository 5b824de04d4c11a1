"""Scorecard audits: rows lost in joins, and sensitivity of the results to their parameters."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from headroom import rules
from headroom.functions import codes, geometry, metrics, scores
from headroom.operators.keyed import aggregate, skew_safe_join
from headroom.operators.ranking import quantile_edges, with_rank_stats
from headroom.plans import scorecard, transit
from headroom.plans.crosswalk import build_crosswalk_from_tables
from headroom.sources.tables import read_table
from headroom.workspace import materialize

# The crosswalk column used as the join key in each scorecard join.
JOIN_KEYS = {"housing": "boro_cd", "school": "school_dist", "transit": "census_id"}


def _read_metric_keys(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the join key column of each metric table, including duplicates, by join name."""
    housing, capacity, access = scorecard.MetricTables.read(spark, data_dir)
    return {
        "housing": housing.selectExpr("commntydst AS boro_cd"),
        "school": capacity.selectExpr("geo_dist AS school_dist"),
        "transit": transit.filter_by_threshold(access).select("census_id"),
    }


def scorecard_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each district code is on the scorecard and, if not, which step dropped it.

    Scorecard rows are counted by multiplying key counts, which avoids fan-out on duplicate keys.
    """
    joined = build_crosswalk_from_tables(spark, data_dir)
    for name, keys in _read_metric_keys(spark, data_dir).items():
        key_counts = aggregate(keys, keys.columns, f"count(*) AS {name}_rows")
        joined = skew_safe_join(joined, key_counts, JOIN_KEYS[name], "left")
    join_stats = aggregate(
        joined,
        ["boro_cd"],
        "count(*) AS crosswalk_rows",
        "sum(housing_rows * school_rows * transit_rows) AS scorecard_rows",
        """CASE WHEN count(housing_rows) = 0 THEN 'no_housing'
            WHEN count(school_dist) = 0 THEN 'no_school_district'
            WHEN count(school_rows) = 0 THEN 'no_school_reports'
            WHEN count(geoid) = 0 THEN 'no_block'
            ELSE 'no_transit' END AS gap""",
    )
    layer = read_table(spark, data_dir, "community_districts").filter(
        "boro_cd IS NOT NULL"
    )
    districts = aggregate(
        layer, ["boro_cd"], f"bool_or({geometry.has_area('geom')}) AS has_area"
    )
    return districts.join(join_stats, "boro_cd", "left").selectExpr(
        "boro_cd",
        "coalesce(crosswalk_rows, 0) AS crosswalk_rows",
        "coalesce(scorecard_rows, 0) AS scorecard_rows",
        f"""CASE WHEN scorecard_rows > 0 THEN 'kept'
            WHEN {codes.is_excluded('boro_cd')} THEN 'excluded'
            WHEN NOT has_area THEN 'no_centroid' ELSE gap END AS reason""",
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that make the scorecard's three joins silently drop or duplicate rows."""
    key_structs = ", ".join(
        f"struct('{name}' join_name, {key} key_value)"
        for name, key in JOIN_KEYS.items()
    )
    key_dfs = [
        build_crosswalk_from_tables(spark, data_dir).selectExpr(
            f"inline(array({key_structs}))", "true AS placed"
        ),
        *(
            keys.selectExpr(f"'{name}'", JOIN_KEYS[name], "false")
            for name, keys in _read_metric_keys(spark, data_dir).items()
        ),
    ]
    key_counts = aggregate(
        reduce(DataFrame.union, key_dfs).filter("key_value IS NOT NULL"),
        ["join_name", "key_value"],
        "count_if(placed) AS crosswalk_rows",
        "count_if(NOT placed) AS metric_rows",
    )
    finding_expr = """CASE WHEN metric_rows = 0 THEN 'no_metric' WHEN crosswalk_rows = 0 THEN 'unused'
        WHEN metric_rows > 1 THEN 'multiplies' END"""
    return key_counts.selectExpr("*", f"{finding_expr} AS finding").filter(
        "finding IS NOT NULL"
    )


def metric_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exact cut points of the scorecard's tertiles and quintiles.

    A ``repeated`` edge means that ties have left a bin empty.
    """
    metric_values = scorecard.district_metrics(spark, data_dir).select(
        *scorecard.METRIC_COLUMNS
    )
    return quantile_edges(
        materialize(metric_values), scorecard.METRIC_COLUMNS, bins=(3, 5)
    )


def housing_ready_five_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the housing-ready flag with the five-level job rating and mark where it differs."""
    rating_expr = scores.rating("job_access_standing", rules.QUINTILE_LABELS)
    flags = scorecard.add_ready_flag(
        scorecard.district_metrics(spark, data_dir)
    ).selectExpr(
        "boro_cd",
        "school_capacity",
        "job_access",
        f"{rating_expr} AS job_access_rating5",
        "IF(ready, 'Yes', 'No') AS housing_ready_district",
        f"{metrics.housing_ready('school_capacity', rating_expr)} AS housing_ready_five",
    )
    return flags.selectExpr(
        "*", "housing_ready_district != housing_ready_five AS changed"
    )


def readiness_sensitivity(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (15, 30, 45, 60),
    margins: Sequence[int] = (0, 500, 1000, 2000),
) -> DataFrame:
    """Count the combinations of travel time and seat margin under which each district is ready.

    The crosswalk is built once and districts are ranked once per travel time; additional margins
    need no further joins or ranking.
    """
    housing, capacity, access = scorecard.MetricTables.read(spark, data_dir)
    districts = scorecard.add_housing(
        build_crosswalk_from_tables(spark, data_dir), housing
    )
    threshold_metrics = (
        scorecard.add_school_capacity(districts, capacity)
        .join(access.filter(col("threshold").isin(*thresholds)), "census_id")
        .selectExpr("boro_cd", "school_capacity", "threshold", transit.JOB_ACCESS_EXPR)
    )
    rated = with_rank_stats(
        materialize(threshold_metrics), ["job_access"], by=["threshold"]
    ).selectExpr(
        "*",
        f"{scores.rating('job_access_standing', rules.TERTILE_LABELS)} AS rating",
        f"explode(array({', '.join(str(int(margin)) for margin in margins)})) AS margin",
    )
    scenarios = aggregate(
        rated,
        ["boro_cd", "threshold", "margin"],
        f"bool_or({metrics.is_ready('school_capacity', 'rating', 'margin')}) AS ready",
    )
    is_default = f"threshold = {rules.TRAVEL_MINUTES} AND margin = {rules.SEAT_MARGIN}"
    return aggregate(
        scenarios,
        ["boro_cd"],
        "int(count(*)) AS scenarios",
        "int(count_if(ready)) AS ready_scenarios",
        f"bool_or(ready AND {is_default}) AS ready_by_default",
        """CASE WHEN bool_and(ready) THEN 'always' WHEN bool_or(ready) THEN 'sometimes'
            ELSE 'never' END AS verdict""",
    )


JOBS = (
    scorecard_drop_reasons,
    join_key_audit,
    metric_quantile_edges,
    housing_ready_five_level,
    readiness_sensitivity,
)
