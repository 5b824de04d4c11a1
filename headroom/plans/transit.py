"""Job access by transit, per census tract and travel time threshold."""

from pyspark.sql import DataFrame, SparkSession

from headroom import rules
from headroom.functions import metrics, scores
from headroom.operators.keyed import aggregate
from headroom.operators.ranking import with_rank_stats
from headroom.sources.tables import read_table
from headroom.workspace import stage

JOBS_EXPR = f"{metrics.nan_to_null('weighted_average_total_jobs')} AS jobs"
JOB_ACCESS_EXPR = f"{metrics.job_access('weighted_average_total_jobs')} AS job_access"

CURVE_MINUTES = (15, 30, 45, 60)


def filter_by_threshold(
    transit_df: DataFrame, minutes: int = rules.TRAVEL_MINUTES
) -> DataFrame:
    """Return the rows for the given travel time threshold."""
    return transit_df.filter(f"threshold = {int(minutes)}")


def get_tract_jobs(
    spark: SparkSession, data_dir: str, minutes: int = rules.TRAVEL_MINUTES
) -> DataFrame:
    """Return one non-null ``jobs`` value per ``census_id``, taking the maximum on conflict."""
    transit_df = filter_by_threshold(
        read_table(spark, data_dir, "transit_access"), minutes
    )
    jobs_df = transit_df.selectExpr("census_id", JOBS_EXPR).dropna()
    return aggregate(jobs_df, ["census_id"], "max(jobs) AS jobs")


def _read_job_access_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    transit_df = read_table(spark, data_dir, "transit_access").filter(
        "threshold IS NOT NULL"
    )
    return transit_df.selectExpr("census_id", "threshold", JOB_ACCESS_EXPR)


def job_access_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and rate each tract's job access against all tracts, per travel time threshold."""
    rank_stats_col = "job_access_standing"
    access_df = _read_job_access_by_threshold(spark, data_dir)
    return with_rank_stats(access_df, ["job_access"], by=["threshold"]).selectExpr(
        *access_df.columns,
        f"{scores.rank(rank_stats_col)} AS rank_job_access",
        f"{scores.tertile(rank_stats_col)} AS tertile_job_access",
        f"{scores.rating(rank_stats_col, rules.TERTILE_LABELS)} AS job_access_rating",
        f"{scores.rating(rank_stats_col, rules.QUINTILE_LABELS)} AS job_access_rating5",
    )


def approx_quantile_edges(
    spark: SparkSession, data_dir: str, accuracy: int = 4000
) -> DataFrame:
    """Compute approximate percentiles of reachable jobs per travel time threshold in one pass.

    Each edge is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    transit_df = read_table(spark, data_dir, "transit_access")
    jobs_df = transit_df.selectExpr("threshold", JOBS_EXPR).dropna()
    probabilities = ", ".join(f"{pct / 100}D" for pct in range(1, 100))
    percentiles = aggregate(
        jobs_df,
        ["threshold"],
        "count(*) AS n",
        f"percentile_approx(jobs, array({probabilities}), {int(accuracy)}) AS edges",
    )
    return percentiles.selectExpr(
        "threshold", "n", "posexplode(edges) AS (k, edge)"
    ).selectExpr("threshold", "k + 1 AS pct", "n", "edge")


def approx_job_access_rating(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Rate job access by approximate quintile, for when exact ranking is too expensive.

    Cut points have a relative rank error of at most ``1 / accuracy``. Ties always share a rating.
    """
    access_df = _read_job_access_by_threshold(spark, data_dir)
    cut_indices = range(len(rules.QUINTILE_LABELS) - 1)
    probabilities = ", ".join(
        f"{(k + 1) / len(rules.QUINTILE_LABELS)}D" for k in cut_indices
    )
    cut_points = aggregate(
        access_df,
        ["threshold"],
        f"percentile_approx(job_access, array({probabilities}), {int(accuracy)}) AS cuts",
    )
    bin_expr = " + ".join(["1", *(f"int(job_access > cuts[{k}])" for k in cut_indices)])
    # Stage the cut points so Spark knows their size and can broadcast them to avoid a shuffle.
    return access_df.join(stage(cut_points), "threshold").selectExpr(
        *access_df.columns,
        f"{scores.level(bin_expr, rules.QUINTILE_LABELS)} AS job_access_rating5",
    )


def transit_access_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each tract's job counts by travel time, and count conflicting values and decreases.

    Reachable jobs cannot decrease as travel time grows, so a decrease indicates bad source data.
    """
    transit_df = read_table(spark, data_dir, "transit_access")
    jobs_by_threshold = aggregate(
        transit_df.selectExpr("census_id", "threshold", JOBS_EXPR).dropna(),
        ["census_id", "threshold"],
        "max(jobs) AS figure",
        "min(jobs) < max(jobs) AS conflict",
    )
    prev_jobs_expr = "lag(figure) OVER (PARTITION BY census_id ORDER BY threshold)"
    return aggregate(
        jobs_by_threshold.selectExpr("*", f"figure < {prev_jobs_expr} AS fall"),
        ["census_id"],
        "count(*) AS thresholds",
        "count_if(conflict) AS conflicts",
        *(f"max(IF(threshold = {t}, figure, NULL)) AS jobs_{t}" for t in CURVE_MINUTES),
        "count_if(fall) AS falls",
        "min(IF(figure >= 100000, threshold, NULL)) AS minutes_to_100k",
    )


JOBS = (
    job_access_scores,
    approx_quantile_edges,
    approx_job_access_rating,
    transit_access_curves,
)
