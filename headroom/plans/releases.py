"""Jobs that diff the previous and latest releases of the source datasets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from headroom import rules
from headroom.functions import scores
from headroom.operators.keyed import aggregate, skew_safe_join
from headroom.plans import scorecard
from headroom.plans.downloads import RELEASE_CUTOFF, filter_fetched_before
from headroom.plans.full_run import build_crosswalk_from_scan, build_metric_tables
from headroom.sources.landing import (
    LAYER_SOURCES,
    METRIC_SOURCES,
    get_latest_files,
    get_latest_payloads,
    get_folder_states,
    unpack_downloads,
)
from headroom.sources.metric_files import scan_metric_files
from headroom.sources.shapefiles import scan_payloads
from headroom.sources.tables import read_table
from headroom.workspace import run_concurrently


def housing_release_diff(
    spark: SparkSession, data_dir: str, cutoff: datetime = RELEASE_CUTOFF
) -> DataFrame:
    """List the yearly housing unit counts that were added, removed or revised since ``cutoff``.

    An area is compared only if both of its releases have at least one valid record.
    """
    download_log = read_table(spark, data_dir, "source_downloads")
    downloads = download_log.filter("source_name = 'housing_units'")
    old_releases = get_folder_states(
        filter_fetched_before(downloads, cutoff)
    ).selectExpr("area_id", "download_id AS old")
    new_releases = get_folder_states(downloads).selectExpr(
        "area_id", "download_id AS new"
    )
    releases = (
        old_releases.join(new_releases, "area_id")
        .filter("old != new")
        .selectExpr("stack(2, old, false, new, true) AS (download_id, is_new)")
    )
    records = scan_metric_files(unpack_downloads(downloads, releases)).table(
        "housing_units"
    )
    records = skew_safe_join(records, releases, "download_id")
    release_coverage = aggregate(
        records, ["area_id"], "min(is_new) < max(is_new) AS has_both"
    )
    stack_args = ", ".join(f"{year}, comp{year}" for year in rules.SCORED_YEARS)
    changes = aggregate(
        records.filter("commntydst IS NOT NULL").selectExpr(
            "*", f"stack({len(rules.SCORED_YEARS)}, {stack_args}) AS (comp_year, units)"
        ),
        ["area_id", "commntydst", "comp_year"],
        "max(IF(is_new, NULL, units)) AS old_units",
        "max(IF(is_new, units, NULL)) AS new_units",
    ).filter("NOT old_units <=> new_units")
    return skew_safe_join(
        changes, release_coverage.filter("has_both"), "area_id", "left_semi"
    ).selectExpr(
        "*",
        """CASE WHEN old_units IS NULL THEN 'added' WHEN new_units IS NULL THEN 'removed'
            ELSE 'revised' END AS change_kind""",
    )


def _get_district_readiness(downloads: DataFrame, prefix: str) -> DataFrame:
    """Compute the ready flag and best job access rank per ``boro_cd`` from a download log."""
    districts, metric_tables = run_concurrently(
        downloads.sparkSession,
        lambda: build_crosswalk_from_scan(
            scan_payloads(get_latest_payloads(downloads, LAYER_SOURCES))
        ),
        lambda: build_metric_tables(
            scan_metric_files(get_latest_files(downloads, METRIC_SOURCES))
        ),
    )
    joined = scorecard.join_metrics(districts, metric_tables).select(
        "boro_cd", *scorecard.METRIC_COLUMNS
    )
    return aggregate(
        scorecard.add_ready_flag(joined),
        ["boro_cd"],
        f"IF(bool_or(ready), 'Yes', 'No') AS {prefix}_ready",
        f"min({scores.rank('job_access_standing')}) AS {prefix}_rank",
    )


def scorecard_release_changes(
    spark: SparkSession, data_dir: str, cutoff: datetime = RELEASE_CUTOFF
) -> DataFrame:
    """Rebuild the scorecard as of ``cutoff`` and report how each district's readiness has changed."""
    downloads = read_table(spark, data_dir, "source_downloads")
    old_readiness, new_readiness = run_concurrently(
        spark,
        lambda: _get_district_readiness(
            filter_fetched_before(downloads, cutoff), "old"
        ),
        lambda: _get_district_readiness(downloads, "new"),
    )
    return old_readiness.join(new_readiness, "boro_cd", "full").selectExpr(
        "boro_cd",
        "old_ready",
        "new_ready",
        "old_rank",
        "new_rank",
        """CASE WHEN old_ready IS NULL THEN 'added' WHEN new_ready IS NULL THEN 'removed'
            WHEN old_ready = new_ready THEN 'same' WHEN new_ready = 'Yes' THEN 'became_ready'
            ELSE 'lost_ready' END AS change_kind""",
    )


JOBS = (housing_release_diff, scorecard_release_changes)
