"""Scorecard jobs that flag community districts with the seats and job access for more housing."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headroom import rules
from headroom.errors import DataQualityError
from headroom.functions import codes, metrics, scores
from headroom.operators.keyed import aggregate, skew_safe_join
from headroom.operators.ranking import quantile_edges, with_rank_stats
from headroom.plans import crosswalk, schools, transit
from headroom.sources.csv_files import read_exported_csv, write_csv
from headroom.sources.tables import read_table
from headroom.workspace import materialize, new_temp_path, run_concurrently

METRIC_COLUMNS = ["units_15_24", "school_capacity", "job_access"]
LABEL_COLUMNS = ["boro", "interpretable_district", "boro_district_number"]

SCORECARD_SCHEMA = """id string, boro_cd bigint, school_dist bigint, coun_dist bigint, geoid string,
    census_tract string, census_id bigint, commntydst bigint, units_15_24 bigint, geo_dist bigint,
    school_capacity bigint, transit_census_id bigint, job_access int, boro string,
    interpretable_district string, boro_district_number bigint, rank_units_15_24 bigint,
    rank_job_access bigint, rank_school_capacity bigint, tertile_units_15_24 int,
    tertile_school_capacity int, tertile_job_access int, job_access_rating string, tertile_sum int,
    school_enrollment_status string, housing_ready_district string, job_access_rating5 string,
    housing_ready_district2 string, data_process_dt timestamp_ntz"""


class MetricTables(NamedTuple):
    """Housing units by community district, spare seats by school district, and jobs by tract."""

    housing: DataFrame
    capacity: DataFrame
    access: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "MetricTables":
        return cls(
            read_table(spark, data_dir, "housing_units"),
            schools.aggregate_capacity_by_district(
                read_table(spark, data_dir, "enrollment_reports")
            ),
            read_table(spark, data_dir, "transit_access"),
        )


def add_housing(
    districts: DataFrame, housing: DataFrame, years: Iterable[int] = rules.SCORED_YEARS
) -> DataFrame:
    """Join housing units completed in ``years`` to each district, one row per housing match."""
    units = housing.selectExpr(
        "commntydst", f"{metrics.units_added(years)} AS units_15_24"
    )
    return districts.join(units, expr("boro_cd = commntydst"))


def add_school_capacity(districts: DataFrame, capacity: DataFrame) -> DataFrame:
    """Join each district to its school district's total spare seats, without apportioning them."""
    seats = capacity.select("geo_dist", "school_capacity")
    return skew_safe_join(districts, seats, expr("school_dist = geo_dist"))


def add_job_access(
    districts: DataFrame, access: DataFrame, threshold: int = rules.TRAVEL_MINUTES
) -> DataFrame:
    """Join each district to the job count reachable from its tract in ``threshold`` minutes."""
    job_access = transit.filter_by_threshold(access, threshold).selectExpr(
        "census_id AS transit_census_id", transit.JOB_ACCESS_EXPR
    )
    return districts.join(job_access, expr("census_id = transit_census_id"))


def join_metrics(
    districts: DataFrame,
    tables: MetricTables,
    years: Iterable[int] = rules.SCORED_YEARS,
    threshold: int = rules.TRAVEL_MINUTES,
) -> DataFrame:
    """Join the three metrics onto a crosswalk and add display labels.

    These are inner joins: unmatched rows are dropped and duplicate join keys fan out rows.
    ``scorecard_drop_reasons`` and ``join_key_audit`` report on both cases.
    """
    with_capacity = add_school_capacity(
        add_housing(districts, tables.housing, years), tables.capacity
    )
    return add_job_access(with_capacity, tables.access, threshold).selectExpr(
        "*",
        f"{codes.borough_name('boro_cd')} AS boro",
        f"{codes.district_label('boro_cd')} AS interpretable_district",
        f"{codes.district_number('boro_cd')} AS boro_district_number",
    )


def score(
    joined: DataFrame,
    margin: int = rules.SEAT_MARGIN,
    second_flag_levels: Sequence[str] = rules.TERTILE_LABELS,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Add global ranks, tertiles, ratings and housing-ready flags to the joined metrics.

    The second housing-ready flag rates job access using ``second_flag_levels``, so by default it
    equals the first. ``housing_ready_five_level`` shows the effect of using five levels.
    """
    units_stats, seats_stats, jobs_stats = (
        f"{metric}_standing" for metric in METRIC_COLUMNS
    )
    first_flag, second_flag = (
        metrics.housing_ready(
            "school_capacity", scores.rating(jobs_stats, levels), margin
        )
        for levels in (rules.TERTILE_LABELS, second_flag_levels)
    )
    processed_at_expr = (
        metrics.timestamp_ntz_literal(processed_at)
        if processed_at
        else "localtimestamp()"
    )
    ranked = with_rank_stats(materialize(joined), METRIC_COLUMNS).selectExpr(
        *joined.columns,
        f"{scores.rank(units_stats)} AS rank_units_15_24",
        f"{scores.rank(jobs_stats)} AS rank_job_access",
        f"{scores.rank(seats_stats)} AS rank_school_capacity",
        *(
            f"{scores.tertile(f'{metric}_standing')} AS tertile_{metric}"
            for metric in METRIC_COLUMNS
        ),
        f"{scores.rating(jobs_stats, rules.TERTILE_LABELS)} AS job_access_rating",
        jobs_stats,
    )
    return ranked.selectExpr(
        "*",
        " + ".join(f"coalesce(tertile_{metric}, 0)" for metric in METRIC_COLUMNS)
        + " AS tertile_sum",
        f"{metrics.enrollment_status('school_capacity', margin)} AS school_enrollment_status",
        f"{first_flag} AS housing_ready_district",
        f"{scores.rating(jobs_stats, rules.QUINTILE_LABELS)} AS job_access_rating5",
        f"{second_flag} AS housing_ready_district2",
        f"{processed_at_expr} AS data_process_dt",
    ).drop(jobs_stats)


def run_strict_checks(
    districts: DataFrame, access: DataFrame, joined: DataFrame
) -> None:
    """Fail on districts with no census block, null job counts, or duplicate quantile edges."""
    duplicate_edges = quantile_edges(joined, METRIC_COLUMNS, bins=(3, 5)).filter(
        "repeated AND (q = 3 OR metric = 'job_access')"
    )
    job_access = access.selectExpr("census_id", "threshold", transit.JOB_ACCESS_EXPR)
    violations = {
        "Districts in no census block": districts.filter("geoid IS NULL").select(
            "id", "boro_cd"
        ),
        "Transit rows without jobs": job_access.filter("job_access IS NULL"),
        "Repeated quantile edges": duplicate_edges.select("metric", "q", "edge"),
    }
    for message, invalid_rows in violations.items():
        examples = [row.asDict() for row in invalid_rows.take(3)]
        if examples:
            raise DataQualityError(f"{message}, such as {examples}")


def publish_scorecard(
    crosswalk_path: str, tables: MetricTables, path: str, strict: bool = False
) -> None:
    """Score a published crosswalk, and create or overwrite the scorecard CSV at ``path``."""
    districts = crosswalk.read_crosswalk(tables.housing.sparkSession, crosswalk_path)
    joined = join_metrics(districts, tables)
    if strict:
        joined = materialize(joined)
        run_strict_checks(districts, tables.access, joined)
    write_csv(score(joined), path)


def read_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """Read a published scorecard CSV."""
    return read_exported_csv(spark, path, SCORECARD_SCHEMA, "scorecard")


def district_metrics(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] = rules.SCORED_YEARS,
    threshold: int = rules.TRAVEL_MINUTES,
) -> DataFrame:
    """Join housing units, spare seats and job access onto the crosswalk, with display labels."""
    districts = crosswalk.build_crosswalk_from_tables(spark, data_dir)
    joined = join_metrics(
        districts, MetricTables.read(spark, data_dir), years, threshold
    )
    return joined.select(*crosswalk.COLUMNS, *METRIC_COLUMNS, *LABEL_COLUMNS)


def add_ready_flag(joined: DataFrame) -> DataFrame:
    """Add the ``ready`` flag to joined metrics, ranking one metric where ``score`` ranks three."""
    rating = scores.rating("job_access_standing", rules.TERTILE_LABELS)
    return with_rank_stats(materialize(joined), ["job_access"]).selectExpr(
        "*", f"{metrics.is_ready('school_capacity', rating)} AS ready"
    )


def filter_unambiguous_districts(joined: DataFrame) -> DataFrame:
    """Return ``boro_cd`` and the metrics for districts with exactly one row and no nulls."""
    metric_aggs = (f"max({metric}) AS {metric}" for metric in METRIC_COLUMNS)
    districts = aggregate(joined, ["boro_cd"], "count(*) AS copies", *metric_aggs)
    return districts.filter("copies = 1").drop("copies").dropna()


def compute_metric_positions(joined: DataFrame) -> DataFrame:
    """Replace each metric with its zero-based rank (the number of districts with a smaller value).

    Only rows from ``filter_unambiguous_districts`` are ranked; ``districts`` holds their count.
    """
    return with_rank_stats(
        materialize(filter_unambiguous_districts(joined)), METRIC_COLUMNS
    ).selectExpr(
        "boro_cd",
        *(f"{metric}_standing.smaller AS {metric}" for metric in METRIC_COLUMNS),
        "job_access_standing.total AS districts",
    )


def district_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rank and bin the districts, and flag those that can support more housing.

    Publishes the crosswalk and the school extract, scores them, writes the result as CSV to
    ``scorecard`` and returns it. With ``strict``, data quality issues that would otherwise produce
    nulls fail the job.
    """
    output_dir = output_dir or new_temp_path(spark, "district_scorecard")
    return score_published_crosswalk(spark, data_dir, output_dir, strict=strict)


def score_published_crosswalk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crosswalk_path: str | None = None,
    extract_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Score a published crosswalk and school extract, without placing any district again.

    Scoring reads just these two, which it leaves as they are, and the housing and transit tables.
    One whose path is not given is published first. Returns the CSV written to ``scorecard``.
    """
    output_dir = output_dir or new_temp_path(spark, "score_published_crosswalk")
    housing, access = (
        read_table(spark, data_dir, table)
        for table in ("housing_units", "transit_access")
    )
    run_concurrently(
        spark,
        lambda: crosswalk_path
        or crosswalk.district_crosswalk(spark, data_dir, output_dir),
        lambda: extract_path
        or schools.school_capacity_extract(spark, data_dir, output_dir),
    )
    extract = schools.read_extract(
        spark, extract_path or f"{output_dir}/school_extract"
    )
    path = f"{output_dir}/scorecard"
    tables = MetricTables(housing, extract, access)
    publish_scorecard(crosswalk_path or f"{output_dir}/crosswalk", tables, path, strict)
    return read_scorecard(spark, path)


JOBS = (district_metrics, district_scorecard, score_published_crosswalk)
