"""Streaming jobs that incrementally update tables from enrollment reports.

Reports arrive up to a year late and duplicates can arrive at any time, so there is no watermark:
late data is never dropped, and results do not depend on arrival order or micro-batch boundaries.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from headroom import rules
from headroom.operators.keyed import aggregate, last_per_key
from headroom.operators.ranking import with_lag_or_lead
from headroom.plans import schools, scorecard
from headroom.plans.crosswalk import build_crosswalk_from_tables
from headroom.sources.files import Location
from headroom.sources.stored_table import StoredTable, key_range_expr
from headroom.sources.tables import read_table, stream_table
from headroom.streaming.runner import catch_up, deduplicate_stream
from headroom.workspace import materialize, new_temp_path

# A delivery is late if it is received more than this many days after its data_as_of timestamp.
LATE_DAYS = 30

_MICROS_PER_DAY = 86_400_000_000
_BY_DISTRICTS = key_range_expr("geo_dist", 1_000_000)
_BY_SCHOOLS = key_range_expr("org_id", 100_000)

_TOTALS = """geo_dist bigint, reports bigint, org_enroll bigint, org_target_cap bigint,
    school_capacity bigint"""
_MONTHS = """report_month date, geo_dist bigint, deliveries bigint, late_deliveries bigint,
    max_delay_days bigint"""
_READINGS = """org_id bigint, data_as_of timestamp_ntz, received_at timestamp_ntz, report_id bigint,
    org_enroll bigint, org_target_cap bigint"""
_HISTORIES = """org_id bigint, batch_id bigint, events array<struct<data_as_of timestamp_ntz,
    previous_as_of timestamp_ntz, event string, org_enroll bigint, org_target_cap bigint>>"""
_READY = """boro_cd bigint, school_dist bigint, census_id bigint, school_capacity bigint,
    job_access int, rank_school_capacity bigint, tertile_school_capacity int,
    job_access_rating string, school_enrollment_status string, housing_ready_district string"""


def stream_school_capacity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    cutoff: datetime = rules.REPORT_CUTOFF,
) -> DataFrame:
    """Upsert each school district's spare seats into ``district_totals``.

    Reports are deduplicated by ``report_id``; the deduplication state holds only the IDs seen.
    """
    output_dir = output_dir or new_temp_path(spark, "stream_school_capacity")
    table = StoredTable(spark, f"{output_dir}/district_totals", _TOTALS, _BY_DISTRICTS)
    deliveries = stream_table(spark, data_dir, "enrollment_reports", files_per_batch)
    reports = schools.filter_recent_reports(deliveries, cutoff).select(
        "report_id", "geo_dist", *schools.MEASURE_COLUMNS
    )
    totals = aggregate(
        deduplicate_stream(reports, "report_id"),
        ["geo_dist"],
        "count(*) AS reports",
        *schools.SUM_EXPRS,
    )
    catch_up(
        totals.selectExpr("*", schools.SPARE_SEATS_EXPR),
        lambda updates_df, _: table.replace(updates_df.select("geo_dist"), updates_df),
        output_dir,
        mode="update",
    )
    return table.vacuum().read()


def stream_monthly_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert delivery counts and delays per district and month into ``monthly_reports``."""
    output_dir = output_dir or new_temp_path(spark, "stream_monthly_reports")
    table = StoredTable(
        spark, f"{output_dir}/monthly_reports", _MONTHS, "year(report_month)"
    )
    deliveries = stream_table(spark, data_dir, "enrollment_reports", files_per_batch)
    key_columns = ["report_month", "geo_dist"]
    delays = deliveries.filter("data_as_of IS NOT NULL").selectExpr(
        "trunc(date(data_as_of), 'month') AS report_month",
        "geo_dist",
        "(received_at - data_as_of) div INTERVAL '0.000001' SECOND AS delay",
    )
    monthly_stats = aggregate(
        delays,
        key_columns,
        "count(*) AS deliveries",
        f"count_if(delay > {LATE_DAYS * _MICROS_PER_DAY}) AS late_deliveries",
        f"max(delay - pmod(delay, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY} AS max_delay_days",
    )
    catch_up(
        monthly_stats,
        lambda updates_df, _: table.replace(
            updates_df.select(*key_columns), updates_df
        ),
        output_dir,
        mode="update",
    )
    return table.vacuum().read()


def crowding_events(readings: DataFrame) -> DataFrame:
    """Return the readings at which a school went over or back within its capacity.

    Expects one reading per school and date.
    """
    is_crowded_expr = "org_enroll > org_target_cap"
    return (
        with_lag_or_lead(readings, ["org_id"], "data_as_of", is_crowded_expr)
        .filter(f"neighbour.value != ({is_crowded_expr})")
        .selectExpr(
            "*",
            "neighbour.time AS previous_as_of",
            f"IF({is_crowded_expr}, 'crowded', 'relieved') AS event",
        )
    )


def stream_overcrowding_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Record in ``crowding_events`` when each school went over or back within its capacity.

    A late or corrected report can add, move or remove events anywhere in a school's history. Each
    batch therefore appends its reports to ``readings``, then appends one row per affected school
    with its full, possibly empty, event history. A replayed batch appends identical rows, which
    are deduplicated on read.
    """
    output_dir = output_dir or new_temp_path(spark, "stream_overcrowding_changes")
    readings_path = f"{output_dir}/readings"
    histories_path = f"{output_dir}/crowding_events"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_partitioned(batch_df, readings_path, _READINGS)
        affected_schools = materialize(batch_df.select("org_id").distinct())
        partitions = [
            row[0]
            for row in affected_schools.selectExpr(_BY_SCHOOLS).distinct().collect()
        ]
        partition_readings = _read_partitioned(spark, readings_path, _READINGS).filter(
            col("part").isin(partitions)
        )
        school_readings = partition_readings.join(
            affected_schools, "org_id", "left_semi"
        ).drop("part")
        latest_readings = last_per_key(
            school_readings, ["org_id", "data_as_of"], schools.RECENCY_COLUMNS[1:]
        )
        event_expr = (
            "struct(data_as_of, previous_as_of, event, org_enroll, org_target_cap)"
        )
        events = aggregate(
            crowding_events(latest_readings),
            ["org_id"],
            f"collect_list({event_expr}) events",
        )
        histories = affected_schools.join(events, "org_id", "left").withColumn(
            "batch_id", lit(batch_id)
        )
        _append_partitioned(histories, histories_path, _HISTORIES)

    deliveries = stream_table(spark, data_dir, "enrollment_reports", files_per_batch)
    catch_up(schools.filter_complete_reports(deliveries), process_batch, output_dir)
    return read_crowding_events(spark, histories_path)


def read_crowding_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the current events at ``path``, using the latest batch for each school."""
    latest_histories = last_per_key(
        _read_partitioned(spark, path, _HISTORIES), ["org_id"], ["batch_id"]
    )
    return latest_histories.selectExpr("org_id", "inline(events)")


def _append_partitioned(rows: DataFrame, path: str, schema: str) -> None:
    typed_df = rows.select(
        *(rows[f.name].cast(f.dataType) for f in StructType.fromDDL(schema))
    )
    partitioned_df = typed_df.selectExpr("*", f"{_BY_SCHOOLS} AS part").hint(
        "rebalance", "part"
    )
    partitioned_df.write.parquet(path, mode="append", partitionBy="part")


def _read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    paths = [path] if Location(spark, path).exists() else []
    return spark.read.schema(f"{schema}, part bigint").parquet(*paths)


def stream_housing_ready(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the ranks and housing-ready flags in ``housing_ready`` as reports arrive.

    The district crosswalk is built and joined to housing and transit data once per run. One report
    can change every rank, so each batch rescores the running totals and overwrites the table.
    """
    output_dir = output_dir or new_temp_path(spark, "stream_housing_ready")
    table = StoredTable(
        spark, f"{output_dir}/housing_ready", _READY, "'all'", regroup=False
    )
    crosswalk = build_crosswalk_from_tables(spark, data_dir)
    with_housing = scorecard.add_housing(
        crosswalk, read_table(spark, data_dir, "housing_units")
    )
    with_job_access = scorecard.add_job_access(
        with_housing, read_table(spark, data_dir, "transit_access")
    )
    districts = materialize(
        with_job_access.select(
            "boro_cd", "school_dist", "census_id", "units_15_24", "job_access"
        )
    )

    def write_scores(capacity: DataFrame, _: int) -> None:
        table.overwrite(
            scorecard.score(scorecard.add_school_capacity(districts, capacity))
        )

    deliveries = stream_table(spark, data_dir, "enrollment_reports", files_per_batch)
    catch_up(
        schools.aggregate_capacity_by_district(deliveries),
        write_scores,
        output_dir,
        mode="complete",
    )
    return table.vacuum().read()


JOBS = (
    stream_school_capacity,
    stream_monthly_reports,
    stream_overcrowding_changes,
    stream_housing_ready,
)
