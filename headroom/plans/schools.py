"""School enrollment and capacity jobs built on the enrollment reports table.

This is the largest table and may be heavily skewed toward one district, so every job starts with
an aggregation, which Spark partially computes within each task before the shuffle.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_estimate, hll_union

from headroom import rules
from headroom.functions import metrics, scores
from headroom.operators.keyed import aggregate, last_per_key
from headroom.operators.ranking import with_rank_stats
from headroom.sources.csv_files import read_csv, write_csv
from headroom.sources.metric_files import REQUIRED_HEADERS
from headroom.sources.outputs import write_quarantine
from headroom.sources.stored_table import StoredTable
from headroom.sources.tables import read_table
from headroom.workspace import materialize, new_temp_path, run_concurrently

# Sort order from oldest to latest report; the last two columns break ties between corrections.
RECENCY_COLUMNS = ("data_as_of", "received_at", "report_id")
MEASURE_COLUMNS = ("org_enroll", "org_target_cap")
SUM_EXPRS = ("sum(org_enroll) AS org_enroll", "sum(org_target_cap) AS org_target_cap")
SPARE_SEATS_EXPR = "org_target_cap - org_enroll AS school_capacity"

_EXTRACT_HEADERS = REQUIRED_HEADERS["school_capacity"]
_REPORT_STORE_SCHEMA = """org_id bigint, data_as_of timestamp_ntz, report_id bigint, geo_dist bigint,
    org_name string, org_enroll bigint, org_target_cap bigint, received_at timestamp_ntz"""


def filter_recent_reports(
    reports: DataFrame, cutoff: datetime = rules.REPORT_CUTOFF
) -> DataFrame:
    """Return the reports whose ``data_as_of`` is strictly after ``cutoff``."""
    return reports.filter(f"data_as_of > {metrics.timestamp_ntz_literal(cutoff)}")


def aggregate_capacity_by_district(
    reports: DataFrame, cutoff: datetime = rules.REPORT_CUTOFF
) -> DataFrame:
    """Sum enrollment, seats and spare seats (``school_capacity``) per ``geo_dist``.

    Reports are not deduplicated, so a school with several recent reports is counted several times.
    ``latest_report_capacity`` counts each school once.
    """
    return aggregate(
        filter_recent_reports(reports, cutoff), ["geo_dist"], *SUM_EXPRS
    ).selectExpr("*", SPARE_SEATS_EXPR)


def spare_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``school_dist`` and ``school_capacity`` per district, dropping rows with nulls."""
    capacity = aggregate_capacity_by_district(
        read_table(spark, data_dir, "enrollment_reports")
    )
    return capacity.selectExpr("geo_dist AS school_dist", "school_capacity").dropna()


def publish_extract(capacity: DataFrame, path: str) -> None:
    """Create or overwrite the CSV extract that the scorecard reads."""
    columns = (f"{column} AS `{header}`" for header, column in _EXTRACT_HEADERS.items())
    write_csv(capacity.selectExpr(*columns), path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a published extract into the output schema of ``aggregate_capacity_by_district``."""
    extract = read_csv(
        spark, path, dict.fromkeys(_EXTRACT_HEADERS, "bigint"), "school extract"
    )
    return extract.withColumnsRenamed(_EXTRACT_HEADERS).selectExpr(
        "*", SPARE_SEATS_EXPR
    )


def school_capacity_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = rules.REPORT_CUTOFF,
) -> DataFrame:
    """Aggregate recent reports into enrollment, seats and spare seats per school district.

    Writes the result as CSV to ``school_extract`` and returns the published data.
    """
    path = f"{output_dir or new_temp_path(spark, 'school_capacity_extract')}/school_extract"
    reports = read_table(spark, data_dir, "enrollment_reports")
    publish_extract(aggregate_capacity_by_district(reports, cutoff), path)
    return read_extract(spark, path)


def latest_report_capacity(
    spark: SparkSession, data_dir: str, cutoff: datetime = rules.REPORT_CUTOFF
) -> DataFrame:
    """Compute each district's spare seats using only the latest report for each school."""
    reports = filter_recent_reports(
        read_table(spark, data_dir, "enrollment_reports"), cutoff
    )
    keyed_reports = reports.filter("org_id IS NOT NULL").select(
        "org_id", "geo_dist", *MEASURE_COLUMNS, *RECENCY_COLUMNS
    )
    latest_reports = last_per_key(keyed_reports, ["org_id"], RECENCY_COLUMNS)
    districts = aggregate(
        latest_reports, ["geo_dist"], "count(*) AS schools", *SUM_EXPRS
    )
    status = expr(metrics.enrollment_status("school_capacity"))
    return districts.selectExpr("*", SPARE_SEATS_EXPR).withColumn(
        "school_enrollment_status", status
    )


def building_capacity(
    spark: SparkSession, data_dir: str, cutoff: datetime = rules.REPORT_CUTOFF
) -> DataFrame:
    """Compute building capacity and utilization per district, counting shared buildings once."""
    reports = filter_recent_reports(
        read_table(spark, data_dir, "enrollment_reports"), cutoff
    ).filter("bldg_id IS NOT NULL AND bldg_enroll IS NOT NULL AND target_bldg_cap > 0")
    building_snapshots = aggregate(
        reports,
        ["bldg_id", "data_as_of"],
        """max_by(struct(geo_dist, bldg_enroll, target_bldg_cap), struct(received_at, report_id))
            AS newest""",
        "min(org_id) < max(org_id) AS shared",
    )
    buildings = last_per_key(building_snapshots, ["bldg_id"], ["data_as_of"]).select(
        "newest.*", "shared"
    )
    return aggregate(
        buildings,
        ["geo_dist"],
        "count(*) AS buildings",
        "count_if(shared) AS shared_buildings",
        "count_if(bldg_enroll > target_bldg_cap) AS overfull_buildings",
        "sum(bldg_enroll) AS bldg_enroll",
        "sum(target_bldg_cap) AS target_bldg_cap",
    ).selectExpr("*", "bldg_enroll / target_bldg_cap AS utilization")


def filter_complete_reports(reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the school ID, ``extra_columns``, measures and recency columns, dropping nulls."""
    columns = ["org_id", *extra_columns, *MEASURE_COLUMNS, *RECENCY_COLUMNS]
    return reports.select(*columns).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )


def get_latest_reports_per_year(reports: DataFrame) -> DataFrame:
    """Return the latest report per school and calendar year, adding ``report_year``."""
    with_year = reports.selectExpr("*", "year(data_as_of) AS report_year")
    return last_per_key(with_year, ["org_id", "report_year"], RECENCY_COLUMNS)


def capacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spare seats, year-over-year change and rank per school district and year."""
    reports = filter_complete_reports(
        read_table(spark, data_dir, "enrollment_reports"), "geo_dist"
    )
    yearly_totals = aggregate(
        get_latest_reports_per_year(reports),
        ["geo_dist", "report_year"],
        "count(*) AS schools",
        "sum(org_target_cap - org_enroll) AS spare_seats",
    )
    prior_year_seats_expr = """max(spare_seats) OVER (
        PARTITION BY geo_dist ORDER BY report_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    return with_rank_stats(
        materialize(yearly_totals), ["spare_seats"], by=["report_year"]
    ).selectExpr(
        *yearly_totals.columns,
        f"spare_seats - {prior_year_seats_expr} AS seat_change",
        f"{scores.rank('spare_seats_standing')} AS rank_in_year",
    )


def approx_reporting_coverage(
    spark: SparkSession, data_dir: str, precision: int = 14
) -> DataFrame:
    """Estimate distinct reporting schools and buildings per district, by year and overall.

    Each year gets a HyperLogLog sketch with up to ``2 ** precision`` registers (about 1 percent
    error at 14). The overall estimate merges those sketches instead of rescanning the table.
    """
    reports = read_table(spark, data_dir, "enrollment_reports")
    valid_reports = reports.filter("geo_dist IS NOT NULL AND data_as_of IS NOT NULL")
    yearly_sketches = aggregate(
        valid_reports.selectExpr(
            "geo_dist", "year(data_as_of) AS year", "org_id", "bldg_id"
        ),
        ["geo_dist", "year"],
        "count(*) AS deliveries",
        f"hll_sketch_agg(org_id, {int(precision)}) AS schools",
        f"hll_sketch_agg(bldg_id, {int(precision)}) AS buildings",
    )
    merged_sketches = aggregate(
        yearly_sketches.selectExpr("*", "explode(array(year, NULL)) AS report_year"),
        ["geo_dist", "report_year"],
        "sum(deliveries) AS deliveries",
        *(f"hll_union_agg({name}) AS {name}" for name in ("schools", "buildings")),
    )
    # Union each sketch with itself to discard its running estimate, which depends on row order.
    return merged_sketches.withColumns(
        {
            name: hll_sketch_estimate(hll_union(name, name))
            for name in ("schools", "buildings")
        }
    )


def enrollment_forecast(
    spark: SparkSession,
    data_dir: str,
    target: date = date(2027, 10, 1),
    open_since: int = 2024,
) -> DataFrame:
    """Forecast each district's enrollment and spare seats at ``target`` from per-school trends.

    Only schools that reported in or after the year ``open_since`` are included. Each is projected
    by least-squares regression, falling back to its latest enrollment if it has reported on fewer
    than three days. Per-school projections are clamped at zero.
    """
    reports = filter_complete_reports(
        read_table(spark, data_dir, "enrollment_reports"), "geo_dist"
    )
    with_day_offset = reports.selectExpr(
        "*", f"datediff(date(data_as_of), DATE '{target:%Y-%m-%d}') AS day"
    )
    school_trends = aggregate(
        last_per_key(with_day_offset, ["org_id", "day"], RECENCY_COLUMNS),
        ["org_id"],
        "count(*) AS days",
        "regr_intercept(org_enroll, day) AS trend",
        "max_by(struct(geo_dist, data_as_of, org_enroll, org_target_cap), day) AS newest",
    ).select("days", "trend", "newest.*")
    return aggregate(
        school_trends.filter(f"year(data_as_of) >= {int(open_since)}"),
        ["geo_dist"],
        "count(*) AS schools",
        "sum(org_target_cap) AS seats",
        "sum(greatest(IF(days < 3, org_enroll, trend), 0D)) AS projected_enroll",
    ).selectExpr("*", "seats - projected_enroll AS projected_spare")


class ReportStore(StoredTable):
    """Table holding the latest version of each report, keyed by school and report date.

    It is partitioned by reporting year, so a batch rewrites only the partitions it touches.
    """

    HAS_KEY = "org_id IS NOT NULL AND data_as_of IS NOT NULL"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, _REPORT_STORE_SCHEMA, "year(data_as_of)", regroup=False
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert new reports and corrections. Idempotent and independent of batch order."""
        self.upsert(
            batch.filter(self.HAS_KEY), ["org_id", "data_as_of"], RECENCY_COLUMNS[1:]
        )


def enrollment_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert reports into the ``school_reports`` table, one batch per ``received_at`` year.

    Rows with a null school ID or report date are quarantined. Returns the stored table.
    """
    output_dir = output_dir or new_temp_path(spark, "enrollment_upsert")
    reports = read_table(spark, data_dir, "enrollment_reports")
    store = ReportStore(spark, f"{output_dir}/school_reports")

    def merge_yearly_batches() -> None:
        for year in sorted(
            reports.selectExpr("collect_set(year(received_at))").first()[0]
        ):
            start = datetime.min.replace(year=year)
            end = datetime.max.replace(year=year)
            year_range = f"BETWEEN {metrics.timestamp_ntz_literal(start)} AND {metrics.timestamp_ntz_literal(end)}"
            store.merge(reports.filter(f"received_at {year_range}"))
        store.vacuum()

    null_key_reports = reports.filter(f"NOT ({store.HAS_KEY})")
    run_concurrently(
        spark,
        merge_yearly_batches,
        lambda: write_quarantine(null_key_reports, output_dir, "keyless_reports"),
    )
    return store.read()


JOBS = (
    school_capacity_extract,
    latest_report_capacity,
    building_capacity,
    capacity_trend,
    approx_reporting_coverage,
    enrollment_forecast,
    enrollment_upsert,
)
