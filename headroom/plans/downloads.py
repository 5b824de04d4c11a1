"""Ingest raw downloads into the landing store, layer tables and metric tables."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from headroom.functions import metrics
from headroom.functions.numbers import typed_value
from headroom.operators.keyed import aggregate
from headroom.sources.archives import expand_payloads
from headroom.sources.landed_csv import (
    TOO_MANY_FIELDS,
    profile_columns,
    conform_to_header,
    parse_csv_records,
    split_csv_lines,
)
from headroom.sources.landing import (
    FOLDER_KEY,
    LAYER_SOURCES,
    METRIC_SOURCES,
    SOURCES,
    LandingStore,
    get_latest_files,
    get_latest_payloads,
    get_folder_states,
)
from headroom.sources.metric_files import MetricScan, scan_metric_files
from headroom.sources.outputs import write_quarantine, write_report, write_table
from headroom.sources.shapefiles import (
    BUNDLE,
    COMPONENTS,
    bundle_files,
    check_bundles,
    scan_payloads,
    typed_layer,
)
from headroom.sources.tables import read_table
from headroom.workspace import new_temp_path, run_concurrently, stage

# Cutoff timestamp between the previous releases and the latest ones.
RELEASE_CUTOFF = datetime(2025, 1, 1)

_LISTING_COLUMNS = [*FOLDER_KEY, "download_id", "landed_name", "size_bytes", "sha256"]


def filter_fetched_before(downloads: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the downloads fetched before ``cutoff``."""
    return downloads.filter(f"fetched_at < {metrics.timestamp_ntz_literal(cutoff)}")


def land_all_downloads(downloads: DataFrame, output_dir: str) -> LandingStore:
    """Populate the store under ``landing`` and report folders with no successful download."""
    store = LandingStore(downloads.sparkSession, f"{output_dir}/landing")
    never_fetched = get_folder_states(downloads).filter("download_id IS NULL")
    run_concurrently(
        store.spark,
        lambda: store.land(downloads),
        lambda: write_report(
            never_fetched.select(*FOLDER_KEY, "failures"), output_dir, "never_fetched"
        ),
    )
    return store


def quarantine_invalid_metrics(scan: MetricScan, output_dir: str) -> None:
    """Quarantine rejected records and report files with missing columns."""
    run_concurrently(
        scan.files.sparkSession,
        lambda: write_quarantine(scan.rejected(), output_dir, "metric_records"),
        lambda: write_report(scan.unusable(), output_dir, "unusable_metric_files"),
    )


def land_source_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each landing folder with its latest successful download and list the files.

    Archives are extracted and plain files pass through unchanged. The job is idempotent.
    """
    downloads = read_table(spark, data_dir, "source_downloads")
    store = land_all_downloads(
        downloads, output_dir or new_temp_path(spark, "land_source_downloads")
    )
    return store.files().select(*_LISTING_COLUMNS)


def source_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "transit_access",
    first_landing: datetime = RELEASE_CUTOFF,
) -> DataFrame:
    """Reload one source in the landing store without touching the others, and list the files.

    A missing store is first initialised from the downloads fetched before ``first_landing``.
    """
    downloads = read_table(spark, data_dir, "source_downloads")
    store = LandingStore(
        spark, f"{output_dir or new_temp_path(spark, 'source_refresh')}/landing"
    )
    if not store.exists():
        store.land(filter_fetched_before(downloads, first_landing))
    store.refresh(downloads, source)
    return store.files().select(*_LISTING_COLUMNS)


def archive_expand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract every successful download, including superseded ones, into the ``files`` table.

    The table supports backfills and records each file's lineage (download and archive member).
    """
    downloads = read_table(spark, data_dir, "source_downloads").filter(
        "http_status = 200"
    )
    files = expand_payloads(
        downloads.select(*FOLDER_KEY, "download_id", "file_name", "payload")
    )
    written_files = write_table(
        files, f"{output_dir or new_temp_path(spark, 'archive_expand')}/files"
    )
    return written_files.drop(*FOLDER_KEY, "content")


def shapefile_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shapefiles in the latest downloads with the size of each component file."""
    files = get_latest_files(
        read_table(spark, data_dir, "source_downloads"), LAYER_SOURCES
    )
    size_exprs = (f"{extension} AS {extension}_bytes" for extension in COMPONENTS)
    return bundle_files(files, "size_bytes").selectExpr(
        *BUNDLE, *size_exprs, "complete"
    )


def shapefile_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the latest shapefiles into one table per layer and summarise each feature.

    Tables are written under ``layers``. Incomplete and unreadable bundles are reported by name.
    """
    output_dir = output_dir or new_temp_path(spark, "shapefile_scan")
    downloads = read_table(spark, data_dir, "source_downloads")
    scan = scan_payloads(get_latest_payloads(downloads, LAYER_SOURCES))
    layers, _ = run_concurrently(
        spark,
        lambda: write_table(
            scan.features, f"{output_dir}/layers", partition_by="source_name"
        ),
        lambda: write_report(scan.unusable(), output_dir, "unusable_shapefiles"),
    )
    return layers.select(
        *BUNDLE,
        "record_no",
        "code",
        "shape_area",
        "polygons",
        "holes",
        "vertices",
        "area",
    )


def shapefile_attribute_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest shapefiles with one typed column per declared field and list every value.

    Tables are written under ``typed_layers``. Incomplete and unreadable bundles are reported by
    name.
    """
    output_dir = output_dir or new_temp_path(spark, "shapefile_attribute_tables")
    downloads = read_table(spark, data_dir, "source_downloads")
    scan = scan_payloads(get_latest_payloads(downloads, LAYER_SOURCES))

    def write_layer(name: str) -> None:
        layer = typed_layer(scan.features.filter(f"source_name = '{name}'"))
        write_table(layer, f"{output_dir}/typed_layers/{name}")

    run_concurrently(
        spark,
        *(partial(write_layer, name) for name in LAYER_SOURCES),
        lambda: write_report(scan.unusable(), output_dir, "unusable_shapefiles"),
    )
    columns_by_type = {
        "bigint": "long_value",
        "double": "double_value",
        "string": "text_value",
    }
    fields = scan.features.selectExpr(
        *BUNDLE, "record_no", "posexplode(attributes) AS (k, field)"
    )
    return fields.selectExpr(
        *BUNDLE,
        "record_no",
        "k + 1 AS field_no",
        "field.name AS field_name",
        "field.type AS field_type",
        *(
            f"IF(field.type = '{dtype}', {typed_value('field.text', dtype)}, NULL) AS {column}"
            for dtype, column in columns_by_type.items()
        ),
    )


def landed_csv_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all columns of the latest metric CSVs into ``csv_records`` and profile each column.

    Records with too few fields are padded with nulls; those with too many are quarantined.
    Use ``downloaded_table`` to read a single file as a table with the types inferred here.
    """
    output_dir = output_dir or new_temp_path(spark, "landed_csv_tables")
    files = get_latest_files(
        read_table(spark, data_dir, "source_downloads"), METRIC_SOURCES
    )
    records = stage(parse_csv_records(split_csv_lines(files)))
    written_records, _ = run_concurrently(
        spark,
        lambda: write_table(
            conform_to_header(records), f"{output_dir}/csv_records", "source_name"
        ),
        lambda: write_quarantine(
            records.filter(TOO_MANY_FIELDS), output_dir, "long_csv_records"
        ),
    )
    return profile_columns(written_records).drop("download_id", "member_no")


def metric_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest metric CSVs into one typed table per source and list each record's value.

    Tables are written under ``metrics``. Invalid records are quarantined and unusable files are
    reported.
    """
    output_dir = output_dir or new_temp_path(spark, "metric_csv_load")
    files = get_latest_files(
        read_table(spark, data_dir, "source_downloads"), METRIC_SOURCES
    )
    scan = scan_metric_files(files)
    housing, schools, transit, _ = run_concurrently(
        spark,
        *(
            partial(write_table, scan.table(s), f"{output_dir}/metrics/{s}")
            for s in METRIC_SOURCES
        ),
        lambda: quarantine_invalid_metrics(scan, output_dir),
    )

    def select_metric(
        df: DataFrame, code_col: str, value_expr: str, threshold_expr: str = "NULL"
    ) -> DataFrame:
        return df.selectExpr(
            *FOLDER_KEY,
            "record_no",
            f"{code_col} AS code",
            f"CAST({threshold_expr} AS bigint) AS threshold",
            f"CAST({value_expr} AS double) AS figure",
        )

    return (
        select_metric(housing, "commntydst", metrics.units_added())
        .union(select_metric(schools, "geo_dist", "org_target_cap - org_enroll"))
        .union(
            select_metric(
                transit, "census_id", "weighted_average_total_jobs", "threshold"
            )
        )
    )


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each area's seven inputs before a run and return the status of each."""
    downloads = read_table(spark, data_dir, "source_downloads")
    bundles = check_bundles(get_latest_payloads(downloads, LAYER_SOURCES))
    metric_scan = scan_metric_files(get_latest_files(downloads, METRIC_SOURCES))
    folder_states = get_folder_states(downloads)
    source_literals = ", ".join(f"'{source}'" for source in SOURCES)
    areas = folder_states.select("area_id").distinct()
    check_dfs = [
        areas.selectExpr("*", f"explode(array({source_literals})) AS source_name"),
        folder_states.select(*FOLDER_KEY, "download_id"),
        bundles.selectExpr(
            *FOLDER_KEY,
            "true AS found",
            "problem IS NOT NULL AS unreadable",
            "in_feet",
            "records AS good",
        ),
        metric_scan.files.selectExpr(
            *FOLDER_KEY, "true AS found", "size(lacks) > 0 AS wrong_header"
        ),
        metric_scan.records.selectExpr(
            *FOLDER_KEY, "nvl2(problem, 0L, 1L) AS good", "problem"
        ),
    ]
    statuses = aggregate(
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), check_dfs
        ),
        FOLDER_KEY,
        "max(download_id) AS download_id",
        """CASE WHEN max(download_id) IS NULL THEN 'missing'
            WHEN count(found) = 0 THEN 'no_files'
            WHEN bool_or(unreadable) THEN 'unreadable'
            WHEN bool_or(NOT in_feet) THEN 'wrong_plane'
            WHEN bool_or(wrong_header) THEN 'wrong_header'
            ELSE 'ok' END AS status""",
        "coalesce(sum(good), 0) AS accepted",
        "count(problem) AS rejected",
    )
    return statuses.selectExpr(
        "*", "bool_and(status = 'ok') OVER (PARTITION BY area_id) AS area_ready"
    )


JOBS = (
    land_source_downloads,
    source_refresh,
    archive_expand,
    shapefile_bundles,
    shapefile_scan,
    shapefile_attribute_tables,
    landed_csv_tables,
    metric_csv_load,
    source_validation,
)
