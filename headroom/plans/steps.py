"""Intermediate steps of the scorecard pipeline, exposed as standalone jobs.

Each applies the same transformations as the full jobs to entire tables, but returns an
intermediate result. Use them to trace an unexpected scorecard value to its source.
"""

from pyspark.sql import DataFrame, SparkSession

from headroom.functions import codes, geometry, metrics
from headroom.operators import ranking
from headroom.operators.outlines import to_centroids
from headroom.operators.spatial_join import join_points_to_polygons
from headroom.plans import crosswalk, schools, scorecard, transit
from headroom.sources import geojson
from headroom.sources.boundary_documents import split_documents
from headroom.sources.csv_files import read_exported_csv, write_csv
from headroom.sources.feature_members import pivot_members, flatten_members
from headroom.sources.landed_csv import read_landed_csv
from headroom.sources.landing import get_latest_files
from headroom.sources.metric_files import scan_metric_files
from headroom.sources.tables import SCHEMAS, read_table
from headroom.workspace import new_temp_path

_VERTEX_COUNT_EXPR = f"{geometry.vertex_count('geom')} AS vertices"


def _districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "community_districts").select(
        "fid", "boro_cd", "geom"
    )


def _get_district_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return schools.aggregate_capacity_by_district(
        read_table(spark, data_dir, "enrollment_reports")
    )


def _select_scored_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return scorecard.score(scorecard.district_metrics(spark, data_dir)).select(
        "boro_cd", *columns
    )


# Spatial joins and crosswalk


def inhabited_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the community districts, excluding parks and airports."""
    return crosswalk.filter_excluded_districts(_districts(spark, data_dir)).drop("geom")


def district_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area and centroid of each community district."""
    return to_centroids(_districts(spark, data_dir))


def school_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each community district to the school districts containing its centroid."""
    layer = read_table(spark, data_dir, "school_districts").select(
        "school_dist", "geom"
    )
    return join_points_to_polygons(district_centroids(spark, data_dir), layer).drop(
        "area", "x", "y"
    )


def layer_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each district centroid to all polygons containing it in the other three layers."""
    layers = crosswalk.BaseLayers.read(spark, data_dir).outlines()
    return join_points_to_polygons(district_centroids(spark, data_dir), *layers).drop(
        "area", "x", "y"
    )


def placements_on_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the spatial matches back to district polygons by code and add each vertex count."""
    joined = crosswalk.join_district_geometries(
        layer_placements(spark, data_dir), _districts(spark, data_dir)
    )
    return joined.selectExpr("* EXCEPT (geom)", _VERTEX_COUNT_EXPR)


def block_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each census block's within-county tract code as a string."""
    blocks = read_table(spark, data_dir, "census_blocks")
    return blocks.selectExpr("geoid", f"{codes.census_tract('geoid')} AS census_tract")


def block_census_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each census block's numeric tract ID, the join key for the transit table."""
    blocks = read_table(spark, data_dir, "census_blocks")
    return blocks.selectExpr("geoid", f"{codes.census_id('geoid')} AS census_id")


def crosswalk_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six crosswalk columns without publishing them."""
    return crosswalk.build_crosswalk_from_tables(spark, data_dir).select(
        *crosswalk.COLUMNS
    )


# Reading and writing files


def crosswalk_feature_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each crosswalk row as the GeoJSON Feature that would be published."""
    crosswalk_df = crosswalk.build_crosswalk_from_tables(spark, data_dir)
    return geojson.encode_features(crosswalk.to_geojson_features(crosswalk_df))


def crosswalk_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crosswalk with its columns renamed to the properties that would be published."""
    return crosswalk.to_geojson_features(
        crosswalk.build_crosswalk_from_tables(spark, data_dir)
    ).drop("geom")


def incoming_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the boundary documents' features, with a dotted column name per nested member."""
    features = split_documents(read_table(spark, data_dir, "boundary_updates")).features
    return pivot_members(flatten_members(features))


def incoming_named_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the ``properties.`` prefix from the crosswalk properties of the flattened features."""
    renames = {
        f"properties.{name}": name for name, _ in crosswalk.GEOJSON_PROPERTIES.values()
    }
    return incoming_features(spark, data_dir).withColumnsRenamed(renames)


def incoming_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened, renamed features without their type and geometry columns."""
    columns_to_drop = "type", "geometry", "geometry.type", "geometry.coordinates"
    return incoming_named_features(spark, data_dir).drop(*columns_to_drop)


def district_geojson_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export community districts as GeoJSON in feet, then read back vertex counts and areas."""
    path = f"{output_dir or new_temp_path(spark, 'district_geojson_export')}/community_districts"
    geojson.write_geojson(
        _districts(spark, data_dir).toDF("id", "BoroCD", "geom"), path
    )
    return geojson.read_features(spark, path, "BoroCD bigint").selectExpr(
        "id",
        "BoroCD AS boro_cd",
        _VERTEX_COUNT_EXPR,
        f"{geometry.area('geom')} AS area_sqft",
    )


def housing_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the housing table as CSV to the ``housing_units`` directory and read it back."""
    path = f"{output_dir or new_temp_path(spark, 'housing_csv_export')}/housing_units"
    write_csv(read_table(spark, data_dir, "housing_units"), path)
    return read_exported_csv(spark, path, SCHEMAS["housing_units"])


def downloaded_table(
    spark: SparkSession,
    data_dir: str,
    source: str = "housing_units",
    area_id: int | None = None,
    name: str | None = None,
) -> DataFrame:
    """Read a source's latest CSVs in full with inferred types, optionally for one area or name."""
    files = get_latest_files(read_table(spark, data_dir, "source_downloads"), [source])
    return read_landed_csv(files, source, area_id, name)


def downloaded_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest housing CSVs into a typed table, matching columns by header."""
    files = get_latest_files(
        read_table(spark, data_dir, "source_downloads"), ["housing_units"]
    )
    return scan_metric_files(files).table("housing_units")


# Deriving the metrics


def housing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units added over the scored years for each housing row."""
    housing = read_table(spark, data_dir, "housing_units")
    return housing.selectExpr("commntydst", f"{metrics.units_added()} AS units_15_24")


def recent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollment reports dated after the cutoff."""
    reports = schools.filter_recent_reports(
        read_table(spark, data_dir, "enrollment_reports")
    )
    return reports.select(
        "report_id", "geo_dist", "org_id", *schools.MEASURE_COLUMNS, "data_as_of"
    )


def enrollment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum enrollment and target capacity in recent reports per school district."""
    return _get_district_capacity(spark, data_dir).drop("school_capacity")


def spare_seat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spare seats (target capacity minus enrollment) per school district."""
    return _get_district_capacity(spark, data_dir).drop(*schools.MEASURE_COLUMNS)


def enrollment_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each school district as over- or under-enrolled."""
    status_expr = metrics.enrollment_status("school_capacity")
    return spare_seat_totals(spark, data_dir).selectExpr(
        "*", f"{status_expr} AS school_enrollment_status"
    )


def scored_transit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transit rows for the scorecard's travel time threshold."""
    transit_df = transit.filter_by_threshold(
        read_table(spark, data_dir, "transit_access")
    )
    return transit_df.selectExpr("census_id", "threshold", transit.JOBS_EXPR)


def whole_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transit row's reachable job count as an integer."""
    transit_df = read_table(spark, data_dir, "transit_access")
    return transit_df.selectExpr("census_id", "threshold", transit.JOB_ACCESS_EXPR)


# Joins and labels


def crosswalk_with_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crosswalk joined to the homes added."""
    housing = read_table(spark, data_dir, "housing_units")
    return scorecard.add_housing(crosswalk_columns(spark, data_dir), housing)


def crosswalk_with_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crosswalk joined to the spare seats."""
    crosswalk_df = crosswalk_columns(spark, data_dir)
    return scorecard.add_school_capacity(
        crosswalk_df, _get_district_capacity(spark, data_dir)
    )


def crosswalk_with_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crosswalk joined to job access."""
    transit_df = read_table(spark, data_dir, "transit_access")
    return scorecard.add_job_access(crosswalk_columns(spark, data_dir), transit_df)


def district_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borough name of each community district."""
    borough_expr = codes.borough_name("boro_cd")
    return _districts(spark, data_dir).selectExpr(
        "fid", "boro_cd", f"{borough_expr} AS boro"
    )


def district_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human-readable label of each community district."""
    label_expr = codes.district_label("boro_cd")
    return _districts(spark, data_dir).selectExpr(
        "fid", "boro_cd", f"{label_expr} AS interpretable_district"
    )


def district_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community district's number within its borough."""
    number_expr = codes.district_number("boro_cd")
    return _districts(spark, data_dir).selectExpr(
        "fid", "boro_cd", f"{number_expr} AS boro_district_number"
    )


# Scoring


def job_access_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tertile and quintile edges of job access across tracts, per travel time."""
    counts = whole_job_counts(spark, data_dir).filter("threshold IS NOT NULL")
    return ranking.quantile_edges(
        counts, ["job_access"], (3, 5), by=["threshold"]
    ).drop("metric")


def metric_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorecard row's three metrics and their ranks."""
    rank_columns = (f"rank_{metric}" for metric in scorecard.METRIC_COLUMNS)
    return _select_scored_columns(
        spark, data_dir, *scorecard.METRIC_COLUMNS, *rank_columns
    )


def metric_tertiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorecard row's three metrics and their tertiles."""
    tertile_columns = (f"tertile_{metric}" for metric in scorecard.METRIC_COLUMNS)
    return _select_scored_columns(
        spark, data_dir, *scorecard.METRIC_COLUMNS, *tertile_columns
    )


def tertile_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorecard row's tertile sum, where 3 means the top tertile on every metric."""
    return _select_scored_columns(spark, data_dir, "tertile_sum")


def three_level_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorecard row's job access rating: Low, Medium or High."""
    return _select_scored_columns(spark, data_dir, "job_access", "job_access_rating")


def five_level_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorecard row's job access rating, from Very Low to Very High."""
    return _select_scored_columns(spark, data_dir, "job_access", "job_access_rating5")


def first_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorecard row's housing-ready flag with the columns it is derived from."""
    input_columns = ("school_enrollment_status", "job_access_rating")
    return _select_scored_columns(
        spark, data_dir, *input_columns, "housing_ready_district"
    )


def second_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorecard row's second housing-ready flag with both job access ratings."""
    input_columns = (
        "school_enrollment_status",
        "job_access_rating",
        "job_access_rating5",
    )
    return _select_scored_columns(
        spark, data_dir, *input_columns, "housing_ready_district2"
    )


def run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorecard row's processing timestamp, which is constant within a run."""
    return _select_scored_columns(spark, data_dir, "data_process_dt")


JOBS = (
    inhabited_districts,
    district_centroids,
    school_placements,
    layer_placements,
    placements_on_polygons,
    block_tracts,
    block_census_ids,
    crosswalk_columns,
    crosswalk_feature_texts,
    crosswalk_properties,
    incoming_features,
    incoming_named_features,
    incoming_properties,
    district_geojson_export,
    housing_csv_export,
    downloaded_table,
    downloaded_housing,
    housing_totals,
    recent_reports,
    enrollment_totals,
    spare_seat_totals,
    enrollment_statuses,
    scored_transit_rows,
    whole_job_counts,
    crosswalk_with_housing,
    crosswalk_with_seats,
    crosswalk_with_jobs,
    district_boroughs,
    district_labels,
    district_numbers,
    job_access_edges,
    metric_ranks,
    metric_tertiles,
    tertile_sums,
    three_level_ratings,
    five_level_ratings,
    first_verdicts,
    second_verdicts,
    run_times,
)
