"""Export full tables as GeoJSON and CSV for use in external tools."""

from pyspark.sql import DataFrame, SparkSession

from headroom.functions import geometry
from headroom.functions.projection import LONG_ISLAND_FEET
from headroom.operators.keyed import aggregate, skew_safe_join
from headroom.operators.outlines import non_empty_features, with_centroid
from headroom.plans import scorecard
from headroom.sources.csv_files import read_exported_csv, write_csv
from headroom.sources.geojson import read_features, write_geojson
from headroom.sources.tables import SCHEMAS, read_table
from headroom.workspace import materialize, new_temp_path

_BOUNDS_EXPR = f"inline(array({geometry.bounding_box('flatten(flatten(geom))')}))"


def block_geojson_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the block layer as GeoJSON to ``census_blocks``, then read back and summarise it."""
    path = f"{output_dir or new_temp_path(spark, 'block_geojson_export')}/census_blocks"
    blocks = read_table(spark, data_dir, "census_blocks")
    write_geojson(blocks.selectExpr("geoid AS id", "*"), path)
    return read_features(spark, path, blocks.drop("geom").schema.toDDL()).selectExpr(
        "geoid",
        "ct2020",
        "boro_name",
        "shape_area",
        "geometry_type",
        f"{geometry.vertex_count('geom')} AS vertices",
        _BOUNDS_EXPR,
    )


def report_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the enrollment reports as CSV to ``enrollment_reports`` and read them back.

    The round trip is lossless, except that empty strings are read back as null.
    """
    path = (
        f"{output_dir or new_temp_path(spark, 'report_csv_export')}/enrollment_reports"
    )
    write_csv(read_table(spark, data_dir, "enrollment_reports"), path)
    return read_exported_csv(spark, path, SCHEMAS["enrollment_reports"])


def district_lonlat_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the community districts for web maps and return their bounding boxes and centroids.

    The GeoJSON in ``community_districts`` follows RFC 7946: longitude before latitude, exterior
    rings counterclockwise, holes clockwise, and null geometry for a district with no area.
    """
    projection = LONG_ISLAND_FEET
    districts = with_centroid(read_table(spark, data_dir, "community_districts"))
    reprojected = materialize(
        districts.selectExpr(
            "fid",
            "boro_cd",
            f"IF(area > 0, {projection.geom_lonlat(geometry.orient_rings('geom'))}, NULL) AS geom",
            f"{projection.lonlat('x', 'y')} AS centre",
        )
    )
    path = f"{output_dir or new_temp_path(spark, 'district_lonlat_export')}/community_districts"
    write_geojson(
        reprojected.selectExpr("fid AS id", "boro_cd AS BoroCD", "geom"), path
    )
    return reprojected.selectExpr(
        "fid",
        "boro_cd",
        f"{_BOUNDS_EXPR} AS (min_lon, min_lat, max_lon, max_lat)",
        "centre[0] AS centroid_lon",
        "centre[1] AS centroid_lat",
    )


def scorecard_map_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export district geometries with scorecard results as lon/lat GeoJSON to ``scorecard_map``.

    Each non-empty district feature is written once, with the maximum of each metric. A district is
    ready if any of its scorecard rows is, and has null results if it is not on the scorecard.
    Returns the written properties.
    """
    readiness = aggregate(
        scorecard.add_ready_flag(scorecard.district_metrics(spark, data_dir)),
        ["boro_cd"],
        *(f"max({metric}) AS {metric}" for metric in scorecard.METRIC_COLUMNS),
        "IF(bool_or(ready), 'Yes', 'No') AS housing_ready",
    )
    districts = read_table(spark, data_dir, "community_districts").select(
        "fid", "boro_cd", "geom"
    )
    features = skew_safe_join(
        non_empty_features(districts, ground_on_left=True), readiness, "boro_cd", "left"
    )
    path = f"{output_dir or new_temp_path(spark, 'scorecard_map_export')}/scorecard_map"
    geom_expr = f"{LONG_ISLAND_FEET.geom_lonlat('geom')} AS geom"
    write_geojson(features.selectExpr("fid AS id", *readiness.columns, geom_expr), path)
    return read_features(spark, path, readiness.schema.toDDL()).select(
        "id", *readiness.columns
    )


JOBS = (
    block_geojson_export,
    report_csv_export,
    district_lonlat_export,
    scorecard_map_export,
)
