"""Polygon overlay jobs that compare districts by intersection area rather than by centroid."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from headroom.functions import geometry
from headroom.operators.keyed import aggregate, skew_safe_join
from headroom.operators.outlines import to_centroids
from headroom.operators.overlay import overlay, self_overlay
from headroom.operators.spatial_join import join_points_to_polygons
from headroom.plans.crosswalk import filter_excluded_districts
from headroom.plans.housing import get_district_units
from headroom.sources.tables import DISTRICT_CODE_COLUMNS, read_table
from headroom.workspace import materialize

# Overlap areas within this many square feet of each other are treated as tied.
TIE_TOLERANCE_SQFT = 1.0


def _read_layer_features(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    return read_table(spark, data_dir, layer).select(
        "fid", DISTRICT_CODE_COLUMNS[layer], "geom"
    )


def _compute_school_overlap_shares(
    districts: DataFrame, school_districts: DataFrame
) -> DataFrame:
    return overlay(districts, school_districts).selectExpr(
        "a.fid AS community_fid",
        "b.fid AS school_fid",
        "a.boro_cd",
        "b.school_dist",
        "overlap AS overlap_sqft",
        "overlap / a.area AS community_share",
        "overlap / b.area AS school_share",
    )


def district_school_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intersection area of each community district with each school district."""
    districts = _read_layer_features(spark, data_dir, "community_districts")
    return _compute_school_overlap_shares(
        districts, _read_layer_features(spark, data_dir, "school_districts")
    )


def largest_overlap_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each community district to the school district with the largest overlap.

    ``agrees`` indicates whether the centroid-based crosswalk matches the same feature.
    """
    districts = filter_excluded_districts(
        _read_layer_features(spark, data_dir, "community_districts")
    )
    school_districts = _read_layer_features(spark, data_dir, "school_districts")
    overlaps = materialize(
        _compute_school_overlap_shares(districts, school_districts).withColumnRenamed(
            "community_fid", "fid"
        )
    )
    overlap_stats = aggregate(
        overlaps, ["fid"], "max(overlap_sqft) AS greatest", "count(*) AS candidates"
    )
    best_matches = aggregate(
        skew_safe_join(overlaps, overlap_stats, "fid").filter(
            f"overlap_sqft >= greatest - {TIE_TOLERANCE_SQFT}D"
        ),
        ["fid"],
        "min(struct(school_fid, school_dist, community_share, candidates)) AS best",
    ).select("fid", "best.*")
    centroids = to_centroids(districts.select("fid", "geom"))
    centroid_matches = join_points_to_polygons(
        centroids, school_districts.selectExpr("fid AS school_fid", "geom"), how="inner"
    )
    return (
        districts.join(best_matches, "fid", "left")
        .join(
            centroid_matches.selectExpr("fid", "school_fid", "true AS held"),
            ["fid", "school_fid"],
            "left",
        )
        .selectExpr(
            "fid",
            "boro_cd",
            "school_fid",
            "school_dist",
            "community_share",
            "coalesce(candidates, 0) AS candidates",
            "nvl2(school_fid, held <=> true, NULL) AS agrees",
        )
    )


def layer_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping features within each district layer, which cause crosswalk join fan-out."""
    layers = (
        read_table(spark, data_dir, layer).selectExpr(
            f"'{layer}' AS layer", "fid", f"{code_column} AS code", "geom"
        )
        for layer, code_column in DISTRICT_CODE_COLUMNS.items()
    )
    return self_overlay(
        reduce(DataFrame.union, layers), "fid", within=("layer",)
    ).selectExpr(
        "layer",
        "a.fid AS fid_a",
        "b.fid AS fid_b",
        "a.code AS code_a",
        "b.code AS code_b",
        "overlap AS overlap_sqft",
        "overlap / least(a.area, b.area) AS share_of_smaller",
    )


def council_housing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion completed housing units from community to council districts by overlap area."""
    districts = _read_layer_features(spark, data_dir, "community_districts").filter(
        "boro_cd IS NOT NULL"
    )
    council_districts = _read_layer_features(
        spark, data_dir, "council_districts"
    ).filter("coun_dist IS NOT NULL")
    district_areas = aggregate(
        districts, ["boro_cd"], f"sum(greatest({geometry.area('geom')}, 0D)) AS ground"
    )
    overlaps = overlay(districts, council_districts).selectExpr(
        "a.boro_cd", "b.fid AS council_fid", "b.coun_dist", "overlap"
    )
    return aggregate(
        skew_safe_join(
            overlaps,
            district_areas.join(get_district_units(spark, data_dir), "boro_cd"),
            "boro_cd",
        ),
        ["council_fid", "coun_dist"],
        "count(DISTINCT boro_cd) AS districts",
        "sum(units_15_24 * overlap / ground) AS units_15_24",
    )


JOBS = (
    district_school_overlay,
    largest_overlap_crosswalk,
    layer_overlaps,
    council_housing_units,
)
