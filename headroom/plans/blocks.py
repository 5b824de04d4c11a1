"""School capacity and job access computed per census block rather than per district centroid."""

from pyspark.sql import DataFrame, SparkSession

from headroom import rules
from headroom.functions import codes, metrics, scores
from headroom.operators.grid import Grid
from headroom.operators.keyed import aggregate, skew_safe_join
from headroom.operators.nearest import find_nearest_features
from headroom.operators.outlines import to_centroids
from headroom.operators.ranking import with_rank_stats
from headroom.operators.spatial_join import (
    join_points_to_polygons,
    join_within_distance,
)
from headroom.plans.schools import spare_seats
from headroom.plans.transit import get_tract_jobs
from headroom.sources.tables import DISTRICT_CODE_COLUMNS, read_table
from headroom.workspace import materialize

HALF_MILE_FT = 2640.0
# Districts whose distances differ by no more than this are treated as tied.
TIE_TOLERANCE_FT = 0.001

_CENSUS_ID_EXPR = f"{codes.census_id('geoid')} AS census_id"


def read_block_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each block's ``geoid``, ``area`` and centroid ``x``, ``y`` (null for empty geometry)."""
    return to_centroids(
        read_table(spark, data_dir, "census_blocks").select("geoid", "geom")
    )


def read_coded_features(
    spark: SparkSession, data_dir: str, layer: str, *extra_cols: str
) -> DataFrame:
    """Read the code, geometry and ``extra_cols`` of a layer's features with a non-null code."""
    code_col = DISTRICT_CODE_COLUMNS[layer]
    features = read_table(spark, data_dir, layer).filter(f"{code_col} IS NOT NULL")
    return features.selectExpr(*extra_cols, code_col, "geom")


def assign_school_districts(
    points: DataFrame, school_districts: DataFrame
) -> DataFrame:
    """Assign each point the lowest ``school_dist`` that contains it, dropping unmatched points."""
    matched = join_points_to_polygons(points, school_districts, how="inner")
    return aggregate(matched, points.columns, "min(school_dist) AS school_dist")


def block_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every census block to its community, school and council district by its centroid."""
    layers = (
        read_table(spark, data_dir, name).selectExpr(
            f"fid AS {name.removesuffix('_districts')}_fid", code_col, "geom"
        )
        for name, code_col in DISTRICT_CODE_COLUMNS.items()
    )
    return join_points_to_polygons(read_block_centroids(spark, data_dir), *layers).drop(
        "area", "x", "y"
    )


def nearest_school_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest school district, at any distance, for each block that is not in one."""
    school_districts = read_coded_features(
        spark, data_dir, "school_districts", "fid AS school_fid"
    )
    grid = Grid.fit(school_districts)
    points = read_block_centroids(spark, data_dir).filter("area > 0")
    unmatched = join_points_to_polygons(
        points, school_districts, how="left_anti", grid=grid
    )
    return aggregate(
        find_nearest_features(
            unmatched, "geoid", school_districts, TIE_TOLERANCE_FT, grid
        ),
        ["geoid"],
        "min(school_fid) AS school_fid",
        "min_by(school_dist, school_fid) AS school_dist",
        "min(distance) AS distance_ft",
    )


def seats_within_reach(
    spark: SparkSession, data_dir: str, radius_ft: float = HALF_MILE_FT
) -> DataFrame:
    """Sum the spare seats of all school districts within ``radius_ft`` of each block."""
    points = materialize(read_block_centroids(spark, data_dir).filter("area > 0"))
    school_districts = read_coded_features(spark, data_dir, "school_districts")
    within_radius = join_within_distance(points, ["geoid"], school_districts, radius_ft)
    with_seats = skew_safe_join(
        within_radius, spare_seats(spark, data_dir), "school_dist", "left"
    )
    return aggregate(
        with_seats.unionByName(points.select("geoid"), allowMissingColumns=True),
        ["geoid"],
        "count(school_dist) AS school_districts",
        "sum(school_capacity) AS spare_seats",
        """min(nvl2(school_capacity, struct(-school_capacity, school_dist), NULL)).school_dist
            AS best_school_dist""",
    )


def block_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the housing-ready test to every census block with both capacity and job access data."""
    school_districts = read_coded_features(spark, data_dir, "school_districts")
    blocks = assign_school_districts(
        read_block_centroids(spark, data_dir).drop("area"), school_districts
    )
    with_seats = skew_safe_join(
        blocks.selectExpr("*", _CENSUS_ID_EXPR),
        spare_seats(spark, data_dir),
        "school_dist",
    )
    block_metrics = skew_safe_join(
        with_seats, get_tract_jobs(spark, data_dir), "census_id"
    ).selectExpr(
        "geoid",
        "school_dist",
        "school_capacity",
        f"{metrics.job_access('jobs')} AS job_access",
    )
    ranked = with_rank_stats(
        materialize(block_metrics), ["job_access", "school_capacity"]
    ).selectExpr(
        *block_metrics.columns,
        f"{scores.rank('job_access_standing')} AS rank_job_access",
        f"{scores.rank('school_capacity_standing')} AS rank_school_capacity",
        f"{scores.rating('job_access_standing', rules.TERTILE_LABELS)} AS job_access_rating",
    )
    ready_expr = metrics.housing_ready("school_capacity", "job_access_rating")
    return ranked.selectExpr("*", f"{ready_expr} AS housing_ready")


def apportioned_school_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each school district's spare seats among the community districts it serves.

    Shares are weighted by the area of the blocks the two have in common, to avoid double counting.
    """
    layer_names = ("community_districts", "school_districts")
    layers = [read_coded_features(spark, data_dir, name) for name in layer_names]
    grid = Grid.fit(*layers)
    blocks = read_block_centroids(spark, data_dir)
    for layer in layers:
        # Deduplicate after each join so that duplicate features do not fan out across layers.
        blocks = join_points_to_polygons(
            blocks, layer, how="inner", grid=grid
        ).distinct()
    blocks = materialize(blocks.drop("x", "y"))
    served_areas = aggregate(blocks, ["school_dist"], "sum(area) AS served_area")
    district_totals = served_areas.join(spare_seats(spark, data_dir), "school_dist")
    return aggregate(
        skew_safe_join(blocks, district_totals, "school_dist"),
        ["boro_cd"],
        "count(DISTINCT geoid) AS blocks",
        "count(DISTINCT school_dist) AS school_districts",
        "sum(school_capacity * area / served_area) AS spare_seats",
    )


def area_weighted_job_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community district's job access over all of its blocks, weighted by area."""
    districts = read_coded_features(spark, data_dir, "community_districts")
    matched = join_points_to_polygons(
        read_block_centroids(spark, data_dir), districts, how="inner"
    )
    district_blocks = (
        matched.select("geoid", "area", "boro_cd")
        .distinct()
        .selectExpr("*", _CENSUS_ID_EXPR)
    )
    return aggregate(
        skew_safe_join(
            district_blocks, get_tract_jobs(spark, data_dir), "census_id", "left"
        ),
        ["boro_cd"],
        "count(*) AS blocks",
        "count(jobs) AS blocks_with_jobs",
        "sum(area * jobs) / sum(nvl2(jobs, area, NULL)) AS mean_jobs",
        "min(jobs) AS min_jobs",
        "max(jobs) AS max_jobs",
    )


JOBS = (
    block_crosswalk,
    nearest_school_district,
    seats_within_reach,
    block_readiness,
    apportioned_school_capacity,
    area_weighted_job_access,
)
