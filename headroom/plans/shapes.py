"""Geometry jobs that measure, validate and transform individual layers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from headroom.functions import codes, geometry, metrics
from headroom.operators.adjacency import find_adjacent_pairs
from headroom.operators.dissolve import dissolve
from headroom.operators.grid import prevent_broadcast
from headroom.operators.keyed import aggregate
from headroom.operators.outlines import non_empty_features, with_centroid
from headroom.operators.simplify import simplify_geometry
from headroom.sources.outputs import write_table
from headroom.sources.tables import DISTRICT_CODE_COLUMNS, read_table
from headroom.workspace import new_temp_path

_CONTAINS_CENTROID = geometry.contains_point("geom", "x", "y")


def block_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each census block's area and centroid, and whether it contains that centroid."""
    return with_centroid(read_table(spark, data_dir, "census_blocks")).selectExpr(
        "geoid",
        "greatest(area, 0D) AS area_sqft",
        "x AS centroid_x",
        "y AS centroid_y",
        f"IF(area > 0, {_CONTAINS_CENTROID}, NULL) AS inside",
    )


def district_interior_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an interior point for each community district.

    Uses the centroid unless it falls outside the district, as it can with concave shapes, holes or
    multipolygons. In that case, uses a point inside the largest polygon and sets ``moved``.
    """
    interior_point_expr = geometry.let_binding(
        "largest", geometry.largest_polygon("geom"), geometry.interior_point("largest")
    )
    return (
        with_centroid(read_table(spark, data_dir, "community_districts"))
        .filter("area > 0")
        .selectExpr("*", f"NOT {_CONTAINS_CENTROID} AS moved")
        .selectExpr(
            "*", f"explode(array(IF(moved, {interior_point_expr}, NULL))) AS anchor"
        )
        .selectExpr(
            "fid",
            "boro_cd",
            "x AS centroid_x",
            "y AS centroid_y",
            "moved",
            "IF(moved, anchor.x, x) AS point_x",
            "IF(moved, anchor.y, y) AS point_y",
        )
    )


def shape_measure_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 0.02
) -> DataFrame:
    """List features with empty geometry, or a missing or inaccurate declared length or area.

    A value is inaccurate if its relative error against the computed value exceeds ``tolerance``.
    """
    key_by_layer = dict.fromkeys(DISTRICT_CODE_COLUMNS, "fid") | {
        "census_blocks": "geoid"
    }
    layers = (
        read_table(spark, data_dir, layer).selectExpr(
            f"'{layer}' AS layer",
            f"CAST({key} AS string) AS feature",
            f"{metrics.nan_to_null('shape_leng')} AS shape_leng",
            f"{metrics.nan_to_null('shape_area')} AS shape_area",
            "geom",
        )
        for layer, key in key_by_layer.items()
    )
    measures_expr = geometry.let_binding(
        "measured",
        geometry.area("geom"),
        f"""struct(greatest(measured, 0D) AS area_sqft,
                   IF(measured > 0, {geometry.perimeter('geom')}, 0D) AS perimeter_ft)""",
    )
    finding_expr = f"""CASE WHEN area_sqft = 0 THEN 'blank'
        WHEN shape_leng IS NULL OR shape_area IS NULL THEN 'unstated'
        WHEN abs(shape_leng - perimeter_ft) > {float(tolerance)!r}D * perimeter_ft
            OR abs(shape_area - area_sqft) > {float(tolerance)!r}D * area_sqft THEN 'off' END"""
    return (
        reduce(DataFrame.union, layers)
        .selectExpr("*", f"inline(array({measures_expr}))")
        .selectExpr(
            "layer",
            "feature",
            f"{finding_expr} AS finding",
            "area_sqft",
            "perimeter_ft",
        )
        .filter("finding IS NOT NULL")
    )


def simplify_boundaries(
    spark: SparkSession, data_dir: str, tolerance_ft: float = 25.0
) -> DataFrame:
    """Simplify community district boundaries to within ``tolerance_ft`` for lightweight maps."""
    districts = non_empty_features(read_table(spark, data_dir, "community_districts"))
    return districts.withColumn(
        "simple_geom", simplify_geometry("geom", tolerance_ft)
    ).selectExpr(
        "fid",
        "boro_cd",
        f"{geometry.vertex_count('geom')} AS vertices_before",
        f"{geometry.vertex_count('simple_geom')} AS vertices_after",
        "simple_geom",
    )


def district_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of adjacent community districts and the length of their shared boundary."""
    pairs = find_adjacent_pairs(
        read_table(spark, data_dir, "community_districts"), "boro_cd"
    )
    return pairs.toDF("boro_cd_a", "boro_cd_b", "shared_edges", "shared_ft")


def read_blocks_with_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the census blocks and add the ``census_id`` of each block's tract."""
    blocks = read_table(spark, data_dir, "census_blocks")
    return blocks.selectExpr(
        "geoid", f"{codes.census_id('geoid')} AS census_id", "geom"
    )


def tract_dissolve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dissolve census blocks into the ``census_tracts`` layer, with each tract's measurements.

    Job access is published per tract, so this is the layer used to map it. Block numbers have four
    digits, so each tract is dissolved from at most 10,000 blocks.
    """
    blocks = read_blocks_with_tract(spark, data_dir)
    block_counts = aggregate(
        non_empty_features(blocks), ["census_id"], "count(*) AS blocks"
    )
    tracts = block_counts.join(
        prevent_broadcast(dissolve(blocks, ["census_id"])), "census_id", "left"
    )
    with_measures = tracts.selectExpr(
        "census_id",
        "blocks",
        "coalesce(array_size(geom), 0) AS polygons",
        f"{geometry.area('geom')} AS area_sqft",
        f"{geometry.perimeter('geom')} AS perimeter_ft",
        "geom",
    )
    output_dir = output_dir or new_temp_path(spark, "tract_dissolve")
    return write_table(with_measures, f"{output_dir}/census_tracts").drop("geom")


JOBS = (
    block_centroids,
    district_interior_points,
    shape_measure_audit,
    simplify_boundaries,
    district_adjacency,
    tract_dissolve,
)
