"""DuckDB SQL equivalents of the geometry measurement jobs."""

from headroom.plans.geometry_sql import (
    adjacency_sql,
    point_in_polygon_sql,
    shape_measures_sql,
)

BLOCK_SHAPES = shape_measures_sql("census_blocks", "geoid")

BLOCK_CENTROIDS = f"""
    WITH blocks AS MATERIALIZED {BLOCK_SHAPES}
    SELECT geoid, coalesce(area, 0) AS area_sqft, x AS centroid_x, y AS centroid_y,
        CASE WHEN area > 0 THEN feature IS NOT NULL END AS inside
    FROM census_blocks LEFT JOIN blocks ON id = geoid
    LEFT JOIN {point_in_polygon_sql('blocks', 'census_blocks', 'geoid')} ON point = geoid AND feature = geoid"""

SHAPE_MEASURE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, {key}::varchar AS feature,
        CASE WHEN area IS NULL THEN 'blank'
            WHEN coalesce(isnan(shape_leng + shape_area), true) THEN 'unstated'
            WHEN abs(shape_leng - perimeter) > perimeter * 0.02
                OR abs(shape_area - area) > area * 0.02 THEN 'off' END AS finding,
        coalesce(area, 0) AS area_sqft, coalesce(perimeter, 0) AS perimeter_ft
    FROM {layer} LEFT JOIN {shape_measures_sql(layer, key)} ON id = {key} WHERE finding IS NOT NULL"""
    for layer, key in [
        ("community_districts", "fid"),
        ("school_districts", "fid"),
        ("council_districts", "fid"),
        ("census_blocks", "geoid"),
    ]
)

DISTRICT_ADJACENCY = f"""
    SELECT a AS boro_cd_a, b AS boro_cd_b, shared_edges, shared_ft
    FROM {adjacency_sql('community_districts', 'boro_cd')} WHERE a < b"""
