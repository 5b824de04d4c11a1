"""DuckDB SQL reference queries for the expected contents of the exports when read back."""

from headroom.plans.geometry_sql import shape_measures_sql
from headroom.plans.scorecard_sql import SCORED_DISTRICTS

BLOCK_GEOJSON_EXPORT = """
    SELECT geoid, ct2020, boro_name, shape_area,
        CASE WHEN len(geom) = 1 THEN 'Polygon' WHEN len(geom) > 1 THEN 'MultiPolygon' END
            AS geometry_type,
        coalesce(len(points), 0)::int AS vertices,
        list_min([p[1] FOR p IN points]) AS min_x, list_min([p[2] FOR p IN points]) AS min_y,
        list_max([p[1] FOR p IN points]) AS max_x, list_max([p[2] FOR p IN points]) AS max_y
    FROM (SELECT *, flatten(flatten(geom)) AS points FROM census_blocks)"""

REPORT_CSV_EXPORT = """
    SELECT * REPLACE (nullif(org_name, '') AS org_name, nullif(remarks, '') AS remarks)
    FROM enrollment_reports"""

SCORECARD_MAP_EXPORT = f"""
    SELECT fid::varchar AS id, boro_cd, max(units_15_24) AS units_15_24,
        max(school_capacity) AS school_capacity, max(job_access) AS job_access,
        max(housing_ready_district) AS housing_ready
    FROM community_districts LEFT JOIN ({SCORED_DISTRICTS}) USING (boro_cd)
    WHERE fid IN (SELECT id FROM {shape_measures_sql('community_districts')}) GROUP BY fid, boro_cd"""
