"""DuckDB SQL implementations of the polygon overlay jobs."""

from headroom.plans.crosswalk_sql import IS_EXCLUDED
from headroom.plans.geometry_sql import (
    point_in_polygon_sql,
    overlaps_sql,
    shape_measures_sql,
)
from headroom.plans.housing_sql import DISTRICT_UNITS
from headroom.sources.tables import DISTRICT_CODE_COLUMNS

DISTRICT_SCHOOL_OVERLAY = f"""
    SELECT a AS community_fid, b AS school_fid, boro_cd, school_dist, overlap AS overlap_sqft,
        overlap / area_a AS community_share, overlap / area_b AS school_share
    FROM {overlaps_sql('community_districts', 'school_districts')}
    JOIN community_districts c ON c.fid = a JOIN school_districts s ON s.fid = b"""

LARGEST_OVERLAP_CROSSWALK = f"""
    WITH tied AS (
        SELECT *, count(*) OVER district AS pairs FROM ({DISTRICT_SCHOOL_OVERLAY})
        WINDOW district AS (PARTITION BY community_fid)
        QUALIFY max(overlap_sqft) OVER district - overlap_sqft <= 1),
    chosen AS (FROM tied QUALIFY school_fid = min(school_fid) OVER (PARTITION BY community_fid))
    SELECT fid, d.boro_cd, school_fid, school_dist, community_share, coalesce(pairs, 0) candidates,
        CASE WHEN pairs > 0 THEN feature IS NOT NULL END AS agrees
    FROM (FROM community_districts WHERE NOT {IS_EXCLUDED}) d
    LEFT JOIN chosen ON community_fid = fid
    LEFT JOIN {point_in_polygon_sql(shape_measures_sql('community_districts'), 'school_districts')}
        ON point = fid AND feature = school_fid"""

LAYER_OVERLAPS = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, a AS fid_a, b AS fid_b, l.{code_column} AS code_a, r.{code_column} AS code_b,
        overlap AS overlap_sqft, overlap / least(area_a, area_b) AS share_of_smaller
    FROM {overlaps_sql(layer, layer)} JOIN {layer} l ON l.fid = a JOIN {layer} r ON r.fid = b"""
    for layer, code_column in DISTRICT_CODE_COLUMNS.items()
)

COUNCIL_HOUSING_UNITS = f"""
    WITH districts AS (
        SELECT fid, boro_cd, units_15_24 / sum(area) OVER (PARTITION BY boro_cd) AS density
        FROM community_districts JOIN {shape_measures_sql('community_districts')} ON id = fid
        JOIN {DISTRICT_UNITS} USING (boro_cd))
    SELECT b AS council_fid, coun_dist, count(DISTINCT boro_cd) AS districts,
        sum(density * overlap) AS units_15_24
    FROM {overlaps_sql('community_districts', 'council_districts')}
    JOIN districts d ON d.fid = a JOIN council_districts c ON c.fid = b
    WHERE coun_dist IS NOT NULL GROUP BY ALL"""
