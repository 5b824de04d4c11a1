"""The crosswalk in DuckDB SQL."""

from headroom.plans.geometry_sql import (
    containing_districts_sql,
    point_in_polygon_sql,
    shape_measures_sql,
)

# Matches the district codes of parks, airports and cemeteries.
IS_EXCLUDED = """coalesce(left(boro_cd::varchar, 3) IN (
    '164', '226', '227', '228', '355', '356', '480', '481', '482', '483', '484', '595'), false)"""


def placements_sql(districts: str) -> str:
    """Left join each district to the features containing its centroid in the three base layers."""
    return f"""
        WITH centres AS MATERIALIZED {shape_measures_sql(districts)}
        SELECT d.fid, boro_cd, school_dist, coun_dist, b.feature AS geoid
        FROM {districts} d
        LEFT JOIN {containing_districts_sql('centres', 'school_districts', 'school_dist')} s ON s.point = d.fid
        LEFT JOIN {containing_districts_sql('centres', 'council_districts', 'coun_dist')} c ON c.point = d.fid
        LEFT JOIN {point_in_polygon_sql('centres', 'census_blocks', 'geoid')} b ON b.point = d.fid"""


def placements_with_features_sql(districts: str) -> str:
    """Join each centroid match to every district feature with the same ``boro_cd``."""
    return f"""
        SELECT coalesce(d.fid, p.fid) AS fid, p.* EXCLUDE (fid)
        FROM ({placements_sql(districts)}) p LEFT JOIN {districts} d ON d.boro_cd = p.boro_cd"""


def crosswalk_sql(districts: str) -> str:
    """The crosswalk of a layer of community districts."""
    return f"""
        SELECT *, geoid[6:11] AS census_tract, geoid[1:11]::bigint AS census_id
        FROM ({placements_with_features_sql(districts)}) WHERE NOT {IS_EXCLUDED}"""


DISTRICT_CROSSWALK = crosswalk_sql("community_districts")
