"""DuckDB SQL reference implementations of the block-level jobs."""

from headroom.plans.geometry_sql import boundary_distances_sql, containing_districts_sql
from headroom.plans.schools_sql import SCHOOL_CAPACITY_EXTRACT
from headroom.plans.shapes_sql import BLOCK_SHAPES
from headroom.plans.transit_sql import TRACT_JOBS, rank_sql, rating_sql

_WITH_BLOCKS = f"WITH blocks AS MATERIALIZED {BLOCK_SHAPES}"
_IN_COMMUNITY = containing_districts_sql("blocks", "community_districts", "boro_cd")
_IN_SCHOOL = containing_districts_sql("blocks", "school_districts", "school_dist")

BLOCK_CROSSWALK = f"""
    {_WITH_BLOCKS}
    SELECT geoid, d.fid AS community_fid, boro_cd, s.fid AS school_fid, school_dist,
        c.fid AS council_fid, coun_dist
    FROM census_blocks
    LEFT JOIN {_IN_COMMUNITY} d ON d.point = geoid
    LEFT JOIN {_IN_SCHOOL} s ON s.point = geoid
    LEFT JOIN {containing_districts_sql('blocks', 'council_districts', 'coun_dist')} c ON c.point = geoid"""

NEAREST_SCHOOL_DISTRICT = f"""
    {_WITH_BLOCKS},
    uncovered AS MATERIALIZED (
        FROM blocks WHERE id NOT IN (SELECT point FROM {_IN_SCHOOL} WHERE school_dist IS NOT NULL))
    SELECT point AS geoid, min(fid) AS school_fid, arg_min(school_dist, fid) AS school_dist,
        min(distance) AS distance_ft
    FROM (SELECT point, fid, school_dist, distance
          FROM {boundary_distances_sql('uncovered', 'school_districts')} JOIN school_districts ON fid = feature
          WHERE school_dist IS NOT NULL
          QUALIFY distance <= min(distance) OVER (PARTITION BY point) + 0.001)
    GROUP BY point"""

SEATS_WITHIN_REACH = f"""
    {_WITH_BLOCKS},
    reached AS (
        SELECT point, school_dist FROM {_IN_SCHOOL}
        UNION SELECT point, school_dist
        FROM {boundary_distances_sql('blocks', 'school_districts', '2640')}
        JOIN school_districts ON fid = feature)
    SELECT id AS geoid, count(school_dist) AS school_districts,
        sum(school_capacity)::bigint AS spare_seats,
        first(school_dist ORDER BY school_capacity DESC, school_dist)
            FILTER (school_capacity IS NOT NULL) AS best_school_dist
    FROM blocks LEFT JOIN reached ON point = id
    LEFT JOIN ({SCHOOL_CAPACITY_EXTRACT}) ON geo_dist = school_dist
    GROUP BY id"""

BLOCK_READINESS = f"""
    {_WITH_BLOCKS}
    SELECT *, {rank_sql('job_access')} AS rank_job_access,
        {rank_sql('school_capacity')} AS rank_school_capacity,
        {rating_sql('job_access', 3)} AS job_access_rating,
        if(school_capacity > 1000 AND job_access_rating != 'Low', 'Yes', 'No') AS housing_ready
    FROM (SELECT geoid, school_dist, school_capacity, trunc(jobs)::int AS job_access
          FROM (SELECT point AS geoid, min(school_dist) AS school_dist
                FROM {_IN_SCHOOL} GROUP BY ALL)
          JOIN ({SCHOOL_CAPACITY_EXTRACT}) ON geo_dist = school_dist AND school_capacity IS NOT NULL
          JOIN {TRACT_JOBS} ON census_id = geoid[1:11]::bigint)"""

APPORTIONED_SCHOOL_CAPACITY = f"""
    {_WITH_BLOCKS},
    links AS (
        SELECT DISTINCT point, boro_cd, school_dist FROM {_IN_COMMUNITY} JOIN {_IN_SCHOOL}
            USING (point)
        WHERE boro_cd IS NOT NULL)
    SELECT boro_cd, count(DISTINCT point) AS blocks,
        count(DISTINCT school_dist) AS school_districts,
        sum(portion) AS spare_seats
    FROM (SELECT links.*, school_capacity * area / sum(area) OVER (PARTITION BY school_dist) portion
          FROM links JOIN blocks ON id = point
          JOIN ({SCHOOL_CAPACITY_EXTRACT}) ON geo_dist = school_dist
              AND school_capacity IS NOT NULL)
    GROUP BY boro_cd"""

AREA_WEIGHTED_JOB_ACCESS = f"""
    {_WITH_BLOCKS}
    SELECT boro_cd, count(*) AS blocks, count(jobs) AS blocks_with_jobs,
        sum(jobs * area) / sum(area) FILTER (jobs IS NOT NULL) AS mean_jobs,
        min(jobs) AS min_jobs, max(jobs) AS max_jobs
    FROM (SELECT DISTINCT point, boro_cd FROM {_IN_COMMUNITY} WHERE boro_cd IS NOT NULL)
    JOIN blocks ON id = point LEFT JOIN {TRACT_JOBS} ON census_id = id[1:11]::bigint
    GROUP BY boro_cd"""
