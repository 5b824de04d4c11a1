"""DuckDB SQL implementations of the adjacency graph jobs, using recursive CTEs."""

from headroom.plans.geometry_sql import adjacency_sql
from headroom.plans.schools_sql import SCHOOL_CAPACITY_EXTRACT
from headroom.plans.scorecard_sql import SCORED_DISTRICTS
from headroom.plans.shapes_sql import BLOCK_SHAPES
from headroom.plans.transit_sql import TRACT_JOBS, quantile_bin_sql

# Label each node with the smallest node in its connected component. Requires ``members`` and ``links``.
_REGION_CTES = """
    inner_links AS MATERIALIZED (
        SELECT a, b FROM links
        WHERE a IN (SELECT node FROM members) AND b IN (SELECT node FROM members)),
    reach AS (
        SELECT node, node AS origin FROM members
        UNION SELECT b, origin FROM reach JOIN inner_links ON a = node WHERE origin < b),
    regions AS (SELECT node, min(origin) AS region FROM reach GROUP BY node)"""

READY_DISTRICT_CLUSTERS = f"""
    WITH RECURSIVE members AS MATERIALIZED (
        SELECT boro_cd AS node, school_dist, school_capacity FROM ({SCORED_DISTRICTS})
        WHERE housing_ready_district = 'Yes'),
    links AS {adjacency_sql('community_districts', 'boro_cd')}, {_REGION_CTES}
    SELECT node AS boro_cd, region AS cluster_id,
        count(*) OVER (PARTITION BY region) AS cluster_districts, cluster_seats
    FROM regions JOIN (
        SELECT region, sum(school_capacity)::bigint AS cluster_seats
        FROM (SELECT DISTINCT region, school_dist, school_capacity
              FROM regions NATURAL JOIN members)
        GROUP BY region) USING (region)"""

TRANSIT_DESERT_REGIONS = f"""
    WITH RECURSIVE members AS MATERIALIZED (
        SELECT id AS node FROM {BLOCK_SHAPES} WHERE id[1:11]::bigint IN (
            SELECT census_id FROM {TRACT_JOBS} QUALIFY {quantile_bin_sql('trunc(jobs)', 3)} = 1)),
    links AS {adjacency_sql('census_blocks', 'geoid', 'geoid')}, {_REGION_CTES}
    SELECT node AS geoid, region AS region_id, count(*) OVER (PARTITION BY region) AS region_blocks,
        count(DISTINCT node[1:11]) OVER (PARTITION BY region) AS region_tracts
    FROM regions"""

HOPS_TO_SPARE_SEATS = f"""
    WITH RECURSIVE links AS MATERIALIZED {adjacency_sql('school_districts', 'school_dist')},
    reach(node, hops, source) USING KEY (node) AS (
        SELECT geo_dist, 0, geo_dist FROM ({SCHOOL_CAPACITY_EXTRACT}) WHERE school_capacity > 1000
        UNION ALL
        SELECT b, min(hops) + 1, min(source) FROM reach JOIN links ON a = node
        WHERE NOT EXISTS (FROM recurring.reach seen WHERE seen.node = b) GROUP BY b)
    SELECT DISTINCT school_dist, hops, source AS nearest_school_dist
    FROM school_districts LEFT JOIN reach ON node = school_dist WHERE school_dist IS NOT NULL"""
