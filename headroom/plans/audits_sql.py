"""DuckDB SQL reference implementations of the scorecard audits."""

from headroom.plans.crosswalk_sql import DISTRICT_CROSSWALK, IS_EXCLUDED
from headroom.plans.geometry_sql import shape_measures_sql
from headroom.plans.schools_sql import SCHOOL_CAPACITY_EXTRACT
from headroom.plans.scorecard_sql import (
    DISTRICT_METRICS,
    METRICS_AT_ALL_THRESHOLDS,
    SCORED_DISTRICTS,
)
from headroom.plans.transit_sql import quantile_bin_sql


def quantile_edges_sql(values_query: str, group_by: str) -> str:
    """Return SQL for the tertile and quintile edges of ``value``, by indexing a sorted list."""
    return f"""
        SELECT {group_by}, q, edge_no::int AS edge_no, n, scaled / q AS edge,
            coalesce(scaled = lag(scaled) OVER (PARTITION BY {group_by}, q ORDER BY edge_no), false)
                AS repeated
        FROM (SELECT {group_by}, q, edge_no, n, (n - 1) * edge_no AS cut,
                  v[cut // q + 1] * (q - cut % q) + coalesce(v[cut // q + 2], 0) * (cut % q)
                      AS scaled
              FROM (SELECT {group_by}, list(value::bigint ORDER BY value) AS v, count(*) AS n
                    FROM ({values_query}) WHERE value IS NOT NULL GROUP BY ALL),
                  (SELECT q, unnest(range(q + 1)) AS edge_no FROM (VALUES (3), (5)) t(q)))"""


METRIC_QUANTILE_EDGES = quantile_edges_sql(
    f"""SELECT unnest(['units_15_24', 'school_capacity', 'job_access']) AS metric,
        unnest([units_15_24, school_capacity, job_access]) AS value FROM ({DISTRICT_METRICS})""",
    "metric",
)

SCORECARD_DROP_REASONS = f"""
    WITH crosswalk AS MATERIALIZED ({DISTRICT_CROSSWALK})
    SELECT boro_cd, coalesce(placed, 0) AS crosswalk_rows, coalesce(scored, 0) AS scorecard_rows,
        CASE WHEN scored > 0 THEN 'kept'
            WHEN {IS_EXCLUDED} THEN 'excluded'
            WHEN solid = 0 THEN 'no_centroid'
            WHEN NOT EXISTS (FROM housing_units WHERE commntydst = d.boro_cd) THEN 'no_housing'
            WHEN in_school = 0 THEN 'no_school_district'
            WHEN NOT EXISTS (FROM crosswalk c JOIN ({SCHOOL_CAPACITY_EXTRACT})
                ON geo_dist = school_dist WHERE c.boro_cd = d.boro_cd) THEN 'no_school_reports'
            WHEN in_block = 0 THEN 'no_block' ELSE 'no_transit' END AS reason
    FROM (SELECT boro_cd, count(id) AS solid
          FROM community_districts LEFT JOIN {shape_measures_sql('community_districts')} ON id = fid
          WHERE boro_cd IS NOT NULL GROUP BY ALL) d
    LEFT JOIN (SELECT boro_cd, count(*) placed, count(school_dist) in_school, count(geoid) in_block
               FROM crosswalk GROUP BY ALL) USING (boro_cd)
    LEFT JOIN (SELECT boro_cd, count(*) scored FROM ({DISTRICT_METRICS}) GROUP BY ALL)
        USING (boro_cd)
"""

JOIN_KEY_AUDIT = f"""
    WITH placed AS (
        SELECT unnest(['housing', 'school', 'transit']) AS join_name,
            unnest([boro_cd, school_dist, census_id]) AS key_value FROM ({DISTRICT_CROSSWALK})),
    offered AS (
        SELECT 'housing' AS join_name, commntydst AS key_value FROM housing_units
        UNION ALL SELECT 'school', geo_dist FROM ({SCHOOL_CAPACITY_EXTRACT})
        UNION ALL SELECT 'transit', census_id FROM transit_access WHERE threshold = 45)
    SELECT join_name, key_value, coalesce(c, 0) AS crosswalk_rows, coalesce(m, 0) AS metric_rows,
        CASE WHEN m IS NULL THEN 'no_metric' WHEN c IS NULL THEN 'unused'
            WHEN m > 1 THEN 'multiplies' END AS finding
    FROM (SELECT *, count(*) AS c FROM placed GROUP BY ALL)
    FULL JOIN (SELECT *, count(*) AS m FROM offered GROUP BY ALL) USING (join_name, key_value)
    WHERE key_value IS NOT NULL AND finding IS NOT NULL"""

HOUSING_READY_FIVE_LEVEL = f"""
    SELECT boro_cd, school_capacity, job_access, job_access_rating5, housing_ready_district,
        if(school_capacity > 1000 AND job_access_rating5 NOT LIKE '%Low', 'Yes', 'No')
            AS housing_ready_five,
        housing_ready_five != housing_ready_district AS changed
    FROM ({SCORED_DISTRICTS})"""

READINESS_SENSITIVITY = f"""
    SELECT boro_cd, count(*)::int AS scenarios, count(*) FILTER (ready)::int AS ready_scenarios,
        bool_or(ready AND threshold = 45 AND margin = 1000) AS ready_by_default,
        CASE ready_scenarios WHEN 0 THEN 'never' WHEN scenarios THEN 'always' ELSE 'sometimes' END
            AS verdict
    FROM (SELECT boro_cd, threshold, margin,
              count(*) FILTER (school_capacity > margin AND bin > 1) > 0 AS ready
          FROM (SELECT *, {quantile_bin_sql('job_access', 3, 'PARTITION BY threshold')} AS bin
                FROM ({METRICS_AT_ALL_THRESHOLDS}) WHERE threshold IN (15, 30, 45, 60)),
              (VALUES (0), (500), (1000), (2000)) t(margin)
          GROUP BY ALL)
    GROUP BY boro_cd"""
