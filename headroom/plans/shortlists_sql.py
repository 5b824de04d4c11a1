"""DuckDB SQL equivalents of the rollups and shortlists, comparing all pairs where simplest."""

from headroom.plans.scorecard_sql import (
    DISTRICT_METRICS,
    METRIC_POSITIONS,
    SCORED_DISTRICTS,
)

BOROUGH_COUNCIL_ROLLUP = f"""
    SELECT ['council', 'boro', NULL, 'total'][grouping(boro, coun_dist) + 1] AS grain, boro,
        coun_dist,
        count(*) AS scorecard_rows, count(DISTINCT boro_cd) AS districts,
        count(DISTINCT boro_cd) FILTER (housing_ready_district = 'Yes') AS ready_districts,
        list_sum([pair[2] FOR pair IN list(DISTINCT [boro_cd, most])])::bigint AS units_15_24,
        list_sum([pair[2] FOR pair IN list(DISTINCT [school_dist, school_capacity])])::bigint
            AS school_capacity,
        avg(job_access) AS mean_job_access
    FROM (SELECT *, max(units_15_24) OVER (PARTITION BY boro_cd) AS most FROM ({SCORED_DISTRICTS}))
    GROUP BY ROLLUP (boro, coun_dist) HAVING count(*) > 0"""

UNDERBUILT_READY_DISTRICTS = f"""
    SELECT boro, (row_number() OVER (PARTITION BY boro ORDER BY overall))::int AS place, boro_cd,
        interpretable_district, units_15_24, job_access, school_capacity
    FROM (SELECT *
          FROM (SELECT *, row_number() OVER (
                    ORDER BY units_15_24, job_access DESC, school_capacity DESC, boro_cd) AS overall
                FROM ({SCORED_DISTRICTS}) WHERE housing_ready_district = 'Yes')
          QUALIFY overall = min(overall) OVER (PARTITION BY boro_cd))
    QUALIFY place <= 10"""

READINESS_PARETO_FRONT = f"""
    WITH candidates AS MATERIALIZED (
        SELECT DISTINCT boro_cd, units_15_24, school_capacity, job_access FROM ({DISTRICT_METRICS})
        WHERE school_capacity + job_access IS NOT NULL)
    SELECT * FROM candidates c WHERE NOT EXISTS (
        FROM candidates r
        WHERE r.units_15_24 <= c.units_15_24 AND r.school_capacity >= c.school_capacity
            AND r.job_access >= c.job_access AND (r.units_15_24 < c.units_15_24
                OR r.school_capacity > c.school_capacity OR r.job_access > c.job_access))"""

SIMILAR_DISTRICTS = f"""
    WITH positions AS MATERIALIZED ({METRIC_POSITIONS})
    SELECT boro_cd,
        (row_number() OVER (PARTITION BY boro_cd ORDER BY squared_distance, peer_boro_cd))::int
            AS place,
        peer_boro_cd, squared_distance
    FROM (SELECT d.boro_cd, p.boro_cd AS peer_boro_cd,
              ((d.units - p.units) ^ 2 + (d.seats - p.seats) ^ 2 + (d.jobs - p.jobs) ^ 2)::bigint
                  AS squared_distance
          FROM positions d JOIN positions p ON d.boro_cd != p.boro_cd)
    QUALIFY place <= 5"""
