"""DuckDB SQL equivalents of the scorecard jobs."""

from headroom.plans.crosswalk_sql import DISTRICT_CROSSWALK
from headroom.plans.housing_sql import HOUSING_TOTALS
from headroom.plans.schools_sql import ENROLLMENT_STATUS, SCHOOL_CAPACITY_EXTRACT
from headroom.plans.transit_sql import (
    CLEANED_JOBS,
    quantile_bin_sql,
    rank_sql,
    rating_sql,
)

DISTRICT_NAMES = """
    coalesce(['Manhattan', 'Bronx', 'Brooklyn', 'Queens', 'Staten Island']
        [try_cast((boro_cd::varchar)[1] AS int)], 'Unknown') AS boro,
    boro || ' Community District ' || (boro_cd::varchar)[2:3] AS interpretable_district,
    (boro_cd::varchar)[2:3]::bigint AS boro_district_number"""

METRICS_AT_ALL_THRESHOLDS = f"""
    SELECT c.* EXCLUDE (fid), units_15_24, school_capacity, trunc(jobs)::int AS job_access,
        {DISTRICT_NAMES}, threshold
    FROM ({DISTRICT_CROSSWALK}) c
    JOIN ({HOUSING_TOTALS}) ON commntydst = boro_cd
    JOIN ({SCHOOL_CAPACITY_EXTRACT}) ON geo_dist = school_dist
    JOIN {CLEANED_JOBS} t ON t.census_id = c.census_id"""

DISTRICT_METRICS = f"""
    SELECT * EXCLUDE (threshold) FROM ({METRICS_AT_ALL_THRESHOLDS}) WHERE threshold = 45"""

# The scorecard without its first and last columns (the feature ID and the processing timestamp).
SCORED_DISTRICTS = f"""
    SELECT boro_cd, school_dist, coun_dist, geoid, census_tract, census_id,
        boro_cd AS commntydst, units_15_24, school_dist AS geo_dist, school_capacity,
        census_id AS transit_census_id, job_access, boro, interpretable_district,
        boro_district_number,
        {rank_sql('units_15_24')} AS rank_units_15_24,
        {rank_sql('job_access')} AS rank_job_access,
        {rank_sql('school_capacity')} AS rank_school_capacity,
        4 - {quantile_bin_sql('units_15_24', 3)} AS tertile_units_15_24,
        4 - {quantile_bin_sql('school_capacity', 3)} AS tertile_school_capacity,
        4 - {quantile_bin_sql('job_access', 3)} AS tertile_job_access,
        {rating_sql('job_access', 3)} AS job_access_rating,
        list_sum([tertile_units_15_24, tertile_school_capacity, tertile_job_access])::int
            AS tertile_sum,
        {ENROLLMENT_STATUS} AS school_enrollment_status,
        if(school_enrollment_status = 'Under enrolled' AND job_access_rating != 'Low', 'Yes', 'No')
            AS housing_ready_district,
        {rating_sql('job_access', 5)} AS job_access_rating5,
        housing_ready_district AS housing_ready_district2
    FROM ({DISTRICT_METRICS})"""

UNAMBIGUOUS_DISTRICTS = f"""
    SELECT boro_cd, units_15_24, school_capacity, job_access FROM ({DISTRICT_METRICS})
    QUALIFY count(*) OVER (PARTITION BY boro_cd) = 1 AND school_capacity + job_access IS NOT NULL"""

METRIC_POSITIONS = f"""
    SELECT boro_cd, rank() OVER (ORDER BY units_15_24) - 1 AS units,
        rank() OVER (ORDER BY school_capacity) - 1 AS seats,
        rank() OVER (ORDER BY job_access) - 1 AS jobs
    FROM ({UNAMBIGUOUS_DISTRICTS})"""
