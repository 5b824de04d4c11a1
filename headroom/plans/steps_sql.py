"""DuckDB SQL equivalents of the intermediate step jobs."""

from headroom.plans.audits_sql import quantile_edges_sql
from headroom.plans.crosswalk_sql import (
    DISTRICT_CROSSWALK,
    IS_EXCLUDED,
    placements_sql,
    placements_with_features_sql,
)
from headroom.plans.geometry_sql import containing_districts_sql, shape_measures_sql
from headroom.plans.housing_sql import HOUSING_TOTALS
from headroom.plans.schools_sql import (
    REPORTS_AFTER_CUTOFF,
    ENROLLMENT_STATUS,
    SCHOOL_CAPACITY_EXTRACT,
)
from headroom.plans.scorecard_sql import DISTRICT_NAMES, SCORED_DISTRICTS
from headroom.plans.transit_sql import CLEANED_JOBS

_DISTRICT_SHAPES = shape_measures_sql("community_districts")
_VERTEX_COUNT_EXPR = "coalesce(len(flatten(flatten(geom))), 0)::int AS vertices"
_NAMED_DISTRICTS = f"(SELECT fid, boro_cd, {DISTRICT_NAMES} FROM community_districts)"
_FROM_SCORED = f"FROM ({SCORED_DISTRICTS})"
_METRIC_COLUMNS = "boro_cd, units_15_24, school_capacity, job_access"

INHABITED_DISTRICTS = (
    f"SELECT fid, boro_cd FROM community_districts WHERE NOT {IS_EXCLUDED}"
)

DISTRICT_CENTROIDS = f"""
    SELECT fid, boro_cd, coalesce(area, 0) AS area, x, y
    FROM community_districts LEFT JOIN {_DISTRICT_SHAPES} ON id = fid"""

SCHOOL_PLACEMENTS = f"""
    SELECT d.fid, boro_cd, school_dist FROM community_districts d
    LEFT JOIN {containing_districts_sql(_DISTRICT_SHAPES, 'school_districts', 'school_dist')} ON point = d.fid"""

LAYER_PLACEMENTS = placements_sql("community_districts")

PLACEMENTS_ON_POLYGONS = f"""
    SELECT r.*, {_VERTEX_COUNT_EXPR}
    FROM ({placements_with_features_sql('community_districts')}) r JOIN community_districts USING (fid)"""

BLOCK_TRACTS = "SELECT geoid, geoid[6:11] AS census_tract FROM census_blocks"

BLOCK_CENSUS_IDS = "SELECT geoid, geoid[1:11]::bigint AS census_id FROM census_blocks"

CROSSWALK_COLUMNS = f"SELECT * EXCLUDE (fid) FROM ({DISTRICT_CROSSWALK})"

CROSSWALK_PROPERTIES = f"""
    FROM ({DISTRICT_CROSSWALK}) t(id, BoroCD, SchoolDist, CounDist, GEOID, CensusTract, CensusID)"""

DISTRICT_GEOJSON_EXPORT = f"""
    SELECT fid::varchar AS id, boro_cd, {_VERTEX_COUNT_EXPR}, coalesce(area, 0) AS area_sqft
    FROM community_districts LEFT JOIN {_DISTRICT_SHAPES} s ON s.id = fid"""

HOUSING_CSV_EXPORT = "SELECT * FROM housing_units"

RECENT_REPORTS = f"""
    SELECT report_id, geo_dist, org_id, org_enroll, org_target_cap, data_as_of
    FROM ({REPORTS_AFTER_CUTOFF})"""

ENROLLMENT_TOTALS = (
    f"SELECT geo_dist, org_enroll, org_target_cap FROM ({SCHOOL_CAPACITY_EXTRACT})"
)

SPARE_SEAT_TOTALS = f"SELECT geo_dist, school_capacity FROM ({SCHOOL_CAPACITY_EXTRACT})"

ENROLLMENT_STATUSES = f"""
    SELECT *, {ENROLLMENT_STATUS} AS school_enrollment_status FROM ({SPARE_SEAT_TOTALS})"""

SCORED_TRANSIT_ROWS = f"FROM {CLEANED_JOBS} WHERE threshold = 45"

WHOLE_JOB_COUNTS = (
    f"SELECT census_id, threshold, trunc(jobs)::int AS job_access FROM {CLEANED_JOBS}"
)

CROSSWALK_WITH_HOUSING = f"""
    FROM ({CROSSWALK_COLUMNS}) JOIN ({HOUSING_TOTALS}) ON commntydst = boro_cd"""

CROSSWALK_WITH_SEATS = f"""
    FROM ({CROSSWALK_COLUMNS}) JOIN ({SPARE_SEAT_TOTALS}) ON geo_dist = school_dist"""

CROSSWALK_WITH_JOBS = f"""
    SELECT c.*, t.census_id AS transit_census_id, job_access FROM ({CROSSWALK_COLUMNS}) c
    JOIN ({WHOLE_JOB_COUNTS}) t ON t.census_id = c.census_id AND threshold = 45"""

DISTRICT_BOROUGHS = f"SELECT fid, boro_cd, boro FROM {_NAMED_DISTRICTS}"

DISTRICT_LABELS = f"SELECT fid, boro_cd, interpretable_district FROM {_NAMED_DISTRICTS}"

DISTRICT_NUMBERS = f"SELECT fid, boro_cd, boro_district_number FROM {_NAMED_DISTRICTS}"

JOB_ACCESS_EDGES = quantile_edges_sql(
    f"SELECT threshold, job_access AS value FROM ({WHOLE_JOB_COUNTS}) WHERE threshold IS NOT NULL",
    "threshold",
)

METRIC_RANKS = f"""
    SELECT {_METRIC_COLUMNS}, rank_units_15_24, rank_school_capacity, rank_job_access {_FROM_SCORED}"""

METRIC_TERTILES = f"""
    SELECT {_METRIC_COLUMNS}, tertile_units_15_24, tertile_school_capacity, tertile_job_access {_FROM_SCORED}"""

TERTILE_SUMS = f"SELECT boro_cd, tertile_sum {_FROM_SCORED}"

THREE_LEVEL_RATINGS = f"SELECT boro_cd, job_access, job_access_rating {_FROM_SCORED}"

FIVE_LEVEL_RATINGS = f"SELECT boro_cd, job_access, job_access_rating5 {_FROM_SCORED}"

FIRST_VERDICTS = f"""
    SELECT boro_cd, school_enrollment_status, job_access_rating, housing_ready_district {_FROM_SCORED}"""

SECOND_VERDICTS = f"""
    SELECT boro_cd, school_enrollment_status, job_access_rating, job_access_rating5,
        housing_ready_district2 {_FROM_SCORED}"""
