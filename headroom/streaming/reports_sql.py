"""DuckDB reference queries for the expected output of the enrollment report streams."""

from headroom.plans.schools_sql import REPORTS_AFTER_CUTOFF, SEAT_SUMS
from headroom.plans.scorecard_sql import SCORED_DISTRICTS

STREAM_SCHOOL_CAPACITY = f"""
    SELECT geo_dist, count(*) AS reports, {SEAT_SUMS}
    FROM (SELECT DISTINCT * FROM ({REPORTS_AFTER_CUTOFF})) GROUP BY geo_dist"""

STREAM_MONTHLY_REPORTS = """
    SELECT date_trunc('month', data_as_of)::date AS report_month, geo_dist, count(*) AS deliveries,
        count(*) FILTER (received_at > data_as_of + INTERVAL 720 HOURS) AS late_deliveries,
        floor(max(epoch_us(received_at) - epoch_us(data_as_of)) / 86400e6)::bigint AS max_delay_days
    FROM enrollment_reports WHERE data_as_of IS NOT NULL GROUP BY ALL"""

STREAM_OVERCROWDING_CHANGES = """
    SELECT org_id, data_as_of, lag(data_as_of) OVER school AS previous_as_of,
        if(org_enroll > org_target_cap, 'crowded', 'relieved') AS event, org_enroll, org_target_cap
    FROM (FROM enrollment_reports
          WHERE data_as_of IS NOT NULL AND org_id + org_enroll + org_target_cap IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY org_id, data_as_of ORDER BY received_at DESC, report_id DESC) = 1)
    WINDOW school AS (PARTITION BY org_id ORDER BY data_as_of)
    QUALIFY event != lag(event) OVER school"""

STREAM_HOUSING_READY = f"""
    SELECT boro_cd, school_dist, census_id, school_capacity, job_access, rank_school_capacity,
        tertile_school_capacity, job_access_rating, school_enrollment_status, housing_ready_district
    FROM ({SCORED_DISTRICTS})"""
