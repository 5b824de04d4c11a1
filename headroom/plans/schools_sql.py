"""DuckDB SQL equivalents of the school jobs."""

REPORTS_AFTER_CUTOFF = "SELECT * FROM enrollment_reports WHERE data_as_of > TIMESTAMP '2023-01-02 13:15:57'"

ENROLLMENT_STATUS = """CASE WHEN school_capacity BETWEEN -1000000 AND 1000 THEN 'Over enrolled'
    WHEN school_capacity > 1000 THEN 'Under enrolled' ELSE 'Default' END"""

SEAT_SUMS = """sum(org_enroll)::bigint AS org_enroll, sum(org_target_cap)::bigint AS org_target_cap,
    (sum(org_target_cap) - sum(org_enroll))::bigint AS school_capacity"""

_ORDER_BY_LATEST = "ORDER BY data_as_of DESC, received_at DESC, report_id DESC"

_COMPLETE_REPORTS = """(SELECT * FROM enrollment_reports
    WHERE data_as_of IS NOT NULL AND org_id + geo_dist + org_enroll + org_target_cap IS NOT NULL)"""

SCHOOL_CAPACITY_EXTRACT = (
    f"SELECT geo_dist, {SEAT_SUMS} FROM ({REPORTS_AFTER_CUTOFF}) GROUP BY geo_dist"
)

LATEST_REPORT_CAPACITY = f"""
    SELECT *, {ENROLLMENT_STATUS} AS school_enrollment_status
    FROM (SELECT geo_dist, count(*) AS schools, {SEAT_SUMS}
          FROM (SELECT * FROM ({REPORTS_AFTER_CUTOFF}) WHERE org_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY org_id {_ORDER_BY_LATEST}) = 1)
          GROUP BY geo_dist)"""

BUILDING_CAPACITY = f"""
    SELECT geo_dist, count(*) AS buildings, count(*) FILTER (tenants > 1) AS shared_buildings,
        count(*) FILTER (bldg_enroll > target_bldg_cap) AS overfull_buildings,
        sum(bldg_enroll)::bigint AS bldg_enroll, sum(target_bldg_cap)::bigint AS target_bldg_cap,
        sum(bldg_enroll) / sum(target_bldg_cap) AS utilization
    FROM (SELECT *, count(DISTINCT org_id) OVER (PARTITION BY bldg_id, data_as_of) AS tenants
          FROM ({REPORTS_AFTER_CUTOFF})
          WHERE bldg_id IS NOT NULL AND bldg_enroll IS NOT NULL AND target_bldg_cap > 0
          QUALIFY row_number() OVER (PARTITION BY bldg_id {_ORDER_BY_LATEST}) = 1)
    GROUP BY geo_dist"""

CAPACITY_TREND = f"""
    WITH years AS (
        SELECT geo_dist, year(data_as_of)::int AS report_year, count(*) AS schools,
            sum(org_target_cap - org_enroll)::bigint AS spare_seats
        FROM (SELECT * FROM {_COMPLETE_REPORTS}
              QUALIFY row_number() OVER (PARTITION BY org_id, year(data_as_of) {_ORDER_BY_LATEST}) = 1)
        GROUP BY ALL)
    SELECT y.*, y.spare_seats - b.spare_seats AS seat_change,
        rank() OVER (PARTITION BY y.report_year ORDER BY y.spare_seats DESC) AS rank_in_year
    FROM years y LEFT JOIN years b ON b.geo_dist = y.geo_dist
        AND b.report_year = y.report_year - 1"""

ENROLLMENT_FORECAST = f"""
    WITH days AS (
        SELECT *, data_as_of::date - DATE '2027-10-01' AS t FROM {_COMPLETE_REPORTS}
        QUALIFY row_number() OVER (PARTITION BY org_id, data_as_of::date {_ORDER_BY_LATEST}) = 1),
    schools AS (
        SELECT arg_max(geo_dist, t) AS geo_dist, arg_max(org_target_cap, t) AS seats,
            greatest(0, if(count(*) < 3, arg_max(org_enroll, t),
                avg(org_enroll) - avg(t) * covar_pop(org_enroll, t) / var_pop(t))) AS projected
        FROM days GROUP BY org_id HAVING year(max(data_as_of)) >= 2024)
    SELECT geo_dist, count(*) AS schools, sum(seats)::bigint AS seats,
        sum(projected) AS projected_enroll, sum(seats) - sum(projected) AS projected_spare
    FROM schools GROUP BY geo_dist"""

ENROLLMENT_UPSERT = f"""
    SELECT org_id, data_as_of, report_id, geo_dist, org_name, org_enroll, org_target_cap,
        received_at
    FROM enrollment_reports WHERE org_id IS NOT NULL AND data_as_of IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY org_id, data_as_of {_ORDER_BY_LATEST}) = 1"""

EXACT_REPORTING_COVERAGE = """
    SELECT geo_dist, year(data_as_of)::int AS report_year, count(*) AS deliveries,
        count(DISTINCT org_id) AS schools, count(DISTINCT bldg_id) AS buildings
    FROM enrollment_reports WHERE geo_dist IS NOT NULL AND data_as_of IS NOT NULL
    GROUP BY GROUPING SETS ((geo_dist, report_year), (geo_dist))"""
