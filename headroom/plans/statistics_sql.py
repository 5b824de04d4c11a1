"""DuckDB SQL equivalents of the scorecard statistics jobs."""

from headroom.plans.scorecard_sql import DISTRICT_METRICS, SCORED_DISTRICTS

READY_VERSUS_BUILT = f"""
    WITH scored AS MATERIALIZED ({SCORED_DISTRICTS}),
    ready AS (SELECT units_15_24 AS v FROM scored WHERE housing_ready_district = 'Yes'),
    other AS (SELECT units_15_24 AS v FROM scored WHERE housing_ready_district = 'No'),
    r AS (SELECT count(*) n, avg(v) mean, median(v) middle, var_samp(v) spread FROM ready),
    o AS (SELECT count(*) n, avg(v) mean, median(v) middle, var_samp(v) spread FROM other)
    SELECT r.n AS n_ready, o.n AS n_other, r.mean AS mean_ready, o.mean AS mean_other,
        r.middle AS median_ready, o.middle AS median_other,
        (r.mean - o.mean) / nullif(sqrt(r.spread / r.n + o.spread / o.n), 0) AS welch_t,
        (SELECT avg((sign(ready.v - other.v) + 1) / 2) FROM ready, other) AS prob_ready_greater
    FROM r, o"""

METRIC_CORRELATIONS = f"""
    WITH pairs AS (
        SELECT scope,
            unnest(['job_access', 'job_access', 'school_capacity']) AS metric_a,
            unnest(['school_capacity', 'units_15_24', 'units_15_24']) AS metric_b,
            unnest([job_access, job_access, school_capacity]) AS a,
            unnest([school_capacity, units_15_24, units_15_24]) AS b
        FROM (SELECT *, unnest(['All', boro]) AS scope FROM ({DISTRICT_METRICS}))),
    ranked AS (
        SELECT *, a + b IS NOT NULL AS whole,
            (rank() OVER (peers ORDER BY a) + count(*) OVER (peers ORDER BY a)) / 2 AS rank_a,
            (rank() OVER (peers ORDER BY b) + count(*) OVER (peers ORDER BY b)) / 2 AS rank_b
        FROM pairs WINDOW peers AS (PARTITION BY scope, metric_a, metric_b, a + b IS NULL))
    SELECT scope, metric_a, metric_b, count(*) FILTER (whole) AS n,
        nullif(corr(a, b), 'nan'::double) AS pearson,
        nullif(corr(rank_a, rank_b) FILTER (whole), 'nan'::double) AS spearman
    FROM ranked GROUP BY ALL"""
