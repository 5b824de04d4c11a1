"""DuckDB SQL equivalents of the transit jobs."""

CLEANED_JOBS = """(SELECT census_id, threshold,
    if(isnan(weighted_average_total_jobs), NULL, weighted_average_total_jobs) AS jobs
    FROM transit_access)"""

TRACT_JOBS = f"""(SELECT census_id, max(jobs) AS jobs FROM {CLEANED_JOBS}
    WHERE threshold = 45 AND census_id IS NOT NULL AND jobs IS NOT NULL GROUP BY census_id)"""


def rank_sql(column: str, partition: str = "") -> str:
    """Build a window expression for the descending rank of ``column``."""
    return f"if({column} IS NULL, NULL, rank() OVER ({partition} ORDER BY {column} DESC NULLS LAST))"


def quantile_bin_sql(column: str, bins: int, partition: str = "") -> str:
    """Build a window expression for the quantile bin of ``column``."""
    smaller_count = f"(rank() OVER ({partition} ORDER BY {column} NULLS LAST) - 1)"
    return f"""CASE WHEN {column} IS NULL THEN NULL WHEN {smaller_count} = 0 THEN 1
        ELSE ceil({smaller_count} * {bins} / (count({column}) OVER ({partition}) - 1))::int END"""


def rating_sql(column: str, bins: int, partition: str = "") -> str:
    """Build an expression for the tertile or quintile label of ``column``."""
    labels = "'Low', 'Medium', 'High'"
    labels = labels if bins == 3 else f"'Very Low', {labels}, 'Very High'"
    return f"[{labels}][{quantile_bin_sql(column, bins, partition)}]"


_PER_THRESHOLD = "PARTITION BY threshold"

JOB_ACCESS_SCORES = f"""
    SELECT *, {rank_sql('job_access', _PER_THRESHOLD)} AS rank_job_access,
        4 - {quantile_bin_sql('job_access', 3, _PER_THRESHOLD)} AS tertile_job_access,
        {rating_sql('job_access', 3, _PER_THRESHOLD)} AS job_access_rating,
        {rating_sql('job_access', 5, _PER_THRESHOLD)} AS job_access_rating5
    FROM (SELECT census_id, threshold, trunc(jobs)::int AS job_access FROM {CLEANED_JOBS})
    WHERE threshold IS NOT NULL"""

TRANSIT_ACCESS_CURVES = f"""
    WITH steps AS (
        SELECT census_id, threshold, max(jobs) AS figure, count(DISTINCT jobs) AS versions
        FROM {CLEANED_JOBS} WHERE census_id + threshold + jobs IS NOT NULL GROUP BY ALL)
    SELECT census_id, count(*) AS thresholds, count(*) FILTER (versions > 1) AS conflicts,
        max(figure) FILTER (threshold = 15) AS jobs_15,
            max(figure) FILTER (threshold = 30) AS jobs_30,
        max(figure) FILTER (threshold = 45) AS jobs_45,
            max(figure) FILTER (threshold = 60) AS jobs_60,
        count(*) FILTER (figure < earlier) AS falls,
        min(threshold) FILTER (figure >= 100000) AS minutes_to_100k
    FROM (SELECT *, lag(figure) OVER (PARTITION BY census_id ORDER BY threshold) earlier FROM steps)
    GROUP BY census_id"""
