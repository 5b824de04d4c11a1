"""DuckDB SQL implementations of the housing jobs."""

from headroom.plans.geometry_sql import adjacency_sql

HOUSING_TOTALS = """
    SELECT commntydst, list_sum([0, comp2015, comp2016, comp2017, comp2018, comp2019,
        comp2020, comp2021, comp2022, comp2023, comp2024])::bigint AS units_15_24
    FROM housing_units"""

DISTRICT_UNITS = f"""(SELECT commntydst AS boro_cd, max(units_15_24) AS units_15_24
    FROM ({HOUSING_TOTALS}) GROUP BY commntydst)"""

HOUSING_YEARLY_SERIES = """
    WITH series AS (
        SELECT commntydst, label[5:]::int AS comp_year, coalesce(max(figure), 0) AS units
        FROM housing_units UNPIVOT INCLUDE NULLS (figure FOR label IN (COLUMNS('^comp[0-9]{4}$')))
        WHERE commntydst IS NOT NULL GROUP BY ALL)
    SELECT *, (sum(units) OVER years)::bigint AS running_units,
        (units + lag(units) OVER years + lag(units, 2) OVER years) / 3 AS mean_3_years,
        rank() OVER (PARTITION BY comp_year ORDER BY units DESC) AS rank_in_year
    FROM series WINDOW years AS (PARTITION BY commntydst ORDER BY comp_year)"""

HOUSING_HOT_SPOTS = f"""
    WITH scored AS (
        SELECT *, coalesce((units_15_24 - avg(units_15_24) OVER ())
            / nullif(stddev_pop(units_15_24) OVER (), 0), 0) AS z
        FROM {DISTRICT_UNITS} WHERE boro_cd IN (SELECT boro_cd FROM community_districts))
    SELECT *, z * neighbour_z AS local_moran, CASE WHEN neighbours > 0
        THEN if(z > 0, 'high-', 'low-') || if(neighbour_z > 0, 'high', 'low') END AS quadrant
    FROM (SELECT s.*, count(n.z) AS neighbours, avg(n.z) AS neighbour_z
          FROM scored s LEFT JOIN {adjacency_sql('community_districts', 'boro_cd')} ON a = s.boro_cd
          LEFT JOIN scored n ON b = n.boro_cd GROUP BY ALL)"""
