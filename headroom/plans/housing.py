"""Time series and spatial clustering of completed housing units per community district."""

from pyspark.sql import DataFrame, SparkSession

from headroom import rules
from headroom.functions import metrics, scores
from headroom.operators.adjacency import find_adjacent_pairs, to_bidirectional_edges
from headroom.operators.keyed import aggregate
from headroom.operators.ranking import with_rank_stats
from headroom.sources.tables import read_table
from headroom.workspace import materialize


def _read_housing_with_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_units").filter("commntydst IS NOT NULL")


def get_district_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``units_15_24`` per ``boro_cd``, taking the maximum across duplicate rows."""
    housing = _read_housing_with_district(spark, data_dir).withColumnRenamed(
        "commntydst", "boro_cd"
    )
    return aggregate(
        housing, ["boro_cd"], f"max({metrics.units_added()}) AS units_15_24"
    )


def get_yearly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ``commntydst`` with the maximum of each ``comp<year>``, or 0 if null."""
    agg_exprs = (
        f"coalesce(max(comp{year}), 0) AS comp{year}" for year in rules.RECORDED_YEARS
    )
    return aggregate(
        _read_housing_with_district(spark, data_dir), ["commntydst"], *agg_exprs
    )


def housing_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the housing table into a yearly series with running totals, moving averages and ranks.

    Totals and averages are computed within each wide row, so only the rank needs a shuffle.
    """
    first_year = rules.RECORDED_YEARS[0]

    def build_year_struct(year: int) -> str:
        window_years = range(year - 2, year + 1)
        moving_avg = (
            f"{metrics.units_added(window_years)} / 3"
            if window_years[0] >= first_year
            else "double(NULL)"
        )
        running_total = metrics.units_added(range(first_year, year + 1))
        return f"""struct({year} AS comp_year, comp{year} AS units,
            {running_total} AS running_units, {moving_avg} AS mean_3_years)"""

    series = get_yearly_units(spark, data_dir).selectExpr(
        "commntydst",
        f"inline(array({', '.join(map(build_year_struct, rules.RECORDED_YEARS))}))",
    )
    return with_rank_stats(series, ["units"], by=["comp_year"]).selectExpr(
        *series.columns, f"{scores.rank('units_standing')} AS rank_in_year"
    )


def housing_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of high and low housing completions using each district's local Moran's I.

    'high-high' means that both the district and its neighbours' average are above the mean;
    'high-low' marks a spatial outlier.
    """
    districts = read_table(spark, data_dir, "community_districts")
    units = materialize(
        get_district_units(spark, data_dir).join(districts, "boro_cd", "left_semi")
    )
    mean, stddev = units.selectExpr(
        "avg(units_15_24)",
        "IF(min(units_15_24) < max(units_15_24), stddev_pop(units_15_24), 0D)",
    ).first()
    z_score_expr = f"(units_15_24 - {mean!r}D) / {stddev!r}D" if stddev else "0D"
    scored = units.selectExpr("*", f"{z_score_expr} AS z")
    neighbour_units = to_bidirectional_edges(
        find_adjacent_pairs(districts, "boro_cd")
    ).join(units.withColumnRenamed("boro_cd", "neighbour"), "neighbour")
    # Average the integer counts before standardising, so a neighbourhood at the mean is exactly 0.
    neighbour_stats = aggregate(
        neighbour_units,
        ["node"],
        "count(*) AS neighbours",
        "avg(units_15_24) AS units_15_24",
    ).selectExpr("node AS boro_cd", "neighbours", f"{z_score_expr} AS neighbour_z")
    quadrant_expr = (
        "concat(IF(z > 0, 'high', 'low'), '-', IF(neighbour_z > 0, 'high', 'low'))"
    )
    return scored.join(neighbour_stats, "boro_cd", "left").selectExpr(
        *scored.columns,
        "coalesce(neighbours, 0) AS neighbours",
        "neighbour_z",
        "z * neighbour_z AS local_moran",
        f"nvl2(neighbour_z, {quadrant_expr}, NULL) AS quadrant",
    )


JOBS = (housing_yearly_series, housing_hot_spots)
