"""Statistical tests, correlations and regression relating readiness to housing growth."""

from fractions import Fraction
from itertools import combinations, combinations_with_replacement
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from headroom.functions import scores
from headroom.operators.keyed import aggregate
from headroom.operators.ranking import (
    quantile_edges,
    with_running_aggregate,
    with_rank_stats,
)
from headroom.plans.scorecard import (
    METRIC_COLUMNS,
    district_metrics,
    filter_unambiguous_districts,
    add_ready_flag,
)
from headroom.workspace import materialize

_REGRESSION_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "coefficient": pa.float64(),
        "std_error": pa.float64(),
        "n": pa.int64(),
        "r_squared": pa.float64(),
    }
)


def compare_groups(df: DataFrame) -> DataFrame:
    """Return a one-row summary comparing ``value`` between ``ready`` and non-ready rows.

    ``prob_ready_greater`` is computed from counts per distinct value to avoid a cross join.
    """
    df = materialize(df.select("ready", "value"))
    moments = aggregate(
        df,
        ["ready"],
        "count(*) AS size",
        "avg(value) AS mean",
        "IF(min(value) < max(value), var_samp(value), 0D) / nullif(count(*), 1) AS noise",
    )
    medians = quantile_edges(df, ["value"], bins=[2], by=["ready"]).filter(
        "edge_no = 1"
    )
    value_counts = aggregate(
        df, ["value"], "count_if(ready) AS hits", "count_if(NOT ready) AS others"
    )
    pairwise_wins = with_running_aggregate(
        value_counts, [], "value", "others"
    ).selectExpr("hits * (earlier + others / 2) AS wins")
    stats = moments.join(medians, "ready").unionByName(
        pairwise_wins, allowMissingColumns=True
    )
    group_filters = {
        "ready": "FILTER (WHERE ready)",
        "other": "FILTER (WHERE NOT ready)",
    }
    summary = stats.selectExpr(
        *(
            f"coalesce(max(size) {clause}, 0) AS n_{name}"
            for name, clause in group_filters.items()
        ),
        *(
            f"max(mean) {clause} AS mean_{name}"
            for name, clause in group_filters.items()
        ),
        *(
            f"max(edge) {clause} AS median_{name}"
            for name, clause in group_filters.items()
        ),
        "IF(count(noise) = 2, sum(noise), NULL) AS noise",
        "sum(wins) AS wins",
    )
    return summary.selectExpr(
        "* EXCEPT (noise, wins)",
        "try_divide(mean_ready - mean_other, sqrt(noise)) AS welch_t",
        "try_divide(wins, double(n_ready) * n_other) AS prob_ready_greater",
    )


def ready_versus_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether housing-ready districts added more housing units than other districts."""
    scored = add_ready_flag(district_metrics(spark, data_dir))
    return compare_groups(scored.selectExpr("ready", "units_15_24 AS value"))


def compute_correlations(metrics_df: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each metric pair, overall and per ``boro``."""
    group_keys = ["scope", "metric_a", "metric_b"]
    pair_structs = ", ".join(
        f"struct('{a}' metric_a, '{b}' metric_b, nvl2({b}, bigint({a}), NULL) AS a,"
        f" nvl2({a}, bigint({b}), NULL) AS b)"
        for a, b in combinations(sorted(METRIC_COLUMNS), 2)
    )
    scoped = materialize(metrics_df.select("boro", *METRIC_COLUMNS)).selectExpr(
        "*", "explode(array('All', boro)) AS scope"
    )
    ranked = with_rank_stats(
        scoped.selectExpr("scope", f"inline(array({pair_structs}))"),
        ["a", "b"],
        group_keys,
    )

    def correlation_expr(x: str, y: str) -> str:
        ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        return f"IF(min(a) < max(a) AND min(b) < max(b), greatest(least({ratio}, 1D), -1D), NULL)"

    rank_exprs = scores.average_rank("a_standing"), scores.average_rank("b_standing")
    return aggregate(
        ranked,
        group_keys,
        "count(a) AS n",
        f"{correlation_expr('a', 'b')} AS pearson",
        f"{correlation_expr(*rank_exprs)} AS spearman",
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate housing units added, school capacity and job access, overall and by borough."""
    return compute_correlations(district_metrics(spark, data_dir))


def fit_ols(df: DataFrame, y_col: str, x1_col: str, x2_col: str) -> DataFrame:
    """Fit an OLS regression of ``y_col`` on an intercept and two integer columns.

    Spark sums the columns and their products as exact decimals, and the normal equations are solved
    from those ten sums as fractions. A singular system is thus detected exactly and yields no rows.
    """
    columns = [f"CAST({name} AS decimal(19, 0))" for name in (1, x1_col, x2_col, y_col)]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    totals = df.selectExpr(
        *(f"sum({columns[i]} * {columns[j]})" for i, j in index_pairs)
    ).first()
    sums = {pair: Fraction(total or 0) for pair, total in zip(index_pairs, totals)}
    terms = [
        (term, *fit)
        for term, fit in zip(("intercept", x1_col, x2_col), _solve_ols(sums))
    ]
    table = pa.Table.from_pylist(
        [dict(zip(_REGRESSION_SCHEMA.names, term)) for term in terms],
        _REGRESSION_SCHEMA,
    )
    return df.sparkSession.createDataFrame(table)


def _solve_ols(sums: dict[tuple[int, int], Fraction]) -> list[tuple]:
    """Return (estimate, std error, n, R squared) per term from the product sums of 1, u, v, y."""
    n = sums[0, 0]
    if n < 4:
        return []
    u, v, y = (sums[0, k] / n for k in (1, 2, 3))
    uu, uv, uy, vv, vy, yy = (
        sums[i, j] - sums[0, i] * sums[0, j] / n
        for i, j in combinations_with_replacement((1, 2, 3), 2)
    )
    determinant = uu * vv - uv * uv
    if not determinant or not yy:
        return []
    slope_u = (uy * vv - vy * uv) / determinant
    slope_v = (vy * uu - uy * uv) / determinant
    residual_ss = yy - slope_u * uy - slope_v * vy
    estimates = (y - slope_u * u - slope_v * v, slope_u, slope_v)
    variance_factors = (
        determinant / n + u * u * vv - 2 * u * v * uv + v * v * uu,
        vv,
        uu,
    )
    scale = residual_ss / (n - 3) / determinant
    return [
        (float(estimate), sqrt(factor * scale), int(n), float(1 - residual_ss / yy))
        for estimate, factor in zip(estimates, variance_factors)
    ]


def housing_growth_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress housing units added per district on job access and school capacity."""
    districts = filter_unambiguous_districts(district_metrics(spark, data_dir))
    return fit_ols(districts, "units_15_24", "job_access", "school_capacity")


JOBS = (ready_versus_built, metric_correlations, housing_growth_regression)
