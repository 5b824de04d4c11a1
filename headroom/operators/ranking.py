"""Exact ranks and quantiles without sorting a whole group in a single task.

Rows are first counted per distinct value, so ties cannot cause skew. The distinct values are then
bucketed on a logarithmic scale. One window runs within each bucket and another over the bucket
totals. A bucket spans 1/1024 of its values' magnitude, so it holds at most a million of the
integers below a billion, and the full bigint range needs fewer than 90,000 buckets. Choosing the
bucket boundaries requires no sampling or extra pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.operators.keyed import aggregate, skew_safe_join
from headroom.workspace import materialize

BUCKETS_PER_E_FOLD = 1024

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    value: str,
    agg_func: str = "sum",
    bucket: str | None = None,
) -> DataFrame:
    """Add the running ``sum`` or ``max`` of ``value`` over the preceding rows of each group.

    ``earlier`` aggregates the rows with a smaller ``order_by``, and ``total`` the whole group.
    ``order_by`` must be numeric, non-null and unique within a group. ``bucket`` overrides the
    logarithmic bucketing and must be non-decreasing in ``order_by``.
    """
    bucket_keys = [*by, "_bucket"]
    log_scale = f"signum({order_by}) * log1p(abs(CAST({order_by} AS double))) * {BUCKETS_PER_E_FOLD}"
    bucketed = df.selectExpr(
        "*",
        f"floor({bucket or log_scale}) AS _bucket",
        f"{order_by} AS _order",
        f"{value} AS _figure",
    )
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    # Each bucket gets a seed row that sorts first and carries the aggregate of all prior buckets.
    seed_rows = aggregate(
        bucketed, bucket_keys, f"{agg_func}(_figure) AS _subtotal"
    ).selectExpr(
        *bucket_keys,
        f"{agg_func}(_subtotal) OVER ({partition_clause} ORDER BY _bucket {_PRECEDING_ROWS_FRAME}) AS _figure",
        f"{agg_func}(_subtotal) OVER ({partition_clause}) AS _total",
    )
    bucket_window = f"PARTITION BY {', '.join(bucket_keys)} ORDER BY _order NULLS FIRST {_PRECEDING_ROWS_FRAME}"
    running_agg = f"{agg_func}(_figure) OVER ({bucket_window})"
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"coalesce({running_agg}, {0 if agg_func == 'sum' else 'NULL'}) AS earlier",
            f"first(_total) OVER ({bucket_window}) AS total",
        )
        .filter("_order IS NOT NULL")
        .select(*df.columns, "earlier", "total")
    )


def with_lag_or_lead(
    df: DataFrame,
    by: Sequence[str],
    time: str,
    value: str = "true",
    later: bool = False,
) -> DataFrame:
    """Add ``neighbour``: the ``time`` and ``value`` of the previous row, or the next if ``later``.

    It is null at the group boundary. ``time`` must be a non-null local timestamp that is unique
    within a group. This is ``lag`` or ``lead`` with each group bucketed by hour, so that no window
    partition is too large for one task.
    """
    micros = f"(({time} - TIMESTAMP_NTZ '2000-01-01') div INTERVAL '0.000001' SECOND)"
    order_by = f"(-{micros})" if later else micros
    row_struct = f"struct({order_by} AS place, {time} AS time, {value} AS value)"
    windowed = with_running_aggregate(
        df, by, order_by, row_struct, "max", bucket=f"{order_by} / 3.6e9"
    )
    return windowed.selectExpr(*df.columns, "earlier AS neighbour")


def value_counts(
    df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return rank statistics (``standing``) per group, ``metric`` and non-null ``value``."""
    metric_structs = ", ".join(
        f"struct('{name}' AS metric, {name} AS value)" for name in metrics
    )
    values = df.selectExpr(*by, f"inline(array({metric_structs}))").filter(
        "value IS NOT NULL"
    )
    counts = aggregate(values, [*by, "metric", "value"], "count(*) AS equal")
    return with_running_aggregate(counts, [*by, "metric"], "value", "equal").selectExpr(
        *by, "metric", "value", "struct(earlier AS smaller, equal, total) AS standing"
    )


def with_rank_stats(
    df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add rank statistics as ``<metric>_standing`` for each of ``metrics``, grouped by ``by``.

    ``functions.scores`` converts these statistics to a rank or a bin. ``df`` is read twice, so
    materialize it first if it is expensive to compute.
    """
    counts = value_counts(df, metrics, by)
    counts = counts.toDF(*(f"_{name}" for name in counts.columns))
    if len(metrics) > 1:
        counts = materialize(counts)
    for name in metrics:
        join_conditions = [f"{key} <=> _{key}" for key in by] + [f"{name} = _value"]
        metric_counts = counts.filter(f"_metric = '{name}'")
        df = skew_safe_join(
            df, metric_counts, expr(" AND ".join(join_conditions)), "left"
        ).selectExpr(*df.columns, f"_standing AS {name}_standing")
    return df


def quantile_edges(
    df: DataFrame, metrics: Sequence[str], bins: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact, linearly interpolated edges that split each metric into ``q`` quantiles.

    Returns one row per group, metric, ``q`` in ``bins`` and ``edge_no`` from 0 to ``q``, with the
    value count ``n``, the ``edge``, and ``repeated`` if it equals the previous edge. A distinct
    value's rank statistics show whether it is adjacent to a cut point, so values are never
    collected.
    """
    cut_structs = ", ".join(
        f"struct({q} AS q, {k} AS edge_no)" for q in bins for k in range(q + 1)
    )
    keys = [*by, "metric", "q"]
    boundary_values = (
        value_counts(df, metrics, by)
        .selectExpr(
            *by, "metric", "value", "standing.*", f"inline(array({cut_structs}))"
        )
        .selectExpr("*", "(total - 1) * edge_no AS cut")
        .filter("cut > (smaller - 1) * q AND cut < (smaller + equal) * q")
    )
    # Edges are compared as multiples of 1/q, which is exact for integers.
    scaled_edges = aggregate(
        boundary_values,
        [*keys, "edge_no"],
        "max(total) AS n",
        "min(value) * CAST(q AS bigint) + (max(value) - min(value)) * max(cut % q) AS scaled",
    )
    previous_edge = (
        f"lag(scaled) OVER (PARTITION BY {', '.join(keys)} ORDER BY edge_no)"
    )
    return scaled_edges.selectExpr(
        *keys,
        "edge_no",
        "n",
        "scaled / q AS edge",
        f"scaled <=> {previous_edge} AS repeated",
    )
