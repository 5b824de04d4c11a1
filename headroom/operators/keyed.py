"""Per-key aggregations and joins that are robust to data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aggregate(df: DataFrame, group_cols: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``group_cols`` and compute ``agg_exprs``, each an aliased SQL aggregate."""
    return df.groupBy(*group_cols).agg(*map(expr, agg_exprs))


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names of ``df`` that are not in ``excluded``."""
    return [name for name in df.columns if name not in excluded]


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by the ``order_by`` expressions.

    This uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_cols = ", ".join(columns_except(df, *key_cols))
    last_rows = aggregate(
        df,
        key_cols,
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS _last",
    )
    return last_rows.selectExpr(
        *(name if name in key_cols else f"_last.{name}" for name in df.columns)
    )


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with their 1-based rank as ``place``.

    Spark applies the limit within each task before the shuffle.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{rank_expr} AS place").filter(f"place <= {int(n)}")


def skew_safe_join(
    df: DataFrame,
    aggregated_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``aggregated_df``, just grouped by the join key.

    Spark would run the final aggregation inside the join's tasks, and adaptive execution cannot
    split such a task. Rebalancing separates the two. It also exposes the aggregate's actual size,
    so that it is broadcast if small and otherwise joined with skewed partitions split.
    """
    return df.join(aggregated_df.hint("rebalance"), on, how)


def hint_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the input, so it is never broadcast.

    IDs compress so well that Spark would otherwise broadcast millions of rows through the driver.
    """
    return df.hint("merge")


def hint_shuffle_hash_join(df: DataFrame) -> DataFrame:
    """Like ``hint_merge_join``, for the much smaller side of a join; avoids sorting the other."""
    return df.hint("shuffle_hash")
