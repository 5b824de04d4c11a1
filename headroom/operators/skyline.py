"""Skyline (Pareto front) queries over three metrics."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from headroom.operators.keyed import aggregate, skew_safe_join
from headroom.operators.ranking import with_running_aggregate
from headroom.workspace import materialize

_POINT_COLUMNS = ["_a", "_b", "_c"]


def skyline(df: DataFrame, metrics: tuple[str, str, str]) -> DataFrame:
    """Return the rows that are not dominated by any other row.

    A row dominates another if it is at least as large in all three ``metrics`` and larger in one.
    The metrics are non-null integer expressions. Each task first drops the points dominated within
    their own batch, which is usually almost all of them. However many remain, the global step
    avoids pairwise comparison. ``df`` is read twice.
    """
    with_metrics = df.selectExpr(
        "*",
        *(f"bigint({expr}) AS {name}" for expr, name in zip(metrics, _POINT_COLUMNS)),
    )
    points = with_metrics.select(*_POINT_COLUMNS)
    candidates = materialize(
        points.mapInPandas(_local_skyline, points.schema).distinct()
    )
    pareto_front = candidates.join(
        _find_dominated_points(candidates), _POINT_COLUMNS, "left_anti"
    )
    return skew_safe_join(with_metrics, pareto_front, _POINT_COLUMNS, "left_semi").drop(
        *_POINT_COLUMNS
    )


def _local_skyline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        remaining = np.unique(batch.to_numpy(), axis=0)
        non_dominated = []
        while len(remaining):
            non_dominated.append(remaining[-1].copy())
            remaining = remaining[(remaining > remaining[-1]).any(axis=1)]
        yield pd.DataFrame(non_dominated, columns=batch.columns)


def _find_dominated_points(points: DataFrame) -> DataFrame:
    """Find which distinct points are dominated, by divide and conquer on the bits of ``_a``.

    Two different values of ``_a`` share a prefix and differ in the next bit. So for each bit, among
    the points with the same prefix, those with a 1 may dominate those with a 0. A point is
    dominated if one of them has at least its ``_b`` and at least its ``_c``, which is checked with
    a running maximum. The pseudo-bit -1 compares points with equal ``_a``.
    """
    min_a, max_a = points.selectExpr("min(_a)", "max(_a)").first()
    if min_a is None:
        return points
    offset = f"(_a - {min_a}L)"
    bits = f"sequence(-1, {(max_a - min_a).bit_length() - 1})"
    point_bits = points.selectExpr("*", f"explode({bits}) AS bit").selectExpr(
        "*",
        f"shiftright({offset}, bit + 1) AS prefix",
        f"bit < 0 OR shiftright({offset}, bit) % 2 = 1 AS is_rival",
        "-_b AS place",
    )
    keys = ["bit", "prefix", "place"]
    max_c_per_key = aggregate(point_bits, keys, "max(IF(is_rival, _c, NULL)) AS level")
    running_max = with_running_aggregate(
        max_c_per_key, keys[:2], "place", "level", "max"
    )
    is_dominated = "earlier >= _c OR level > _c OR (bit >= 0 AND level = _c)"
    return (
        skew_safe_join(point_bits.where("bit < 0 OR NOT is_rival"), running_max, keys)
        .where(is_dominated)
        .select(*_POINT_COLUMNS)
    )
