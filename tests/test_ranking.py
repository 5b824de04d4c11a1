"""Test distributed ranking, skyline, k-NN and clustering against in-memory references."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headroom.functions import scores
from headroom.operators.clustering import with_clusters
from headroom.operators.peers import k_nearest_neighbours
from headroom.operators.ranking import quantile_edges, with_lag_or_lead, with_rank_stats
from headroom.operators.skyline import skyline
from tests.support import plans
from tests.support.compare import assert_same_rows

POINT_SCHEMA = "id bigint, a bigint, b bigint, c bigint"

_NULLABLE_BIGINTS = st.one_of(
    st.none(),
    st.integers(-3, 3),
    st.integers(10**6, 10**6 + 50),
    st.integers(-(2**63), 2**63 - 1),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.sampled_from([None, 1, 2]), _NULLABLE_BIGINTS), min_size=30)
)
def test_rank_stats_match_in_memory_counts(spark, rows):
    df = spark.createDataFrame(rows, "team int, v bigint")
    expected = []
    for team, value in rows:
        sorted_values = sorted(v for t, v in rows if t == team and v is not None)
        if value is None:
            expected.append((team, None, None, None, None))
        else:
            num_smaller = bisect_left(sorted_values, value)
            expected.append(
                (
                    team,
                    value,
                    num_smaller,
                    bisect_right(sorted_values, value) - num_smaller,
                    len(sorted_values),
                )
            )
    result_df = with_rank_stats(df, ["v"], by=["team"]).select(
        "team", "v", "v_standing.*"
    )
    assert_same_rows(result_df, expected)


def _compute_scores(spark, values: list, score_expr: str) -> list:
    df = spark.createDataFrame(list(enumerate(values)), "k int, v bigint")
    return [
        row[1]
        for row in sorted(
            with_rank_stats(df, ["v"]).selectExpr("k", score_expr).collect()
        )
    ]


@pytest.mark.parametrize(
    "values, bins",
    [
        ([1, 2, 2, 2, 3, 4, 5, 6], [1, 1, 1, 1, 2, 3, 3, 3]),
        ([0, 1, 2, 3, None], [1, 1, 2, 3, None]),
        ([5, 5, 5], [1, 1, 1]),
        ([7], [1]),
    ],
)
def test_quantile_bins_group_ties_and_are_right_inclusive(spark, values, bins):
    assert _compute_scores(spark, values, scores.quantile_bin("v_standing", 3)) == bins


def test_ranks_and_bins_match_pandas(spark):
    values = pd.Series(random.Random(11).choices(range(-40, 40), k=59))
    score_expr = (
        f"struct({scores.rank('v_standing')}, {scores.quantile_bin('v_standing', 5)})"
    )
    expected = zip(
        values.rank(method="min", ascending=False), pd.qcut(values, 5, labels=False) + 1
    )
    assert _compute_scores(spark, values.tolist(), score_expr) == list(expected)


@pytest.mark.parametrize(
    "values", [[1, 2, 2, 2, 3, 4, 5, 6], [4], [0] * 9 + [10**9, -7]]
)
def test_quantile_edges_match_numpy(spark, values):
    df = spark.createDataFrame([(value,) for value in [*values, None]], "v int")
    edges = np.quantile(values, np.arange(6) / 5).tolist()
    expected = [
        (k, len(values), e, k > 0 and e == edges[k - 1]) for k, e in enumerate(edges)
    ]
    assert_same_rows(quantile_edges(df, ["v"], [5]).drop("metric", "q"), expected)


@pytest.mark.parametrize("later", [False, True])
def test_lag_or_lead_returns_adjacent_row_by_timestamp(spark, later):
    offset_seconds = [-1e9, -1e-6, 0, 1e-6, 59, 3600, 3601, 1e6, 8e8]
    timestamps = sorted(
        (datetime(2000, 1, 1) + timedelta(seconds=s) for s in offset_seconds),
        reverse=later,
    )
    rows = [(None, ts, k) for k, ts in enumerate(timestamps)] + [(1, timestamps[3], 7)]
    df = spark.createDataFrame(rows, "team int, at timestamp_ntz, v int")
    result_df = with_lag_or_lead(df, ["team"], "at", "v", later)
    neighbours = [(None, None), *(row[1:] for row in rows[:-2]), (None, None)]
    expected = [row + neighbour for row, neighbour in zip(rows, neighbours)]
    assert_same_rows(
        result_df.select("team", "at", "v", "neighbour.time", "neighbour.value"),
        expected,
    )


def _generate_points(distribution: str, num_points: int = 300) -> list[tuple]:
    rng = random.Random(12)
    samplers = {
        "scattered": lambda: [rng.randrange(10**4) for _ in "abc"],
        "tied": lambda: [rng.choice([0, 0, 0, 1, 7, 900]) for _ in "abc"],
        "opposed": lambda: [
            a := rng.randrange(30),
            b := rng.randrange(30),
            62 - a - b - rng.randrange(3),
        ],
        "clumped": lambda: [
            rng.choice([0, 10**9]) + int(rng.expovariate(0.05)) for _ in "abc"
        ],
    }
    return [(k, *samplers[distribution]()) for k in range(num_points)]


POINT_DISTRIBUTIONS = ["scattered", "tied", "opposed", "clumped"]


@pytest.mark.parametrize("kind", POINT_DISTRIBUTIONS)
def test_skyline_matches_brute_force(spark, kind):
    rows = [(k, 20 - a, b, c) for k, a, b, c in _generate_points(kind)]
    expected = [
        row
        for row in rows
        if not any(
            r[1:] != row[1:] and r[1] <= row[1] and r[2] >= row[2] and r[3] >= row[3]
            for r in rows
        )
    ]
    # Tiny Arrow batches limit per-batch pruning, so the exact step does nearly all of the work.
    with plans.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_same_rows(
            skyline(spark.createDataFrame(rows, POINT_SCHEMA), ("-a", "b", "c")),
            expected,
        )


@pytest.mark.parametrize(
    "kind, count",
    [*((kind, 300) for kind in POINT_DISTRIBUTIONS), ("tied", 4), ("tied", 1)],
)
def test_k_nearest_neighbours_match_brute_force(spark, kind, count):
    rows, expected = _generate_points(kind, count), []
    for point_id, *coords in rows:
        candidates = sorted(
            (sum((p - q) ** 2 for p, q in zip(coords, r[1:])), r[0])
            for r in rows
            if r[0] != point_id
        )
        expected += [
            (point_id, rank, peer_id, sq_dist)
            for rank, (sq_dist, peer_id) in enumerate(candidates[:5], start=1)
        ]
    assert_same_rows(
        k_nearest_neighbours(spark.createDataFrame(rows, POINT_SCHEMA), 5), expected
    )


def test_clustering_converges_and_is_independent_of_partitioning(spark):
    df = spark.createDataFrame(
        _generate_points("scattered", 3000), POINT_SCHEMA
    ).checkpoint()
    result_df = with_clusters(df, "abc", 10**4, 5)
    assert_same_rows(with_clusters(df.repartition(3, "b"), "abc", 10**4, 5), result_df)
    result_pdf = result_df.toPandas()
    assert_valid_clustering(result_pdf[["a", "b", "c"]], result_pdf["cluster"])


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    df = spark.createDataFrame([(1, 0, 0, 0), (2, 0, 0, 0), (3, 2, 2, 2)], POINT_SCHEMA)
    assert_same_rows(
        with_clusters(df, "abc", 3, 5).select("id", "cluster"), [(1, 1), (2, 1), (3, 2)]
    )


def assert_valid_clustering(points: pd.DataFrame, labels: pd.Series) -> None:
    """Assert five non-empty, low-inertia clusters with nearly all points nearest their centroid."""
    centroids = points.groupby(labels).mean()
    sq_dists = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_dists = sq_dists[np.arange(len(points)), labels - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (assigned_sq_dists <= sq_dists.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_dists.sum()
        <= 0.45 * ((points - points.mean()) ** 2).to_numpy().sum()
    )
