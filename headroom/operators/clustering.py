"""Deterministic k-means whose result does not depend on row order or partitioning.

MLlib's KMeans samples its initial centres per partition, so its result changes with the layout of
the input. Here the coordinates are integers, whose sums are exact, and the initial centres come
from a coarse, fixed-size histogram.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from headroom.errors import DataQualityError
from headroom.operators.keyed import aggregate

# Maximum number of histogram cells, regardless of the row count.
HISTOGRAM_CELLS = 32**3
NUM_RESTARTS = 12
MAX_ITERATIONS = 100
# Stop iterating once at most this fraction of the rows would change cluster.
CONVERGENCE_THRESHOLD = 0.002


def with_clusters(
    df: DataFrame, feature_cols: Sequence[str], extent: int, k: int
) -> DataFrame:
    """Add ``cluster``, from 1 to ``k``, based on the integer ``feature_cols`` in ``[0, extent)``.

    Clusters are numbered by their distance from the origin. ``df`` is scanned once per iteration.
    """
    bins_per_axis = round(HISTOGRAM_CELLS ** (1 / len(feature_cols)))
    cell_expr = " + ".join(
        f"{col} * {bins_per_axis} div {max(extent, 1)} * {bins_per_axis**i}"
        for i, col in enumerate(feature_cols)
    )
    _, sizes, means, _ = _compute_cluster_stats(df, feature_cols, cell_expr, cell_expr)
    if not len(sizes):
        return df.selectExpr("*", "1 AS cluster")
    centres = _best_initial_centres(means, sizes, k)
    cluster_expr = _nearest_centre(feature_cols, centres)
    previous_expr = "0"
    for _ in range(MAX_ITERATIONS):
        cluster_ids, sizes, means, num_reassigned = _compute_cluster_stats(
            df, feature_cols, cluster_expr, previous_expr
        )
        if num_reassigned <= CONVERGENCE_THRESHOLD * sizes.sum():
            return df.selectExpr("*", f"{previous_expr} AS cluster")
        centres[cluster_ids - 1] = means
        cluster_expr, previous_expr = (
            _nearest_centre(feature_cols, centres),
            cluster_expr,
        )
    raise DataQualityError(
        f"The clusters have not settled after {MAX_ITERATIONS} passes"
    )


def _compute_cluster_stats(
    df: DataFrame, feature_cols: Sequence[str], cluster_expr: str, previous_expr: str
) -> tuple:
    """Return the cluster IDs, sizes and means, and the number of rows that changed cluster."""
    stats_df = aggregate(
        df.selectExpr(
            *feature_cols, f"{cluster_expr} AS grouped", f"{previous_expr} AS former"
        ),
        ["grouped"],
        "count(*)",
        "count_if(grouped != former)",
        *(f"double(sum(CAST({col} AS decimal(20, 0))))" for col in feature_cols),
    )
    stats = np.array(sorted(stats_df.collect()), float).reshape(
        -1, 3 + len(feature_cols)
    )
    sizes = stats[:, 1]
    return (
        stats[:, 0].astype(int),
        sizes,
        stats[:, 3:] / sizes[:, None],
        stats[:, 2].sum(),
    )


def _nearest_centre(feature_cols: Sequence[str], centres: np.ndarray) -> str:
    distances = ", ".join(
        " + ".join(
            f"pow({col} - {value!r}D, 2)" for col, value in zip(feature_cols, centre)
        )
        for centre in centres.tolist()
    )
    return f"int(array_position(array({distances}), array_min(array({distances}))))"


def _best_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return up to ``k`` centres from the best of several k-means++ runs on the histogram cells."""
    rng = np.random.default_rng(0)
    runs = [
        _weighted_kmeans(points, weights, min(k, len(points)), rng)
        for _ in range(NUM_RESTARTS)
    ]
    centres = min(runs, key=lambda run: run[0])[1]
    return centres[np.argsort((centres**2).sum(axis=1), kind="stable")]


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(
            (points[:, [dim]] - centres[:, dim]) ** 2 for dim in range(points.shape[1])
        )

    seed_indices, sampling_weights = [], weights
    for _ in range(k):
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[seed_indices]).min(axis=1)
    centres, labels = points[seed_indices], None
    for _ in range(MAX_ITERATIONS):
        labels, previous_labels = squared_distances(centres).argmin(axis=1), labels
        if np.array_equal(labels, previous_labels):
            break
        cluster_weights = np.bincount(labels, weights, k)
        sums = np.column_stack(
            [np.bincount(labels, weights * coords, k) for coords in points.T]
        )
        centres[cluster_weights > 0] = (
            sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
        )
    return float(weights @ squared_distances(centres).min(axis=1)), centres
