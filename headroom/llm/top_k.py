"""Exact top-k inner product search, pruned using segment means and standard deviations.

If two vectors are split into segments of n components, their squared distance is at least the sum
over segments of n * ((difference of means)^2 + (difference of standard deviations)^2) (Hwang, Han
and Ahn, CVPR 2012). Shorter segments give a tighter bound. Since the inner product equals
(|q|^2 + |c|^2 - |q - c|^2) / 2, this also gives an upper bound on a candidate's score. Candidates
are filtered coarse to fine, and only those that could still enter the top k are scored exactly.

Queries and candidates are hash-partitioned into blocks by ID, and each block pair is processed in
one task. Neither side is broadcast, and duplicate vectors do not cause skew.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from headroom.llm.texts import to_numpy
from headroom.operators.keyed import aggregate, top_n_per_key
from headroom.workspace import stage

SEGMENT_LENGTHS = (32, 8, 2)
# Target number of vector components per block, e.g. 8,192 vectors of 64 dimensions.
BLOCK_COMPONENTS = 1 << 19

_QUERY_TILE, _CANDIDATE_TILE = 256, 1024
# Relax bounds by this fraction of the squared norms so rounding errors never prune a true result.
_ROUNDING_TOLERANCE = 1e-9
_NO_SCORE = np.iinfo(np.int64).min


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``, or null if x is null, non-finite or too large."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ranks
    start at 1 and ties are broken by the smaller ID. A query never matches its own ID, and returns
    fewer rows if there are too few candidates. Shorter vectors are zero-padded. A row is dropped if
    its ID, vector or any component is null, or if its squared norm (and so possibly a score) would
    overflow bigint. Duplicate IDs are resolved by keeping the maximum vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (stage(_clean_vectors(df)) for df in (queries, candidates))
    total_components = coalesce(F.sum(greatest(F.size("vector"), lit(k))), lit(0))
    block_ids, all_block_ids = [], []
    for df in (queries, candidates):
        num_blocks = df.select(total_components).first()[0] // block_components + 1
        block_ids.append(pmod(xxhash64("vec_id"), lit(num_blocks)))
        all_block_ids.append(
            explode(sequence(lit(0), lit(num_blocks - 1).cast("bigint")))
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(
            query_block, candidate_block.sort_by("vec_id"), k, segment_lengths
        )

    left = queries.select(
        "*", block_ids[0].alias("row"), all_block_ids[1].alias("column")
    )
    right = candidates.select(
        "*", all_block_ids[0].alias("row"), block_ids[1].alias("column")
    )
    block_results = (
        left.groupBy("row", "column")
        .cogroup(right.groupBy("row", "column"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    ranked = top_n_per_key(block_results, ["query_id"], ["score DESC", "vec_id"], k)
    return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr("CAST(vec_id AS bigint)", "CAST(vector AS array<bigint>)")
    squared_norm = "reduce(vector, 0D, (total, x) -> total + double(x) * x)"
    valid_df = typed_df.filter(f"vec_id IS NOT NULL AND {squared_norm} < 9.2e18")
    return aggregate(valid_df, ["vec_id"], "max(vector) AS vector")


class VectorBlock:
    """A block of IDs and vectors with precomputed squared norms and segment statistics."""

    def __init__(self, block: pa.Table, width: int, segment_lengths: Sequence[int]):
        vectors = block["vector"].combine_chunks()
        self.ids = block["vec_id"].to_numpy()
        self.exact = np.zeros((len(vectors), width), np.int64)
        self.exact[np.arange(width) < to_numpy(vectors.value_lengths())[:, None]] = (
            vectors.flatten()
        )
        self.norms = np.square(self.exact, dtype=float).sum(axis=1)
        self.levels = [
            segment_statistics(self.exact, length) for length in segment_lengths
        ]


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return the scaled mean and standard deviation of each segment.

    The scaling preserves each vector's norm and makes the distance between two results a lower
    bound on the distance between the original vectors.
    """
    segments = vectors.reshape(len(vectors), vectors.shape[1] // length, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _search_block(
    query_block: pa.Table,
    candidate_block: pa.Table,
    k: int,
    segment_lengths: Sequence[int],
) -> pa.Table:
    """Return the top k candidates for each query. ``candidate_block`` must be sorted by ID."""
    blocks = (query_block, candidate_block)
    alignment = math.lcm(*segment_lengths)
    sizes = (
        to_numpy(block["vector"].combine_chunks().value_lengths()) for block in blocks
    )
    width = (
        math.ceil(max(size.max(initial=1) for size in sizes) / alignment) * alignment
    )
    queries, candidates = (
        VectorBlock(block, width, segment_lengths) for block in blocks
    )
    top_scores = np.full((len(queries.ids), k), _NO_SCORE)
    top_ids = np.zeros_like(top_scores)
    start = 0
    while start < len(candidates.ids):
        # Start with small tiles to establish a pruning threshold early.
        stop = min(start + min(start + k + 1, _CANDIDATE_TILE), len(candidates.ids))
        columns = np.arange(start, stop)
        for query_start in range(0, len(top_scores), _QUERY_TILE):
            rows = np.arange(
                query_start, min(query_start + _QUERY_TILE, len(top_scores))
            )
            row, column = prune_candidates(
                queries, rows, candidates, columns, top_scores[:, -1]
            )
            scores = _inner_products(queries, row, candidates, column)
            better = scores > top_scores[row, -1]
            _merge_top_k(
                top_scores,
                top_ids,
                row[better],
                scores[better],
                candidates.ids[column[better]],
            )
        start = stop
    row, rank = np.nonzero(top_scores != _NO_SCORE)
    columns = queries.ids[row], top_ids[row, rank], top_scores[row, rank]
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def prune_candidates(
    queries: VectorBlock,
    rows: np.ndarray,
    candidates: VectorBlock,
    columns: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) pairs whose score bound meets the row's threshold at every level.

    Each level takes one matrix product, over the queries and candidates that have an unpruned pair.
    """
    active = queries.ids[rows, None] != candidates.ids[columns]
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        active_rows = active.any(axis=1)
        active_columns = active.any(axis=0)
        rows = rows[active_rows]
        columns = columns[active_columns]
        norms = queries.norms[rows, None] + candidates.norms[columns]
        lower_bound = norms - 2 * query_stats[rows] @ candidate_stats[columns].T
        max_distance = norms * (1 + _ROUNDING_TOLERANCE) - 2.0 * thresholds[rows, None]
        active = active[active_rows][:, active_columns] & (lower_bound <= max_distance)
    row, column = np.nonzero(active)
    return rows[row], columns[column]


def _inner_products(
    queries: VectorBlock, rows: np.ndarray, candidates: VectorBlock, columns: np.ndarray
) -> np.ndarray:
    num_chunks = len(rows) * queries.exact.shape[1] // (1 << 16) + 1
    chunks = zip(np.array_split(rows, num_chunks), np.array_split(columns, num_chunks))
    return np.concatenate(
        [
            np.einsum("ij,ij->i", queries.exact[r], candidates.exact[c])
            for r, c in chunks
        ]
    )


def _merge_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge new results into the sorted top-k lists of their ``rows``, in place."""
    updated_rows = np.unique(rows)
    k = top_scores.shape[1]
    rows = np.append(np.repeat(updated_rows, k), rows)
    scores = np.append(top_scores[updated_rows], scores)
    ids = np.append(top_ids[updated_rows], ids)
    order = np.lexsort((ids, ~scores, rows))
    top_indices = order[rows[order].searchsorted(updated_rows)[:, None] + np.arange(k)]
    top_scores[updated_rows], top_ids[updated_rows] = (
        scores[top_indices],
        ids[top_indices],
    )
