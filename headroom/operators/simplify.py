"""Douglas-Peucker polygon simplification, vectorized over all rings of an Arrow batch.

SQL expressions cannot express the recursion, so this is an Arrow UDF. It needs no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from headroom.functions.geometry import GEOM_TYPE

MIN_RING_VERTICES = 4


def simplify_geometry(geom: str, tolerance: float) -> Column:
    """Simplify a geometry so that every removed vertex is within ``tolerance`` of the result.

    Every ring keeps its first and last vertex, and at least four vertices if it had that many.
    """

    @arrow_udf(GEOM_TYPE)
    def simplify(geoms: pa.Array) -> pa.Array:
        polygons = geoms.flatten()
        rings = polygons.flatten()
        vertices = rings.flatten()
        offsets = _list_offsets(rings)
        keep_mask = douglas_peucker_mask(
            vertices.flatten().to_numpy().reshape(-1, 2), offsets, tolerance
        )
        new_offsets = np.concatenate([[0], np.cumsum(keep_mask)])[offsets]
        simplified = pa.ListArray.from_arrays(new_offsets, vertices.filter(keep_mask))
        simplified = pa.ListArray.from_arrays(_list_offsets(polygons), simplified)
        return pa.ListArray.from_arrays(
            _list_offsets(geoms), simplified, mask=geoms.is_null()
        )

    return simplify(geom)


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return np.concatenate(
        [[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
    )


def douglas_peucker_mask(
    xy: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the vertices in ``xy`` to keep, given the ring start ``offsets``.

    Each iteration splits every segment that exceeds the tolerance at the vertex farthest from its
    chord.
    """
    ring_sizes = np.diff(offsets)
    ring_ids = np.repeat(np.arange(len(ring_sizes)), ring_sizes)
    keep_mask = np.zeros(len(xy), bool)
    keep_mask[offsets[:-1][ring_sizes > 0]] = keep_mask[
        offsets[1:][ring_sizes > 0] - 1
    ] = True
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        segment_ids, distance = _distance_to_chord(xy, keep_mask, pending)
        farthest = _argmax_per_group(segment_ids, distance)
        splits = farthest[distance[farthest] > tolerance]
        keep_mask[pending[splits]] = True
        pending = pending[
            np.isin(segment_ids, segment_ids[splits]) & ~keep_mask[pending]
        ]
    for _ in range(MIN_RING_VERTICES - 2):
        needs_vertices = (
            np.bincount(ring_ids[keep_mask], minlength=len(ring_sizes))
            < MIN_RING_VERTICES
        )
        candidates = np.flatnonzero(needs_vertices[ring_ids] & ~keep_mask)
        if len(candidates):
            _, distance = _distance_to_chord(xy, keep_mask, candidates)
            keep_mask[candidates[_argmax_per_group(ring_ids[candidates], distance)]] = (
                True
            )
    return keep_mask


def _distance_to_chord(
    xy: np.ndarray, keep_mask: np.ndarray, indices: np.ndarray
) -> tuple:
    """Return each given vertex's segment between kept vertices, and its distance to that chord."""
    kept_indices = np.flatnonzero(keep_mask)
    segment_ids = np.searchsorted(kept_indices, indices)
    start = xy[kept_indices[segment_ids - 1]]
    chord = xy[kept_indices[segment_ids]] - start
    offset = xy[indices] - start
    squared_length = np.maximum((chord * chord).sum(axis=1), np.finfo(float).tiny)
    projection = np.clip((offset * chord).sum(axis=1) / squared_length, 0, 1)
    return segment_ids, np.hypot(*(offset - projection[:, None] * chord).T)


def _argmax_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each run of equal ``groups``."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    group_max = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(groups))
    )
    positions = np.where(values < group_max, len(values), np.arange(len(values)))
    return np.minimum.reduceat(positions, starts)
