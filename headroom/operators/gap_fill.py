"""Impute missing node values in a graph so that each is the mean of its neighbours' values.

The missing values form a linear system, ``degree * value - sum of unknown neighbours = sum of known
neighbours``. It is symmetric and positive definite wherever a known value is reachable, so it is
solved by conjugate gradients, with one row per node and a join for the matrix-vector product.

A block Jacobi preconditioner solves each block of nodes with the others held fixed, so the number
of iterations depends on how many blocks a gap spans, not on its width. The iteration is arranged to
need only one pair of global sums per step (Chronopoulos and Gear, 1989).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headroom.operators.adjacency import to_bidirectional_edges
from headroom.operators.components import (
    BLOCK_NODES,
    connected_components,
    intra_block_arcs,
    apply_per_block,
    partition_graph,
    with_intra_block_neighbours,
)
from headroom.operators.keyed import aggregate, skew_safe_join
from headroom.workspace import scratch, stage

# Stop once the residual norm has fallen to this fraction of its initial value.
TOLERANCE = 1e-13

_NODE_COLUMNS = ["node", "block", "inner", "degree"]


def fill_gaps(
    edges: DataFrame, known_values: DataFrame, block_size: int = BLOCK_NODES
) -> DataFrame:
    """Impute the ``value`` of each ``node`` not in ``known_values`` that has a path to one that is."""
    known_values = known_values.toDF("node", "known")
    with scratch(edges.sparkSession) as checkpoint:
        gap_arcs = to_bidirectional_edges(edges).join(known_values, "node", "left_anti")
        arcs = checkpoint(
            gap_arcs.join(known_values.toDF("neighbour", "known"), "neighbour", "left")
        )
        gaps, num_blocks = partition_graph(_find_reachable_gaps(arcs), arcs, block_size)
        gaps = with_intra_block_neighbours(gaps, arcs)
        zero_cols = (
            f"0D AS {name}" for name in ("direction", "pull", "value", "guess")
        )
        state = gaps.select(*_NODE_COLUMNS, "residual").selectExpr("*", *zero_cols)
        threshold, gamma, alpha = None, float("inf"), 1.0
        while True:
            state = checkpoint(
                apply_per_block(
                    state, num_blocks, _solve_block_correction, state.schema
                )
            )
            messages = arcs.join(
                state.selectExpr("node AS neighbour", "guess"), "neighbour"
            )
            neighbour_sums = aggregate(messages, ["node"], "sum(guess) AS around")
            matvec_expr = "degree * guess - coalesce(around, 0D) AS effect"
            state, previous_gamma = (
                checkpoint(
                    state.join(neighbour_sums, "node", "left").selectExpr(
                        "*", matvec_expr
                    )
                ),
                gamma,
            )
            gamma, delta = state.selectExpr(
                "sum(residual * guess)", "sum(effect * guess)"
            ).first()
            if not gamma or gamma <= (threshold := threshold or gamma * TOLERANCE**2):
                return stage(state.select("node", "value"))
            beta = gamma / previous_gamma
            alpha = gamma / (delta - beta * gamma / alpha)
            direction, direction_matvec = (
                f"(guess + {beta!r}D * direction)",
                f"(effect + {beta!r}D * pull)",
            )
            state = state.selectExpr(
                *(f"`{name}`" for name in _NODE_COLUMNS),
                f"residual - {alpha!r}D * {direction_matvec} AS residual",
                f"{direction} AS direction",
                f"{direction_matvec} AS pull",
                f"value + {alpha!r}D * {direction} AS value",
                "guess",
            )


def _find_reachable_gaps(arcs: DataFrame) -> DataFrame:
    """Return the gap nodes that can reach a known value, with ``degree`` and initial ``residual``."""
    # A known neighbour does not connect two gaps, so replace the edge to it with a self-loop.
    gap_edges = arcs.selectExpr("node AS a", "nvl2(known, node, neighbour) AS b")
    nodes = aggregate(
        arcs, ["node"], "count(*) AS degree", "double(sum(known)) AS residual"
    )
    nodes = nodes.join(connected_components(gap_edges), "node")
    solvable_components = (
        nodes.filter("residual IS NOT NULL").select("component").distinct()
    )
    return skew_safe_join(nodes, solvable_components, "component", "left_semi").fillna(
        {"residual": 0.0}
    )


def _solve_block_correction(block: pa.Table) -> pa.Table:
    """Set ``guess`` to the correction that zeroes the block's residual, with other blocks fixed."""
    (row, column), degree = intra_block_arcs(block), block["degree"].to_numpy()
    correction = np.zeros(len(block))
    residual = direction = block["residual"].to_numpy()
    norm_sq = residual @ residual
    threshold = norm_sq * (TOLERANCE / 100) ** 2
    while norm_sq > threshold:
        direction_matvec = degree * direction - np.bincount(
            row, direction[column], len(block)
        )
        alpha = norm_sq / (direction @ direction_matvec)
        correction = correction + alpha * direction
        residual = residual - alpha * direction_matvec
        norm_sq, previous_norm_sq = residual @ residual, norm_sq
        direction = residual + norm_sq / previous_norm_sq * direction
    return block.drop_columns("guess").append_column("guess", pa.array(correction))
