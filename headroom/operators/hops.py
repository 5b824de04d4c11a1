"""Multi-source breadth-first search."""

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
from headroom.operators.keyed import aggregate
from headroom.workspace import scratch, stage

_UNREACHED = 1 << 30


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, block_size: int = BLOCK_NODES
) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Ties go to the smallest source ID. Each iteration runs the search to convergence within every
    block of nodes, then uses a join to propagate the results along cross-block edges.
    """
    with scratch(edges.sparkSession) as checkpoint:
        sources = checkpoint(
            sources.toDF("node").distinct().selectExpr("node", "0L AS hops")
        )
        edges = checkpoint(edges.select("a", "b").union(sources.select("node", "node")))
        arcs = to_bidirectional_edges(edges)
        nodes, num_blocks = partition_graph(
            connected_components(edges), arcs, block_size
        )
        nodes = with_intra_block_neighbours(nodes, arcs)
        state = nodes.join(sources, "node", "left").fillna({"hops": _UNREACHED})
        state = state.selectExpr("node", "block", "`inner`", "hops", "node AS source")
        while True:
            state = checkpoint(
                apply_per_block(state, num_blocks, _propagate_hops, state.schema)
            )
            reached = state.filter(f"hops < {_UNREACHED}")
            candidate_expr = "min(struct(hops + 1 AS hops, source)) AS offer"
            candidates = aggregate(
                arcs.join(reached, "node"), ["neighbour"], candidate_expr
            )
            state = state.join(candidates.toDF("node", "offer"), "node", "left")
            if state.filter("offer < struct(hops, source)").isEmpty():
                return stage(reached.selectExpr("node", "source", "int(hops) AS hops"))
            nearest_expr = "inline(array(least(offer, struct(hops, source))))"
            state = state.selectExpr("node", "block", "`inner`", nearest_expr)


def _propagate_hops(block: pa.Table) -> pa.Table:
    """Propagate each node's hop count and source to its intra-block neighbours until convergence."""
    src, dst = intra_block_arcs(block)
    source_ids, source_indices = np.unique(
        block["source"].to_numpy(), return_inverse=True
    )
    packed_labels = block["hops"].to_numpy() << 32 | source_indices
    changed = np.ones(len(block), bool)
    while changed.any():
        previous_labels = packed_labels.copy()
        active = changed[src]
        np.minimum.at(
            packed_labels, dst[active], previous_labels[src[active]] + (1 << 32)
        )
        changed = packed_labels < previous_labels
    block = block.drop_columns(["hops", "source"]).append_column(
        "hops", pa.array(packed_labels >> 32)
    )
    return block.append_column(
        "source", pa.array(source_ids[packed_labels & 0xFFFFFFFF])
    )
