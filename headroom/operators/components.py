"""Connected components of a graph given as an edge list ``a``, ``b`` of bigint node IDs."""

from collections.abc import Callable, Iterator
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id
from pyspark.sql.types import StructType

from headroom.operators.adjacency import to_bidirectional_edges
from headroom.operators.keyed import (
    aggregate,
    hint_shuffle_hash_join,
    hint_merge_join,
    skew_safe_join,
)
from headroom.workspace import scratch, stage, estimate_num_tasks

# Maximum number of Arrow batches of edges (10,000 rows each by default) a task buffers at a time.
MAX_BUFFERED_BATCHES = 50
BLOCK_NODES = 20_000
# A node with a higher degree than this counts as several nodes towards its block's capacity.
LINKS_PER_NODE = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, the smallest node ID in it.

    Each iteration partitions the edges by node and contracts every node into the lowest-hash node
    reachable within its batch. A batch holds at least the node's neighbours, so any graph, even a
    long chain, shrinks by a constant factor per iteration (Bögeholz, Brand and Todor, ICDE 2020).
    Once no edges remain, the labels are propagated back through the contractions.
    """
    spark = edges.sparkSession
    with scratch(spark) as checkpoint:
        edges, contractions = checkpoint(edges.select("a", "b")), []
        while (num_edges := edges.count()) or not contractions:
            num_tasks = estimate_num_tasks(spark, 2 * num_edges)
            mapping = checkpoint(
                _contract_nodes(edges, len(contractions), num_tasks).coalesce(num_tasks)
            )
            contractions.append((mapping, num_tasks))
            mapped_edges = edges.join(hint_merge_join(mapping.toDF("a", "p")), "a")
            mapped_edges = mapped_edges.join(
                hint_merge_join(mapping.toDF("b", "q")), "b"
            )
            remaining = mapped_edges.filter("p != q").selectExpr(
                "least(p, q) AS a", "greatest(p, q) AS b"
            )
            edges = checkpoint(remaining.distinct().coalesce(num_tasks))
        labels, num_tasks = contractions.pop()
        for mapping, num_tasks in reversed(contractions):
            next_labels = hint_merge_join(labels.toDF("merged", "further"))
            joined = mapping.join(next_labels, "merged", "left").coalesce(num_tasks)
            labels = checkpoint(
                joined.selectExpr("node", "coalesce(further, merged) AS merged")
            )
        component_ids = hint_merge_join(
            aggregate(labels, ["merged"], "min(node) AS component")
        )
        return stage(
            skew_safe_join(labels, component_ids, "merged")
            .select("node", "component")
            .coalesce(num_tasks)
        )


def _contract_nodes(edges: DataFrame, seed: int, num_tasks: int) -> DataFrame:
    """Map each ``node`` to ``merged``, the node of its component that it is contracted into."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, MAX_BUFFERED_BATCHES):
            node, neighbour, *hashes = (
                c.to_numpy() for c in pa.Table.from_batches(chunk).columns
            )
            _, first_indices, inverse = np.unique(np.concatenate(hashes), True, True)
            src, dst = inverse.reshape(2, -1)
            roots = union_sets(np.arange(len(first_indices)), src, dst)
            node_ids = np.concatenate([node, neighbour])[first_indices]
            unique_src = np.unique(src)
            yield pa.record_batch(
                {"node": node_ids[unique_src], "choice": node_ids[roots[unique_src]]}
            )

    # Rebalancing splits a high-degree node's edges across tasks, each of which emits a candidate.
    arcs = to_bidirectional_edges(edges).hint("rebalance", "node").coalesce(num_tasks)
    hashed = arcs.selectExpr(
        "*", f"xxhash64(node, {seed}) h", f"xxhash64(neighbour, {seed}) k"
    )
    candidates = hashed.mapInArrow(find_local_roots, "node bigint, choice bigint")
    return aggregate(
        candidates, ["node"], f"min_by(choice, xxhash64(choice, {seed})) AS merged"
    )


def spanning_links(edges: DataFrame) -> DataFrame:
    """Reduce the edges to one per node and batch, preserving nodes and components.

    This needs no shuffle and removes most edges of a dense graph whose adjacent edges are
    co-located.
    """

    def link_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, MAX_BUFFERED_BATCHES):
            endpoints = np.concatenate(
                [c.to_numpy() for c in pa.Table.from_batches(chunk).columns]
            )
            node_ids, inverse = np.unique(endpoints, return_inverse=True)
            roots = union_sets(np.arange(len(node_ids)), *inverse.reshape(2, -1))
            yield pa.record_batch({"a": node_ids, "b": node_ids[roots]})

    return edges.select("a", "b").mapInArrow(link_to_roots, "a bigint, b bigint")


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each pair ``a``, ``b``. ``roots`` maps each index to its set's minimum."""
    a, b = roots[a], roots[b]
    while (a != b).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        a, b = roots[a], roots[b]
    return roots


def partition_graph(
    nodes: DataFrame, arcs: DataFrame, size: int = BLOCK_NODES, order_col: str = "node"
) -> tuple[DataFrame, int]:
    """Assign each ``node`` a ``block`` with few cross-block edges; also return the block count.

    Every ``component`` is split along ``order_col`` into chunks of at most ``size`` nodes which,
    excluding the last node, have at most ``size * LINKS_PER_NODE`` of the ``arcs``. The chunks are
    packed in sequence into at least one block per core, each going to the block in which it starts.
    An iterative algorithm can then do all of its intra-block work in a single pass.
    """
    spark = nodes.sparkSession
    sort_keys = ["component", order_col, "node"]
    capacity = size * LINKS_PER_NODE
    degrees = aggregate(arcs, ["node"], "count(*) AS arcs")
    weighted = nodes.join(hint_merge_join(degrees), "node", "left").selectExpr(
        *nodes.columns, f"greatest(arcs, {LINKS_PER_NODE}) AS weight"
    )
    ordered = weighted.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    position_cols = {
        "run": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    with scratch(spark) as checkpoint:
        indexed = checkpoint(ordered.withColumns(position_cols))
        total_weight = indexed.selectExpr("sum(weight)").first()[0] or 1
        num_blocks = max(
            spark.sparkContext.defaultParallelism, ceil(total_weight / capacity)
        )
        indexed = checkpoint(_with_cumulative_weight(indexed).coalesce(num_blocks))
        component_offsets = hint_merge_join(
            aggregate(indexed, ["component"], "min(before) AS start")
        )
        block_expr = f"int((before - (before - start) % {capacity}) div {ceil(total_weight / num_blocks)}) AS block"
        partitioned_nodes = skew_safe_join(
            indexed, component_offsets, "component"
        ).selectExpr(*nodes.columns, block_expr)
        return stage(partitioned_nodes), num_blocks


def _with_cumulative_weight(df: DataFrame) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight`` by ``place``, windowed per ``run``."""
    offsets = aggregate(df, ["run"], "sum(weight) AS weight")
    offsets = offsets.selectExpr(
        "run", "sum(weight) OVER (ORDER BY run) - weight AS earlier"
    )
    local_prefix_sum = "sum(weight) OVER (PARTITION BY run ORDER BY place) - weight"
    return df.join(hint_shuffle_hash_join(offsets), "run").selectExpr(
        "*", f"earlier + {local_prefix_sum} AS before"
    )


def apply_per_block(
    df: DataFrame,
    num_partitions: int,
    func: Callable[..., pa.Table],
    schema: StructType | str,
    cogroup_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to the rows of each ``block``, spreading blocks over ``num_partitions`` tasks.

    Adaptive execution sizes partitions by bytes and would otherwise coalesce all small blocks.
    If ``cogroup_df`` is given, ``func`` receives its rows for the block as a second argument.
    """
    grouped = df.repartitionById(num_partitions, "block").groupBy("block")
    if cogroup_df is not None:
        grouped = grouped.cogroup(
            cogroup_df.repartitionById(num_partitions, "block").groupBy("block")
        )
    return grouped.applyInArrow(func, schema)


def with_intra_block_neighbours(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Add ``inner``, the list of each ``node``'s neighbours that are in the same ``block``."""
    node_blocks = nodes.select("node", "block")
    neighbour_blocks = node_blocks.toDF("neighbour", "block")
    internal_arcs = arcs.join(node_blocks, "node").join(
        neighbour_blocks, ["neighbour", "block"]
    )
    adjacency_lists = aggregate(
        internal_arcs, ["node"], "collect_list(neighbour) AS inner"
    )
    return nodes.join(adjacency_lists, "node", "left")


def intra_block_arcs(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the arcs in a ``with_intra_block_neighbours`` block as (source, target) row indices."""
    adjacency_lists = block["inner"].combine_chunks()
    target_indices = pc.index_in(
        adjacency_lists.flatten(), block["node"].combine_chunks()
    )
    return adjacency_lists.value_parent_indices().to_numpy(), target_indices.to_numpy()
