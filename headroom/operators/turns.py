"""Parallel greedy allocation over links, equivalent to processing them in a fixed order.

A link's amount is resolved once all earlier links at both of its endpoints are. Each block of nodes
therefore processes its links in order, and each endpoint stops at the first link that depends on
another block. An iteration resolves the links that both endpoints have reached and carries over
only the pending links and nodes, with the number of tasks scaled to the remaining work.
"""

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from headroom.operators.adjacency import to_bidirectional_edges
from headroom.operators.components import (
    BLOCK_NODES,
    connected_components,
    apply_per_block,
    spanning_links,
    partition_graph,
)
from headroom.operators.keyed import aggregate, hint_shuffle_hash_join, hint_merge_join
from headroom.workspace import scratch, stage, estimate_num_tasks

_LINK_COLUMNS = ["cost", "a", "b"]
_LINK_SCHEMA = "cost bigint, a bigint, b bigint"
_OFFER_SCHEMA = f"{_LINK_SCHEMA}, stock bigint"


def allocate_greedily(
    links: DataFrame, nodes: DataFrame, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Allocate to each link, in order, the minimum remaining stock of its two endpoints.

    Returns the links with a positive ``amount``. ``links`` has the endpoints ``a`` and ``b`` and a
    ``cost``, and is processed in order of cost, then ``a``, then ``b``. ``nodes`` has each
    ``node``'s positive ``stock`` and a ``position`` that sorts linked nodes close together.
    """
    spark, resolved = links.sparkSession, []
    with scratch(spark) as checkpoint:
        links = checkpoint(links.select(*_LINK_COLUMNS))
        linked_nodes = nodes.join(
            hint_merge_join(connected_components(spanning_links(links))), "node"
        )
        nodes, num_blocks = partition_graph(
            linked_nodes, to_bidirectional_edges(links), block_nodes, "position"
        )
        nodes, num_pending = nodes.select("node", "block", "stock"), links.count()
        while num_pending or not resolved:
            num_tasks = min(num_blocks, estimate_num_tasks(spark, num_pending))
            offers = _compute_all_offers(links, nodes, num_tasks)
            amount_expr = "IF(count(stock) = 2, min(stock), NULL) AS amount"
            link_amounts = aggregate(
                offers, _LINK_COLUMNS, amount_expr, "count(*) AS ends"
            )
            allocations = checkpoint(
                link_amounts.filter("ends = 2").drop("ends").coalesce(num_tasks)
            )
            resolved.append(allocations.filter("amount IS NOT NULL"))
            nodes = checkpoint(_pending_nodes(nodes, allocations).coalesce(num_tasks))
            links = allocations.filter("amount IS NULL")
            num_pending = links.count()
            links = links.join(
                hint_shuffle_hash_join(nodes.selectExpr("node AS b")), "b", "left_semi"
            )
        return stage(reduce(DataFrame.union, resolved))


def _compute_all_offers(
    links: DataFrame, nodes: DataFrame, num_tasks: int
) -> DataFrame:
    """Compute offers by routing each link to the block of ``a``, then to that of ``b`` if needed.

    Only the few cross-block links take the second step. Both steps reuse the same shuffle of each
    block's local nodes and links.
    """

    def with_block(df: DataFrame, endpoint: str) -> DataFrame:
        return df.join(
            hint_shuffle_hash_join(
                nodes.select("node", "block").toDF(endpoint, "block")
            ),
            endpoint,
        )

    local_rows = with_block(links.select(*_LINK_COLUMNS), "a").unionByName(
        nodes, allowMissingColumns=True
    )
    outgoing_links = apply_per_block(
        local_rows, num_tasks, _cross_block_links, _LINK_SCHEMA
    )
    return apply_per_block(
        local_rows,
        num_tasks,
        _compute_block_offers,
        _OFFER_SCHEMA,
        with_block(outgoing_links, "b"),
    )


def _pending_nodes(nodes: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the nodes that have an unresolved link and remaining ``stock``."""
    endpoints = allocations.selectExpr("explode(array(a, b)) AS node", "amount")
    usage = aggregate(
        endpoints, ["node"], "sum(amount) AS spent", "bool_or(amount IS NULL) AS waits"
    )
    pending = nodes.join(hint_shuffle_hash_join(usage.filter("waits")), "node")
    remaining_stock = pending.selectExpr(
        "node", "block", "stock - coalesce(spent, 0) AS stock"
    )
    return remaining_stock.filter("stock > 0")


def _split_nodes_and_links(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    return (
        block.select(["node", "stock"]).drop_null(),
        block.select(_LINK_COLUMNS).drop_null(),
    )


def _cross_block_links(block: pa.Table) -> pa.Table:
    """Return the links whose endpoint ``b`` is in another block."""
    nodes, links = _split_nodes_and_links(block)
    return links.filter(pc.invert(pc.is_in(links["b"], nodes["node"].combine_chunks())))


def _compute_block_offers(block: pa.Table, arriving: pa.Table) -> pa.Table:
    """Return the ``stock`` each local endpoint has available for a link, or null if not yet known.

    Links with a local endpoint that is known to have no stock left are dropped.
    """
    nodes, links = _split_nodes_and_links(block)
    links = pa.concat_tables(
        [links, arriving.select(_LINK_COLUMNS)], promote_options="default"
    )
    links = (
        links.group_by(_LINK_COLUMNS)
        .aggregate([])
        .sort_by([(name, "ascending") for name in _LINK_COLUMNS])
    )
    stock = dict(zip(nodes["node"].to_pylist(), nodes["stock"].to_pylist()))
    ready_nodes = set(stock)
    row_indices = []
    offers = []
    for row_index, (a, b) in enumerate(
        zip(*(links[endpoint].to_numpy().tolist() for endpoint in "ab"))
    ):
        if stock.get(a) == 0 or stock.get(b) == 0:
            continue
        local_nodes = [node for node in (a, b) if node in stock]
        row_indices += [row_index] * len(local_nodes)
        offers += [stock[node] if node in ready_nodes else None for node in local_nodes]
        if a in ready_nodes and b in ready_nodes:
            for node in local_nodes:
                stock[node] -= min(offers[-2:])
        else:
            ready_nodes.difference_update(local_nodes)
    offer_links = links.take(pa.array(row_indices, pa.int64()))
    return offer_links.append_column("stock", pa.array(offers, pa.int64()))
