"""Maximum flow on a bipartite graph of senders and receivers.

The flow is increased along *augmenting paths*: a sender with remaining supply sends to a saturated
receiver, another sender of that receiver redirects the same amount to the next receiver, and so on
until one has spare capacity. The flow is maximum when no augmenting path remains.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from headroom.operators.keyed import aggregate, last_per_key
from headroom.workspace import scratch, stage


def solve_max_flow(links: DataFrame) -> DataFrame:
    """Compute a maximum flow and return the links that carry a positive ``amount``.

    ``links`` has a ``sender`` with its ``supply``, a ``receiver`` with its capacity ``room``, and
    their connected ``component``. No node may be both a sender and a receiver. Each iteration
    augments along many paths at once, until the search finds none.
    """
    with scratch(links.sparkSession) as checkpoint:
        flow = checkpoint(links.selectExpr("*", "0L AS amount"))
        while not (paths := _find_augmenting_paths(flow, checkpoint)).isEmpty():
            path_steps = paths.selectExpr(
                "gain", "chain", "explode(sequence(1, size(chain) - 1)) AS k"
            )
            deltas = path_steps.selectExpr(
                "chain[k - k % 2] AS sender",
                "chain[k - 1 + k % 2] AS receiver",
                "IF(k % 2 = 1, gain, -gain) AS change",
            )
            with_deltas = flow.join(deltas, ["sender", "receiver"], "left")
            flow = checkpoint(
                with_deltas.selectExpr(
                    *links.columns, "amount + nvl(change, 0) AS amount"
                )
            )
        return stage(
            flow.filter("amount > 0").select(
                "component", "sender", "receiver", "amount"
            )
        )


def _find_augmenting_paths(
    flow: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find at most one path (``chain``), with its ``gain``, per sender with remaining supply.

    Runs a multi-source breadth-first search from these senders, stepping from receiver to receiver
    through a sender. A node is assigned to the first search that reaches it, and a search stops
    when it finds spare capacity, so the paths are node-disjoint. Each step writes only its own
    frontier.
    """
    residual_supply = aggregate(
        flow, ["sender"], "max(supply) - sum(amount) AS gain"
    ).filter("gain > 0")
    residual_capacity = aggregate(flow, ["receiver"], "max(room) - sum(amount) AS free")
    senders = residual_supply.selectExpr("sender", "array(sender) AS chain", "gain")
    frontiers = []
    while True:
        forward_paths = senders.join(flow, "sender").selectExpr(
            "receiver", "array_append(chain, receiver) AS chain", "gain"
        )
        if frontiers:
            forward_paths = forward_paths.join(
                reduce(DataFrame.union, frontiers), "receiver", "left_anti"
            )
        frontier = last_per_key(forward_paths, ["receiver"], ["gain", "chain"]).join(
            residual_capacity, "receiver"
        )
        frontiers.append(checkpoint(frontier.selectExpr("*", "chain[0] AS origin")))
        visited = reduce(DataFrame.union, frontiers)
        active_paths = frontiers[-1].join(
            frontiers[-1].filter("free > 0").select("origin"), "origin", "anti"
        )
        backward_paths = active_paths.join(
            flow.filter("amount > 0"), "receiver"
        ).selectExpr(
            "sender",
            "array_append(chain, sender) AS chain",
            "least(gain, amount) AS gain",
        )
        visited_senders = visited.selectExpr("element_at(chain, -2) AS sender")
        unvisited_senders = backward_paths.join(visited_senders, "sender", "anti")
        senders = last_per_key(unvisited_senders, ["sender"], ["gain", "chain"])
        if senders.isEmpty():
            complete_paths = visited.filter("free > 0")
            path_gains = complete_paths.selectExpr(
                "origin", "chain", "least(gain, free) AS gain"
            )
            return checkpoint(last_per_key(path_gains, ["origin"], ["gain", "chain"]))
