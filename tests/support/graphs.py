"""Reference graph algorithms for validating the distributed implementations."""

from collections import defaultdict

import numpy as np

from tests.support import shapes


def build_adjacency(edges) -> dict[int, set]:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def find_adjacent_pairs(features) -> set[tuple]:
    """Return the key pairs whose geometries share an edge, given ``(key, geom)`` tuples."""
    keys_by_edge = defaultdict(set)
    for key, geom in features:
        if key is not None and shapes.area(geom) > 0:
            for edge in shapes.edges(geom):
                keys_by_edge[frozenset(edge)].add(key)
    return {
        (a, b) for keys in keys_by_edge.values() for a in keys for b in keys if a < b
    }


def bfs_distances(adjacency: dict, start) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reference_components(edges) -> dict:
    adjacency, labels = build_adjacency(edges), {}
    for node in sorted(adjacency):
        if node not in labels:
            labels |= dict.fromkeys(bfs_distances(adjacency, node), node)
    return labels


def solve_harmonic(edges, known_values: dict) -> dict:
    """Interpolate the unknown nodes connected to a known node, using a dense Laplacian solve."""
    adjacency = build_adjacency(edges)
    labels = reference_components(edges)
    known_components = {labels[node] for node in known_values if node in labels}
    unknowns = [
        node
        for node in labels
        if node not in known_values and labels[node] in known_components
    ]
    laplacian = [
        [len(adjacency[a]) if a == b else -(b in adjacency[a]) for b in unknowns]
        for a in unknowns
    ]
    rhs = [
        sum(known_values.get(neighbour, 0) for neighbour in adjacency[node])
        for node in unknowns
    ]
    return (
        dict(zip(unknowns, np.linalg.solve(laplacian, rhs).tolist()))
        if unknowns
        else {}
    )


def reference_max_flow(edges, supply: dict, capacity: dict) -> int:
    """Compute the maximum flow from senders to receivers using Edmonds-Karp."""
    residual = defaultdict(lambda: defaultdict(int))
    for sender, receiver in edges:
        residual["in"][sender] = residual[sender][receiver] = supply[sender]
        residual[receiver]["out"] = capacity[receiver]
    while True:
        paths, queue = {"in": []}, ["in"]
        for node in queue:
            for neighbour, amount in residual[node].items():
                if amount and neighbour not in paths:
                    paths[neighbour] = [*paths[node], (node, neighbour)]
                    queue.append(neighbour)
        if "out" not in paths:
            return sum(residual["out"].values())
        amount = min(residual[a][b] for a, b in paths["out"])
        for a, b in paths["out"]:
            residual[a][b] -= amount
            residual[b][a] += amount
