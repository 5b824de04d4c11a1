"""Polygon adjacency based on shared edges."""

from pyspark.sql import DataFrame

from headroom.operators.keyed import aggregate
from headroom.operators.outlines import EDGE, edges, normalize_edge_direction


def find_adjacent_pairs(layer: DataFrame, key: str) -> DataFrame:
    """Return the key pairs ``a`` < ``b`` whose features share an edge with identical endpoints.

    ``shared_edges`` is the number of shared edges and ``shared_length`` is their total length.
    Features with the same key are treated as one; those with a null key or no area are ignored.
    Edges are shuffled once, and keys are deduplicated per edge, however many features repeat it.
    """
    keyed = layer.selectExpr(f"{key} AS owner", "geom").filter("owner IS NOT NULL")
    edge_owners = aggregate(
        normalize_edge_direction(edges(keyed)), EDGE, "collect_set(owner) AS owners"
    )
    pairs = (
        edge_owners.filter("size(owners) > 1")
        .selectExpr(f"{EDGE.length()} AS length", "owners", "explode(owners) AS a")
        .selectExpr("length", "a", "explode(owners) AS b")
        .filter("a < b")
    )
    return aggregate(
        pairs, ["a", "b"], "count(*) AS shared_edges", "sum(length) AS shared_length"
    )


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Expand each ``a``, ``b`` pair into two directed edges of ``node`` and ``neighbour``."""
    return pairs.selectExpr(
        "inline(array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour)))"
    )
