"""Near-duplicate detection using SimHash fingerprints and pigeonring Hamming distance search.

The 64 bits are split into a ring of m segments. If two fingerprints differ in at most t bits, there
is a start segment from which every chain of l consecutive segments has at most l * t / m differing
bits (Qin and Xiao, "Pigeonring", VLDB 2018). This property is used in two steps:

* Bucketing. The shortest chains allow no differing bits and the next ones allow one, so all but one
  of their segments must match. With 8 segments and a distance of 3, bucket keys have 32 bits versus
  16 with the pigeonhole principle, so unrelated fingerprints rarely collide, even among billions.
* Pruning. Candidate pairs in a bucket are checked against the distance budgets of successively
  longer chains before the full Hamming distance is computed.

Fingerprints are deduplicated before the search. Skewed buckets are split into tiles, and tile pairs
are distributed across tasks. Tasks emit a spanning forest of their matches instead of all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import min_by, struct, to_json, xxhash64

from headroom.llm.texts import map_texts, to_numpy, counts_to_offsets, shingle_hashes
from headroom.operators.components import connected_components, union_sets
from headroom.operators.keyed import aggregate, skew_safe_join
from headroom.workspace import scratch, stage, estimate_num_tasks

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Target number of fingerprints per tile when splitting a bucket.
TILE_SIZE = 256


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a bigint: the bits set in more than half of the text's shingle hashes.

    Every occurrence of a repeated shingle is counted. Null or blank text has fingerprint 0.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        hashes, counts = shingle_hashes(texts, shingle_words)
        offsets = counts_to_offsets(counts)
        fingerprints = np.zeros(len(texts), np.uint64)
        for bit in range(64):
            bit_counts = np.diff(counts_to_offsets(hashes >> bit & 1)[offsets])
            fingerprints[2 * bit_counts > counts] |= 1 << bit
        return pa.array(fingerprints.view(np.int64))

    return map_texts(text, compute_simhash, "bigint")


@dataclass(frozen=True)
class SegmentRing:
    """A split of 64 bits into a ring of segments, for Hamming search within ``max_distance``."""

    max_distance: int = MAX_DISTANCE

    def __post_init__(self):
        if not 0 <= self.max_distance < 32:
            raise ValueError("The distance must be from 0 to 31 bits")

    @property
    def segments(self) -> int:
        return 2 * (self.max_distance + 1)

    def budget(self, length: int) -> int:
        """Return the number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask of ``length`` consecutive segments from ``start``, wrapping around."""
        offsets = (
            (bit * self.segments // 64 - start) % self.segments for bit in range(64)
        )
        return sum(1 << bit for bit, offset in enumerate(offsets) if offset < length)

    def probes(self) -> list[tuple[int, int]]:
        """Return the (chain start, bitmask) pairs used to build bucket keys.

        Two fingerprints within budget from a given start are equal under one of its masks.
        """
        budgets = [self.budget(length) for length in range(1, self.segments + 1)]
        exact_length = budgets.count(0)
        probe_length = budgets.count(0) + budgets.count(1)
        return [
            (start, self.chain(start, probe_length) & ~self.chain(start + excluded, 1))
            for start in range(self.segments)
            for excluded in range(exact_length, probe_length)
        ] or [(0, self.chain(0, self.segments))]

    def chain_masks(self) -> np.ndarray:
        """Return the masks of all chains shorter than the ring, indexed by [length - 1, start]."""
        starts = range(self.segments)
        return np.array(
            [[self.chain(s, length) for s in starts] for length in starts[1:]], "u8"
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null and blank texts are
    clustered like any other text, and duplicate rows are preserved. A row with a null ``doc_id``
    still connects its neighbours but never supplies the component ID. Other columns are ignored.
    """
    hashed = stage(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    groups = cluster_fingerprints(hashed, max_distance, tile_size)
    return hashed.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest ``doc_id`` in each near-duplicate group.

    If several rows share that ID, one is chosen by content hash. Rows with a null ID are dropped.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    ids = aggregate(
        groups, ["doc_id"], "any(doc_id = component_id) AS leads", "count(*) AS n"
    )
    # The retained IDs grow with the corpus, so never broadcast them. A shuffle hash join also
    # avoids sorting the texts.
    retained = stage(ids.filter("leads")).hint("shuffle_hash")
    unique_docs, duplicate_docs = (
        docs.join(
            retained.filter(predicate),
            docs["doc_id"] == retained["doc_id"],
            "left_semi",
        )
        for predicate in ("n = 1", "n > 1")
    )
    min_row = min_by(struct("*"), xxhash64(to_json(struct("*"))))
    return unique_docs.union(
        duplicate_docs.groupBy("doc_id").agg(min_row.alias("row")).select("row.*")
    )


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Map each distinct ``fingerprint`` to a ``component_id``, its cluster's minimum ``doc_id``."""
    ring = SegmentRing(max_distance)
    num_tasks = estimate_num_tasks(df.sparkSession, df.count())
    with scratch(df.sparkSession) as stage_temp:
        distinct = stage_temp(
            aggregate(df, ["fingerprint"], "min(doc_id) AS doc_id").coalesce(num_tasks)
        )
        num_search_tasks = estimate_num_tasks(
            df.sparkSession, len(ring.probes()) * distinct.count()
        )
        tiles = _build_tiles(distinct, ring, tile_size)
        components = connected_components(
            _spanning_forest(_pair_tiles(tiles).coalesce(num_search_tasks), ring)
        )
        members = stage_temp(
            distinct.join(
                components.toDF("fingerprint", "component"), "fingerprint", "left"
            )
            .selectExpr(
                "fingerprint", "doc_id", "coalesce(component, fingerprint) AS component"
            )
            .coalesce(num_tasks)
        )
        min_ids = aggregate(members, ["component"], "min(doc_id) AS component_id")
        result = skew_safe_join(members, min_ids, "component").select(
            "fingerprint", "component_id"
        )
        return stage(result.coalesce(num_tasks))


def _build_tiles(
    fingerprints: DataFrame, ring: SegmentRing, tile_size: int
) -> DataFrame:
    """Bucket the fingerprints and collect each ``tile``'s ``members``, skipping singleton buckets."""
    probes_sql = ", ".join(
        f"struct({start} AS start, {np.uint64(mask).view(np.int64)}L AS mask)"
        for start, mask in ring.probes()
    )
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"inline(array({probes_sql}))"
    ).selectExpr("fingerprint", "start", "xxhash64(mask, fingerprint & mask) AS bucket")
    sizes = aggregate(bucketed, ["start", "bucket"], "count(*) AS size").filter(
        "size > 1"
    )
    tile_counts = sizes.selectExpr(
        "start", "bucket", f"ceil(size / {int(tile_size)}) AS tiles"
    )
    tiled = skew_safe_join(bucketed, tile_counts, ["start", "bucket"]).selectExpr(
        "*", "pmod(xxhash64(fingerprint), tiles) AS tile"
    )
    keys = ["start", "bucket", "tile", "tiles"]
    return aggregate(tiled, keys, "collect_list(fingerprint) AS members")


def _pair_tiles(tiles: DataFrame) -> DataFrame:
    """Pair each tile with itself and later tiles in its bucket, distributing pairs across tasks."""
    replicated = tiles.selectExpr(
        "*", "explode(sequence(0, tiles - 1)) AS other"
    ).selectExpr("*", "least(tile, other) AS earlier", "greatest(tile, other) AS later")
    return aggregate(
        replicated,
        ["start", "bucket", "earlier", "later"],
        "any_value(IF(tile = earlier, members, NULL), true) AS members",
        "any_value(IF(tile = later, members, NULL), true) AS others",
    ).selectExpr("start", "members", "others", "earlier = later AS is_same")


def _spanning_forest(tile_pairs: DataFrame, ring: SegmentRing) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connectivity as all pairs within the max distance."""
    masks = ring.chain_masks()

    def find_matches(diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        candidates = np.arange(len(diff_bits))
        for length, mask in enumerate(masks, start=1):
            distances = np.bitwise_count(
                diff_bits[candidates] & mask[starts[candidates]]
            )
            candidates = candidates[distances <= ring.budget(length)]
        return candidates[np.bitwise_count(diff_bits[candidates]) <= ring.max_distance]

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                to_numpy(batch[side].flatten()) for side in ("members", "others")
            )
            nodes = np.union1d(left, right)
            left_nodes = nodes.searchsorted(left)
            right_nodes = nodes.searchsorted(right)
            roots = np.arange(len(nodes))
            for a, b, starts in _iter_candidate_pairs(batch):
                matches = find_matches((left[a] ^ right[b]).view(np.uint64), starts)
                roots = union_sets(
                    roots, left_nodes[a[matches]], right_nodes[b[matches]]
                )
            has_parent = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"a": nodes[has_parent], "b": nodes[roots[has_parent]]}
            )

    return tile_pairs.mapInArrow(build_edges, "a bigint, b bigint")


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield indices into the flattened ``members`` and ``others``, with their chain starts.

    Each iteration pairs every remaining member with its next candidate.
    """
    sizes = to_numpy(batch["members"].value_lengths())
    offsets = counts_to_offsets(to_numpy(batch["others"].value_lengths()))
    row = np.repeat(np.arange(len(sizes)), sizes)
    a = np.arange(len(row))
    # When a tile is paired with itself, compare each member only with the members after it.
    b = offsets[row] + to_numpy(batch["is_same"])[row] * (
        a - counts_to_offsets(sizes)[row] + 1
    )
    while (in_bounds := b < offsets[row + 1]).any():
        a = a[in_bounds]
        b = b[in_bounds]
        row = row[in_bounds]
        yield a, b, to_numpy(batch["start"])[row]
        b = b + 1
