import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from headroom.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    fingerprint,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import EDGE_CASE_TEXTS, random_sentence, make_shingles, values
from tests.support.plans import get_final_plan


def reference_fingerprint(text: str | None) -> int:
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42)
        for shingle in make_shingles(text, 3)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by comparing all pairs."""
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            labels[a] != labels[b]
            and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
            <= max_distance
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c a b c a b c x",
        random_sentence(random.Random(1), 70_000),
    ]
    actual = values(documents(enumerate(texts)), fingerprint("text"))
    assert [value % 2**64 for value in actual] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_probes_and_chain_filters_cover_all_differences_within_distance(distance):
    ring = SegmentRing(distance)
    patterns = (
        sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)
    )
    differences = np.fromiter(patterns, np.uint64)
    covered = np.zeros(len(differences), bool)
    for start, mask in ring.probes():
        passes = differences & mask == 0
        for length, masks in enumerate(ring.chain_masks(), start=1):
            passes &= np.bitwise_count(differences & masks[start]) <= ring.budget(
                length
            )
        covered |= passes
    assert covered.all()


def test_bucket_keys_use_half_of_fingerprint_bits():
    assert {mask.bit_count() for _, mask in SegmentRing(3).probes()} == {32}


def test_clustering_with_tiled_buckets_matches_brute_force(spark):
    rng = random.Random(2)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_random_bits(chain[-1], rng.choice([3] * 20 + [4])))
    neighbours = [flip_random_bits(centre, rng.randint(1, 5)) for _ in range(500)]
    all_hashes = [
        *chain,
        *neighbours,
        *[centre] * 400,
        *(rng.getrandbits(64) for _ in range(100)),
    ]
    rng.shuffle(all_hashes)
    fingerprints = {doc_id: value - 2**63 for doc_id, value in enumerate(all_hashes)}
    fingerprints_df = spark.createDataFrame(
        fingerprints.items(), "doc_id bigint, fingerprint bigint"
    )
    actual = dict(cluster_fingerprints(fingerprints_df, tile_size=8).collect())
    assert {
        doc_id: actual[value] for doc_id, value in fingerprints.items()
    } == reference_groups(fingerprints, 3)


def test_keeps_one_row_per_near_duplicate_group(documents):
    rng = random.Random(3)
    text = random_sentence(rng, 20_000)
    other_text = random_sentence(rng, 300)
    duplicates = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, f"{text} more"),
        (None, text),
    ]
    docs_df = documents(
        [*duplicates, (7, other_text), (11, None), (12, ""), (13, " \n")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert "ShuffledHashJoin" in get_final_plan(
        deduped_df
    ) and "Broadcast" not in get_final_plan(deduped_df)
    assert deduped_df.schema.simpleString() == docs_df.schema.simpleString()
    actual = sorted(
        (row.doc_id, row.text, row.fingerprint) for row in deduped_df.collect()
    )
    assert actual == [
        (3, text.upper(), "mine"),
        (7, other_text, "mine"),
        (11, None, "mine"),
    ]


def test_empty_input(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []
