import numpy as np
import pyarrow as pa

from headroom.llm.top_k import (
    VectorBlock,
    quantize,
    segment_statistics,
    prune_candidates,
    top_k,
)

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def test_finer_segments_give_tighter_lower_bounds():
    a, b = np.random.default_rng(10).integers(-99, 99, (2, 500, 64))
    levels = [segment_statistics(a, n) - segment_statistics(b, n) for n in (32, 8, 2)]
    distances = [np.square(difference).sum(axis=1) for difference in [*levels, a - b]]
    assert (np.diff(distances, axis=0) >= -1e-6).all()


def test_pruning_drops_most_pairs_but_keeps_all_meeting_threshold():
    random_walks = np.random.default_rng(11).integers(-9, 10, (300, 64)).cumsum(axis=1)
    block = VectorBlock(
        pa.table({"vec_id": range(300), "vector": random_walks.tolist()}),
        64,
        (32, 8, 2),
    )
    scores = random_walks @ random_walks.T
    all_indices = np.arange(300)
    np.fill_diagonal(scores, scores.min())
    thresholds = np.sort(scores)[:, -5]
    candidates = set(
        zip(*prune_candidates(block, all_indices, block, all_indices, thresholds))
    )
    assert (
        set(zip(*np.nonzero(scores >= thresholds[:, None]))) <= candidates
        and len(candidates) < 0.05 * 300**2
    )


def test_top_k_across_multiple_blocks_matches_brute_force(spark):
    vectors = np.random.default_rng(12).integers(-3, 4, (1500, 11))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = top_k(df.filter("vec_id % 5 = 0"), df, 4, block_components=2000).collect()
    expected = []
    for query_id in range(0, 1500, 5):
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert sorted(map(tuple, actual)) == expected


def test_handles_edge_case_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 1.0, 7.0]),
    ]
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf")],
        [1e30],
        [1e10],
    ]
    rows = [*valid_rows, (None, [9.0]), *enumerate(invalid_vectors, start=4)]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    df = df.withColumn("vector", quantize("embedding")).selectExpr(
        "*", "1 row", "2 score"
    )
    actual = top_k(df.filter("vec_id NOT IN (1, 2, 3)"), df, 5).collect()
    assert sorted(actual) == [(0, 1, 1, 32768), (0, 2, 2, 0), (0, 3, 3, -65792)]
    assert top_k(df, df.limit(0), 5).isEmpty() and top_k(df.limit(0), df, 5).isEmpty()
