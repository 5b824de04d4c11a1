import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from headroom.llm.minhash import MinHash
from tests.llm.support import EDGE_CASE_TEXTS, random_sentence, make_shingles, values


def estimate_similarities(spark, minhash: MinHash, pairs: list[tuple]) -> np.ndarray:
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    fingerprints_df = pairs_df.select(
        *(minhash.fingerprint(column).alias(column) for column in "ab")
    )
    return np.array(values(fingerprints_df, minhash.similarity("a", "b")))


@pytest.mark.parametrize("minhash", [MinHash(), MinHash(bins=1024, bits=1)])
def test_estimates_are_unbiased_for_texts_with_fewer_and_more_shingles_than_bins(
    spark, minhash
):
    rng, pairs = random.Random(8), []
    for num_words in [12, 40, 400, 2000] * 50:
        prefix = random_sentence(rng, num_words)
        pairs.append(
            tuple(
                f"{prefix} {random_sentence(rng, rng.randint(1, num_words))}"
                for _ in "ab"
            )
        )
    shingle_sets = [
        (set(make_shingles(a, 5)), set(make_shingles(b, 5))) for a, b in pairs
    ]
    errors = estimate_similarities(spark, minhash, pairs) - [
        len(a & b) / len(a | b) for a, b in shingle_sets
    ]
    assert (
        np.abs(errors.reshape(-1, 4).mean(axis=0)).max() < 0.02 and errors.std() < 0.04
    )


def test_short_unrelated_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, MinHash(), [(f"a{n}", f"b{n}") for n in range(300)]
        ).max()
        < 0.1
    )


def test_long_texts_are_not_truncated(spark):
    prefix, suffix_a, suffix_b = (
        random_sentence(random.Random(seed), 60_000) for seed in range(3)
    )
    similarities = estimate_similarities(
        spark, MinHash(), [(f"{prefix} {suffix_a}", f"{prefix} {suffix_b}")]
    )
    assert similarities[0] == pytest.approx(1 / 3, abs=0.1)


def test_handles_edge_case_texts(spark, documents):
    minhash = MinHash()
    matching_pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " "),
        ("A  b", "a\nB"),
    ]
    *match_scores, mismatch_score = estimate_similarities(
        spark, minhash, [*matching_pairs, (None, "word")]
    )
    assert set(match_scores) == {1.0} and mismatch_score < 0.1
    null_fingerprint = lit(None).cast("array<bigint>")
    assert values(
        spark.range(1), minhash.similarity(null_fingerprint, null_fingerprint)
    ) == [None]
    first, second = values(
        documents([(1, "text"), (1, "text")]), minhash.fingerprint("text")
    )
    assert first == second and len(first) == 16
    assert values(documents([]), minhash.fingerprint("text")) == []


def test_rejects_bins_not_aligned_to_64_bit_words():
    with pytest.raises(ValueError):
        MinHash(bins=100, bits=1)
