import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from headroom.llm import bpe
from headroom.llm.jobs import MULTILINGUAL_RANKS, TRAINING_TOKENIZER
from headroom.llm.vocabulary import (
    SPLIT_PATTERN,
    read_ranks,
    read_tokenizer_json,
    get_tokenizer_path,
)
from tests.llm.support import EDGE_CASE_TEXTS, random_sentence, values

_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　\0'.!-_07aAéßЖ漢😀²",
    "  ",
    "'s",
    "'ll",
    " the",
    "aa",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=40).map("".join), min_size=1
)


def build_tiktoken_encoding(vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))


def test_rank_forest_returns_leftmost_minimum_after_updates():
    rng = np.random.default_rng(6)
    leaves = rng.integers(0, 5, (7, 16))
    forest = bpe.RankForest(leaves)
    for _ in range(50):
        min_ranks, min_indices = forest.least()
        assert (min_ranks == leaves.min(axis=1)).all()
        assert (min_indices == 16 * np.arange(7) + leaves.argmin(axis=1)).all()
        update_indices = rng.choice(leaves.size, 20, replace=False)
        new_ranks = rng.integers(0, 5, 20)
        leaves.flat[update_indices] = new_ranks
        forest.update(update_indices, new_ranks)


def test_token_ids_match_tiktoken_and_tokenizers(ranks, vocabulary):
    rank_encoder = bpe.Encoder(ranks)
    merge_encoder = bpe.Encoder(vocabulary)
    encoding = build_tiktoken_encoding(ranks)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TRAINING_TOKENIZER))

    @settings(max_examples=150, deadline=None)
    @given(TEXTS_STRATEGY)
    def check(texts):
        assert rank_encoder(pa.array(texts)).to_pylist() == list(
            map(encoding.encode_ordinary, texts)
        )
        assert merge_encoder(pa.array(texts)).to_pylist() == [
            tokenizer.encode(t).ids for t in texts
        ]

    check()


def test_encode_decode_round_trip(documents, ranks):
    long_text = random_sentence(random.Random(7), 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 9_000,
        " " * 5_000 + "x",
        long_text,
        long_text,
    ]
    docs = documents(enumerate(texts)).withColumn("ids", bpe.encode("text", ranks))
    rows = docs.select("ids", bpe.decode("ids", ranks).cast("string")).collect()
    encoding = build_tiktoken_encoding(ranks)
    assert rows == [
        (encoding.encode_ordinary(text or ""), text or "") for text in texts
    ]
    assert values(documents([]), bpe.decode(bpe.encode("text", ranks), ranks)) == []


def test_invalid_token_ids_decode_to_null(spark, ranks):
    id_lists = [None, [None], [-1], [len(ranks.tokens)], [], [ranks.tokens.index(b"a")]]
    df = spark.createDataFrame(zip(id_lists), "ids array<int>").coalesce(1)
    assert values(df, bpe.decode("ids", ranks)) == [None, None, None, None, b"", b"a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(get_tokenizer_path("word_bpe_49k.json"))
