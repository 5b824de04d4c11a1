import bisect
import random
from collections import Counter
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

from headroom.llm.best_fit import pack_best_fit
from headroom.llm.jobs import TRAINING_TOKENIZER
from headroom.llm.packing import assemble_sequences, pack_documents
from headroom.llm.vocabulary import get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, random_sentence


def reference_pieces(rows, capacity: int) -> list[tuple]:
    """Return ``(doc_id, piece, start, length, ids)`` per piece, using the tokenizers library."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TRAINING_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
    return pieces


def reference_best_fit(lengths: list[int], capacity: int) -> int:
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(gaps, length)
        bisect.insort(
            gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length
        )
    return len(gaps)


def count_sequences(rows, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within ``capacity``."""
    sorted_pieces = sorted((row.sequence_id, row.offset, row.length) for row in rows)
    for _, pieces in groupby(sorted_pieces, lambda piece: piece[0]):
        end = 0
        for _, offset, length in pieces:
            assert offset == end
            end += length
        assert end <= capacity
    return len({row.sequence_id for row in rows})


def test_competing_items_fill_tightest_available_gaps(spark):
    lengths = [90, 80, 70, 60, 19, 18, None, 0, 101]
    items_df = spark.createDataFrame(
        [(n, "old") for n in lengths], "length int, offset string"
    )
    placements = {
        row.length: (row.sequence_id, row.offset)
        for row in pack_best_fit(items_df, 100).collect()
    }
    assert placements[19] == (placements[80][0], 80) and placements[18] == (
        placements[70][0],
        70,
    )
    assert placements[None] == placements[0] == placements[101] == (None, None)


def test_partitioned_packing_of_skewed_lengths_matches_serial_efficiency(spark):
    rng = random.Random(4)
    lengths = [1] * 2000 + [
        min(int(rng.lognormvariate(4.5, 1)) + 1, 512) for _ in range(4000)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = pack_best_fit(
        session.createDataFrame(zip(lengths), "length int"), 512
    ).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    assert count_sequences(rows, 512) <= 1.005 * reference_best_fit(lengths, 512)


def test_packing_preserves_tokens_and_splits_only_long_documents(documents, vocabulary):
    boundary_texts = [" a" * n for n in (62, 63, 64, 127)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        random_sentence(random.Random(5), 20_000),
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    packed_df = pack_documents(documents(rows), vocabulary, capacity=64)
    pieces = packed_df.collect()
    actual = Counter(
        (p.doc_id, p.piece, p.start, p.length, bytes(p.ids)) for p in pieces
    )
    assert actual == Counter(reference_pieces(rows, 64))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(pieces, 64)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_empty_input(documents, vocabulary):
    assert pack_documents(documents([]), vocabulary).collect() == []
