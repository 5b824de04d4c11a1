"""Byte-level BPE encoding and decoding, as column functions that need no shuffle.

Each pretoken (a match of the split pattern) starts as one token per byte. A segment tree over its
byte positions stores the merge rank of the pair starting at each position, so the root gives the
leftmost pair with the lowest rank. Merging that pair updates three leaves: those of its left
token, its right token and the preceding active token. A pretoken of n bytes therefore takes
O(n log n) steps, even when it is very long.

Within a batch, words and pretokens are deduplicated so that each is split or merged only once,
and tree updates are vectorized across many pretokens.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from headroom.llm.texts import (
    map_texts,
    to_numpy,
    counts_to_offsets,
    get_bytes_and_offsets,
    batch_slices,
)
from headroom.llm.vocabulary import SPLIT_PATTERN, Vocabulary

# Larger batches benefit more from word deduplication.
BATCH_BYTES = 8 << 20
# Number of token ids decoded per batch.
DECODE_BATCH_IDS = 1 << 19
# Total leaves across the trees updated together; small enough to fit in a core's cache.
FOREST_LEAVES = 1 << 16

_NO_MERGE = (1 << 31) - 1
_NO_TOKEN = -1
# Fast path: most words are one run of Latin or Cyrillic letters, which forms a single pretoken.
_SINGLE_PRETOKEN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text into token ids, as ``array<int>``.

    A null or empty text yields no ids. Special token strings are encoded as ordinary text.
    """
    return map_texts(text, Encoder(vocabulary), "array<int>", BATCH_BYTES)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids into bytes; cast the result to get a string.

    Returns null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    tokens = pa.array([*vocabulary.tokens, None], pa.binary())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = to_numpy(id_lists.flatten().fill_null(_NO_TOKEN))
        token_bytes = tokens.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(tokens)), flat_ids, len(tokens) - 1
            )
        )
        offsets = counts_to_offsets(to_numpy(id_lists.value_lengths().fill_null(0)))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        lengths = to_numpy(id_lists.value_lengths().fill_null(0))
        return pa.concat_arrays(
            [
                decode_batch(id_lists[batch])
                for batch in batch_slices(lengths, DECODE_BATCH_IDS)
            ]
        )

    return decode_ids(ids)


class RankForest:
    """Min segment trees, one per row of ``ranks``, stored in a single heap-ordered array.

    The width of ``ranks`` must be a power of two. Each node packs the minimum rank of its subtree
    into the upper 32 bits and that leaf's position into the lower 32 bits, so taking the minimum
    of two nodes breaks ties in favour of the leftmost.
    """

    def __init__(self, ranks: np.ndarray):
        num_trees, width = ranks.shape
        self._leaves = ranks.size
        self._height = width.bit_length() - 1
        self._roots = np.arange(num_trees, 2 * num_trees)
        self._nodes = np.empty(2 * ranks.size, np.int64)
        level = self._nodes[ranks.size :] = ranks.ravel() << 32 | np.arange(ranks.size)
        for _ in range(self._height):
            level = np.minimum(level[::2], level[1::2])
            self._nodes[len(level) : 2 * len(level)] = level

    def least(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each tree with merges left."""
        root_values = self._nodes[self._roots]
        has_merge = root_values < _NO_MERGE << 32
        self._roots, root_values = self._roots[has_merge], root_values[has_merge]
        return root_values >> 32, root_values & 0xFFFFFFFF

    def update(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Set the leaves at ``positions`` to ``ranks`` and recompute their ancestors."""
        node = positions + self._leaves
        value = ranks << 32 | positions
        self._nodes[node] = value
        for _ in range(self._height):
            np.minimum(value, self._nodes[node ^ 1], out=value)
            node >>= 1
            self._nodes[node] = value


class PairRankTable:
    """Hash table from token id pairs to merge ranks. Collisions fall back to binary search."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        pairs = left << 32 | right
        order = np.argsort(pairs)
        # Append a sentinel entry that matches no pair; empty slots point to it.
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], _NO_MERGE)
        self._bits = len(pairs).bit_length() + 3
        slots, first_index, slot_counts = np.unique(
            self._slots(pairs[order]), True, return_counts=True
        )
        self._entries = np.full(1 << self._bits, len(pairs), np.int32)
        self._entries[slots] = np.where(slot_counts == 1, first_index, -1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        entries = self._entries.take(self._slots(pairs)).astype(np.int64)
        collisions = np.flatnonzero(entries < 0)
        entries[collisions] = self._pairs.searchsorted(pairs[collisions])
        return np.maximum(
            self._ranks[entries], (self._pairs[entries] != pairs) * _NO_MERGE
        )

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * 0x9E3779B97F4A7C15 >> (64 - self._bits)).view(
            np.int64
        )


class Encoder:
    """Encodes an Arrow array of texts into lists of token ids."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, rank, merged = vocabulary.merges.astype(np.int64).T
        self._ranks = PairRankTable(left, right, rank)
        self._merged = np.zeros(rank.max(initial=0) + 1, np.int64)
        self._merged[rank] = merged
        self._byte_ids = np.array(
            [vocabulary.tokens.index(bytes([b])) for b in range(256)]
        )
        self._first_ranks = self._ranks(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        )
        self._pattern = regex.compile(SPLIT_PATTERN)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return _encode_string_lists(_split_words(texts), self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_simple = to_numpy(pc.match_substring_regex(words, _SINGLE_PRETOKEN_PATTERN))
        simple_words = words.filter(is_simple)
        other_words = words.filter(~is_simple)
        simple_pretokens = pa.ListArray.from_arrays(
            np.arange(len(simple_words) + 1), simple_words
        )
        other_pretokens = pa.array(
            map(self._pattern.findall, to_numpy(other_words)),
            simple_pretokens.type,
            size=len(other_words),
        )
        ids = _encode_string_lists(
            pa.concat_arrays([other_pretokens, simple_pretokens]), self._encode_matches
        )
        return ids.take(_invert_permutation(np.argsort(is_simple, kind="stable")))

    def _encode_matches(self, pretokens: pa.Array) -> pa.ListArray:
        """Bucket pretokens by segment tree width and apply merges to each bucket in batches."""
        data, offsets = get_bytes_and_offsets(pretokens)
        lengths = np.diff(offsets)
        widths = 1 << np.ceil(np.log2(lengths)).astype(np.int64)
        order, encoded = [], []
        for width in np.unique(widths).tolist():
            bucket = np.flatnonzero(widths == width)
            batch_size = max(FOREST_LEAVES // width, 1)
            for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                padded = data.take(offsets[batch, None] + np.arange(width), mode="clip")
                valid_mask = np.arange(width) < lengths[batch, None]
                encoded.append(self._merge(padded.astype(np.int64), valid_mask))
                order.append(batch)
        return pa.concat_arrays(encoded).take(
            _invert_permutation(np.concatenate(order))
        )

    def _merge(self, rows: np.ndarray, valid_mask: np.ndarray) -> pa.ListArray:
        """Apply BPE merges to the valid bytes of each padded row until no ranked pair remains."""
        # A trailing sentinel row serves as the neighbour of every row's first and last token.
        sentinel, width = rows.size, rows.shape[1]
        tokens = np.full(sentinel + width, _NO_TOKEN)
        ranks = np.full((len(rows) + 1, width), _NO_MERGE)
        np.copyto(
            tokens[:sentinel], self._byte_ids[rows.ravel()], where=valid_mask.ravel()
        )
        initial_ranks = self._first_ranks[rows[:, :-1] << 8 | rows[:, 1:]]
        np.copyto(ranks[:-1, :-1], initial_ranks, where=valid_mask[:, 1:])
        prev_pos = np.arange(len(tokens)) - 1
        next_pos = np.arange(len(tokens)) + 1
        prev_pos[::width] = next_pos[width - 1 :: width] = sentinel
        forest = RankForest(ranks)
        rank, merge_pos = forest.least()
        while len(merge_pos):
            removed_pos = next_pos[merge_pos]
            left = prev_pos[merge_pos]
            right = next_pos[removed_pos]
            tokens[merge_pos], tokens[removed_pos] = self._merged[rank], _NO_TOKEN
            next_pos[merge_pos], prev_pos[right] = right, merge_pos
            changed_pos = np.concatenate([left, merge_pos])
            ranks = self._ranks(tokens[changed_pos], tokens[next_pos[changed_pos]])
            forest.update(
                np.concatenate([changed_pos, removed_pos]),
                np.concatenate([ranks, np.full(len(merge_pos), _NO_MERGE)]),
            )
            rank, merge_pos = forest.least()
        is_token = tokens[:sentinel] != _NO_TOKEN
        offsets = counts_to_offsets(is_token.reshape(-1, width).sum(axis=1))
        return pa.ListArray.from_arrays(
            offsets, tokens[:sentinel][is_token].astype(np.int32)
        )


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into words at boundaries that no pretoken can span.

    Boundaries fall before a space that is not preceded by whitespace, and between an ASCII letter
    and a following ASCII non-letter.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1 : len(data)] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero((data == ord(" ")) & ~is_boundary[:-1])
    prev_byte, prev2_byte = (
        data.take(spaces - lag, mode="clip").astype(np.int64) for lag in (1, 2)
    )
    is_boundary[spaces] = (prev_byte > ord(" ")) & ~np.isin(
        prev2_byte << 8 | prev_byte, _UNICODE_SPACE_SUFFIXES
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), words)


def _encode_string_lists(
    lists: pa.ListArray, encoder: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each list's strings and concatenate the ids, encoding each distinct string once."""
    if not len(lists.values):
        return pa.array([[]] * len(lists), pa.list_(pa.int32()))
    dict_array = lists.values.dictionary_encode()
    ids = encoder(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
