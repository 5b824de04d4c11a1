"""Numeric feature extraction for lines of text and their adjacent lines."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from headroom.llm.texts import mix64, to_numpy, counts_to_offsets

# Punctuation that commonly surrounds words in prose.
_PUNCTUATION = ".,;:?\"'()«»„“”‘’¿¡"
_SENTENCE_END = r"[^.!?][.!?。！？][\"'”»)]?$"
# Smoothing term added to each line's word count, so one unusual word cannot dominate a ratio.
_PRIOR_WORDS = 2


@dataclass(frozen=True)
class LineFeatures:
    """Flattened lines of a text batch: ``counts`` per text, and a length and feature row per line."""

    counts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))


def extract_line_features(texts: pa.Array, common_words: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute the features and length of each trimmed line."""
    line_lists = pc.split_pattern(texts, "\n")
    counts = to_numpy(line_lists.value_lengths())
    lines = pc.utf8_trim_whitespace(line_lists.flatten())
    lengths = to_numpy(pc.utf8_length(lines))
    text_indices = np.repeat(np.arange(len(counts)), counts)
    line_keys = mix64(text_indices) + to_numpy(
        lines.dictionary_encode().indices
    ).astype(np.uint64)
    columns = [
        lengths == 0,
        np.log1p(lengths) / 5,
        to_numpy(pc.utf8_is_upper(pc.utf8_slice_codeunits(lines, 0, 1))),
        _matches_regex(pc.utf8_slice_codeunits(lines, -3), _SENTENCE_END),
        _is_duplicated(line_keys) & (lengths > 0),
        *_word_ratio_features(lines, text_indices, common_words),
    ]
    return LineFeatures(counts, lengths, np.stack(columns, axis=1, dtype=np.float32))


def with_context_features(lines: LineFeatures, rows: slice = slice(None)) -> np.ndarray:
    """Build the feature matrix for ``rows``: a bias term, then current, previous and next line.

    Previous and next line features are zero-padded at text boundaries.
    """
    offsets = counts_to_offsets(lines.counts)
    line_indices = np.arange(*rows.indices(offsets[-1]))
    text_indices = offsets.searchsorted(line_indices, "right") - 1
    prev_features = (
        lines.features.take(line_indices - 1, axis=0, mode="clip")
        * (line_indices > offsets[text_indices])[:, None]
    )
    next_features = (
        lines.features.take(line_indices + 1, axis=0, mode="clip")
        * (line_indices + 1 < offsets[text_indices + 1])[:, None]
    )
    return np.hstack(
        [
            np.ones((len(line_indices), 1), np.float32),
            lines.features[rows],
            prev_features,
            next_features,
        ]
    )


def _word_ratio_features(
    lines: pa.Array, text_indices: np.ndarray, common_words: pa.Array
) -> list[np.ndarray]:
    """Compute the fraction of each line's words with each property, plus hinge features at 0.5."""
    word_lists = pc.utf8_split_whitespace(lines)
    word_counts = to_numpy(word_lists.value_lengths())
    encoded = word_lists.flatten().dictionary_encode()
    words = encoded.dictionary
    codes = to_numpy(encoded.indices)
    normalized = normalize_words(words)
    word_lengths = to_numpy(pc.utf8_length(normalized))
    is_alpha = to_numpy(pc.utf8_is_alpha(normalized))
    is_common = to_numpy(pc.is_in(normalized, common_words))
    word_flags = [
        is_alpha & is_common,
        is_alpha & ~is_common,
        is_alpha & (word_lengths <= 3),
        word_lengths >= 20,
        to_numpy(pc.utf8_is_upper(words)) & (word_lengths > 1),
        to_numpy(pc.utf8_is_title(words)),
        ~to_numpy(pc.utf8_is_alnum(normalized))
        & (to_numpy(pc.binary_length(words)) > 0),
        _matches_regex(words, "[0-9]"),
        to_numpy(pc.ends_with(words, ".")),
    ]
    word_hashes = mix64(np.repeat(text_indices, word_counts) << 32 | codes)
    trigram_hashes = (
        word_hashes + 3 * np.roll(word_hashes, 1) + 9 * np.roll(word_hashes, 2)
    )
    is_word = word_lengths[codes] > 0
    repetition_flags = [
        (word_hashes == np.roll(word_hashes, 1)) & is_word,
        _is_duplicated(trigram_hashes) & is_word,
    ]
    line_starts = counts_to_offsets(word_counts)[:-1]
    ratios = [
        np.add.reduceat(flag, line_starts, dtype=np.int32)
        / (word_counts + _PRIOR_WORDS)
        for flag in [*(flag[codes] for flag in word_flags), *repetition_flags]
    ]
    return [*ratios, *(2 * np.maximum(ratio - 0.5, 0) for ratio in ratios)]


def _matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    return to_numpy(pc.match_substring_regex(strings, pattern))


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    return pd.Index(keys).duplicated(keep=False)
