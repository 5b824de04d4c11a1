"""Utilities for processing text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Target bytes of text per kernel call. A kernel's intermediate arrays are tens of times larger.
BATCH_BYTES = 2 << 20

# Batches sent to Python are copied several times off-heap, in both the JVM and the Python worker.
# Spark's default limit suits short rows; with documents it costs hundreds of MB per executor.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

SHINGLE_SEED = 42


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF returning one value per text. Nulls are treated as empty."""

    @arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, batch_texts(batch, batch_bytes))
            # Workers are reused across tasks, and NumPy cannot use memory retained by Arrow's pool.
            pa.default_memory_pool().release_unused()

    return apply_kernel(text_or_empty(text))


def batch_texts(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield batches of whole texts, each at most ``batch_bytes`` excluding its last text."""
    for batch_slice in batch_slices(pc.binary_length(texts).to_numpy(), batch_bytes):
        yield texts[batch_slice].cast(pa.string())


def batch_slices(lengths: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Return consecutive slices whose ``lengths``, excluding the last, sum to < ``batch_size``."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(lengths)[:-1] // batch_size, prepend=-1)
    )
    return (slice(start, stop) for start, stop in pairwise([*starts, len(lengths)]))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``counts``: each start offset, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array without nulls."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert a numeric or boolean Arrow array without nulls to NumPy."""
    return values.to_numpy(zero_copy_only=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values using the SplitMix64 finalizer."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated XXH64 hashes of all word shingles and the shingle count per text.

    Text is ASCII-lowercased and split on ASCII whitespace, and each shingle's words are joined with
    a single space. A text with fewer than ``shingle_words`` words yields one shingle, and a text
    with no words yields none.
    """
    hashes = []
    for text in texts.cast(pa.binary()).to_pylist():
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)
        )
        hashes.append(np.fromiter(digests, np.uint64))
    return np.concatenate(hashes), np.fromiter(map(len, hashes), np.int64)
