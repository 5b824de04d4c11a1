"""Pack tokenized documents into training sequences, splitting only those that exceed capacity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from headroom.llm import bpe
from headroom.llm.best_fit import pack_best_fit
from headroom.llm.texts import map_texts, to_numpy, counts_to_offsets
from headroom.llm.vocabulary import Vocabulary
from headroom.operators.keyed import aggregate
from headroom.workspace import stage

SEQUENCE_TOKENS = 2048
END_ID = 0

_ID_BYTES = 4


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into chunks of ``capacity`` tokens.

    Only a document's first chunk may be shorter. Each row has ``doc_id``, ``piece`` (zero-based
    chunk index), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian
    uint32 values, the layout training data loaders memory-map). Null or empty text yields one chunk
    containing only ``end_id``. Rows with a duplicate or null ``doc_id`` are processed normally, and
    other columns are ignored.
    """
    encoder = bpe.Encoder(vocabulary)

    def chunk_batch(texts: pa.Array) -> pa.Array:
        encoded = encoder(texts)
        lengths = to_numpy(encoded.value_lengths()).astype(np.int64)
        token_ids = np.insert(
            to_numpy(encoded.flatten()), lengths.cumsum(), end_id
        ).astype("<u4")
        chunk_counts = lengths // capacity + 1
        remaining_chunks = (
            np.repeat(chunk_counts.cumsum(), chunk_counts)
            - 1
            - np.arange(chunk_counts.sum())
        )
        chunk_ends = (
            np.repeat((lengths + 1).cumsum(), chunk_counts)
            - remaining_chunks * capacity
        )
        byte_offsets = (np.append(0, chunk_ends) * _ID_BYTES).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        chunks = pa.Array.from_buffers(pa.binary(), len(chunk_ends), buffers)
        return pa.ListArray.from_arrays(counts_to_offsets(chunk_counts), chunks)

    chunks = map_texts("text", chunk_batch, "array<binary>", bpe.BATCH_BYTES)
    return (
        docs.select("doc_id", chunks.alias("pieces"))
        .selectExpr("*", f"length(pieces[0]) div {_ID_BYTES} AS first")
        .selectExpr("doc_id", "first", "posexplode_outer(pieces) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"IF(piece = 0, 0, first + (piece - 1) * {int(capacity)}L) AS start",
            f"length(ids) div {_ID_BYTES} AS length",
            "ids",
        )
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Return the ``tokenize_and_chunk`` rows with a best-fit ``sequence_id`` and ``offset``.

    Packing needs only the chunk lengths, so token IDs are joined back once at the end.
    """
    chunks_df = tokenize_and_chunk(docs, vocabulary, capacity, end_id)
    chunks_df = stage(chunks_df.withColumn("row", monotonically_increasing_id()))
    assignments_df = pack_best_fit(
        chunks_df.select("doc_id", "piece", "length", "row"), capacity
    )
    return chunks_df.join(
        assignments_df.select("row", "sequence_id", "offset"), "row"
    ).drop("row")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    chunks_agg = "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    return aggregate(packed_df, ["sequence_id"], chunks_agg).selectExpr(
        "sequence_id",
        "reduce(parts.ids, X'', (whole, part) -> whole || part) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
