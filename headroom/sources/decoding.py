"""Apply a decoder to a DataFrame of files on the executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headroom.operators.keyed import columns_except

BATCH_ROWS = 10_000
BATCH_BYTES = 32 << 20


def decode_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    decoder: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``decoder`` to ``input_cols`` and replace them with one row per yielded tuple.

    ``schema`` describes the tuples. Other columns are passed through without leaving Arrow. Output
    is streamed in bounded batches, so a file may contain far more records than fit in memory.
    """
    passthrough_cols = columns_except(df, *input_cols)
    decoded_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(decoded_schema)

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], records: list[tuple]
    ) -> pa.RecordBatch:
        passthrough = [
            batch[name].take(pa.array(row_indices)) for name in passthrough_cols
        ]
        decoded = [
            pa.array(values, field.type)
            for values, field in zip(zip(*records), arrow_schema)
        ]
        return pa.record_batch(
            passthrough + decoded, passthrough_cols + arrow_schema.names
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, records, buffered_bytes = [], [], 0
            for row_index, scalars in enumerate(
                zip(*(batch[name] for name in input_cols))
            ):
                for record in decoder(*(scalar.as_py() for scalar in scalars)):
                    row_indices.append(row_index)
                    records.append(record)
                    buffered_bytes += sum(
                        len(value) for value in record if isinstance(value, bytes)
                    )
                    if len(records) >= BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
                        yield build_batch(batch, row_indices, records)
                        row_indices, records, buffered_bytes = [], [], 0
            if records:
                yield build_batch(batch, row_indices, records)

    output_schema = StructType(
        [df.schema[name] for name in passthrough_cols] + decoded_schema.fields
    )
    return df.mapInArrow(decode_batches, output_schema.toNullable())
