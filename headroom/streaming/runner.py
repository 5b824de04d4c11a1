"""Helpers for running streaming queries that write to stored tables."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headroom.session import STREAM_SETTINGS, apply_default_settings
from headroom.sources.files import ManagedFolder
from headroom.workspace import get_shared_folder

BatchHandler = Callable[[DataFrame, int], None]


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, with no watermark or state expiry.

    Spark's stateful deduplication shuffles every input row. Duplicates are therefore dropped
    within each Arrow batch first, so a heavily repeated key does not skew a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def catch_up(
    stream_df: DataFrame, handler: BatchHandler, output_dir: str, mode: str = "append"
) -> None:
    """Pass all new data since the last run to ``handler`` in micro-batches, then stop.

    Offsets and state are stored in ``checkpoint`` under ``output_dir``. An interrupted batch is
    replayed with the same batch ID, so the handler must be idempotent.

    Each batch is staged as Parquet and read back in the caller's session, so the handler can read
    it repeatedly without rerunning stateful operators, and its joins use adaptive query execution.
    """
    spark = apply_default_settings(stream_df.sparkSession, STREAM_SETTINGS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_folder = ManagedFolder(spark, get_shared_folder(spark), "batch")
        batch_df.write.parquet(staging_folder.path)
        handler(
            spark.read.schema(batch_df.schema).parquet(staging_folder.path), batch_id
        )
        staging_folder.discard()

    query = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
