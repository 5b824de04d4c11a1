"""Job execution helpers for storing intermediate results and controlling parallelism."""

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from headroom.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WORK_DIR_ENV_VAR = "HEADROOM_WORK_DIR"
ROWS_PER_TASK = 1_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """This session's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It works in the folder that the
    environment names in ``HEADROOM_WORK_DIR``, or else in its warehouse.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/headroom-work"
        sc.setCheckpointDir(
            checkpoint_dir or os.environ.get(WORK_DIR_ENV_VAR) or default_dir
        )
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so later steps can reuse it without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` as a Parquet table in the shared folder and read it back.

    This suits wide rows, because it allows column pruning, and iterative algorithms, because its
    size statistics are accurate: a checkpoint inherits its plan's size estimate, which each later
    join multiplies. The ``partition_by`` column comes last in the result.
    """
    return _written(rows, new_temp_path(rows.sparkSession, "stage"), partition_by)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``stage`` whose tables are deleted when the context exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), "scratch")
    table_ids = count()
    try:
        yield lambda rows: _written(rows, f"{folder.path}/{next(table_ids)}")
    finally:
        folder.discard()


@contextmanager
def bucketed(
    rows: DataFrame, key: str, buckets: int
) -> Iterator[tuple[Callable[[], DataFrame], Callable[[DataFrame], None]]]:
    """Store ``rows`` in a temporary bucketed table and yield functions to read and append to it.

    Spark can join the table on ``key``, or group it by columns including ``key``, without
    shuffling it.
    """
    spark = rows.sparkSession
    table_name = f"headroom_{uuid.uuid4().hex}"
    folder = ManagedFolder(spark, get_shared_folder(spark), "buckets")

    def append(new_rows: DataFrame) -> None:
        aligned_df = (
            spark.table(table_name)
            .limit(0)
            .unionByName(new_rows, allowMissingColumns=True)
        )
        aligned_df.repartition(buckets, key).write.insertInto(table_name)

    try:
        writer = rows.repartition(buckets, key).write.bucketBy(buckets, key)
        writer.saveAsTable(table_name, "parquet", path=folder.path)
        yield lambda: spark.table(table_name), append
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        folder.discard()


def _written(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_num_tasks(spark: SparkSession, rows: int) -> int:
    """Estimate the task count for the given number of narrow rows, with at least one per core.

    The data in an iterative algorithm shrinks quickly, and a small iteration should not incur the
    overhead of one task and one file per shuffle partition.
    """
    return max(spark.sparkContext.defaultParallelism, int(rows) // ROWS_PER_TASK)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
