"""Streaming ingestion of downloads into the landing store."""

from pyspark.sql import DataFrame, SparkSession

from headroom.operators.keyed import aggregate
from headroom.sources.landing import (
    AREAS_PER_PARTITION,
    FOLDER_KEY,
    LandingStore,
    get_folder_states,
    unpack_downloads,
)
from headroom.sources.stored_table import StoredTable, key_range_expr
from headroom.sources.tables import stream_table
from headroom.streaming.runner import catch_up
from headroom.workspace import materialize, new_temp_path

_STATUS = """area_id bigint, source_name string, download_id bigint, fetched_at timestamp_ntz,
    files bigint, total_bytes bigint, failures bigint, batch_id bigint"""


def land_batch(
    batch: DataFrame, batch_id: int, store: LandingStore, status: StoredTable
) -> None:
    """Land downloads that are newer than their folder's current one, and update the status table.

    This is idempotent because the status is committed last and records the batch ID. A replayed
    batch is either reprocessed from the same status with the same result, or detected and skipped.
    """
    incoming = materialize(get_folder_states(batch))
    existing = status.read_keys(incoming.select(*FOLDER_KEY)).selectExpr(
        *FOLDER_KEY, "struct(*) AS held"
    )
    is_newer = """download_id IS NOT NULL AND (held.download_id IS NULL
        OR (fetched_at, download_id) > (held.fetched_at, held.download_id))"""
    folders = materialize(
        incoming.join(existing, FOLDER_KEY, "left")
        .filter(f"NOT held.batch_id <=> {batch_id}")
        .selectExpr("*", f"{is_newer} AS is_newer")
    )
    changed_folders = folders.filter("is_newer")
    store.append(changed_folders, unpack_downloads(batch, changed_folders))
    landed_files = store.files_in(changed_folders)
    file_stats = aggregate(
        landed_files, FOLDER_KEY, "count(*) AS files", "sum(size_bytes) AS total_bytes"
    )
    status_updates = folders.join(file_stats, FOLDER_KEY, "left").selectExpr(
        *FOLDER_KEY,
        *(
            f"IF(is_newer, {name}, held.{name}) AS {name}"
            for name in ("download_id", "fetched_at")
        ),
        *(
            f"coalesce(IF(is_newer, {name}, held.{name}), 0) AS {name}"
            for name in ("files", "total_bytes")
        ),
        "failures + coalesce(held.failures, 0) AS failures",
        f"{batch_id} AS batch_id",
    )
    status.replace(folders.select(*FOLDER_KEY), status_updates)


def stream_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each folder in ``landing`` to its latest successful download and return the status table.

    A late-arriving older download never overwrites a newer one.
    """
    output_dir = output_dir or new_temp_path(spark, "stream_landing")
    store = LandingStore(spark, f"{output_dir}/landing")
    partition_expr = key_range_expr("area_id", AREAS_PER_PARTITION)
    status = StoredTable(spark, f"{output_dir}/folder_status", _STATUS, partition_expr)
    catch_up(
        stream_table(spark, data_dir, "source_downloads", files_per_batch),
        lambda batch, batch_id: land_batch(batch, batch_id, store, status),
        output_dir,
    )
    return status.vacuum().read().drop("batch_id")


JOBS = (stream_landing,)
