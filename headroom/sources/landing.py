"""The landing store, which holds the files of the latest download for each area and source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from headroom.operators.keyed import aggregate
from headroom.sources.archives import expand_payloads
from headroom.sources.stored_table import StoredTable, key_range_expr, filter_by_keys
from headroom.workspace import scratch, stage

LAYER_SOURCES = (
    "census_blocks",
    "community_districts",
    "council_districts",
    "school_districts",
)
METRIC_SOURCES = ("housing_units", "school_capacity", "transit_access")
SOURCES = LAYER_SOURCES + METRIC_SOURCES

# Each download overwrites one logical folder, identified by this key.
FOLDER_KEY = ["area_id", "source_name"]

AREAS_PER_PARTITION = 10_000

_LANDING_SCHEMA = """area_id bigint, source_name string, download_id bigint, member_no int,
    landed_name string, size_bytes bigint, sha256 string, content binary, batch_id bigint"""
_BUCKET_EXPR = (
    f"concat(source_name, '.', {key_range_expr('area_id', AREAS_PER_PARTITION)})"
)


def read_download_folder(spark: SparkSession, root: str) -> DataFrame:
    """Build a download log from the files at ``<root>/<area_id>/<source_name>/<file>``.

    This lets jobs run directly on raw ZIP and CSV files. Each file's modification time is used as
    its ``fetched_at``.
    """
    files = spark.read.format("binaryFile").load(f"{root}/*/{{{','.join(SOURCES)}}}")
    return files.selectExpr(
        "xxhash64(path, modificationTime, length) AS download_id",
        "CAST(split_part(path, '/', -3) AS bigint) AS area_id",
        "split_part(path, '/', -2) AS source_name",
        "CAST(modificationTime AS timestamp_ntz) AS fetched_at",
        "200 AS http_status",
        "split_part(path, '/', -1) AS file_name",
        "content AS payload",
    )


def get_folder_states(downloads: DataFrame) -> DataFrame:
    """Return each folder's latest successful download (null if none) and its ``failures`` count.

    Only metadata columns are read and shuffled, not the payloads.
    """
    states = aggregate(
        downloads,
        FOLDER_KEY,
        "max(IF(http_status = 200, struct(fetched_at, download_id), NULL)) AS newest",
        "count_if(NOT http_status <=> 200) AS failures",
    )
    return states.selectExpr(
        *FOLDER_KEY, "newest.download_id", "newest.fetched_at", "failures"
    )


def unpack_downloads(downloads: DataFrame, download_ids: DataFrame) -> DataFrame:
    """Extract the files of the downloads whose ``download_id`` is in ``download_ids``."""
    return expand_payloads(_select_payloads(downloads, download_ids))


def _select_payloads(downloads: DataFrame, download_ids: DataFrame) -> DataFrame:
    """Select the given payloads, repartitioned by download to avoid skew from a large source or area."""
    payloads = downloads.filter("http_status = 200").select(
        *FOLDER_KEY, "download_id", "file_name", "payload"
    )
    selected = payloads.join(
        download_ids.select("download_id"), "download_id", "left_semi"
    )
    return selected.repartition("download_id")


def get_latest_payloads(
    downloads: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Return the latest successful download for each folder of ``sources``."""
    downloads = downloads.filter(col("source_name").isin(*sources))
    return _select_payloads(downloads, get_folder_states(downloads))


def get_latest_files(
    downloads: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Extract the files of the latest successful download for each folder of ``sources``."""
    return expand_payloads(get_latest_payloads(downloads, sources))


class LandingStore:
    """A table of landed files and their content, partitioned by source, area range and batch.

    Files are stored as rows to avoid millions of small files, and because an archive may contain
    duplicate member names. A folder's current files come from the latest batch that includes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = StoredTable(
            spark, path, _LANDING_SCHEMA, f"concat({_BUCKET_EXPR}, '.', batch_id)"
        )

    def version(self) -> int:
        """Return the number of committed batches."""
        return self._table.version()

    def exists(self) -> bool:
        return self._table.exists()

    def land(self, downloads: DataFrame, sources: Sequence[str] = SOURCES) -> None:
        """Replace the stored files of ``sources`` with their latest files; other sources are unchanged.

        The load is incremental: only downloads not yet in the store are unpacked and written. If
        nothing has changed, this is a no-op.
        """
        unknown_sources = sorted(set(sources) - set(SOURCES))
        if unknown_sources:
            raise ValueError(
                f"Unknown sources {unknown_sources}; expected some of {SOURCES}"
            )
        if self._partitions_of(sources):
            self._renew(
                downloads.filter(col("source_name").isin(*sources)), self.files(sources)
            )
        else:
            self._write(get_latest_files(downloads, sources))

    def refresh(self, downloads: DataFrame, source: str) -> None:
        """Land one source and compact its partitions to remove superseded files."""
        self.land(downloads, [source])
        if _has_duplicate_buckets(partitions := self._partitions_of([source])):
            self._write(self._current(partitions), partitions)
            self._table.vacuum()

    def append(self, folders: DataFrame, files: DataFrame) -> None:
        """Append a batch that replaces the contents of ``folders`` with ``files``.

        Each folder also gets a marker row with no file, since its download may be an empty ZIP.
        """
        self._write(
            files.unionByName(folders.select(FOLDER_KEY), allowMissingColumns=True)
        )

    def _renew(self, downloads: DataFrame, stored_files: DataFrame) -> None:
        join_key = [*FOLDER_KEY, "download_id"]
        with scratch(self.spark) as persist:
            stored = persist(stored_files.select(join_key).distinct())
            latest = persist(get_folder_states(downloads))
            new_files = persist(
                unpack_downloads(
                    downloads, persist(latest.join(stored, join_key, "left_anti"))
                )
            )
            stale = stored.join(latest, join_key, "left_anti")
            changed_folders = persist(
                stale.select(FOLDER_KEY).union(new_files.select(FOLDER_KEY)).distinct()
            )
            if not changed_folders.isEmpty():
                self.append(changed_folders, new_files)

    def files(self, sources: Sequence[str] = SOURCES) -> DataFrame:
        """Return the stored files of ``sources``."""
        return self._current(self._partitions_of(sources))

    def files_in(self, folders: DataFrame) -> DataFrame:
        """Return the stored files of ``folders``, scanning only their partitions."""
        buckets = {
            row[0] for row in folders.selectExpr(_BUCKET_EXPR).distinct().collect()
        }
        partitions = [
            name for name in self._table.folders() if _get_bucket(name) in buckets
        ]
        return filter_by_keys(
            self._current(partitions), folders.select(FOLDER_KEY), "left_semi"
        )

    def _write(self, df: DataFrame, replaced_partitions: Sequence[str] = ()) -> None:
        self._table.overwrite(
            df.withColumn("batch_id", lit(self.version() + 1)), replaced_partitions
        )

    def _current(self, partitions: Sequence[str]) -> DataFrame:
        df = self._table.read(partitions)
        if _has_duplicate_buckets(partitions):
            stale_ids_expr = (
                "array_remove(collect_set(batch_id), max(batch_id)) AS earlier"
            )
            batches = aggregate(df, FOLDER_KEY, stale_ids_expr)
            # Staging gives Spark size statistics, so a small key set is broadcast and no files are shuffled.
            stale_keys = stage(
                batches.selectExpr(*FOLDER_KEY, "explode(earlier) AS batch_id")
            )
            df = filter_by_keys(df, stale_keys, "left_anti")
        return df.filter("member_no IS NOT NULL").drop("batch_id")

    def _partitions_of(self, sources: Sequence[str]) -> list[str]:
        return [
            name for name in self._table.folders() if name.rsplit(".", 2)[0] in sources
        ]


def _get_bucket(partition: str) -> str:
    """Return the source and area range of a partition name, without the batch ID."""
    return partition.rpartition(".")[0]


def _has_duplicate_buckets(partitions: Sequence[str]) -> bool:
    return len(set(map(_get_bucket, partitions))) < len(partitions)
