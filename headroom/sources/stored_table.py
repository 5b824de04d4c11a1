"""Mutable Parquet tables with atomic, partition-level commits.

A commit writes the affected partitions to a new directory, then appends a journal entry: a manifest
of every partition's current location. Readers see the previous snapshot until that entry exists, so
a failed job never exposes a partial write. Spark's dynamic partition overwrite is not atomic, and
it retains the old rows of a partition that becomes empty. Concurrent writers are not supported.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from headroom.operators.keyed import last_per_key
from headroom.sources.files import Journal, Location, ManagedFolder

MAX_KEY_RANGES = 1000

# Partition names, or None for all partitions.
Partitions = Collection[str] | None


def key_range_expr(key: str, range_size: int) -> str:
    """Return a partition expression that groups ``range_size`` consecutive keys.

    Ranges are taken modulo ``MAX_KEY_RANGES``, which bounds the partition count for sparse keys.
    """
    return f"pmod(coalesce({key}, 0) div {int(range_size)}, {MAX_KEY_RANGES})"


class StoredTable:
    """A table at ``path``, partitioned by the SQL expression ``partition_expr``.

    The expression must yield a bounded number of non-null, path-safe values and, for key-based
    updates, depend only on the key. Rows are shuffled by partition before writing to avoid small
    files; tables with few partitions can disable this with ``regroup=False``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: str,
        regroup: bool = True,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._partition = f"CAST({partition_expr} AS string) AS part"
        self._regroup = regroup
        self._data = Location(spark, f"{path}/data")
        self._journal = Journal(Location(spark, f"{path}/journal"))
        self._written: dict[str, tuple[ManagedFolder, str]] = {}

    def version(self) -> int:
        """Return the number of commits."""
        return self._journal.latest()[0]

    def exists(self) -> bool:
        return self.version() > 0

    def folders(self) -> dict[str, str]:
        """Return the path of each non-empty partition, keyed by partition name."""
        _, manifest = self._journal.latest()
        return {
            name: f"{self._data.path}/{relative_path}"
            for name, relative_path in manifest.items()
        }

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read ``partitions`` as of the latest commit."""
        partition_paths = self.folders()
        paths = [
            partition_paths[name]
            for name in partition_paths
            if partitions is None or name in partitions
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys``, scanning only their partitions."""
        return filter_by_keys(self.read(self._touched_by(keys)), keys, "left_semi")

    def overwrite(self, df: DataFrame, partitions: Partitions = None) -> None:
        """Overwrite ``partitions`` with ``df``, dropping any for which ``df`` has no rows."""
        self.vacuum()
        version, manifest = self._journal.latest()
        retained = (
            {}
            if partitions is None
            else {k: v for k, v in manifest.items() if k not in partitions}
        )
        written = self._write(
            df, ManagedFolder(self.spark, self._data.path, f"{version + 1:06d}")
        )
        if conflicts := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"Rows belong to partitions that are not being replaced: {conflicts}"
            )
        self._journal.append(version, retained | written)

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching ``keys`` and insert ``df``, whose keys must be among ``keys``."""
        partitions = self._touched_by(keys)
        retained_df = filter_by_keys(self.read(partitions), keys, "left_anti")
        self.overwrite(
            retained_df.union(df.select(*self.schema.names)) if partitions else df,
            partitions,
        )

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Upsert ``df``, keeping for each key the existing or new row that sorts last by ``order_by``."""
        partitions = self._touched_by(df)
        combined_df = self.read(partitions).union(df.select(*self.schema.names))
        self.overwrite(last_per_key(combined_df, key_cols, order_by), partitions)

    def vacuum(self) -> "StoredTable":
        """Delete the partitions written by this instance that are no longer referenced.

        This runs before every write, so a snapshot stays readable until the second write after it.
        Data from other runs is never deleted; ``leftovers`` lists it for a retention job.
        """
        for relative_path in self._written.keys() - self._journal.latest()[1].values():
            commit_dir, name = self._written.pop(relative_path)
            commit_dir.discard(name)
        return self

    def leftovers(self) -> list[str]:
        """Return the paths of orphaned partitions, which were superseded or never committed."""
        commit_dirs = [self._data / name for name in self._data.names()]
        all_paths = {
            f"{commit_dir.path}/{name}"
            for commit_dir in commit_dirs
            for name in commit_dir.names()
        }
        return sorted(all_paths - set(self.folders().values()))

    def _write(self, df: DataFrame, commit_dir: ManagedFolder) -> dict[str, str]:
        typed_cols = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        output_df = df.selectExpr(*typed_cols, self._partition)
        if self._regroup:
            output_df = output_df.hint("rebalance", "part")
        output_df.write.partitionBy("part").parquet(commit_dir.path)
        names = commit_dir.names()
        self._written |= {
            f"{commit_dir.name}/{name}": (commit_dir, name) for name in names
        }
        return {
            name.removeprefix("part="): f"{commit_dir.name}/{name}" for name in names
        }

    def _partitions(self) -> set[str]:
        return set(self.folders())

    def _touched_by(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that the rows of ``df`` map to."""
        existing = self._partitions()
        partition_rows = (
            df.selectExpr(self._partition).distinct().collect() if existing else []
        )
        return existing & {row.part for row in partition_rows}


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join on all columns of ``keys``."""
    join_condition = " AND ".join(
        f"stored.{name} <=> wanted.{name}" for name in keys.columns
    )
    return df.alias("stored").join(keys.alias("wanted"), expr(join_condition), how)
