"""Write a job's output tables, reports and quarantined input.

Each run adds a ``run=<number>`` partition and leaves earlier runs unchanged. Read the path from
``get_latest_run_path`` for the current state, or the parent directory for the full history with a
``run`` column.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from headroom.errors import MissingInputError
from headroom.sources.columns import quoted
from headroom.sources.files import Location

log = logging.getLogger(__name__)


def _list_run_numbers(table_dir: Location) -> list[int]:
    names = (name for name in table_dir.names() if name.startswith("run="))
    return sorted(int(name.removeprefix("run=")) for name in names)


def get_next_run_path(spark: SparkSession, path: str) -> str:
    """Return the output directory under ``path`` for a new run."""
    return f"{path}/run={max(_list_run_numbers(Location(spark, path)), default=0) + 1}"


def get_latest_run_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed run under ``path``."""
    table_dir = Location(spark, path)
    for run_number in reversed(_list_run_numbers(table_dir)):
        if (run_dir := table_dir / f"run={run_number}").is_finished():
            return run_dir.path
    raise MissingInputError(f"No run has finished a table at {path}")


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write this run's Parquet table under ``path`` and return a DataFrame that reads it back."""
    run_path = _write(rows, path, partition_by)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(run_path)
    return written_df.select(*map(quoted, rows.columns))


def write_quarantine(rows: DataFrame, output_dir: str, name: str) -> None:
    """Write rejected input to ``quarantine/<name>`` for inspection and reprocessing."""
    _write(rows.hint("rebalance"), f"{output_dir}/quarantine/{name}")


def write_report(rows: DataFrame, output_dir: str, name: str) -> None:
    """Write a report to ``reports/<name>``. It is stored as a table because it can be very large."""
    _write(rows.hint("rebalance"), f"{output_dir}/reports/{name}")


def _write(rows: DataFrame, path: str, partition_by: str | None = None) -> str:
    run_path = get_next_run_path(rows.sparkSession, path)
    rows.write.parquet(run_path, partitionBy=partition_by)
    log.info("Wrote %s", run_path)
    return run_path
