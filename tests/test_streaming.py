"""Tests that streams produce the same tables regardless of batching, input order or restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from headroom.sources.landing import LandingStore
from headroom.sources.tables import SCHEMAS
from headroom.streaming import (
    arrivals,
    placements,
    placements_sql,
    reports,
    reports_sql,
    runner,
)
from tests.support import town
from tests.support.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.test_landing import DOWNLOAD_LOG


class StreamingSourceDir:
    """Input directory of `town` test tables, with one table set up as a streaming file source."""

    def __init__(self, folder: Path, table: str):
        self.folder = folder
        self.table = table
        self.files = 0
        (folder / f"{table}.parquet").mkdir(parents=True)
        for name in SCHEMAS.keys() - {table}:
            town.write_rows(folder / f"{name}.parquet", name, town.TABLES.get(name, []))

    def deliver(self, rows: list[dict]) -> None:
        self.files += 1
        town.write_rows(
            self.folder / f"{self.table}.parquet/{self.files}.parquet", self.table, rows
        )


def crash_before_batch_commit(monkeypatch, module, run_stream) -> None:
    """Run a stream that fails after writing a micro-batch but before committing it."""

    def failing_catch_up(stream, handler, *args, **kwargs):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise OSError("machine lost")

        runner.catch_up(stream, process_then_fail, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(module, "catch_up", failing_catch_up)
        run_stream()


@pytest.mark.parametrize(
    "module, name, table, sql_module",
    [
        (reports, "stream_school_capacity", "enrollment_reports", reports_sql),
        (reports, "stream_monthly_reports", "enrollment_reports", reports_sql),
        (reports, "stream_overcrowding_changes", "enrollment_reports", reports_sql),
        (reports, "stream_housing_ready", "enrollment_reports", reports_sql),
        (placements, "stream_boundary_placement", "boundary_updates", placements_sql),
    ],
    ids=lambda value: value if str(value).startswith("stream") else "",
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tables, town_dir, tmp_path, monkeypatch, module, name, table, sql_module
):
    source = StreamingSourceDir(tmp_path / "in", table)
    rows = town.TABLES[table]
    sql = getattr(sql_module, name.upper())

    def run_stream():
        return getattr(module, name)(
            spark, source.folder, tmp_path / "out", files_per_batch=1
        )

    source.deliver(rows[1::3])
    assert_matches_sql(run_stream(), tables(**town.TABLES | {table: rows[1::3]}), sql)
    source.deliver(rows[2::3])
    crash_before_batch_commit(monkeypatch, module, run_stream)
    source.deliver(rows[0::3])
    assert_matches_sql(run_stream(), town_dir, sql)


def test_corrected_report_retracts_event(spark, tmp_path):
    source = StreamingSourceDir(tmp_path / "in", "enrollment_reports")

    def run_and_collect_events():
        events_df = reports.stream_overcrowding_changes(
            spark, source.folder, tmp_path / "out"
        )
        return to_tuples(events_df.select("event"))

    source.deliver(
        [
            town.make_report(1, 1, 7, 5, 9, "2023-01-01"),
            town.make_report(2, 1, 7, 10, 9),
        ]
    )
    assert run_and_collect_events() == [("crowded",)]
    source.deliver([town.make_report(3, 1, 7, 9, 9, days_late=200)])
    assert run_and_collect_events() == []
    stored_df = spark.read.parquet(f"{tmp_path}/out/crowding_events")
    assert_same_rows(
        stored_df.selectExpr("batch_id", "events[0].event"), [(0, "crowded"), (1, None)]
    )


def test_late_report_writes_rows_only_for_affected_school(spark, tmp_path):
    source = StreamingSourceDir(tmp_path / "in", "enrollment_reports")
    output_dir = tmp_path / "out"

    def run_and_list_files() -> set[Path]:
        reports.stream_overcrowding_changes(spark, source.folder, output_dir)
        return set(output_dir.rglob("*.parquet"))

    overcrowded_reports = [
        town.make_report(1, 1, 7, 10, 9),
        town.make_report(2, 1, 8, 10, 9),
    ]
    source.deliver(
        [*overcrowded_reports, town.make_report(3, 1, 8, 5, 9, "2023-01-01")]
    )
    paths_before = run_and_list_files()
    source.deliver([town.make_report(4, 1, 7, 5, 9, "2023-01-01")])
    appended_df = spark.read.schema("org_id bigint").parquet(
        *map(str, run_and_list_files() - paths_before)
    )
    assert to_tuples(appended_df.distinct()) == [(7,)]


def test_older_release_never_overwrites_newer_release(spark, tmp_path, monkeypatch):
    source = StreamingSourceDir(tmp_path / "in", "source_downloads")

    def run_stream():
        return arrivals.stream_landing(
            spark, source.folder, tmp_path / "out", files_per_batch=1
        )

    def get_downloads(*download_ids):
        return [row for row in DOWNLOAD_LOG if row["download_id"] in download_ids]

    source.deliver(get_downloads(2, 6))
    assert_same_rows(run_stream().select("download_id", "files"), [(2, 1), (6, 2)])
    source.deliver(get_downloads(4, 5, 7, 8))
    crash_before_batch_commit(monkeypatch, arrivals, run_stream)
    source.deliver(get_downloads(3, 9))
    assert_same_rows(
        run_stream().drop("area_id", "fetched_at"),
        [
            ("housing_units", 5, 1, 6, 1),
            ("transit_access", 7, 0, 0, 0),
            ("census_blocks", None, 0, 0, 1),
        ],
    )
    stored_df = LandingStore(spark, f"{tmp_path}/out/landing").files()
    assert to_tuples(stored_df.select("content")) == [(b"newest",)]
