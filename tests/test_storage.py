"""Tests for stored tables and the shared workspace."""

from types import SimpleNamespace

import pytest

from headroom import workspace
from headroom.plans import schools, schools_sql
from headroom.sources.files import Journal, Location
from headroom.sources.landing import LandingStore
from headroom.sources.outputs import write_table
from headroom.sources.stored_table import StoredTable, key_range_expr
from headroom.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_same_rows

SCHEMA = "key bigint, version int"
INITIAL_ROWS = [(1, 1), (2, 1), (11, 1), (25, 1), (None, 1)]


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path), SCHEMA, key_range_expr("key", 10))


@pytest.fixture
def table(spark, open_table):
    table = open_table()
    assert not table.exists() and table.read().count() == 0
    table.overwrite(spark.createDataFrame(INITIAL_ROWS, SCHEMA))
    return table


def test_replace_rewrites_only_affected_partitions(spark, table):
    folders_before = table.folders()
    keys_df = spark.createDataFrame([(1,), (11,), (None,), (31,)], "key bigint")
    table.replace(keys_df, spark.createDataFrame([(1, 2), (1, 3), (31, 2)], SCHEMA))
    assert_same_rows(table.read(), [(1, 2), (1, 3), (2, 1), (25, 1), (31, 2)])
    assert table.folders()["2"] == folders_before["2"] and "1" not in table.folders()
    assert_same_rows(table.read_keys(keys_df), [(1, 2), (1, 3), (31, 2)])


def test_upsert_keeps_latest_version(spark, table):
    table.upsert(
        spark.createDataFrame([(1, 0), (2, 5), (2, 4), (3, 0)], SCHEMA),
        ["key"],
        ["version"],
    )
    assert_same_rows(table.read(), [(1, 1), (2, 5), (3, 0), *INITIAL_ROWS[2:]])


def test_failed_overwrite_preserves_last_committed_state(spark, table, open_table):
    failing_df = spark.range(40).selectExpr(
        "id AS key", "IF(id < 39, 2, raise_error('lost')) AS version"
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    with pytest.raises(ValueError, match="not being replaced"):
        table.overwrite(spark.createDataFrame(INITIAL_ROWS[2:], SCHEMA), {"1"})
    assert_same_rows(open_table().read(), INITIAL_ROWS)


def test_vacuum_removes_only_files_from_current_run(spark, table, open_table):
    previous_run_folders = sorted(table.folders().values())
    reopened_table = open_table()
    for version in (2, 3):
        reopened_table.overwrite(spark.createDataFrame([(1, version)], SCHEMA))
    assert reopened_table.vacuum().leftovers() == previous_run_folders
    assert_same_rows(reopened_table.read(), [(1, 3)])


def test_landing_store_is_append_only(spark, tmp_path):
    def append_batch(area_ids: str, has_files_expr: str, download_id: int) -> set:
        folders_df = spark.sql(
            f"SELECT explode(array({area_ids})) area_id, 'housing_units' source_name"
        )
        file_exprs = (
            "0 member_no",
            "'a' landed_name",
            "1 size_bytes",
            "'' sha256",
            "X'61' content",
        )
        files_df = folders_df.filter(has_files_expr).selectExpr(
            "*", f"{download_id} download_id", *file_exprs
        )
        LandingStore(spark, str(tmp_path)).append(folders_df, files_df)
        return set(tmp_path.rglob("*.parquet"))

    def read_current_files():
        return (
            LandingStore(spark, str(tmp_path)).files().select("area_id", "download_id")
        )

    append_batch("1, 2, 10001, 20005, NULL", "true", 1)
    paths_before = append_batch("1, 10001, NULL, 30001", "area_id IN (1, 30001)", 2)
    assert_same_rows(read_current_files(), [(1, 2), (2, 1), (20005, 1), (30001, 2)])
    for download_id in range(3, 20):
        paths_after = append_batch("1, NULL", "true", download_id)
    assert paths_before < paths_after
    appended_df = spark.read.parquet(*map(str, paths_after - paths_before))
    assert_same_rows(appended_df.select("area_id").distinct(), [(1,), (None,)])
    assert_same_rows(
        read_current_files(), [(1, 19), (2, 1), (20005, 1), (30001, 2), (None, 19)]
    )


def test_journal_rejects_conflicting_commits(spark, tmp_path):
    journal = Journal(Location(spark, tmp_path))
    journal.append(0, {"writer": "first"})
    with pytest.raises(FileExistsError):
        journal.append(0, {"writer": "second"})
    assert journal.latest() == (1, {"writer": "first"})


def test_report_merge_is_idempotent_and_order_independent(spark, town_dir, tmp_path):
    reports_df = read_table(spark, town_dir, "enrollment_reports")
    store = schools.ReportStore(spark, str(tmp_path))
    for batch_filter in (
        "report_id >= 4",
        "report_id < 4",
        "report_id BETWEEN 3 AND 7",
    ):
        store.merge(reports_df.filter(batch_filter))
    assert_matches_sql(store.read(), town_dir, schools_sql.ENROLLMENT_UPSERT)


def test_reports_without_a_key_are_quarantined(spark, town_dir, tmp_path, written):
    schools.enrollment_upsert(spark, town_dir, tmp_path)
    quarantined_df = written("quarantine/keyless_reports")
    assert_same_rows(quarantined_df.select("report_id"), [(12,), (13,)])


def test_previous_runs_are_retained_and_incomplete_runs_ignored(
    spark, tmp_path, written
):
    for count in (1, 2):
        write_table(spark.range(count), f"{tmp_path}/table")
    (tmp_path / "table" / "run=10").mkdir()
    assert written("table").count() == 2
    assert_same_rows(spark.read.parquet(f"{tmp_path}/table"), [(0, 1), (0, 2), (1, 2)])


def test_staged_tables_are_written_to_configured_checkpoint_dir(spark):
    files = workspace.stage(spark.range(3)).inputFiles()
    assert all(spark.conf.get(workspace.CHECKPOINT_SETTING) in path for path in files)


def test_cluster_requires_checkpoint_dir_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
