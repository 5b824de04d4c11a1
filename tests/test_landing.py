"""Test archive extraction and landing of downloads. The corrupt payloads are synthetic."""

import hashlib
import zipfile
from datetime import datetime

import pytest

from headroom.plans import downloads
from headroom.sources.archives import payload_files
from headroom.sources.landing import LandingStore
from headroom.sources.tables import read_table
from headroom.streaming.arrivals import stream_landing
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.downloads import get_latest_downloads, make_download, extract_files
from tests.support.payloads import make_zip


def test_members_are_numbered_by_position_in_zip_directory():
    nested_zip = make_zip({"old.txt": "old"})
    payload = make_zip(
        [
            ("a/", ""),
            ("a/É.txt", "1"),
            ("b/É.txt", "2"),
            ("b/É.txt", "3"),
            ("in.zip", nested_zip),
        ]
    )
    assert list(payload_files(payload)) == [
        (2, "a/É.txt", b"1"),
        (3, "b/É.txt", b"2"),
        (4, "b/É.txt", b"3"),
        (5, "in.zip", nested_zip),
    ]
    assert list(payload_files(make_zip({}))) == []


def test_non_zip_or_corrupt_payload_is_treated_as_single_file():
    valid_zip = make_zip(
        {"a": "first", "in.zip": make_zip({"b": "x"}), "c": "last"}, zipfile.ZIP_STORED
    )
    truncated_after_nested_zip = valid_zip[: valid_zip.index(b"last")]
    for payload in [
        b"",
        b"a,b",
        valid_zip[:40],
        truncated_after_nested_zip,
        valid_zip.replace(b"last", b"lost"),
    ]:
        assert list(payload_files(payload)) == [(0, None, payload)]


DOWNLOAD_LOG = [
    make_download(
        9, "housing_units", make_zip({"old.csv": "1", "extra.txt": "2"}), "2024-05-01"
    ),
    make_download(2, "housing_units", b"tied", "2024-07-01", name="loser.csv"),
    make_download(3, "housing_units", b"new", "2024-07-01"),
    make_download(4, "housing_units", b"error page", "2024-08-01", status=503),
    make_download(5, "housing_units", b"newest", "2025-02-01", name="2025.csv"),
    make_download(
        6, "transit_access", make_zip({"t/a.csv": "1", "u/a.csv": "1"}), "2024-12-31"
    ),
    make_download(7, "transit_access", make_zip({}), "2025-01-01"),
    make_download(8, "census_blocks", None, status=None),
]


def test_landing_overwrites_folders_and_reports_unfetched_sources(
    spark, tables, tmp_path, written
):
    initial_df = downloads.land_source_downloads(
        spark, tables(source_downloads=DOWNLOAD_LOG[:1] + DOWNLOAD_LOG[5:6]), tmp_path
    )
    assert sorted(row.landed_name for row in initial_df.collect()) == [
        "a.csv",
        "a.csv",
        "extra.txt",
        "old.csv",
    ]
    for _ in "12":
        downloads.land_source_downloads(
            spark, tables(source_downloads=DOWNLOAD_LOG), tmp_path
        )
        stored_df = LandingStore(spark, f"{tmp_path}/landing").files()
        assert to_tuples(stored_df.select("landed_name", "content")) == [
            ("2025.csv", b"newest")
        ]
    assert to_tuples(written("reports/never_fetched")) == [(1, "census_blocks", 1)]


def test_landing_is_idempotent_and_incremental(spark, tables, tmp_path):
    def land_and_list_files(download_log: list[dict]) -> set:
        downloads.land_source_downloads(
            spark, tables(source_downloads=download_log), tmp_path
        )
        return set((tmp_path / "landing").rglob("*.parquet"))

    initial_paths = land_and_list_files(DOWNLOAD_LOG)
    assert land_and_list_files(DOWNLOAD_LOG) == initial_paths
    [added_path] = (
        land_and_list_files(
            [*DOWNLOAD_LOG, make_download(10, "school_capacity", b"new")]
        )
        - initial_paths
    )
    assert "school_capacity" in str(added_path)


def test_updating_one_folder_does_not_rewrite_other_folders(spark, tables, tmp_path):
    download_log = [
        make_download(k, "housing_units", b"old") | {"area_id": k} for k in (1, 2, 3)
    ]
    downloads.land_source_downloads(
        spark, tables(source_downloads=download_log), tmp_path
    )
    initial_paths = set((tmp_path / "landing").rglob("*.parquet"))
    download_log.append(make_download(4, "housing_units", b"new") | {"area_id": 2})
    landed_df = downloads.land_source_downloads(
        spark, tables(source_downloads=download_log), tmp_path
    )
    assert_same_rows(
        landed_df.select("area_id", "download_id"), [(1, 1), (2, 4), (3, 3)]
    )
    added_df = spark.read.parquet(
        *map(str, set((tmp_path / "landing").rglob("*.parquet")) - initial_paths)
    )
    assert to_tuples(added_df.select("content").dropna()) == [(b"new",)]


def test_refresh_overwrites_only_selected_source(spark, tables, tmp_path):
    data_dir = tables(source_downloads=DOWNLOAD_LOG)
    snapshots = []
    for _ in "12":
        files_df = downloads.source_refresh(spark, data_dir, tmp_path)
        assert to_tuples(files_df.select("download_id", "landed_name")) == [
            (3, "unknown_file")
        ]
        snapshots.append(
            {(path, path.stat().st_mtime_ns) for path in tmp_path.rglob("*.parquet")}
        )
    assert snapshots[0] == snapshots[1] and not any(
        "transit_access" in str(path) for path, _ in snapshots[0]
    )
    refreshed_df = downloads.source_refresh(
        spark, data_dir, tmp_path, source="housing_units"
    )
    assert to_tuples(refreshed_df.select("download_id")) == [(5,)]
    with pytest.raises(ValueError, match="Unknown sources"):
        downloads.source_refresh(spark, data_dir, tmp_path, source="housing")


@pytest.fixture(scope="module")
def log(tables_dir) -> list[dict]:
    return run_sql(tables_dir, "FROM source_downloads").to_pylist()


def _file_metadata(name: str, content: bytes) -> tuple:
    return name, len(content), hashlib.sha256(content).hexdigest()


def _expected_file_listing(download_log: list[dict]) -> list[tuple]:
    return [
        (*folder_key, row["download_id"], *_file_metadata(*file[2:]))
        for folder_key, row in get_latest_downloads(download_log).items()
        for file in extract_files(row)
    ]


def test_all_latest_downloads_are_landed(spark, tables_dir, log):
    assert_same_rows(
        downloads.land_source_downloads(spark, tables_dir), _expected_file_listing(log)
    )


def test_refresh_updates_only_transit_by_default(spark, tables_dir, log):
    cutoff = datetime(2025, 1, 1)
    eligible_downloads = [
        r
        for r in log
        if r["fetched_at"] < cutoff or r["source_name"] == "transit_access"
    ]
    assert_same_rows(
        downloads.source_refresh(spark, tables_dir),
        _expected_file_listing(eligible_downloads),
    )


def test_archive_expand_extracts_every_successful_download(spark, tables_dir, log):
    expected = [
        (row["download_id"], *file[:2], *_file_metadata(*file[2:]))
        for row in log
        if row["http_status"] == 200
        for file in extract_files(row)
    ]
    assert_same_rows(downloads.archive_expand(spark, tables_dir), expected)


def test_streaming_landing_matches_batch(spark, tables_dir, log, tmp_path):
    expected = []
    latest_downloads = get_latest_downloads(log)
    for folder_key in {(row["area_id"], row["source_name"]) for row in log}:
        attempts = [
            row for row in log if (row["area_id"], row["source_name"]) == folder_key
        ]
        latest = latest_downloads.get(folder_key, {})
        file_sizes = [len(file[3]) for file in extract_files(latest)] if latest else []
        num_failures = sum(row["http_status"] != 200 for row in attempts)
        release = latest.get("download_id"), latest.get("fetched_at")
        expected.append(
            (*folder_key, *release, len(file_sizes), sum(file_sizes), num_failures)
        )
    assert_same_rows(stream_landing(spark, tables_dir, tmp_path), expected)
    stored_df = LandingStore(spark, f"{tmp_path}/landing").files()
    assert_same_rows(
        stored_df.drop("member_no", "content"), _expected_file_listing(log)
    )
