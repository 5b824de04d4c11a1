"""End-to-end tests from downloads to scorecard, covering retries, resumption and new releases."""

from collections import defaultdict
from datetime import datetime

import pytest

from headroom.__main__ import main
from headroom.errors import MissingInputError
from headroom.plans import downloads, full_run, releases, scorecard
from headroom.plans.crosswalk_sql import DISTRICT_CROSSWALK
from headroom.plans.full_run import ReadinessPipeline
from headroom.plans.scorecard_sql import SCORED_DISTRICTS
from headroom.sources.tables import DISTRICT_CODE_COLUMNS, read_table
from tests.support import downloads as plain
from tests.support import town
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    to_tuples,
)
from tests.support.downloads import (
    make_download,
    make_five_district_downloads,
    make_housing_csv,
)

# Computed by hand: district code, ranks and tertiles (units, seats, jobs), tertile sum, ratings,
# housing-ready flag.
EXPECTED_SCORECARD_ROWS = [
    (101, 1, 2, 1, 1, 2, 1, 4, "High", "Very High", "Yes"),
    (102, 4, 2, 4, 3, 2, 3, 8, "Low", "Low", "No"),
    (203, 2, 4, 2, 2, 3, 1, 6, "High", "High", "No"),
    (310, 2, 1, 3, 2, 1, 2, 5, "Medium", "Medium", "Yes"),
    (414, 5, 5, 5, 3, 3, 3, 9, "Low", "Very Low", "No"),
]


def _read_ranks_and_tertiles(pipeline: ReadinessPipeline):
    return scorecard.read_scorecard(pipeline.spark, pipeline.scorecard.path).select(
        "boro_cd",
        *(
            f"{prefix}_{metric}"
            for prefix in ("rank", "tertile")
            for metric in scorecard.METRIC_COLUMNS
        ),
        *(
            "tertile_sum",
            "job_access_rating",
            "job_access_rating5",
            "housing_ready_district",
        ),
    )


@pytest.fixture
def new_run(spark, tables, tmp_path):
    def make_pipeline(
        download_log: list[dict], **failure_counts: int
    ) -> ReadinessPipeline:
        """Build a pipeline whose named stages fail the given number of times before succeeding."""
        downloads_df = read_table(
            spark, tables(source_downloads=download_log), "source_downloads"
        )
        pipeline = ReadinessPipeline(downloads_df, str(tmp_path))
        for stage_name, failure_count in failure_counts.items():
            attempts = iter(
                [_raise_storage_error] * failure_count + [getattr(pipeline, stage_name)]
            )
            setattr(pipeline, stage_name, lambda attempts=attempts: next(attempts)())
        return pipeline

    return make_pipeline


def _raise_storage_error():
    raise OSError("storage is unreachable")


def test_pipeline_retries_once_resumes_and_detects_changes(
    spark, tables, new_run, tmp_path
):
    download_log = make_five_district_downloads()
    with pytest.raises(OSError):
        new_run(download_log, land=1, build_crosswalk=2).run(retry_seconds=0)
    assert not (tmp_path / "scorecard").exists()
    assert new_run(download_log).run() == ["crosswalk", "scorecard"]
    assert_same_rows(
        _read_ranks_and_tertiles(new_run(download_log)), EXPECTED_SCORECARD_ROWS
    )
    assert new_run(download_log).run() == []

    (tmp_path / "crosswalk" / "_SUCCESS").unlink()
    with pytest.raises(OSError):
        new_run(download_log, build_scorecard=2).run(retry_seconds=0)
    assert new_run(download_log).run() == ["scorecard"]

    downloads.land_source_downloads(
        spark, tables(source_downloads=download_log[:1]), tmp_path
    )
    with pytest.raises(OSError):
        new_run(download_log, land=2).run(retry_seconds=0)

    download_log.append(
        make_download(
            20, "housing_units", make_housing_csv({414: 1}), "2025-02-01", name="h.csv"
        )
    )
    assert new_run(download_log).run() == ["land", "crosswalk", "scorecard"]
    assert [
        row.boro_cd for row in _read_ranks_and_tertiles(new_run(download_log)).collect()
    ] == [414]


@pytest.mark.parametrize("source", ["school_districts", "transit_access"])
def test_pipeline_fails_when_source_has_no_usable_file(new_run, tmp_path, source):
    download_log = [
        *make_five_district_downloads(),
        make_download(20, source, b"a,b", "2025-02-01", name="other.csv"),
    ]
    with pytest.raises(MissingInputError, match=source):
        new_run(download_log).run()
    assert not (tmp_path / "scorecard").exists()


def test_cli_runs_pipeline_on_saved_files(spark, tmp_path):
    for row in make_five_district_downloads():
        source_dir = tmp_path / "saved" / "36" / row["source_name"]
        source_dir.mkdir(parents=True)
        (source_dir / "New Town.csv").write_bytes(row["payload"])
    options = ["--output-dir", f"{tmp_path}/out", "--result", f"{tmp_path}/result"]
    main(["housing_readiness_of_files", f"{tmp_path}/saved", *options])
    result_df = spark.read.parquet(f"{tmp_path}/result").select(
        "boro_cd", "housing_ready_district"
    )
    assert_same_rows(result_df, [(row[0], row[-1]) for row in EXPECTED_SCORECARD_ROWS])


def _expected_input_tables(download_log: list[dict]) -> dict[str, list]:
    """Parse the latest downloads in the log into input tables, without using Spark."""
    tables = defaultdict(list)
    for (area, source), row in plain.get_latest_downloads(download_log).items():
        if source in plain.KEY_FIELDS:
            usable_bundles = (
                b
                for b in plain.group_shapefile_bundles(row).values()
                if b"Foot_US" in b.get("prj", b"")
            )
            for _, fields, rings in (
                f for b in usable_bundles for f in plain.features_of(b) or []
            ):
                code = fields[plain.KEY_FIELDS[source]]
                feature = {
                    "fid": area * 10**6 + len(tables[source]),
                    "geom": plain.rings_to_geom(rings),
                }
                code_fields = {
                    DISTRICT_CODE_COLUMNS.get(source): code and int(code),
                    "geoid": code,
                }
                tables[source].append(feature | code_fields)
            continue
        for values in (
            v for records in plain.parse_metric_records(row) for v in records or [] if v
        ):
            if source == "school_capacity":
                tables["enrollment_reports"].append(
                    town.make_report(0, values[0], 0, *values[1:])
                )
            else:
                columns = (
                    name.lower().replace(" ", "_")
                    for name in plain.REQUIRED_COLUMNS[source]
                )
                tables[source].append(dict(zip(columns, values), area=area))
    return tables


@pytest.fixture(scope="module")
def unpacked(tables_dir) -> dict[str, dict]:
    download_log = run_sql(tables_dir, "FROM source_downloads").to_pylist()
    previous_log = [
        row for row in download_log if row["fetched_at"] < datetime(2025, 1, 1)
    ]
    return {
        "old": _expected_input_tables(previous_log),
        "new": _expected_input_tables(download_log),
    }


def test_crosswalk_from_shapefiles_matches_sql(spark, tables_dir, tables, unpacked):
    sql = (
        f"SELECT fid // 1000000 AS area_id, * EXCLUDE (fid) FROM ({DISTRICT_CROSSWALK})"
    )
    result_df = full_run.crosswalk_from_shapefiles(spark, tables_dir)
    assert_matches_sql(result_df, tables(**unpacked["new"]), sql)


def test_scorecard_from_downloads_matches_sql(spark, tables_dir, tables, unpacked):
    result_df = full_run.housing_readiness_run(spark, tables_dir)
    assert_matches_sql(
        result_df.drop("id", "data_process_dt"),
        tables(**unpacked["new"]),
        SCORED_DISTRICTS,
    )


def test_detects_readiness_changes_between_releases(
    spark, tables_dir, tables, unpacked
):
    sql = f"""SELECT boro_cd, max(housing_ready_district), min(rank_job_access)
        FROM ({SCORED_DISTRICTS}) GROUP BY boro_cd"""
    old, new = (
        {
            code: values
            for code, *values in to_tuples(run_sql(tables(**unpacked[release]), sql))
        }
        for release in ("old", "new")
    )
    change_types = {("No", "Yes"): "became_ready", ("Yes", "No"): "lost_ready"}
    expected = []
    for code in old | new:
        ready_flags, ranks = zip(old.get(code, [None] * 2), new.get(code, [None] * 2))
        change_type = change_types.get(ready_flags, "same")
        change_type = (
            "added"
            if code not in old
            else "removed" if code not in new else change_type
        )
        expected.append((code, *ready_flags, *ranks, change_type))
    assert_same_rows(releases.scorecard_release_changes(spark, tables_dir), expected)


def test_detects_housing_unit_changes_between_releases(spark, tables_dir, unpacked):
    old, new = (unpacked[release]["housing_units"] for release in ("old", "new"))
    common_areas = {row["area"] for row in old} & {row["area"] for row in new}
    units_by_key = defaultdict(lambda: ([], []))
    for release_idx, rows in enumerate((old, new)):
        for row in (
            r for r in rows if r["area"] in common_areas and r["commntydst"] is not None
        ):
            for year_col in (col for col in plain.YEAR_COLUMNS if row[col] is not None):
                units_by_key[row["area"], row["commntydst"], int(year_col[4:])][
                    release_idx
                ].append(row[year_col])
    expected = [
        (
            *key,
            before,
            after,
            "added" if before is None else "removed" if after is None else "revised",
        )
        for key, units_by_release in units_by_key.items()
        for before, after in [[max(units, default=None) for units in units_by_release]]
        if before != after
    ]
    assert_same_rows(releases.housing_release_diff(spark, tables_dir), expected)
