"""Test behaviour shared by all jobs: empty input, missing input and CLI options."""

from datetime import datetime

import pytest

from headroom import catalog
from headroom.__main__ import build_parser, main
from headroom.errors import MissingInputError
from headroom.plans import full_run, steps
from tests.support import town

RUNS_REQUIRING_ALL_SOURCES = (
    full_run.housing_readiness_run,
    full_run.housing_readiness_of_files,
)
JOBS = {
    n: job
    for n, job in catalog.jobs().items()
    if job not in steps.JOBS + RUNS_REQUIRING_ALL_SOURCES
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return town.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, side_by_side, empty_dir, name):
    def assert_row_count(job_name: str, data_dir: str) -> None:
        assert len(JOBS[job_name](spark, data_dir).collect()) == (
            job_name == "ready_versus_built"
        )

    side_by_side(assert_row_count, empty_dir)


def test_full_run_raises_on_missing_sources(spark, empty_dir):
    with pytest.raises(MissingInputError):
        full_run.housing_readiness_run(spark, empty_dir)


def test_cli_reports_missing_table_name(spark, tmp_path):
    with pytest.raises(SystemExit, match="census_blocks"):
        main(["block_centroids", str(tmp_path)])


@pytest.mark.parametrize(
    "line, expected",
    [
        (
            "district_metrics in --years 2020 2021",
            {"years": [2020, 2021], "threshold": 45},
        ),
        ("district_scorecard in --strict", {"strict": True, "output_dir": None}),
        ("building_capacity in --cutoff 2024-01-31", {"cutoff": datetime(2024, 1, 31)}),
        ("seats_within_reach in --radius-ft 1.5", {"radius_ft": 1.5, "data_dir": "in"}),
    ],
)
def test_job_parameters_are_exposed_as_cli_options(line, expected):
    assert vars(build_parser().parse_args(line.split())).items() >= expected.items()
