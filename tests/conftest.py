import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from headroom.session import start_session
from headroom.sources.outputs import get_latest_run_path
from tests.support import town


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="folder under TEST_DATA_DIR to compare the jobs on; may be repeated (default: sf0.01)",
    )


def pytest_generate_tests(metafunc):
    if "tables_dir" in metafunc.fixturenames:
        folders = metafunc.config.getoption("tables") or ["sf0.01"]
        metafunc.parametrize("tables_dir", folders, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return start_session("local[*]", settings)


@pytest.fixture(scope="session")
def tables_dir(request) -> str:
    """Return the path to a folder of generated tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def town_dir(spark, tmp_path_factory) -> str:
    """Write a small town dataset with one example of each edge case and return its path."""
    return town.write_tables(tmp_path_factory.mktemp("town"), **town.TABLES)


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a function that writes the given tables to a new folder and returns its path.

    All other tables are written empty.
    """
    return lambda **rows_by_table: town.write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def written(spark, tmp_path):
    """Return a function that reads the latest run of a named output table under ``tmp_path``."""
    return lambda name: spark.read.parquet(
        get_latest_run_path(spark, f"{tmp_path}/{name}")
    )


@pytest.fixture(scope="session")
def sweeps():
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, sweeps):
    """Return a function that submits a check for every selected ``name`` and awaits this test's.

    On small tables, single-threaded query planning dominates, so several jobs can run concurrently.
    """
    pool, futures = sweeps

    def run_check(check, data_dir: str) -> None:
        for item in request.session.items:
            if item.function is request.function:
                key = request.function, data_dir, item.callspec.params["name"]
                if key not in futures:
                    futures[key] = pool.submit(check, key[2], data_dir)
        futures[
            request.function, data_dir, request.node.callspec.params["name"]
        ].result()

    return run_check
