"""Test that every job with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util
from functools import partial

import pytest

from headroom import catalog
from headroom.plans import scorecard, scorecard_sql, steps
from tests.support.compare import assert_matches_sql


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in catalog.jobs().items() if _get_reference_sql(job)
}


def _compare(spark, name: str, data_dir: str) -> None:
    job = JOBS_WITH_REFERENCE_SQL[name]
    assert_matches_sql(job(spark, data_dir), data_dir, _get_reference_sql(job))


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_edge_case_tables(
    spark, side_by_side, town_dir, name
):
    side_by_side(partial(_compare, spark), town_dir)


@pytest.mark.parametrize(
    "name",
    [name for name, job in JOBS_WITH_REFERENCE_SQL.items() if job not in steps.JOBS],
)
def test_job_matches_reference_sql_on_generated_tables(
    spark, side_by_side, tables_dir, name
):
    side_by_side(partial(_compare, spark), tables_dir)


def test_published_scorecard_matches_reference_sql(spark, tables_dir):
    published_df = scorecard.district_scorecard(spark, tables_dir).drop(
        "id", "data_process_dt"
    )
    assert_matches_sql(published_df, tables_dir, scorecard_sql.SCORED_DISTRICTS)
