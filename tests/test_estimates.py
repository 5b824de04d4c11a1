"""Tests that sketches stay within error bounds and models beat naive baselines on holdout years."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from headroom import rules
from headroom.plans import models, schools, statistics, transit
from headroom.plans.schools_sql import EXACT_REPORTING_COVERAGE
from headroom.plans.scorecard_sql import METRIC_POSITIONS, UNAMBIGUOUS_DISTRICTS
from headroom.plans.transit_sql import JOB_ACCESS_SCORES, CLEANED_JOBS
from tests.support import town
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.test_ranking import assert_valid_clustering


def _sorted_values(tables_dir: str, value_expr: str) -> dict[int, list]:
    sql = f"""SELECT threshold, list({value_expr} ORDER BY jobs) FROM {CLEANED_JOBS}
        WHERE threshold + jobs IS NOT NULL GROUP BY threshold"""
    return dict(to_tuples(run_sql(tables_dir, sql)))


def test_approx_percentiles_are_within_rank_error_bound(spark, tables_dir):
    values = _sorted_values(tables_dir, "jobs")
    rows = sorted(transit.approx_quantile_edges(spark, tables_dir).collect())
    assert [row[:2] for row in rows] == [
        (t, pct) for t in sorted(values) for pct in range(1, 100)
    ]
    assert rows == sorted(rows, key=lambda row: (row.threshold, row.edge))
    for threshold, pct, n, edge in rows:
        count_lt = bisect_left(values[threshold], edge)
        count_le = bisect_right(values[threshold], edge)
        assert n == len(values[threshold]) and count_lt < count_le
        assert (
            count_lt <= n * (pct / 100 + 0.001) + 1
            and count_le >= n * (pct / 100 - 0.001) - 1
        )


def test_approx_ratings_are_within_tolerance(spark, tables_dir):
    values = _sorted_values(tables_dir, "trunc(jobs)")
    rows = to_tuples(transit.approx_job_access_rating(spark, tables_dir))
    exact = to_tuples(run_sql(tables_dir, JOB_ACCESS_SCORES))
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in exact])
    for _, threshold, access, rating in rows:
        if access is None:
            assert rating is None
            continue
        n, count_lt = len(values[threshold]), bisect_left(values[threshold], access)
        low, high = (
            np.ceil(5 * (count_lt + sign * (0.005 * n + 2)) / (n - 1))
            for sign in (-1, 1)
        )
        assert low <= rules.QUINTILE_LABELS.index(rating) + 1 <= high


def _assert_close_counts(approx_rows: list[tuple], input_dir: str) -> None:
    exact = {
        row[:3]: row[3:]
        for row in to_tuples(run_sql(input_dir, EXACT_REPORTING_COVERAGE))
    }
    assert len(approx_rows) == len(exact)
    for row in approx_rows:
        assert row[3:] == pytest.approx(exact[row[:3]], rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_tolerance(spark, tables_dir):
    _assert_close_counts(
        to_tuples(schools.approx_reporting_coverage(spark, tables_dir)), tables_dir
    )


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark, tables):
    reports = [town.make_report(k, 1 + (k % 10 == 0), k, 1, 1) for k in range(20_000)]
    reports.append(town.make_report(-1, 3, None, 1, 1))
    input_dir = tables(enrollment_reports=reports)
    original_df = schools.approx_reporting_coverage(spark, input_dir)
    duplicated_df = schools.approx_reporting_coverage(
        spark, tables(enrollment_reports=reports[::-1] * 2)
    )
    _assert_close_counts(to_tuples(original_df), input_dir)
    assert_same_rows(original_df.drop("deliveries"), duplicated_df.drop("deliveries"))


def test_regression_matches_numpy(spark, tables_dir):
    _, y, seats, jobs = np.array(
        to_tuples(run_sql(tables_dir, UNAMBIGUOUS_DISTRICTS)), float
    ).T
    pseudoinverse = np.linalg.pinv(np.column_stack([np.ones(len(y)), jobs, seats]))
    coefficients = pseudoinverse @ y
    rss = (
        (y - coefficients[0] - coefficients[1] * jobs - coefficients[2] * seats) ** 2
    ).sum()
    std_errors = np.sqrt((pseudoinverse**2).sum(axis=1) * rss / (len(y) - 3))
    fit_stats = len(y), 1 - rss / y.var() / len(y)
    terms = zip(
        ("intercept", "job_access", "school_capacity"), coefficients, std_errors
    )
    result_df = statistics.housing_growth_regression(spark, tables_dir)
    assert_same_rows(result_df, [term + fit_stats for term in terms], tolerance=1e-8)


@pytest.mark.parametrize(
    "count, y, v",
    [(3, "id", "id * id"), (9, "5", "id * id"), (9, "id * id", "7 - 3 * id")],
)
def test_degenerate_regression_returns_no_rows(spark, count, y, v):
    df = spark.range(count).selectExpr(f"{y} AS y", "id + 999999000 AS u", f"{v} AS v")
    assert statistics.fit_ols(df, "y", "u", "v").count() == 0


@pytest.mark.parametrize(
    "ready, other, expected",
    [
        ([1, 3], [1, 2, 3], (2, 3, 2.0, 2.0, 2.0, 2.0, 0.0, 0.5)),
        ([4], [1, 4], (1, 2, 4.0, 2.5, 4.0, 2.5, None, 0.75)),
        ([7, 7, 7], [1, 1], (3, 2, 7.0, 1.0, 7.0, 1.0, None, 1.0)),
        ([], [5], (0, 1, None, 5.0, None, 5.0, None, None)),
    ],
)
def test_compare_groups_handles_small_samples(spark, ready, other, expected):
    rows = [(True, value) for value in ready] + [(False, value) for value in other]
    df = spark.createDataFrame(rows, "ready boolean, value bigint")
    assert_same_rows(statistics.compare_groups(df), [expected])


def test_district_typology_produces_valid_clusters(
    spark, tables_dir, tmp_path, written
):
    result_df = models.district_typology(spark, tables_dir, tmp_path)
    positions = to_tuples(run_sql(tables_dir, METRIC_POSITIONS))
    expected_scores = [
        (code, *(rank / len(positions) for rank in ranks)) for code, *ranks in positions
    ]
    assert_same_rows(result_df.drop("district_type"), expected_scores)
    result_pdf = result_df.toPandas()
    assert_valid_clustering(
        result_pdf.filter(like="_score"), result_pdf["district_type"]
    )
    saved_df = written("district_types").select("district_type", "districts")
    assert (
        dict(saved_df.collect()) == result_pdf["district_type"].value_counts().to_dict()
    )


def test_housing_forecast_beats_naive_baseline_without_leakage(
    spark, tables_dir, tables, tmp_path, written
):
    result_df = models.housing_completion_forecast(spark, tables_dir, tmp_path)
    completions_sql = """SELECT commntydst, coalesce(max(comp2022), 0), coalesce(max(comp2023), 0)
        FROM housing_units WHERE commntydst IS NOT NULL GROUP BY commntydst"""
    assert_same_rows(result_df.drop("predicted"), run_sql(tables_dir, completions_sql))
    _, last_year, actual, predicted = np.array(to_tuples(result_df)).T
    mean_abs_errors = abs(predicted - actual).mean(), abs(last_year - actual).mean()
    reported = written("reports/forecast_error").first()
    assert mean_abs_errors[0] < mean_abs_errors[1] and reported[1:] == pytest.approx(
        mean_abs_errors
    )
    assert PipelineModel.load(f"{tmp_path}/model/run=1").stages[1].numFeatures == 3

    masked_housing = run_sql(
        tables_dir, "SELECT * REPLACE (0 AS comp2023, 1 AS comp2024) FROM housing_units"
    )
    rerun_df = models.housing_completion_forecast(
        spark, tables(housing_units=masked_housing.to_pylist()[::-1])
    )
    assert_same_rows(rerun_df.drop("actual"), result_df.drop("actual"))


def test_overcrowding_risk_beats_naive_baseline_without_leakage(
    spark, tables_dir, tables, tmp_path, written
):
    result_df = models.overcrowding_risk(spark, tables_dir, tmp_path)
    crowding_sql = """
        SELECT org_id, max(crowded) FILTER (y = 2023) AS now, max(crowded) FILTER (y = 2024)
        FROM (SELECT org_id, year(data_as_of) AS y,
                  last(org_enroll > org_target_cap ORDER BY data_as_of, received_at, report_id)
              FROM enrollment_reports WHERE org_id + org_enroll + org_target_cap IS NOT NULL
              GROUP BY ALL) t(org_id, y, crowded)
        GROUP BY org_id HAVING now IS NOT NULL"""
    assert_same_rows(result_df.drop("risk"), run_sql(tables_dir, crowding_sql))
    _, crowded_2023, crowded_2024, risk = np.array(
        to_tuples(result_df.dropna()), float
    ).T
    brier_scores = ((risk - crowded_2024) ** 2).mean(), (
        (crowded_2023 - crowded_2024) ** 2
    ).mean()
    reported = written("reports/risk_error").first()
    assert brier_scores[0] <= 0.9 * brier_scores[1] and reported[1:] == pytest.approx(
        brier_scores
    )
    assert 0 <= risk.min() and risk.max() <= 1 and (tmp_path / "model").is_dir()

    pre_2024_reports = run_sql(
        tables_dir, "FROM enrollment_reports WHERE year(data_as_of) < 2024"
    ).to_pylist()
    rerun_df = models.overcrowding_risk(
        spark, tables(enrollment_reports=pre_2024_reports[::-1])
    )
    assert_same_rows(rerun_df.drop("crowded_2024"), result_df.drop("crowded_2024"))


@pytest.mark.parametrize("years", [["2023"], ["2021", "2022", "2023"]])
def test_models_handle_empty_or_constant_training_data(spark, tables, years):
    reports = [
        town.make_report(k, 1, 7, 5, 9, f"{year}-10-01") for k, year in enumerate(years)
    ]
    input_dir = tables(enrollment_reports=reports, housing_units=[{"commntydst": 101}])
    assert models.overcrowding_risk(spark, input_dir).first().risk < 0.01
    assert to_tuples(models.housing_completion_forecast(spark, input_dir)) == [
        (101, 0, 0, 0.0)
    ]
