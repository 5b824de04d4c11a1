"""ML jobs: district clustering, housing completion forecasting and overcrowding risk."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from headroom import rules
from headroom.functions import metrics
from headroom.operators.clustering import with_clusters
from headroom.operators.keyed import aggregate
from headroom.plans.housing import get_yearly_units
from headroom.plans.schools import filter_complete_reports, get_latest_reports_per_year
from headroom.plans.scorecard import (
    METRIC_COLUMNS,
    district_metrics,
    compute_metric_positions,
)
from headroom.sources.outputs import get_next_run_path, write_report, write_table
from headroom.sources.tables import read_table
from headroom.workspace import materialize, new_temp_path, run_concurrently

# Round predictions so they do not depend on the floating-point summation order across tasks.
DECIMALS = 6
# Minimum years of prior history required to use a year as a housing training example.
WARM_UP_YEARS = 5

_SCORE_COLUMNS = ("units_score", "seats_score", "jobs_score")


def district_typology(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, types: int = 5
) -> DataFrame:
    """Cluster districts with k-means on their ranks in the three metrics.

    Each score is the fraction of districts with a smaller value. Cluster sizes and mean scores are
    written to ``district_types``.
    """
    positions = materialize(compute_metric_positions(district_metrics(spark, data_dir)))
    clustered = with_clusters(
        positions, METRIC_COLUMNS, positions.count(), types
    ).selectExpr(
        "boro_cd",
        *(
            f"{metric} / districts AS {score}"
            for metric, score in zip(METRIC_COLUMNS, _SCORE_COLUMNS)
        ),
        "cluster AS district_type",
    )
    mean_exprs = (f"avg({score}) AS {score}" for score in _SCORE_COLUMNS)
    write_table(
        aggregate(clustered, ["district_type"], "count(*) AS districts", *mean_exprs),
        f"{output_dir or new_temp_path(spark, 'district_typology')}/district_types",
    )
    return clustered


def _housing_example_expr(year: int) -> str:
    """Return a SQL struct with the label, lagged features and sample weight for ``year``."""
    prior_years = range(rules.RECORDED_YEARS[0], year)
    abs_sum_expr = " + ".join(f"abs(comp{prior_year})" for prior_year in prior_years)
    return f"""struct(
        comp{year} AS actual,
        comp{year - 1} AS last_year,
        {metrics.units_added(prior_years[-3:])} / 3 AS recent_mean,
        {metrics.units_added(prior_years)} / {len(prior_years)} AS long_mean,
        1 / (1 + ({abs_sum_expr}) / {len(prior_years)}) AS weight)"""


def housing_completion_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2023
) -> DataFrame:
    """Forecast each district's housing completions in ``year`` and evaluate against actuals.

    Fits one linear regression on the previous year, the three-year mean and the long-run mean.
    Districts that build more are down-weighted because their variance is higher. The model is
    saved to ``model``, and its MAE is reported alongside a baseline that repeats the previous year.
    """
    output_dir = output_dir or new_temp_path(spark, "housing_completion_forecast")
    history = materialize(get_yearly_units(spark, data_dir))
    test_df = history.selectExpr(
        "commntydst", f"inline(array({_housing_example_expr(year)}))"
    )
    output_columns = ["commntydst", "last_year", "actual"]
    if history.isEmpty():
        return test_df.selectExpr(*output_columns, "0D AS predicted")
    train_years = range(rules.RECORDED_YEARS[0] + WARM_UP_YEARS, year)
    train_df = history.selectExpr(
        f"inline(array({', '.join(map(_housing_example_expr, train_years))}))"
    )
    stages = [
        VectorAssembler(
            inputCols=["last_year", "recent_mean", "long_mean"], outputCol="features"
        ),
        LinearRegression(
            labelCol="actual", weightCol="weight", regParam=1e-3, solver="normal"
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    forecast = model.transform(test_df).selectExpr(
        *output_columns, f"round(prediction, {DECIMALS}) AS predicted"
    )
    error_metrics = forecast.selectExpr(
        "count(*) AS districts",
        "avg(abs(predicted - actual)) AS model_mae",
        "avg(abs(last_year - actual)) AS last_year_mae",
    )
    run_concurrently(
        spark,
        lambda: model.save(get_next_run_path(spark, f"{output_dir}/model")),
        lambda: write_report(error_metrics, output_dir, "forecast_error"),
    )
    return forecast


def _build_school_year_features(reports: DataFrame) -> DataFrame:
    """Build the features and the next-year label, ``crowded_next``, for each school and year."""

    def adjacent_year_expr(value_expr: str, direction: str) -> str:
        return f"""max({value_expr}) OVER (
            PARTITION BY org_id ORDER BY report_year RANGE BETWEEN 1 {direction} AND 1 {direction})"""

    def clipped_log_ratio(numerator: str, denominator: str) -> str:
        ratio = f"(greatest({numerator}, 0) + 1) / (greatest({denominator}, 0) + 1)"
        return f"greatest(least(ln({ratio}), 0.4D), -0.4D)"

    prev_enrollment = (
        f"coalesce({adjacent_year_expr('org_enroll', 'PRECEDING')}, org_enroll)"
    )
    return get_latest_reports_per_year(filter_complete_reports(reports)).selectExpr(
        "org_id",
        "report_year",
        "org_enroll > org_target_cap AS crowded",
        f"{clipped_log_ratio('org_enroll', 'org_target_cap')} AS load",
        f"{clipped_log_ratio('org_enroll', prev_enrollment)} AS growth",
        f"{adjacent_year_expr('org_enroll > org_target_cap', 'FOLLOWING')} AS crowded_next",
    )


def overcrowding_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2023
) -> DataFrame:
    """Predict the probability that each school reporting in ``year`` is over capacity a year later.

    Fits a logistic regression on load, growth and current crowding, using only data up to
    ``year``. The model is saved to ``model``, and its MSE is reported alongside a no-change
    baseline, which is also the fallback prediction when there is no training data.
    """
    output_dir = output_dir or new_temp_path(spark, "overcrowding_risk")
    features_df = materialize(
        _build_school_year_features(read_table(spark, data_dir, "enrollment_reports"))
    )
    train_df = features_df.filter(
        f"report_year < {int(year)} AND crowded_next IS NOT NULL"
    )
    test_df = features_df.filter(f"report_year = {int(year)}")
    if train_df.isEmpty():
        predictions = test_df.selectExpr("*", "double(crowded) AS risk")
    else:
        stages = [
            VectorAssembler(
                inputCols=["load", "growth", "crowded"], outputCol="features"
            ),
            LogisticRegression(family="binomial", regParam=1e-4, maxIter=30),
        ]
        model = Pipeline(stages=stages).fit(
            train_df.selectExpr("*", "double(crowded_next) AS label")
        )
        model.save(get_next_run_path(spark, f"{output_dir}/model"))
        risk = F.round(vector_to_array(col("probability"))[1], DECIMALS)
        predictions = model.transform(test_df).withColumn("risk", risk)
    error_metrics = predictions.selectExpr(
        "count(crowded_next) AS schools",
        "avg(pow(risk - int(crowded_next), 2)) AS model_mse",
        "avg(int(crowded != crowded_next)) AS no_change_mse",
    )
    write_report(error_metrics, output_dir, "risk_error")
    return predictions.selectExpr(
        "org_id",
        f"crowded AS crowded_{year}",
        f"crowded_next AS crowded_{year + 1}",
        "risk",
    )


JOBS = (district_typology, housing_completion_forecast, overcrowding_risk)
