"""Evaluate stored model scores and published forecasts against actual sales."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import evaluation
from shelfcast.operators.features import HOLDOUT_START, with_lags
from shelfcast.operators.replenishment import first_day
from shelfcast.operators.versions import (
    append_corrections,
    current_sales,
    current_scores,
)
from shelfcast.schemas import SALES
from shelfcast.sources.warehouse import Warehouse

SAFETY_FACTORS = (1.0, 1.1, 1.2, 1.3, 1.5)
COVERAGE_PERCENTS = (50, 80, 95)


def load_scores_with_actuals(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Load the stored scores with the given columns and actual units sold. Sales are read only for the scored period."""
    scores = warehouse.table("model_scores")
    reports = evaluation.filter_to_date_range(warehouse.table(SALES.table), scores)
    return evaluation.join_scores_with_sales(
        current_scores(scores, *columns), current_sales(reports, "units_sold")
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R-squared for each model and flag the best one as selected."""
    return evaluation.compare_models(
        load_scores_with_actuals(Warehouse(spark, data_dir))
    )


def model_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and RMSE per model and category in long format, for a grouped bar chart."""
    return evaluation.compute_metrics_by_category(
        load_scores_with_actuals(Warehouse(spark, data_dir), "category")
    )


def baseline_metrics(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Compute holdout errors for the lag and trailing mean baselines that a trained model must outperform."""
    lag_features = with_lags(Warehouse(spark, data_dir).sales("units_sold"))
    return evaluation.compute_metrics_by_column(
        lag_features.filter(F.col("sale_date") >= cutoff), ["lag_7", "mean_7"]
    )


def forecast_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's over- and under-forecasting by store, by product and by category."""
    return evaluation.compute_errors_by_segment(
        load_scores_with_actuals(Warehouse(spark, data_dir), "category")
    )


def band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often actual sales fall within the fixed prediction interval, per model and category."""
    return evaluation.compute_band_coverage(
        load_scores_with_actuals(Warehouse(spark, data_dir), "category")
    )


def band_calibration(
    spark: SparkSession,
    data_dir: str,
    coverage_percents: Sequence[int] = COVERAGE_PERCENTS,
) -> DataFrame:
    """Compute the prediction interval margin needed for each coverage target, in place of the fixed 18%."""
    return evaluation.compute_required_margins(
        load_scores_with_actuals(Warehouse(spark, data_dir), "category"),
        coverage_percents,
    )


def published_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the currently published forecasts by lead day, against all reported or delivered sales."""
    warehouse = Warehouse(spark, data_dir)
    forecasts = warehouse.table("published_forecasts")
    reports = append_corrections(
        warehouse.table(SALES.table), warehouse.delivered(SALES)
    )
    sales = current_sales(
        evaluation.filter_to_date_range(reports, forecasts), "units_sold"
    )
    return evaluation.compute_accuracy_by_lead_day(
        forecasts, sales, first_day(forecasts)
    )


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best and second-best model for each store and product."""
    return evaluation.select_best_model_per_series(
        load_scores_with_actuals(Warehouse(spark, data_dir))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate residual (actual minus predicted) quantiles per model and category, for sizing prediction intervals."""
    residual = F.col("units_sold") - F.col("prediction")
    scores_with_actuals = load_scores_with_actuals(
        Warehouse(spark, data_dir), "category"
    )
    return evaluation.compute_approx_quantiles(
        scores_with_actuals, ["model", "category"], residual, (5, 50, 95), "pair_rows"
    )


def safety_factor_backtest(
    spark: SparkSession, data_dir: str, safety_factors: Sequence[float] = SAFETY_FACTORS
) -> DataFrame:
    """Backtest each safety factor by the weekly shortage and surplus units it would have produced."""
    warehouse = Warehouse(spark, data_dir)
    start_date = first_day(warehouse.table("model_scores"))
    return evaluation.evaluate_safety_factors(
        load_scores_with_actuals(warehouse), start_date, safety_factors
    )
