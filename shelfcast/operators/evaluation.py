"""Evaluate scores against actual sales, select a model, and format its scores as forecasts.

A *pair* is a row with ``model``, the sale key, ``prediction``, ``units_sold`` and, for metrics grouped
by it, ``category``. Every metric is a plain aggregate, so large groups are partially aggregated before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import accuracy
from shelfcast.functions.conditions import any_null
from shelfcast.functions.dates import week_number
from shelfcast.functions.numbers import (
    is_finite,
    positive_part,
    safe_divide,
    round_to_units,
)
from shelfcast.operators.combine import join_lookup
from shelfcast.schemas import SALE_KEY, SERIES
from shelfcast.scratch import stage

SELECTED = "selected"
# Floating-point sums depend on summation order, so errors within this factor count as a tie.
_TIE_FACTOR = 1 + 1e-12
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def forecast_error() -> Column:
    """Return the signed forecast error, which is positive for an over-forecast."""
    return F.col("prediction") - F.col("units_sold")


def join_scores_with_sales(scores_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Join current scores to non-null actual units by date, store and product."""
    return scores_df.join(
        sales_df.select(*SALE_KEY, "units_sold").dropna(subset="units_sold"), SALE_KEY
    )


def filter_to_date_range(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the date range of ``reference_df``, returning no rows if the latter has no dates.

    The bounds are collected first because only literals are pushed down to the scan.
    """
    start_date, end_date = reference_df.agg(
        F.min("sale_date"), F.max("sale_date")
    ).first()
    return df.filter(F.col("sale_date").between(F.lit(start_date), F.lit(end_date)))


def compare_models(pairs_df: DataFrame) -> DataFrame:
    """Compute MAE, RMSE, R-squared and ``status`` per model, selecting the one with the lowest unrounded RMSE.

    All models and metrics are evaluated in one pass over the pairs. Rows with null units are not counted.
    """
    model = F.col("model")
    exact_rmse = F.col("exact_rmse")
    metrics_df = stage(
        pairs_df.groupBy(model).agg(
            F.count(forecast_error()).alias("pair_rows"),
            *accuracy.reported_metrics(forecast_error(), F.col("units_sold")),
            accuracy.rmse(forecast_error()).alias("exact_rmse"),
        )
    )
    min_rmse = metrics_df.agg(F.min(exact_rmse)).scalar()
    candidates_df = metrics_df.withColumn(
        "is_lowest", exact_rmse <= min_rmse * _TIE_FACTOR
    )
    best_model_df = (
        candidates_df.orderBy(F.desc("is_lowest"), *accuracy.model_precedence(model))
        .limit(1)
        .select(model)
    )
    status = F.when(model == best_model_df.scalar(), SELECTED).when(
        model == accuracy.BASELINE_MODEL, "baseline"
    )
    return metrics_df.withColumn("status", status.otherwise("compared")).drop(
        "exact_rmse"
    )


def get_selected_model(metrics_df: DataFrame) -> str | None:
    """Return the name of the model selected by ``compare_models``, or None if there were no models to compare."""
    selected_row = metrics_df.filter(F.col("status") == SELECTED).first()
    return selected_row["model"] if selected_row else None


def format_forecasts_with_bands(scores_df: DataFrame) -> DataFrame:
    """Format scores for publishing: string dates, whole units, and bands based on the unrounded prediction."""
    lower, upper = accuracy.band_bounds(F.col("prediction"))
    return scores_df.select(
        F.col("sale_date").cast("string"),
        *SERIES,
        "category",
        round_to_units(F.col("prediction")).alias("predicted_units"),
        lower.alias("lower_units"),
        upper.alias("upper_units"),
        "model",
    )


def compute_metrics_by_column(
    df: DataFrame, prediction_cols: Sequence[str]
) -> DataFrame:
    """Compute one row of metrics per prediction column, even if the test set is empty."""
    actual = F.col("units_sold")
    metric_structs = [
        F.struct(
            F.lit(name).alias("model"),
            F.count(actual).alias("test_rows"),
            *accuracy.reported_metrics(F.col(name).cast("double") - actual, actual),
        )
        for name in prediction_cols
    ]
    return df.agg(F.array(*metric_structs).alias("measures")).select(
        F.inline("measures")
    )


def compute_metrics_by_category(pairs_df: DataFrame) -> DataFrame:
    """Compute MAE and RMSE per model and category, with one row per metric."""
    wide_df = pairs_df.groupBy("model", "category").agg(
        accuracy.mae(forecast_error()).alias("MAE"),
        accuracy.rmse(forecast_error()).alias("RMSE"),
        F.count("*").alias("pair_rows"),
    )
    long_df = wide_df.unpivot(
        ["model", "category", "pair_rows"], ["MAE", "RMSE"], "metric", "metric_value"
    )
    return long_df.select("model", "category", "metric", "metric_value", "pair_rows")


def compute_errors_by_segment(pairs_df: DataFrame) -> DataFrame:
    """Compute over- and under-forecast units, RMSE and WAPE per model and store, product or category.

    Pairs are pre-aggregated per series, so only those sums are replicated across the three dimensions.
    """
    sum_exprs = {
        "pair_rows": F.lit(1),
        "over_units": positive_part(forecast_error()),
        "under_units": positive_part(-forecast_error()),
        "squared_error": forecast_error() * forecast_error(),
        "volume": F.abs(F.col("units_sold").cast("double")),
    }
    per_series_df = pairs_df.groupBy("model", *SERIES, "category").agg(
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    )
    dimensions = [
        F.col("store_id").alias("store"),
        F.col("product_id").alias("product"),
        F.col("category"),
    ]
    return (
        per_series_df.unpivot(["model", *sum_exprs], dimensions, "dimension", "member")
        .groupBy("model", "dimension", "member")
        .agg(*[F.sum(name).alias(name) for name in sum_exprs])
        .withColumn("rmse", F.sqrt(F.col("squared_error") / F.col("pair_rows")))
        .withColumn(
            "wape",
            safe_divide(F.col("over_units") + F.col("under_units"), F.col("volume")),
        )
        .drop("squared_error", "volume")
    )


def compute_band_coverage(pairs_df: DataFrame) -> DataFrame:
    """Count sales below, inside and above the band, and compute the coverage rate, per model and category."""
    side = F.col("side")
    return (
        pairs_df.withColumn(
            "side", accuracy.compare_to_band(F.col("units_sold"), F.col("prediction"))
        )
        .groupBy("model", "category")
        .agg(
            F.count_if(side < 0).alias("below_rows"),
            F.count_if(side == 0).alias("inside_rows"),
            F.count_if(side > 0).alias("above_rows"),
            (F.count_if(side == 0) / F.count("*")).alias("coverage"),
        )
    )


def compute_required_margins(
    pairs_df: DataFrame, coverage_percents: Sequence[int]
) -> DataFrame:
    """Find the smallest whole-percent band margin that reaches each target coverage, per model and category.

    Pairs are counted by required margin first, so the window processes one row per distinct margin.
    The margin is null only when zero predictions, whose band no margin can widen, miss too often.
    """
    abs_pct_error = F.when(forecast_error() == 0, 0.0).otherwise(
        F.try_divide(100 * F.abs(forecast_error()), F.abs("prediction"))
    )
    # Compute the ceiling as a double so that large errors cannot overflow.
    margin = F.rint(abs_pct_error) + (F.rint(abs_pct_error) < abs_pct_error).cast("int")
    group_window = Window.partitionBy("model", "category")
    cumulative_df = (
        pairs_df.groupBy("model", "category", margin.alias("margin"))
        .count()
        .withColumn("pair_rows", F.sum("count").over(group_window))
        .withColumn(
            "covered",
            F.sum("count").over(group_window.orderBy(F.asc_nulls_last("margin"))),
        )
        .withColumn("coverage_percent", F.explode(F.lit(list(coverage_percents))))
    )
    meets_coverage = 100 * F.col("covered") >= F.col("coverage_percent") * F.col(
        "pair_rows"
    )
    return cumulative_df.groupBy(
        "model", "category", "coverage_percent", "pair_rows"
    ).agg(F.min(F.when(meets_coverage, F.col("margin"))).alias("margin_percent"))


def compute_accuracy_by_lead_day(
    forecasts_df: DataFrame, sales_df: DataFrame, start_date: Column
) -> DataFrame:
    """Compute the accuracy of published forecasts and the coverage of their bands, per category and lead day."""
    valid_forecasts_df = forecasts_df.withColumnRenamed(
        "predicted_units", "prediction"
    ).filter(is_finite(F.col("prediction")))
    bound_cols = ["lower_units", "upper_units"]
    is_within_band = F.when(
        ~any_null(bound_cols),
        F.col("units_sold").between(F.least(*bound_cols), F.greatest(*bound_cols)),
    )
    actuals_df = sales_df.select(*SALE_KEY, "units_sold").dropna(subset="units_sold")
    return (
        join_lookup(valid_forecasts_df, actuals_df, SALE_KEY, "inner")
        .withColumn("lead_day", F.datediff("sale_date", start_date) + 1)
        .groupBy("category", "lead_day")
        .agg(
            F.count("*").alias("pair_rows"),
            F.avg(forecast_error()).alias("bias"),
            accuracy.mae(forecast_error()).alias("mae"),
            accuracy.rmse(forecast_error()).alias("rmse"),
            F.avg(is_within_band.cast("int")).alias("coverage"),
        )
    )


def select_best_model_per_series(pairs_df: DataFrame) -> DataFrame:
    """Select the best model and the runner-up for each series, by RMSE rounded to six decimals."""
    per_model_df = pairs_df.groupBy(*SERIES, "model").agg(
        F.round(accuracy.rmse(forecast_error()), 6).alias("rmse"),
        F.count("*").alias("pair_rows"),
    )
    rank_window = Window.partitionBy(*SERIES).orderBy(
        "rmse", *accuracy.model_precedence(F.col("model"))
    )
    ranked_df = per_model_df.withColumns(
        {
            "place": F.row_number().over(rank_window),
            "runner_up": F.lead("model").over(rank_window),
            "runner_up_rmse": F.lead("rmse").over(rank_window),
        }
    )
    return ranked_df.filter(F.col("place") == 1).drop("place")


def compute_approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    percentiles: Sequence[int],
    count_col: str,
) -> DataFrame:
    """Compute each group's exact row count and its percentiles (``p05``, ``p50``, ...) from one mergeable sketch."""
    sketch = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    summary_df = df.groupBy(*group_cols).agg(
        F.count("*").alias(count_col), sketch.alias("found")
    )
    percentile_cols = [
        F.col("found")[idx].alias(f"p{percentile:02d}")
        for idx, percentile in enumerate(percentiles)
    ]
    return summary_df.select(*group_cols, count_col, *percentile_cols)


def evaluate_safety_factors(
    pairs_df: DataFrame, start_date: Column, safety_factors: Sequence[float]
) -> DataFrame:
    """Measure shortfalls and surpluses of each series' weekly target against actuals, per model and safety factor."""
    weekly_df = (
        pairs_df.withColumn("week_no", week_number("sale_date", start_date))
        .groupBy("model", *SERIES, "week_no")
        .agg(
            F.sum(round_to_units(F.col("prediction"))).alias("demand"),
            F.sum("units_sold").alias("actual"),
        )
    )
    shortfall = F.col("shortfall")
    return (
        weekly_df.withColumn(
            "safety_factor",
            F.explode(F.lit([float(factor) for factor in safety_factors])),
        )
        .withColumn(
            "shortfall",
            F.col("actual") - round_to_units(F.col("demand") * F.col("safety_factor")),
        )
        .groupBy("model", "safety_factor")
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(shortfall > 0).alias("short_cases"),
            F.sum(positive_part(shortfall)).alias("short_units"),
            F.sum(positive_part(-shortfall)).alias("surplus_units"),
        )
    )
