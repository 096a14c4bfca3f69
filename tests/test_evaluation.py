"""Tests for model metrics, model selection and approximate aggregates."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from shelfcast.operators.evaluation import (
    compare_models,
    compute_required_margins,
    compute_approx_quantiles,
    get_selected_model,
)
from shelfcast.operators.summaries import compute_active_counts
from shelfcast.plans.evaluation import approx_error_quantiles
from tests.builders import day, create_df
from tests.compare import assert_rows_equal, collect_sorted_rows

PAIRS_SCHEMA = "model string, prediction double, units_sold bigint"


def assert_near_rank(estimate, values, quantile, slack):
    sorted_values, count = sorted(values), len(values)
    min_rank = math.floor((quantile - slack) * count)
    max_rank = math.ceil((quantile + slack) * count)
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, count) - 1]
    )


def test_metrics_match_mllib(spark):
    pairs = create_df(
        spark,
        PAIRS_SCHEMA,
        [("linear", units * 0.9 + units % 3, units) for units in range(30)],
    )
    (actual,) = compare_models(pairs).collect()
    for name, digits in {"mae": 3, "rmse": 3, "r2": 4}.items():
        assert actual[name] == round(
            RegressionEvaluator(labelCol="units_sold", metricName=name).evaluate(pairs),
            digits,
        )


@pytest.mark.parametrize(
    ("errors", "winner"),
    [
        ({"random_forest": 1.0002, "linear": 1.0001}, "linear"),
        ({"Other": 1.0, "linear": 1.0, "boosted_trees": 1.0}, "boosted_trees"),
        ({"b": 1.0, "a": 1.0, "random_forest": 2.0}, "a"),
        ({}, None),
    ],
)
def test_selects_lowest_unrounded_error_and_breaks_ties_by_precedence(
    spark, errors, winner
):
    metrics = compare_models(
        create_df(
            spark, PAIRS_SCHEMA, [(model, error, 0) for model, error in errors.items()]
        )
    )
    assert get_selected_model(metrics) == winner


def test_r_squared_is_null_for_constant_sales(spark):
    metrics = compare_models(
        create_df(
            spark,
            PAIRS_SCHEMA,
            [("linear", 4.0, 3), ("linear", 2.0, 3), ("linear", 9.0, None)],
        )
    )
    assert_rows_equal(metrics, [("linear", 2, 1.0, 1.0, None, "selected")])


def test_required_margin_is_smallest_that_meets_target_coverage(spark):
    pairs = create_df(
        spark,
        PAIRS_SCHEMA,
        [("m", 0.0, 0), ("m", 100.0, 90), ("m", -3.0, -4), ("m", 0.0, 5)],
    )
    margins = compute_required_margins(
        pairs.withColumn("category", F.lit("dairy")), [25, 50, 51, 100]
    )
    assert_rows_equal(
        margins.select("coverage_percent", "margin_percent"),
        [(25, 0), (50, 10), (51, 34), (100, None)],
    )


def test_required_margin_has_no_upper_limit(spark):
    pairs = create_df(spark, PAIRS_SCHEMA, [("m", 0.2, 3), ("m", 1e-30, 1)]).withColumn(
        "category", F.lit("dairy")
    )
    assert_rows_equal(
        compute_required_margins(pairs, [50, 100]).select("margin_percent"),
        [(1400,), (1e32,)],
    )


def test_approx_quantiles_stay_within_tolerance_after_sketch_compression(spark):
    df = spark.range(0, 200_000, 1, 6).withColumn("value", F.col("id") * 7919 % 200_000)
    ((count, *estimates),) = compute_approx_quantiles(
        df, [], F.col("value"), (50, 90, 99), "rows"
    ).collect()
    for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
        assert_near_rank(estimate, range(count), quantile, slack=0.005)


def test_large_active_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    reports = spark.range(0, 60_000, 1, 1).select(
        F.lit(day(0)).alias("sale_date"),
        (F.col("id") % 20_000).cast("string").alias("store_id"),
        (F.col("id") % 3001).cast("string").alias("product_id"),
    )
    estimates = collect_sorted_rows(compute_active_counts(reports).drop("sale_rows"))
    assert estimates[0][1:] == pytest.approx((20_000, 3001, 60_000), rel=0.05)
    assert_rows_equal(
        compute_active_counts(reports.union(reports).repartition(5)).drop("sale_rows"),
        estimates,
    )
