"""Tests for reorder plans, stockouts and weekly schedules, using series small enough to verify by hand."""

from __future__ import annotations

from random import Random

from shelfcast.functions.reorder import ReorderPolicy
from shelfcast.operators import replenishment
from tests.builders import day, create_df
from tests.compare import assert_rows_equal

FORECAST_SCHEMA = "sale_date date, store_id string, product_id string, category string, predicted_units double"
STOCK_SCHEMA = "store_id string, product_id string, stock_on_hand bigint"


def test_horizon_starts_on_same_day_for_all_series(spark):
    forecasts_df = create_df(
        spark,
        FORECAST_SCHEMA,
        [
            (day(0), "early", "P", None, 10.0),
            (day(0), "early", "P", None, 10.0),
            (day(6), "late", "P", "dairy", 5.0),
            (day(7), "late", "P", "dairy", 99.0),
            (day(7), "too late", "P", "dairy", 99.0),
        ],
    )
    stock_df = create_df(spark, STOCK_SCHEMA, [("early", "P", 20)])
    assert_rows_equal(
        replenishment.build_reorder_plan(forecasts_df, stock_df),
        [
            ("early", "P", None, 20.0, 20, 24.0, 4.0, "MEDIA"),
            ("late", "P", "dairy", 5.0, None, 6.0, 0.0, "BAJA"),
        ],
    )
    assert_rows_equal(
        replenishment.build_reorder_plan(
            forecasts_df, stock_df, ReorderPolicy(horizon_days=1, safety_factor=2.0)
        ),
        [("early", "P", None, 20.0, 20, 40.0, 20.0, "ALTA")],
    )


def test_peak_and_latest_stock_ignore_null_stock(spark):
    sales_df = create_df(
        spark,
        f"sale_date date, {STOCK_SCHEMA}",
        [(day(i), "S", "P", n) for i, n in enumerate([50, -2, None])],
    )
    assert_rows_equal(replenishment.get_peak_stock(sales_df), [("S", "P", 50)])
    assert_rows_equal(
        replenishment.get_latest_stock(sales_df), [("S", "P", -2, day(1))]
    )


def test_stockout_date_is_first_day_cumulative_demand_exceeds_stock(spark):
    forecasts_df = create_df(
        spark,
        FORECAST_SCHEMA,
        [(day(i), "S", "P", None, n) for i, n in enumerate([10.0, None, 1.0, -9.0])],
    )
    stockouts_df = replenishment.project_stockout_dates(
        forecasts_df, create_df(spark, STOCK_SCHEMA, [("S", "P", 10)])
    )
    assert_rows_equal(stockouts_df, [("S", "P", 10, 2.0, day(2), 2)])


def test_weekly_orders_match_iterative_calculation(spark):
    rng = Random(3)
    forecasts, stock, expected = [], [], []
    for store in map(str, range(40)):
        opening_stock = rng.randint(-20, 300)
        stock.append((store, "P", opening_stock))
        for week in [0, *sorted(rng.sample(range(1, 12), 6))]:
            units = rng.randint(-30, 100)
            forecasts.append((day(7 * week), store, "P", None, float(units)))
            demand = max(units, 0)
            target_stock = (12 * demand + 5) // 10
            order_units = max(target_stock - opening_stock, 0)
            expected.append(
                (
                    store,
                    "P",
                    week + 1,
                    demand,
                    opening_stock,
                    target_stock,
                    order_units,
                    opening_stock + order_units - demand,
                )
            )
            opening_stock += order_units - demand
    assert_rows_equal(
        replenishment.compute_weekly_orders(
            create_df(spark, FORECAST_SCHEMA, forecasts),
            create_df(spark, STOCK_SCHEMA, stock),
        ),
        expected,
    )


def test_only_rows_violating_reorder_rule_are_reported(spark):
    plan_df = create_df(
        spark,
        "id int, demand_7d double, stock_on_hand double, target_stock double, reorder_units double, priority string",
        [
            (1, 100.0, 20.0, 120.0, 100.0, "ALTA"),
            (2, 100.0, 20.0, 120.0, 48.0, "MEDIA"),
        ],
    )
    assert_rows_equal(
        replenishment.find_rule_violations(plan_df, ["id"]),
        [(2, 120.0, 120.0, 48.0, 100.0, "MEDIA", "ALTA", "reorder_units,priority")],
    )
