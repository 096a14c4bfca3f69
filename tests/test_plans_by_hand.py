"""Check plans against hand-calculated expected values for a small, synthetic retail chain."""

from __future__ import annotations

from datetime import date
from math import sqrt

import pytest

from shelfcast.plans.catalog import discover_plans
from tests.builders import day, make_file_lines, make_report, write_tables
from tests.compare import assert_rows_equal

SEPTEMBER = date(2025, 9, 1)
OCTOBER = date(2025, 10, 1)
PLANS = discover_plans()


def records(column_names, *rows, **common_fields):
    return [dict(zip(column_names.split(), row)) | common_fields for row in rows]


def make_sale(record_id, day_offset, units, stock, **overrides):
    defaults = dict(
        city="A", category="drinks", unit_price=1.0, revenue=units, stock_on_hand=stock
    )
    return make_report(record_id, day_offset, units, **defaults | overrides)


INPUT_TABLES = dict(
    daily_sales=[
        make_sale(1, -7, 10, 5),
        make_sale(2, -6, 20, 0),
        make_sale(3, 0, 99, 999),
        *[make_sale(4, 0, 30, 8)] * 2,
        make_sale(5, 2, 12, None),
        make_sale(6, 0, 4, 100, store_id="T", city="B"),
        make_sale(7, -7, None, None, product_id="Q", category=None),
        make_sale(8, None, 50, 500),
    ],
    store_weather=records(
        "record_id sale_date avg_temp",
        (1, day(-7), 20),
        (2, day(-6), 24),
        (3, day(0), 28),
        store_id="S",
        rain_mm=1,
    ),
    promotions=records(
        "record_id sale_date promo_active discount promo_type",
        (1, day(0), 1, 0.1, "multibuy"),
        (2, day(2), 0, 0, "none"),
        product_id="P",
    ),
    city_events=[
        dict(
            record_id=1, sale_date=day(0), city="A", event_name="fair", event_impact=0.5
        )
    ],
    stores=[dict(store_id="S", city="A", demand_factor=2)],
    products=records(
        "product_id category base_units list_price",
        ("P", "drinks", 10, 2),
        ("Q", "dairy"),
    ),
    landing_lines=make_file_lines("events", ["2026-01-01,A,,1", "2026-01-02,7,,.5"]),
    model_scores=records(
        "record_id model sale_date store_id prediction",
        (1, "linear", day(0), "S", 27),
        (2, "linear", day(2), "S", 16),
        (3, "linear", day(0), "T", 4),
        (4, "random_forest", day(0), "S", 29),
        (5, "random_forest", day(0), "T", 4),
        product_id="P",
        category="drinks",
    ),
    published_forecasts=records(
        "doc_id sale_date store_id product_id category predicted_units lower_units upper_units",
        (1, day(0), "S", "P", "drinks", 25, 20, 29),
        (2, day(2), "S", "P", "drinks", 10, 8, 12),
        (3, day(0), "T", "P", "drinks", 90, 74, 106),
        (4, day(9), "S", "Q", None, 5),
    ),
    result_lines=[
        *make_file_lines(
            "forecasts",
            ["d,S,P,drinks,n/a", "d,S,P,drinks,3", "d,T,P,drinks,4,1,9,m", "d,S,Q,,5"],
        ),
        *make_file_lines(
            "replenishment",
            ["S,P,c,1,1,1,6,ALTA", "T,P,c,1,1,1,7,MEDIA", "T,Q,c,1,,1,8,MEDIA"],
            first_id=11,
        ),
        *make_file_lines(
            "metrics", ["linear,1,2,0.5", "model,mae,rmse,r2"], first_id=21
        ),
    ],
    api_requests=records(
        "request_id endpoint row_limit store_id product_id category priority",
        (1, "forecasts", 0),
        *[(2, "forecasts", 1)] * 2,
        (3, "forecasts", 1000, "S", "", ""),
        (4, "forecasts", 1001),
        (5, "forecasts", None, "T", "P", "drinks"),
        (6, "product_forecasts", None, "T", "Q"),
        (7, "product_forecasts", 1, None, "absent"),
        (8, "product_forecasts", 1, None, ""),
        (9, "replenishment", 500, None, None, None, "MEDIA"),
        (10, "replenishment", 1),
        (11, "replenishment", 1, None, None, None, ""),
        (12, "metrics", 0),
        (13, "demand_summary"),
        (14, "orders"),
    ),
)

URGENT = ("S", "P", "drinks", 35, 8, 42, 34, "ALTA")
ROUTINE = ("T", "P", "drinks", 90, 100, 108, 8, "MEDIA")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), **INPUT_TABLES)


def test_revenue_rounds_half_even_to_cents_without_overflow(spark, tmp_path):
    cases = {
        "down": (0.125, 0.12),
        "up": (0.135, 0.14),
        "large": (1e13, 1e13),
        "huge": (1e30, 1e30),
    }
    sales = [
        make_sale(1, 0, 1, 0, store_id=name, unit_price=price, revenue=net)
        for name, (price, net) in cases.items()
    ]
    audit_df = PLANS["net_revenue_audit"](
        spark, write_tables(tmp_path, daily_sales=sales)
    )
    assert_rows_equal(
        audit_df,
        [(name, OCTOBER, 1, 1, net, net, 0) for name, (_, net) in cases.items()],
    )


def test_stockout_streak_ends_on_date_gap_or_null_stock_and_earliest_longest_is_reported(
    spark, tmp_path
):
    stock_by_day = {0: 0, 2: 0, 3: -1, 4: None, 5: 0, 6: 0, 7: 12}
    data_dir = write_tables(
        tmp_path,
        daily_sales=[make_sale(i, i, 0, stock) for i, stock in stock_by_day.items()],
    )
    assert_rows_equal(
        PLANS["stock_health_review"](spark, data_dir),
        [("S", "P", 6, 5, 3, 2, day(2), 2, None)],
    )
