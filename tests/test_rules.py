"""Boundary value tests for the business rule column expressions."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.functions import accuracy, dates, demand_factors, numbers
from shelfcast.functions.reorder import DEFAULT_POLICY, ReorderPolicy
from tests.builders import day, evaluate


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(values=st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1))
@example(
    values=[
        0.5,
        1.5,
        2.5,
        -0.5,
        -2.5,
        0.49999999999999994,
        2.0**52 - 0.5,
        2.0**52 + 1,
        1e300,
    ]
)
def test_round_to_units_rounds_half_away_from_zero(spark, values):
    expected = [
        math.copysign(math.floor(abs(Fraction(value)) + Fraction(1, 2)), value)
        for value in values
    ]
    assert (
        evaluate(spark, numbers.round_to_units(F.col("value")), "value double", values)
        == expected
    )


def test_round_to_units_never_returns_negative_zero(spark):
    rounded_col = numbers.round_to_units(F.col("value")).cast("string")
    values = [-0.3, None, math.nan, -math.inf]
    assert evaluate(spark, rounded_col, "value double", values) == [
        "0.0",
        None,
        "NaN",
        "-Infinity",
    ]


def test_format_thousands_adds_separators_and_rounds_half_to_even(spark):
    formatted = evaluate(
        spark,
        numbers.format_thousands(F.col("value")),
        "value double",
        [1234567.4, 2.5, 3.5, -0.4, -1e3],
    )
    assert formatted == ["1,234,567", "2", "4", "0", "-1,000"]


def test_reorder_rule(spark):
    cases = {
        (383.0, 80): (460, 380, "ALTA"),
        (100.0, 64): (120, 56, "ALTA"),
        (20.0, 13): (24, 11, "MEDIA"),
        (100.0, 119): (120, 1, "MEDIA"),
        (100.0, 120): (120, 0, "BAJA"),
        (100.0, None): (120, 0, "BAJA"),
        (0.0, 0): (0, 0, "BAJA"),
        (0.0, -3): (0, 3, "ALTA"),
        (-10.0, 5): (-12, 0, "ALTA"),
    }
    order_col = F.struct(
        *DEFAULT_POLICY.order(F.col("demand"), F.col("stock")).values()
    )
    assert evaluate(spark, order_col, "demand double, stock bigint", cases) == list(
        cases.values()
    )


def test_policy_rejects_zero_day_horizon():
    with pytest.raises(ValueError, match="horizon_days"):
        ReorderPolicy(horizon_days=0)


def test_band_bounds_use_unrounded_prediction_and_swap_when_negative(spark):
    bounds_col = F.struct(*accuracy.band_bounds(F.col("prediction")))
    assert evaluate(spark, bounds_col, "prediction double", [100.0, 2.4, -10.0]) == [
        (82, 118),
        (2, 3),
        (-8, -12),
    ]


def test_band_bounds_are_inclusive_in_either_order(spark):
    cases = {
        (81, 100.0): -1,
        (82, 100.0): 0,
        (118, 100.0): 0,
        (119, 100.0): 1,
        (-9, -10.0): 0,
        (None, 1.0): None,
    }
    comparison_col = accuracy.compare_to_band(F.col("actual"), F.col("prediction"))
    assert evaluate(
        spark, comparison_col, "actual bigint, prediction double", cases
    ) == list(cases.values())


def test_weekday_numbering_starts_on_sunday(spark):
    calendar_col = F.struct(
        *dates.calendar_fields("sale_date").values(),
        demand_factors.weekday_factor(F.col("sale_date")),
    )
    friday_to_monday = map(day, range(2, 6))
    assert evaluate(spark, calendar_col, "sale_date date", friday_to_monday) == [
        (2025, 10, 6, 0, 1.10),
        (2025, 10, 7, 1, 1.10),
        (2025, 10, 1, 1, 0.93),
        (2025, 10, 2, 0, 1.00),
    ]


def test_month_range_includes_end_of_last_month(spark):
    days = [date(2023, 11, 30), date(2023, 12, 1), date(2024, 2, 29), date(2024, 3, 1)]
    is_in_range = dates.in_month_range(F.col("sale_date"), [202402, 202312])
    assert evaluate(spark, is_in_range, "sale_date date", days) == [
        False,
        True,
        True,
        False,
    ]
    assert dates.next_month(date(2025, 12, 31)) == date(2026, 1, 1)


def test_weather_factor_affects_only_weather_sensitive_categories(spark):
    cases = {
        ("drinks", 34.0, 50.0): 1.25,
        ("drinks", 24.0, 0.0): 1.0,
        ("bazaar", 40.0, 80.0): 1.7,
        ("bazaar", 5.0, None): 1.0,
        ("bakery", 11.9, 0.0): 1.08,
        ("sweets", 12.0, 0.0): 1.0,
        ("Drinks", 34.0, 0.0): 1.0,
        (None, None, None): 1.0,
    }
    factor_col = demand_factors.weather_factor(
        F.col("category"), F.col("temp"), F.col("rain")
    )
    actual = evaluate(
        spark, factor_col, "category string, temp double, rain double", cases
    )
    assert actual == pytest.approx(list(cases.values()))


def test_campaigns_match_on_date_and_city(spark):
    cases = {
        (date(2025, 12, 19), "Quorvana"): ("Sin evento", 0.0),
        (date(2025, 12, 20), None): ("Campana Navidad", 0.30),
        (date(2025, 8, 17), "Quorvana"): ("Feria local", 0.35),
        (date(2025, 8, 17), "quorvana"): ("Sin evento", 0.0),
    }
    campaign_col = demand_factors.get_active_campaign(F.col("sale_date"), F.col("city"))
    assert evaluate(spark, campaign_col, "sale_date date, city string", cases) == list(
        cases.values()
    )
