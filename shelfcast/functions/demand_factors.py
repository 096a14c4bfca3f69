"""Planning heuristics for the effects of calendar, promotions and weather on demand."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.dates import FRIDAY, SATURDAY, SUNDAY

# Demand multipliers by category, January to December. Other categories have no seasonality.
SEASONAL_FACTORS = {
    "drinks": (0.92, 0.92, 1.00, 1.00, 1.00, 1.35, 1.35, 1.35, 1.35, 1.00, 1.00, 0.92),
    "sweets": (1.45, 0.65, 0.65, 0.65, 0.65, 0.65, 0.65, 0.65, 0.65, 0.65, 1.45, 2.70),
    "bazaar": (1.65, 1.65, 1.65, 0.80, 0.80, 0.80, 0.80, 0.80, 0.80, 1.65, 1.65, 1.65),
    "fruit": (0.95, 0.95, 0.95, 0.95, 1.20, 1.20, 1.20, 1.20, 0.95, 0.95, 0.95, 0.95),
    "frozen": (1.00, 1.00, 1.00, 1.00, 1.00, 1.12, 1.12, 1.12, 1.00, 1.00, 1.00, 1.00),
}

# Demand multipliers by weekday. Other days default to 1.0.
WEEKDAY_FACTORS = {FRIDAY: 1.10, SATURDAY: 1.10, SUNDAY: 0.93}

# Relative demand uplift per unit of discount.
DISCOUNT_UPLIFT = 1.7

# Weather effects: drinks in heat, bazaar goods in rain, bakery and sweets in the cold.
HOT_ABOVE, UPLIFT_PER_DEGREE = 24.0, 0.025
RAIN_CAP_MM, UPLIFT_PER_MM = 20.0, 0.035
COLD_BELOW, COLD_FACTOR = 12.0, 1.08

# Linear demand trend, per sales row number and per calendar day.
TREND_PER_ROW, TREND_PER_DAY = 0.0000025, 0.00015


class Campaign(NamedTuple):
    """An annual campaign on fixed days of one month. Applies to ``city``, or to all cities if it is None."""

    name: str
    impact: float
    month: int
    first_day: int
    last_day: int
    city: str | None = None


# Fixed campaigns in order of precedence, and the default label for days with no campaign.
CAMPAIGNS = (
    Campaign("Campana Navidad", 0.30, month=12, first_day=20, last_day=31),
    Campaign("Feria local", 0.35, month=8, first_day=10, last_day=17, city="Quorvana"),
)
NO_CAMPAIGN = "Sin evento"


def _coalesce_factors(factors: Iterable[Column]) -> Column:
    """Return the first non-null factor, defaulting to 1.0."""
    return F.coalesce(*factors, F.lit(1.0))


def seasonal_factor(category: Column, day: Column) -> Column:
    """Return the seasonal multiplier for the category and the date's month."""
    return _coalesce_factors(
        F.when(
            category == name, F.element_at(F.lit(list(monthly_factors)), F.month(day))
        )
        for name, monthly_factors in SEASONAL_FACTORS.items()
    )


def weekday_factor(day: Column) -> Column:
    """Return the day-of-week multiplier."""
    weekday = F.dayofweek(day)
    return _coalesce_factors(
        F.when(weekday == number, factor) for number, factor in WEEKDAY_FACTORS.items()
    )


def promo_factor(discount: Column) -> Column:
    """Return the assumed demand multiplier for a discount, or null if the discount is null."""
    return 1 + DISCOUNT_UPLIFT * discount


def weather_factor(category: Column, avg_temp: Column, rain_mm: Column) -> Column:
    """Return the weather multiplier, defaulting to 1.0 if the required measurement is null."""
    capped_rain_mm = F.when(rain_mm > RAIN_CAP_MM, RAIN_CAP_MM).otherwise(rain_mm)
    effects = {
        ("drinks",): F.when(
            avg_temp > HOT_ABOVE, 1 + UPLIFT_PER_DEGREE * (avg_temp - HOT_ABOVE)
        ),
        ("bazaar",): 1 + UPLIFT_PER_MM * capped_rain_mm,
        ("bakery", "sweets"): F.when(avg_temp < COLD_BELOW, COLD_FACTOR),
    }
    return _coalesce_factors(
        F.when(category.isin(*names), effect) for names, effect in effects.items()
    )


def get_active_campaign(
    day: Column, city: Column, campaigns: Iterable[Campaign] = CAMPAIGNS
) -> Column:
    """Return a struct of ``campaign_name`` and ``campaign_impact`` for the first matching campaign."""

    def build_struct(name: str, impact: float) -> Column:
        return F.struct(
            F.lit(name).alias("campaign_name"), F.lit(impact).alias("campaign_impact")
        )

    def is_active(campaign: Campaign) -> Column:
        in_day_range = F.dayofmonth(day).between(campaign.first_day, campaign.last_day)
        in_city = F.lit(True) if campaign.city is None else city == campaign.city
        return (F.month(day) == campaign.month) & in_day_range & in_city

    candidates = [
        F.when(is_active(campaign), build_struct(campaign.name, campaign.impact))
        for campaign in campaigns
    ]
    return F.coalesce(*candidates, build_struct(NO_CAMPAIGN, 0.0))
