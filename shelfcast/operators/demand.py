"""Demand drivers: apply the planning factors to sales and measure them against actuals.

Sales have one row per day, store and product. Weather, promotions and events are passed in as raw feeds.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import demand_factors as factors
from shelfcast.functions.dates import (
    DAYS_PER_WEEK,
    calendar_fields,
    explode_date_range,
    month_start,
)
from shelfcast.functions.numbers import (
    zero_if_null,
    positive_part,
    safe_divide,
    sum_or_zero,
    has_multiple_values,
)
from shelfcast.operators.combine import join_lookup
from shelfcast.operators.context import (
    with_day_inputs,
    with_readings,
    join_weather_and_discount,
)
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.operators.versions import get_current_rows
from shelfcast.schemas import EVENTS, PROMOTIONS, SALE_KEY, SERIES, WEATHER, Context
from shelfcast.scratch import stage

# Date range of the planning calendar. The daily trend is measured from its start date.
PLANNING_START = date(2024, 1, 1)
PLANNING_END = date(2025, 12, 31)
NO_CAMPAIGN = "none"
EVENT_BASELINE_WEEKS = 4


def build_daily_calendar(sales_df: DataFrame) -> DataFrame:
    """Build one row per day from the first sale to the last, with calendar fields and daily totals."""
    totals_df = stage(
        sales_df.groupBy("sale_date").agg(
            F.count("*").alias("sale_rows"), F.sum("units_sold").alias("units")
        )
    )
    date_bounds_df = totals_df.agg(
        F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day")
    )
    dates_df = date_bounds_df.select(
        explode_date_range("first_day", "last_day").alias("sale_date")
    )
    sale_date = F.col("sale_date")
    return dates_df.join(totals_df, "sale_date", "left").select(
        sale_date,
        sale_date.cast("string").alias("date_text"),
        *[field.alias(name) for name, field in calendar_fields(sale_date).items()],
        factors.weekday_factor(sale_date).alias("day_factor"),
        zero_if_null("sale_rows").alias("sale_rows"),
        zero_if_null("units").alias("units_sold"),
    )


def compute_seasonally_adjusted_sales(sales_df: DataFrame) -> DataFrame:
    """Compute monthly units per store and category, both raw and divided by the category's seasonal factor."""
    return (
        sales_df.groupBy(
            "store_id", "category", month_start("sale_date").alias("month_start")
        )
        .agg(sum_or_zero("units_sold").alias("units_sold"))
        .withColumn(
            "seasonal_factor",
            factors.seasonal_factor(F.col("category"), F.col("month_start")),
        )
        .withColumn("adjusted_units", F.col("units_sold") / F.col("seasonal_factor"))
    )


def build_campaign_calendar(
    stores_df: DataFrame,
    events_df: DataFrame,
    start_date: date = PLANNING_START,
    end_date: date = PLANNING_END,
    campaigns: Iterable[factors.Campaign] = factors.CAMPAIGNS,
) -> DataFrame:
    """Build one row per store city and day, with the scheduled campaign and the impact reported by the event feed."""
    if start_date > end_date:
        raise ValueError(
            f"the period ends on {end_date}, before it starts on {start_date}"
        )
    cities_df = stores_df.select("city").dropna().distinct()
    city_dates_df = cities_df.select(
        explode_date_range(F.lit(start_date), F.lit(end_date)).alias("sale_date"),
        "city",
    )
    return (
        city_dates_df.join(
            get_current_rows(events_df, EVENTS.key, ["event_impact"]),
            EVENTS.key,
            "left",
        )
        .withColumn(
            "campaign",
            factors.get_active_campaign(F.col("sale_date"), F.col("city"), campaigns),
        )
        .select(
            *EVENTS.key, "campaign.*", F.col("event_impact").alias("reported_impact")
        )
    )


def _build_uplift_columns() -> dict[str, Column]:
    return {
        "promo_factor": factors.promo_factor(F.col("discount")),
        "weather_factor": factors.weather_factor(
            F.col("category"), F.col("avg_temp"), F.col("rain_mm")
        ),
    }


def compute_sale_uplifts(
    sales_df: DataFrame,
    weather_df: DataFrame,
    promotions_df: DataFrame,
    reports_df: DataFrame | None = None,
) -> DataFrame:
    """Compute the demand multipliers implied by each sale's discount and weather."""
    enriched_df = join_weather_and_discount(
        sales_df, weather_df, promotions_df, reports_df
    )
    return enriched_df.select(
        *SALE_KEY,
        "category",
        *[factor.alias(name) for name, factor in _build_uplift_columns().items()],
    )


def compute_trend_index(
    sales_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Assign a zero-based row index ordered by date, store and product, and derive the linear trend factor."""
    indexed_df = add_row_numbers(
        sales_df, SALE_KEY, "row_index", start=0, tasks=num_partitions
    )
    return indexed_df.withColumn(
        "trend_factor", 1 + factors.TREND_PER_ROW * F.col("row_index")
    )


def compute_expected_demand(
    sales_df: DataFrame,
    context: Context,
    stores_df: DataFrame,
    products_df: DataFrame,
    reports_df: DataFrame | None = None,
) -> DataFrame:
    """Compute each sale's expected units (base units times all known factors) and its residual."""
    enriched_df = with_day_inputs(sales_df, context, reports_df)
    enriched_df = join_lookup(
        enriched_df, products_df.select("product_id", "base_units"), ["product_id"]
    )
    enriched_df = join_lookup(
        enriched_df, stores_df.select("store_id", "demand_factor"), ["store_id"]
    )
    sale_date = F.col("sale_date")
    enriched_df = enriched_df.withColumns(_build_uplift_columns()).withColumn(
        "expected_raw",
        F.col("base_units")
        * F.col("demand_factor")
        * factors.weekday_factor(sale_date)
        * factors.seasonal_factor(F.col("category"), sale_date)
        * F.col("promo_factor")
        * F.col("weather_factor")
        * (1 + F.col("event_impact"))
        * (1 + factors.TREND_PER_DAY * F.datediff(sale_date, F.lit(PLANNING_START))),
    )
    expected_units = F.when(
        F.isnotnull("expected_raw"), positive_part(F.rint("expected_raw"))
    ).try_cast("bigint")
    residual = F.try_subtract("units_sold", expected_units)
    return enriched_df.select(
        *SALE_KEY,
        "expected_raw",
        expected_units.alias("expected_units"),
        residual.alias("residual"),
    )


def compute_promotion_lift(sales_df: DataFrame, promotions_df: DataFrame) -> DataFrame:
    """Compare promoted units with each series' non-promoted mean, per category, promotion type and discount."""
    current_promotions_df = get_current_rows(
        promotions_df, PROMOTIONS.key, ["promo_active", "promo_type", "discount"]
    )
    is_promoted = F.col("promo_active") == 1
    enriched_df = join_lookup(
        sales_df.dropna(subset="units_sold"),
        current_promotions_df.filter(is_promoted),
        PROMOTIONS.key,
    )
    offer = F.when(is_promoted, F.struct("category", "promo_type", "discount"))
    per_offer_df = enriched_df.groupBy(*SERIES, offer.alias("offer")).agg(
        F.count("*").alias("days"), F.sum("units_sold").alias("units")
    )
    non_promo_mean = F.max(
        F.when(F.col("offer").isNull(), F.col("units") / F.col("days"))
    )
    return (
        per_offer_df.withColumn(
            "baseline", non_promo_mean.over(Window.partitionBy(*SERIES))
        )
        .filter(F.isnotnull("offer") & F.isnotnull("baseline"))
        .groupBy("offer.category", "offer.promo_type", "offer.discount")
        .agg(
            F.sum("days").alias("promo_rows"),
            F.sum("units").alias("units_sold"),
            F.sum(F.col("days") * F.col("baseline")).alias("baseline_units"),
        )
        .withColumn(
            "measured_factor", safe_divide(F.col("units_sold"), F.col("baseline_units"))
        )
        .withColumn("assumed_factor", factors.promo_factor(F.col("discount")))
    )


def compute_event_impact(sales_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Compare a city's units on each event day with the same-weekday average of the previous four weeks."""
    baseline_window = (
        Window.partitionBy(*SERIES, F.dayofweek("sale_date"))
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-EVENT_BASELINE_WEEKS * DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    city_daily_df = (
        sales_df.dropna(subset="units_sold")
        .withColumn("baseline", F.avg("units_sold").over(baseline_window))
        .filter(F.isnotnull("baseline"))
        .groupBy(*EVENTS.key)
        .agg(
            F.count("*").alias("sale_rows"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("baseline").alias("baseline_units"),
        )
    )
    return (
        get_current_rows(events_df, EVENTS.key, ["event_name", "event_impact"])
        .filter(F.col("event_name") != NO_CAMPAIGN)
        .join(city_daily_df, EVENTS.key, "left")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in ("sale_rows", "units_sold", "baseline_units")
            }
        )
        .withColumn(
            "measured_factor", safe_divide(F.col("units_sold"), F.col("baseline_units"))
        )
    )


def compute_weather_sensitivity(
    sales_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Compute each product's slope and correlation of daily units against temperature and rain, in one pass."""

    def fit_regression(name: str) -> Column:
        reading = F.col(name)
        units = F.when(reading.isNotNull(), F.col("units_sold"))
        covariance = F.covar_pop(reading, units)
        slope = F.try_divide(covariance, F.var_pop(reading))
        correlation = F.try_divide(
            covariance, F.sqrt(F.var_pop(reading) * F.var_pop(units))
        )
        return F.struct(
            F.lit(name).alias("driver"),
            F.count(reading).alias("pair_rows"),
            F.when(has_multiple_values(reading), F.round(slope, 6)).alias("slope"),
            F.when(
                has_multiple_values(reading) & has_multiple_values(units),
                F.round(correlation, 6),
            ).alias("correlation"),
        )

    weather_cols = ("avg_temp", "rain_mm")
    enriched_df = with_readings(
        sales_df.dropna(subset="units_sold"), WEATHER, weather_df, *weather_cols
    )
    fits_df = enriched_df.groupBy("product_id").agg(
        F.array(*map(fit_regression, weather_cols)).alias("fits")
    )
    return fits_df.select("product_id", F.inline("fits")).filter(F.col("pair_rows") > 0)
