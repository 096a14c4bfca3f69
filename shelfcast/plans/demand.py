"""Assumed and measured effects of seasonality, campaigns, promotions, events and weather on demand."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand
from shelfcast.operators.demand import PLANNING_END, PLANNING_START
from shelfcast.operators.versions import current_sales
from shelfcast.schemas import EVENTS, PROMOTIONS, SALES, SERIES, WEATHER
from shelfcast.sources.warehouse import Warehouse

KEYS_PER_TASK = 500_000


def calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine over the sales history, with the weekday factor and daily totals."""
    return demand.build_daily_calendar(Warehouse(spark, data_dir).sales("units_sold"))


def seasonal_adjusted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonally adjusted monthly units per store and category, so that months are comparable."""
    return demand.compute_seasonally_adjusted_sales(
        Warehouse(spark, data_dir).sales("category", "units_sold")
    )


def campaign_calendar(
    spark: SparkSession,
    data_dir: str,
    start_date: date = PLANNING_START,
    end_date: date = PLANNING_END,
) -> DataFrame:
    """Build the calendar of fixed campaigns per city and day, with the impact reported by the event feed."""
    warehouse = Warehouse(spark, data_dir)
    return demand.build_campaign_calendar(
        warehouse.table("stores"), warehouse.table(EVENTS.table), start_date, end_date
    )


def promo_weather_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount and weather demand multipliers for each sale."""
    warehouse = Warehouse(spark, data_dir)
    weather = warehouse.table(WEATHER.table)
    promotions = warehouse.table(PROMOTIONS.table)
    return demand.compute_sale_uplifts(
        warehouse.sales("category"), weather, promotions, warehouse.table(SALES.table)
    )


def sales_trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's position in the full history and the corresponding linear trend factor.

    Partitions are sized by row count: key-only rows compress so well that sizing by bytes would put millions in each.
    """
    reports = Warehouse(spark, data_dir).table(SALES.table)
    num_partitions = max(
        math.ceil(reports.count() / KEYS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return demand.compute_trend_index(
        current_sales(reports.repartition(num_partitions, *SERIES)), num_partitions
    )


def rule_based_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand for each sale from planning assumptions and heuristics, as an untrained baseline."""
    warehouse = Warehouse(spark, data_dir)
    sales = warehouse.sales("city", "category", "units_sold")
    stores, products, reports = map(
        warehouse.table, ("stores", "products", SALES.table)
    )
    return demand.compute_expected_demand(
        sales, warehouse.context(), stores, products, reports
    )


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measured and assumed sales uplift by promotion type, discount and category."""
    warehouse = Warehouse(spark, data_dir)
    return demand.compute_promotion_lift(
        warehouse.sales("category", "units_sold"), warehouse.table(PROMOTIONS.table)
    )


def event_impact_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city event's estimated impact with the observed change in sales."""
    warehouse = Warehouse(spark, data_dir)
    return demand.compute_event_impact(
        warehouse.sales("city", "units_sold"), warehouse.table(EVENTS.table)
    )


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each product's daily units to temperature and rain."""
    warehouse = Warehouse(spark, data_dir)
    return demand.compute_weather_sensitivity(
        warehouse.sales("units_sold"), warehouse.table(WEATHER.table)
    )
