"""Reorder plans and order lists for buyers and stores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.reorder import DEFAULT_POLICY, ReorderPolicy
from shelfcast.operators import replenishment
from shelfcast.operators.features import HOLDOUT_START
from shelfcast.operators.inventory import compute_stock_health
from shelfcast.schemas import REPLENISHMENT, SALES
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.warehouse import Warehouse


def build_published_plan(
    warehouse: Warehouse, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the standard reorder plan from the first week of published forecasts and each series' peak stock."""
    stock = replenishment.get_peak_stock(warehouse.sales("stock_on_hand"))
    return replenishment.build_reorder_plan(
        warehouse.table("published_forecasts"), stock, policy
    )


def replenishment_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: ReorderPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish and export reorder quantities and priorities per store and product."""
    plan = build_published_plan(Warehouse(spark, data_dir), policy)
    return Outputs(spark, output_dir).publish_and_export(REPLENISHMENT, plan)


def replenishment_latest_stock(
    spark: SparkSession, data_dir: str, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the reorder plan from the latest reported stock, since peak stock usually overstates inventory."""
    warehouse = Warehouse(spark, data_dir)
    stock = replenishment.get_latest_stock(warehouse.sales("stock_on_hand"))
    return replenishment.build_reorder_plan(
        warehouse.table("published_forecasts"), stock, policy
    )


def baseline_replenishment(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    policy: ReorderPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build a baseline reorder plan from sales alone, using the trailing mean as the forecast."""
    return replenishment.build_trailing_mean_plan(
        Warehouse(spark, data_dir).table(SALES.table), cutoff, policy
    )


def most_urgent_reorders(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the most urgent reorders across all stores for the summary page."""
    return replenishment.get_most_urgent_orders(
        build_published_plan(Warehouse(spark, data_dir)), limit
    )


def store_order_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every store's order list, most urgent line first.

    Rows are sorted by store across the CSV files when read in file name order.
    """
    orders = replenishment.store_orders(
        build_published_plan(Warehouse(spark, data_dir))
    )
    Outputs(spark, output_dir).export(
        "store_orders", orders.orderBy("store_id", "line_no")
    )
    return orders


def product_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reorder plan by product and value it at list price for central purchasing."""
    warehouse = Warehouse(spark, data_dir)
    return replenishment.compute_product_totals(
        build_published_plan(warehouse), warehouse.table("products")
    )


def projected_stockout_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the stockout date for each store and product, assuming no replenishment."""
    warehouse = Warehouse(spark, data_dir)
    stock = replenishment.get_latest_stock(warehouse.sales("stock_on_hand"))
    return replenishment.project_stockout_dates(
        warehouse.table("published_forecasts"), stock
    )


def weekly_order_schedule(
    spark: SparkSession, data_dir: str, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute orders for every forecast week, starting from the latest reported stock."""
    warehouse = Warehouse(spark, data_dir)
    stock = replenishment.get_latest_stock(warehouse.sales("stock_on_hand"))
    return replenishment.compute_weekly_orders(
        warehouse.table("published_forecasts"), stock, policy
    )


def stock_health_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stockout frequency, stockout duration and typical days of cover per store and product."""
    return compute_stock_health(
        Warehouse(spark, data_dir).sales("units_sold", "stock_on_hand")
    )
