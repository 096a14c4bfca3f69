"""Data quality reports for the source tables. Review these before relying on a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import quality
from shelfcast.operators.combine import union_by_name
from shelfcast.schemas import CONTEXT_FEEDS, PROMOTIONS, SOURCE_FEEDS
from shelfcast.sources.warehouse import Warehouse


def source_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's null dates, replayed records and duplicate keys that would cause join fan-out."""
    warehouse = Warehouse(spark, data_dir)
    return union_by_name(
        quality.key_report(warehouse.table(feed.table), feed) for feed in SOURCE_FEEDS
    )


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales that fall back to defaults because no context row matches, per store and month."""
    warehouse = Warehouse(spark, data_dir)
    return quality.missing_context(warehouse.sales("city"), warehouse.context())


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges in the weather, promotion and event feeds."""
    warehouse = Warehouse(spark, data_dir)
    return union_by_name(
        quality.coverage_gaps(warehouse.table(feed.table), feed)
        for feed in CONTEXT_FEEDS
    )


def master_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales that conflict with master data. A wrong city breaks event joins; a wrong category splits orders."""
    warehouse = Warehouse(spark, data_dir)
    return quality.master_data_problems(
        warehouse.sales("city", "category"),
        warehouse.table("stores"),
        warehouse.table("products"),
    )


def net_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile point-of-sale revenue against units, price and discount, per store and month."""
    warehouse = Warehouse(spark, data_dir)
    sales = warehouse.sales("units_sold", "unit_price", "revenue")
    return quality.revenue_audit(sales, warehouse.table(PROMOTIONS.table))
