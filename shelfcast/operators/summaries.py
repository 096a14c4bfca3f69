"""KPIs and aggregate datasets for dashboards and BI reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_start, week_start
from shelfcast.functions.numbers import sum_or_zero, format_thousands
from shelfcast.operators.combine import union_by_name
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.schemas import SALE_KEY, SERIES

# Display label for a null category, and the number of products a dashboard selects by default.
NO_CATEGORY = "Sin categoria"
DEFAULT_PRODUCT_COUNT = 5
# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def _display_category() -> Column:
    return F.coalesce("category", F.lit(NO_CATEGORY)).alias("category")


def compute_kpis(forecasts: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row with distinct product and store counts, and forecast and reorder totals (raw and formatted)."""
    kpis = union_by_name(
        [forecasts.select(*SERIES, "predicted_units"), plan.select("reorder_units")]
    ).agg(
        sum_or_zero("predicted_units").alias("total_units"),
        F.count_distinct("product_id").alias("product_count"),
        F.count_distinct("store_id").alias("store_count"),
        sum_or_zero("reorder_units").alias("total_reorder"),
    )
    display_columns = ("total_units", "total_reorder")
    return kpis.withColumns(
        {f"{name}_text": format_thousands(F.col(name)) for name in display_columns}
    )


def compute_demand_by_category(forecasts: DataFrame) -> DataFrame:
    """Sum forecast units per category and rank the categories in descending order.

    Ties are broken by insertion order, or by category name if there is no ``doc_id``.
    """
    first_seen = F.min("doc_id") if "doc_id" in forecasts.columns else F.lit(0)
    category_totals = forecasts.groupBy(_display_category()).agg(
        F.round(sum_or_zero("predicted_units"), 2).alias("predicted_units"),
        first_seen.alias("first_seen"),
    )
    ranked = add_row_numbers(
        category_totals, [F.desc("predicted_units"), "first_seen", "category"], "row_no"
    )
    return ranked.select(
        F.col("row_no").cast("int"), "category", "predicted_units"
    ).orderBy("row_no")


def unpivot_error_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot each model's published MAE and RMSE into separate rows for a grouped bar chart."""
    return metrics.unpivot(
        "model",
        [F.col("mae").alias("MAE"), F.col("rmse").alias("RMSE")],
        "metric",
        "metric_value",
    )


def get_filter_options(forecasts: DataFrame) -> DataFrame:
    """Return the store and product filter options, numbered in id order, with the defaults flagged."""
    dimensions = [
        F.col("store_id").alias("store"),
        F.col("product_id").alias("product"),
    ]
    members = forecasts.unpivot([], dimensions, "dimension", "member").distinct()
    is_default = (F.col("dimension") == "store") | (
        F.col("row_no") <= DEFAULT_PRODUCT_COUNT
    )
    return add_row_numbers(members, ["member"], "row_no", ["dimension"]).withColumn(
        "is_default", is_default
    )


def get_default_products(forecasts: DataFrame) -> list[str]:
    """Return the first ``DEFAULT_PRODUCT_COUNT`` product ids in ascending order."""
    default_products = (
        forecasts.select("product_id")
        .distinct()
        .orderBy("product_id")
        .limit(DEFAULT_PRODUCT_COUNT)
    )
    return [product_id for (product_id,) in default_products.collect()]


def get_forecast_curve_points(
    forecasts: DataFrame,
    stores: Sequence[str] | None = None,
    products: Sequence[str] | None = None,
) -> DataFrame:
    """Return the numbered points of each selected series. ``None`` selects all stores or the default products."""
    products = get_default_products(forecasts) if products is None else products
    selected = forecasts.filter(F.col("product_id").isin(list(products)))
    if stores is not None:
        selected = selected.filter(F.col("store_id").isin(list(stores)))
    series_key = ["product_id", "store_id"]
    sort_columns = [
        name
        for name in ("sale_date", "doc_id", "predicted_units")
        if name in forecasts.columns
    ]
    point_no = F.row_number().over(
        Window.partitionBy(*series_key).orderBy(*sort_columns)
    )
    return selected.select(
        *series_key, point_no.alias("point_no"), "sale_date", "predicted_units"
    )


def build_product_timeline(reports: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Aggregate units sold, forecast units and the count of stores with either, per product and day.

    ``reports`` are raw. A single aggregation deduplicates them to the latest version and aligns them with
    the forecasts. Each store then appears once per product and day, so no distinct count is needed.
    """
    combined = union_by_name(
        [
            reports.select(*SALE_KEY, "record_id", "units_sold"),
            forecasts.select(*SALE_KEY, "predicted_units"),
        ]
    )
    per_store = (
        combined.filter(F.isnotnull("sale_date"))
        .groupBy(*SALE_KEY)
        .agg(
            F.max_by("units_sold", "record_id").alias("sold"),
            F.sum("predicted_units").alias("predicted"),
        )
    )
    return per_store.groupBy("product_id", "sale_date").agg(
        F.sum("sold").alias("units_sold"),
        F.sum("predicted").alias("predicted_units"),
        F.count("*").alias("store_count"),
    )


def build_filter_cube(forecasts: DataFrame) -> DataFrame:
    """Compute forecast KPIs for every combination of the store, product and category filters.

    ``filter_mask`` is a bitmask of the active filters: store (4), product (2) and category (1). Forecasts are
    pre-aggregated by series, so the cube only expands the series totals.
    """
    dimensions = [*SERIES, "category"]
    per_series = forecasts.groupBy(*SERIES, _display_category()).agg(
        F.count("*").alias("days"), sum_or_zero("predicted_units").alias("units")
    )
    cube = per_series.cube(*dimensions).agg(
        (2 ** len(dimensions) - 1 - F.grouping_id()).cast("int").alias("filter_mask"),
        F.sum("days").alias("forecast_rows"),
        F.sum("units").alias("predicted_units"),
        F.count_distinct("store_id").alias("store_count"),
        F.count_distinct("product_id").alias("product_count"),
    )
    return cube.select("filter_mask", *cube.drop("filter_mask").columns)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count after a self-union, since an unmerged sketch's estimate depends on row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def compute_active_counts(reports: DataFrame) -> DataFrame:
    """Count dated reports and estimate distinct stores, products and series, per month and overall (``all``).

    Overall estimates come from merging the monthly sketches, so reports are scanned once and never shuffled.
    """
    keys_by_metric = {
        "active_stores": ["store_id"],
        "active_products": ["product_id"],
        "active_series": SERIES,
    }
    monthly_sketches = (
        reports.filter(F.isnotnull("sale_date"))
        .groupBy(month_start("sale_date").alias("month"))
        .agg(
            F.count("*").alias("sale_rows"),
            *[
                F.hll_sketch_agg(F.xxhash64(*key), _SKETCH_BITS).alias(name)
                for name, key in keys_by_metric.items()
            ],
        )
    )
    return (
        monthly_sketches.withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("period")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            *[
                _estimate_distinct_count(F.hll_union_agg(name)).alias(name)
                for name in keys_by_metric
            ],
        )
    )


def compute_monthly_control_totals(sales: DataFrame) -> DataFrame:
    """Aggregate row count, units and revenue by month, series, product name and category."""
    month = month_start("sale_date").alias("month_start")
    return sales.groupBy(month, *SERIES, "product_name", "category").agg(
        F.count("*").alias("sale_rows"),
        sum_or_zero("units_sold").alias("units_sold"),
        F.round(sum_or_zero("revenue"), 2).alias("revenue"),
    )


def compute_weekly_category_totals(sales: DataFrame) -> DataFrame:
    """Aggregate row count, units and stockout days by week (starting Monday), store and category."""
    return sales.groupBy(
        week_start("sale_date").alias("week_start"), "store_id", "category"
    ).agg(
        F.count("*").alias("sale_rows"),
        sum_or_zero("units_sold").alias("units_sold"),
        F.count_if(F.col("stock_on_hand") <= 0).alias("stockout_rows"),
    )
