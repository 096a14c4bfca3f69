"""Build the reorder plan from forecasts and stock, and derive order lists and schedules from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import week_number
from shelfcast.functions.numbers import (
    zero_if_null,
    positive_part,
    sum_or_zero,
    round_to_units,
)
from shelfcast.functions.reorder import (
    DEFAULT_POLICY,
    URGENT,
    ReorderPolicy,
    priority_rank,
)
from shelfcast.operators.features import series_date_window, with_lags
from shelfcast.operators.ranking import get_top_n, add_row_numbers
from shelfcast.operators.versions import current_sales
from shelfcast.schemas import REPLENISHMENT, SERIES

PLAN_KEY = [*SERIES, "category"]
PLAN_COLUMNS = list(REPLENISHMENT.file_fields)


def first_day(df: DataFrame) -> Column:
    """Return the earliest ``sale_date`` as a scalar subquery, which Spark can push down into a scan."""
    return df.agg(F.min("sale_date")).scalar()


def _get_horizon_end(df: DataFrame, policy: ReorderPolicy) -> Column:
    return df.agg(F.date_add(F.min("sale_date"), policy.horizon_days - 1)).scalar()


def compute_horizon_demand(
    forecasts: DataFrame,
    key_cols: list[str] = PLAN_KEY,
    policy: ReorderPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Sum predicted units per key as ``demand_7d``, over a calendar-day horizon from the earliest forecast date."""
    in_horizon = forecasts.filter(
        F.col("sale_date") <= _get_horizon_end(forecasts, policy)
    )
    return in_horizon.groupBy(*key_cols).agg(
        sum_or_zero("predicted_units").alias("demand_7d")
    )


def get_peak_stock(sales: DataFrame) -> DataFrame:
    """Return the highest reported stock for each series."""
    return sales.groupBy(*SERIES).agg(F.max("stock_on_hand").alias("stock_on_hand"))


def get_latest_stock(sales: DataFrame) -> DataFrame:
    """Return the latest reported stock and its date for each series."""
    return (
        sales.filter(F.col("stock_on_hand").isNotNull())
        .groupBy(*SERIES)
        .agg(
            F.max_by("stock_on_hand", "sale_date").alias("stock_on_hand"),
            F.max("sale_date").alias("stock_date"),
        )
    )


def apply_reorder_rule(
    df: DataFrame, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Apply the reorder rule to rows with ``demand_7d`` and ``stock_on_hand``."""
    return df.withColumns(policy.order(F.col("demand_7d"), F.col("stock_on_hand")))


def build_reorder_plan(
    forecasts: DataFrame, stock: DataFrame, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the reorder plan per store, product and category. Any extra ``stock`` columns are appended."""
    plan = apply_reorder_rule(
        compute_horizon_demand(forecasts, PLAN_KEY, policy).join(stock, SERIES, "left"),
        policy,
    )
    return plan.select(
        *PLAN_COLUMNS, *[name for name in stock.columns if name not in PLAN_COLUMNS]
    )


def with_horizon_actuals(
    plan: DataFrame, features: DataFrame, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Join each plan row to its horizon actuals: sales and the number of rain, promotion and event days."""
    indicator_cols = {
        "rain_rows": "rain_mm",
        "promo_rows": "promo_active",
        "event_rows": "event_impact",
    }
    # A struct join key also matches rows with a null category.
    join_key = F.struct(*PLAN_KEY).alias("key")
    in_horizon = features.filter(
        F.col("sale_date") <= _get_horizon_end(features, policy)
    )
    actuals = in_horizon.groupBy(join_key).agg(
        F.count("*").alias("sale_rows"),
        sum_or_zero("units_sold").alias("units_sold"),
        *[
            F.count_if(F.col(column) > 0).alias(name)
            for name, column in indicator_cols.items()
        ],
    )
    joined = plan.select(join_key, "*").join(actuals, "key")
    return joined.select(
        *PLAN_KEY, *actuals.drop("key").columns, *plan.drop(*PLAN_KEY).columns
    )


def build_trailing_mean_plan(
    reports: DataFrame, start: date, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build a plan from the trailing-mean forecast, with the horizon beginning at the first sale on or after ``start``.

    Lags, demand and peak stock are all partitioned by series, so they share one shuffle and need no join.
    """
    sale_date = F.col("sale_date")
    in_horizon = sale_date.between(
        F.lit(start), _get_horizon_end(reports.filter(sale_date >= start), policy)
    )
    sales = with_lags(current_sales(reports, "category", "units_sold", "stock_on_hand"))
    demand = (
        sales.withColumn(
            "forecast", F.when(in_horizon, round_to_units(F.col("mean_7")))
        )
        .groupBy(*PLAN_KEY)
        .agg(
            F.sum("forecast").alias("demand_7d"),
            F.max("stock_on_hand").alias("stock_on_hand"),
        )
        .withColumn(
            "stock_on_hand", F.max("stock_on_hand").over(Window.partitionBy(*SERIES))
        )
    )
    return apply_reorder_rule(demand.filter(F.isnotnull("demand_7d")), policy)


def quantity_sort_order() -> list[Column]:
    """Return sort keys for plan rows: descending reorder quantity, with the plan key as tiebreaker."""
    return [F.desc("reorder_units"), *map(F.asc, PLAN_KEY)]


def priority_sort_order() -> list[Column]:
    """Return sort keys for plan rows: priority, then descending reorder quantity, with the plan key as tiebreaker."""
    return [priority_rank(F.col("priority")), *quantity_sort_order()]


def get_most_urgent_orders(plan: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most urgent plan rows, with row numbers."""
    return get_top_n(plan, priority_sort_order(), limit).select("row_no", *PLAN_COLUMNS)


def rank_by_order_quantity(plan: DataFrame) -> DataFrame:
    """Number all plan rows by descending reorder quantity."""
    return add_row_numbers(plan, quantity_sort_order(), "row_no").select(
        "row_no", *PLAN_COLUMNS
    )


def find_rule_violations(
    plan: DataFrame, id_cols: list[str], policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return plan rows that violate the reorder rule for their demand and stock, with actual and expected values."""
    expected = policy.order(F.col("demand_7d"), F.col("stock_on_hand"))
    df = plan.withColumns({f"due_{name}": value for name, value in expected.items()})
    mismatches = F.concat_ws(
        ",", *[F.when(F.col(name) != F.col(f"due_{name}"), name) for name in expected]
    )
    comparison_cols = [column for name in expected for column in (name, f"due_{name}")]
    return df.select(*id_cols, *comparison_cols, mismatches.alias("departures")).filter(
        F.col("departures") != ""
    )


def store_orders(plan: DataFrame) -> DataFrame:
    """Return plan rows with a positive reorder quantity, numbered by priority within each store."""
    orders = plan.filter(F.col("reorder_units") > 0)
    numbered = add_row_numbers(
        orders, priority_sort_order(), "line_no", within=["store_id"]
    )
    return numbered.select(F.col("line_no").cast("int"), *PLAN_COLUMNS)


def compute_product_totals(plan: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units ordered, ordering and urgent store counts, and order value at list price per product."""
    per_store = plan.groupBy(*SERIES).agg(
        F.sum("reorder_units").alias("reorder_units"),
        F.bool_or(F.col("priority") == URGENT).alias("urgent"),
    )
    totals = per_store.groupBy("product_id").agg(
        F.sum("reorder_units").alias("total_reorder"),
        F.count_if(F.col("reorder_units") > 0).alias("ordering_stores"),
        F.count_if("urgent").alias("urgent_stores"),
    )
    priced = totals.join(
        products.select("product_id", "list_price"), "product_id", "left"
    )
    return priced.select(
        *totals.columns,
        (F.col("total_reorder") * F.col("list_price")).alias("order_value"),
    )


def project_stockout_dates(forecasts: DataFrame, stock: DataFrame) -> DataFrame:
    """Find the first date on which cumulative forecast demand exceeds the stock for each series."""
    daily = forecasts.groupBy(*SERIES, "sale_date").agg(
        sum_or_zero("predicted_units").alias("demand")
    )
    cumulative = daily.join(stock, SERIES, "left").withColumn(
        "demand_so_far", F.sum("demand").over(series_date_window())
    )
    stockout_date = F.when(
        F.col("demand_so_far") > F.col("stock_on_hand"), F.col("sale_date")
    )
    return (
        cumulative.groupBy(*SERIES, "stock_on_hand")
        .agg(
            F.sum("demand").alias("forecast_units"),
            F.min(stockout_date).alias("stockout_date"),
        )
        .withColumn("cover_days", F.datediff("stockout_date", first_day(forecasts)))
    )


def compute_weekly_orders(
    forecasts: DataFrame, stock: DataFrame, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Apply the reorder rule to each week, carrying its closing stock forward to the next.

    The recurrence has a closed form. The supply required through a week is its target stock plus all
    prior demand. Orders are never negative, so cumulative supply (initial stock plus
    orders) is the running maximum of that requirement.
    """
    weekly = (
        forecasts.withColumn("week_no", week_number("sale_date", first_day(forecasts)))
        .groupBy(*SERIES, "week_no")
        .agg(positive_part(F.sum("predicted_units")).alias("demand_7d"))
        .join(stock, SERIES, "left")
        .withColumn("target_stock", policy.target_stock(F.col("demand_7d")))
    )
    prior_weeks_window = (
        Window.partitionBy(*SERIES)
        .orderBy("week_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weekly = weekly.withColumn(
        "consumed", zero_if_null(F.sum("demand_7d").over(prior_weeks_window))
    )
    prior_required_supply = F.max(F.col("target_stock") + F.col("consumed")).over(
        prior_weeks_window
    )
    cumulative_supply = F.when(
        F.col("stock_on_hand").isNotNull(),
        F.greatest("stock_on_hand", prior_required_supply),
    )
    weekly = weekly.withColumn("opening_stock", cumulative_supply - F.col("consumed"))
    reorder_units = positive_part(F.col("target_stock") - F.col("opening_stock"))
    return weekly.select(
        *SERIES,
        "week_no",
        "demand_7d",
        "opening_stock",
        "target_stock",
        reorder_units.alias("reorder_units"),
        (F.col("opening_stock") + reorder_units - F.col("demand_7d")).alias(
            "closing_stock"
        ),
    )
