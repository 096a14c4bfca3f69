"""Streaming jobs that maintain weekly totals, next-day features, reorder alerts and model error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions import accuracy
from shelfcast.functions.dates import DAYS_PER_WEEK, week_start
from shelfcast.functions.numbers import is_finite
from shelfcast.functions.reorder import DEFAULT_POLICY, ReorderPolicy
from shelfcast.operators.combine import prefilter_by_keys, union_by_name
from shelfcast.operators.evaluation import forecast_error, join_scores_with_sales
from shelfcast.operators.features import latest_rows, compute_next_day_features
from shelfcast.operators.replenishment import compute_horizon_demand, apply_reorder_rule
from shelfcast.operators.summaries import compute_weekly_category_totals
from shelfcast.operators.versions import get_current_rows
from shelfcast.schemas import SALE_KEY, SCORE_KEY, SERIES
from shelfcast.scratch import stage
from shelfcast.session import map_concurrently
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.store import Update
from shelfcast.sources.upserts import merge_versions, months_of, stored_like, upsert
from shelfcast.streaming.sink import create_batch_writer

CURRENT_SALES = "current_sales"
WEEKLY_TOTALS = "weekly_totals"
LATEST_ROWS = "latest_rows"
SERIES_FEATURES = "series_features"
ALERT_DEMAND = "alert_demand"
STOCK_CHANGES = "stock_changes"
OPEN_ALERTS = "open_alerts"
CURRENT_SCORES = "current_scores"
DAILY_ERRORS = "daily_errors"

# The sales report and score columns that the jobs read.
WEEKLY_COLUMNS = ("record_id", *SALE_KEY, "category", "units_sold", "stock_on_hand")
UNITS_COLUMNS = ("record_id", *SALE_KEY, "units_sold")
STOCK_COLUMNS = ("record_id", *SALE_KEY, "stock_on_hand")
SCORE_COLUMNS = ("record_id", *SCORE_KEY, "prediction")


def keep_weekly_totals(reports: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Maintain weekly totals per store and category.

    Each store-week affected by a batch is reaggregated from current sales, which retracts values
    superseded by corrections.
    """
    join_keys = ["week_start", "store_id"]

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        merge_versions(update, CURRENT_SALES, batch_df, SALE_KEY)
        affected_df = stage(
            batch_df.select(
                week_start("sale_date").alias("week_start"), "store_id"
            ).distinct()
        )
        week_bounds = F.explode(
            F.array("week_start", F.date_add("week_start", DAYS_PER_WEEK - 1))
        )
        months = months_of(affected_df.select(week_bounds.alias("sale_date")))
        versions_df = update.versions(CURRENT_SALES, months).withColumn(
            "week_start", week_start("sale_date")
        )
        sales_df = get_current_rows(
            prefilter_by_keys(versions_df, affected_df).drop("week_start"), SALE_KEY
        )
        totals_df = compute_weekly_category_totals(sales_df).join(
            affected_df.hint("merge"), join_keys
        )
        outdated_df = stored_like(update, WEEKLY_TOTALS, totals_df, months).join(
            affected_df.hint("merge"), join_keys
        )
        upsert(
            update,
            WEEKLY_TOTALS,
            totals_df,
            [*join_keys, "category"],
            "week_start",
            outdated_df,
        )

    return create_batch_writer(reports.select(*WEEKLY_COLUMNS), outputs, process_batch)


def keep_series_features(reports: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Maintain the next-day lag and trailing mean for each series.

    The state only needs seven rows per series: a day evicted from the latest seven can never
    re-enter, even with late data. Only the series in a batch are rewritten.
    """
    state_agg = F.collect_list(F.struct("record_id", "sale_date", "units_sold")).alias(
        "latest"
    )

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        history_df = batch_df
        if update.has(LATEST_ROWS):
            prev_state_df = update.read(LATEST_ROWS).join(
                batch_df.select(*SERIES).distinct(), SERIES, "left_semi"
            )
            history_df = batch_df.unionByName(
                prev_state_df.select(*SERIES, F.inline("latest"))
            )
        state_df = stage(
            latest_rows(get_current_rows(history_df, SALE_KEY))
            .groupBy(*SERIES)
            .agg(state_agg)
        )
        tables = {
            LATEST_ROWS: state_df,
            SERIES_FEATURES: compute_next_day_features(
                state_df.select(*SERIES, F.inline("latest"))
            ),
        }
        map_concurrently(
            update.spark,
            lambda name: upsert(update, name, tables[name], SERIES, by_month=None),
            tables,
        )

    return create_batch_writer(reports.select(*UNITS_COLUMNS), outputs, process_batch)


def maintain_reorder_alerts(
    reports: DataFrame,
    forecasts_df: DataFrame,
    outputs: Outputs,
    policy: ReorderPolicy = DEFAULT_POLICY,
) -> DataStreamWriter:
    """Maintain one open alert for each series whose latest reported stock is below its target.

    Spark's state store holds the latest stock report per series and emits those affected by a batch.
    Only their alerts are upserted or closed. Demand is computed once on the first run, so a new
    forecast requires a new output folder.
    """
    if not outputs.tables.latest().has(ALERT_DEMAND):
        outputs.tables.replace(
            ALERT_DEMAND, compute_horizon_demand(forecasts_df, SERIES, policy)
        )

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        # Materializing the batch evaluates it exactly once, which commits the state store.
        stock_df = update.replace(STOCK_CHANGES, batch_df)
        orders_df = apply_reorder_rule(
            stock_df.join(update.read(ALERT_DEMAND), SERIES), policy
        )
        is_open = F.col("reorder_units") > 0
        upsert(
            update,
            OPEN_ALERTS,
            orders_df.filter(is_open),
            SERIES,
            by_month=None,
            outdated=orders_df.filter(~is_open),
        )

    stock_report = F.struct(
        F.col("sale_date").alias("stock_date"), "record_id", "stock_on_hand"
    )
    latest_stock_df = (
        reports.dropna(subset=["sale_date", "stock_on_hand"])
        .groupBy(*SERIES)
        .agg(F.max(stock_report).alias("newest"))
        .select(*SERIES, "newest.stock_date", "newest.stock_on_hand")
    )
    return create_batch_writer(latest_stock_df, outputs, process_batch).outputMode(
        "update"
    )


def maintain_daily_error_metrics(
    scores_df: DataFrame, reports: DataFrame, outputs: Outputs
) -> DataStreamWriter:
    """Maintain daily MAE and RMSE per model from scores and sales that may arrive in either order.

    A stream-stream join cannot retract a match when one side is corrected. Instead, both sides are
    upserted into tables and rejoined for the dates affected by each batch.
    """

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        join_sides = [
            (
                CURRENT_SCORES,
                batch_df.filter(F.isnotnull("model")).drop("units_sold"),
                SCORE_KEY,
            ),
            (
                CURRENT_SALES,
                batch_df.filter(F.isnull("model")).drop("model", "prediction"),
                SALE_KEY,
            ),
        ]
        affected_months = map_concurrently(
            update.spark, lambda side: merge_versions(update, *side), join_sides
        )
        months = sorted(
            set().union(*affected_months) & set(update.months(CURRENT_SCORES))
        )
        # Safe to collect: there is at most one row per calendar day.
        is_affected = F.col("sale_date").isin(
            [day for (day,) in batch_df.select("sale_date").distinct().collect() if day]
        )
        predictions_df, sales_df = (
            get_current_rows(update.versions(name, months).filter(is_affected), key)
            for name, _, key in join_sides
        )
        metrics_df = (
            join_scores_with_sales(
                predictions_df.filter(is_finite(F.col("prediction"))), sales_df
            )
            .groupBy("model", "sale_date")
            .agg(
                F.count("*").alias("pair_rows"),
                accuracy.mae(forecast_error()).alias("mae"),
                accuracy.rmse(forecast_error()).alias("rmse"),
            )
        )
        outdated_df = stored_like(update, DAILY_ERRORS, metrics_df, months).filter(
            is_affected
        )
        upsert(
            update,
            DAILY_ERRORS,
            metrics_df,
            ["model", "sale_date"],
            outdated=outdated_df,
        )

    return create_batch_writer(
        union_by_name(
            [scores_df.select(*SCORE_COLUMNS), reports.select(*UNITS_COLUMNS)]
        ),
        outputs,
        process_batch,
    )
