"""Replenishment planning for future dates.

The batch job plans on the holdout period, where lags come from actual sales. This job forecasts beyond the history.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.reorder import DEFAULT_POLICY, ReorderPolicy
from shelfcast.models.regressors import LINEAR, Regressor
from shelfcast.operators.evaluation import format_forecasts_with_bands
from shelfcast.operators.replenishment import get_latest_stock, build_reorder_plan
from shelfcast.operators.versions import append_corrections
from shelfcast.plans.features import stage_features
from shelfcast.plans.forecasting import forecast_ahead
from shelfcast.schemas import (
    CONTEXT_FEEDS,
    FORECASTS,
    REPLENISHMENT,
    SALE_KEY,
    SALES,
    Context,
)
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def next_week_replenishment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regressor: Regressor = LINEAR,
    policy: ReorderPolicy = DEFAULT_POLICY,
    first_day: date | None = None,
) -> DataFrame:
    """Forecast an upcoming week for every series with sales history and plan orders against the latest stock.

    The week starts on ``first_day``, which defaults to the day after the latest sale that is not future-dated.
    Sales reports dated on or after ``first_day`` are excluded and their count is logged. The week's weather,
    promotions and events come from the latest delivery. The forecasts and plan are published together.
    """
    warehouse = Warehouse(spark, data_dir)
    reports = warehouse.table(SALES.table)
    first_day = first_day or _get_day_after_last_sale(reports)
    if excluded_count := reports.filter(F.col("sale_date") >= first_day).count():
        log.warning(
            "%d sales reports are dated from %s on and play no part in the plan",
            excluded_count,
            first_day,
        )
    context = Context(
        *(
            append_corrections(warehouse.table(feed.table), warehouse.delivered(feed))
            for feed in CONTEXT_FEEDS
        )
    )
    history = stage_features(warehouse, before=first_day)
    scores = forecast_ahead(
        warehouse, context, regressor, first_day, policy.horizon_days, history=history
    )
    stock = get_latest_stock(history.select(*SALE_KEY, "stock_on_hand"))
    with Outputs(spark, output_dir).tables.update() as update:
        forecasts = update.replace(
            FORECASTS.name,
            format_forecasts_with_bands(
                scores.withColumn("model", F.lit(regressor.name))
            ),
        )
        typed_forecasts = forecasts.withColumn("sale_date", F.to_date("sale_date"))
        return update.replace(
            REPLENISHMENT.name, build_reorder_plan(typed_forecasts, stock, policy)
        )


def _get_day_after_last_sale(reports: DataFrame) -> date:
    # Allow one day of tolerance for stores in time zones ahead of the one used for received_at.
    has_plausible_date = F.isnull("received_at") | (
        F.datediff("sale_date", "received_at") <= 1
    )
    (next_day,) = (
        reports.filter(has_plausible_date)
        .agg(F.date_add(F.max("sale_date"), 1))
        .first()
    )
    if next_day is None:
        raise ValueError("there are no dated sales to forecast from")
    return next_day
