"""Recursive multi-step forecasting, where each day's prediction feeds the next day's lag features.

Each series is aggregated to one row holding its last seven values. Every step is then a projection
of that row, so no per-day shuffle, job or materialized table is needed.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import (
    DAYS_PER_WEEK,
    explode_date_range,
    month_key_from_date,
)
from shelfcast.functions.numbers import zero_if_null
from shelfcast.models.encoding import INPUTS
from shelfcast.models.training import DemandModel
from shelfcast.operators.context import filter_context_by_months, with_day_inputs
from shelfcast.operators.features import (
    LAG_ROWS,
    latest_rows,
    recent_units,
    prune_lag_history,
)
from shelfcast.schemas import SERIES, Context
from shelfcast.scratch import stage

# Closing stock is unknown for future dates, so forecasting models must exclude it.
INPUTS_KNOWN_AHEAD = tuple(name for name in INPUTS if name != "stock_on_hand")


def _last_n(values: Column, count: int) -> Column:
    return F.slice(values, -F.least(F.size(values), F.lit(count)), count)


def _trailing_mean(values: Column) -> Column:
    non_null = F.filter(_last_n(values, LAG_ROWS), lambda value: value.isNotNull())
    total = F.aggregate(non_null, F.lit(0.0), lambda acc, value: acc + value)
    return zero_if_null(F.try_divide(total, F.size(non_null)))


def _explode_steps(series: DataFrame, horizon: int) -> DataFrame:
    steps = series.select(
        "*",
        F.posexplode(_last_n(F.col("units"), horizon)).alias("day_no", "prediction"),
    )
    return steps.withColumn("day_no", F.col("day_no") + 1)


def forecast_by_mean(sales: DataFrame, horizon: int = DAYS_PER_WEEK) -> DataFrame:
    """Forecast ``horizon`` days past each series' last observed date by repeatedly appending its trailing mean."""
    series = (
        latest_rows(sales.dropna(subset="units_sold"))
        .groupBy(*SERIES)
        .agg(recent_units().alias("units"), F.max("sale_date").alias("last_date"))
    )
    extended_units = F.aggregate(
        F.array_repeat(F.lit(0), horizon),
        F.col("units"),
        lambda units, _: F.concat(units, F.array(_trailing_mean(units))),
    )
    return _explode_steps(series.withColumn("units", extended_units), horizon).select(
        *SERIES,
        "day_no",
        F.date_add("last_date", "day_no").alias("forecast_date"),
        "prediction",
    )


def forecast_by_model(
    sales: DataFrame,
    context: Context,
    model: DemandModel,
    start_date: date,
    horizon: int = DAYS_PER_WEEK,
    max_idle_months: int | None = None,
) -> DataFrame:
    """Forecast each series for ``horizon`` days from ``start_date``, using only sales before that date.

    If ``max_idle_months`` is set, series with no sales in that many preceding months are skipped.
    """
    active_since = (
        None
        if max_idle_months is None
        else F.add_months(F.lit(start_date), -max_idle_months)
    )
    recent_sales = prune_lag_history(
        sales.filter(F.col("sale_date") < start_date), start_date, active_since
    )
    series = (
        latest_rows(recent_sales)
        .groupBy(*SERIES)
        .agg(
            recent_units().alias("units"),
            F.max("sale_date").alias("last_date"),
            *[F.max_by(name, "sale_date").alias(name) for name in ("city", "category")],
        )
    )
    if active_since is not None:
        series = series.filter(F.col("last_date") >= active_since)
    end_date = start_date + timedelta(horizon - 1)
    future_df = stage(series).withColumn(
        "sale_date", explode_date_range(F.lit(start_date), F.lit(end_date))
    )
    context = filter_context_by_months(
        context, [month_key_from_date(start_date), month_key_from_date(end_date)]
    )
    known_inputs = [name for name in model.inputs if name not in ("lag_7", "mean_7")]
    series = (
        model.encoder.encode(stage(with_day_inputs(future_df, context)))
        .groupBy(*SERIES, "category", "units")
        .agg(
            F.sort_array(F.collect_list(F.struct("sale_date", *known_inputs))).alias(
                "future"
            )
        )
    )
    units = F.col("units")
    for day in range(horizon):
        inputs = {name: F.col("future")[day][name] for name in known_inputs}
        inputs |= {
            "lag_7": zero_if_null(F.try_element_at(units, F.lit(-LAG_ROWS))),
            "mean_7": _trailing_mean(units),
        }
        series = model.predict_encoded(series.withColumns(inputs)).select(
            *SERIES,
            "category",
            "future",
            F.concat(units, F.array("prediction")).alias("units"),
        )
    sale_date = F.date_add(F.lit(start_date), F.col("day_no") - 1)
    return _explode_steps(series, horizon).select(
        sale_date.alias("sale_date"), *SERIES, "category", "day_no", "prediction"
    )
