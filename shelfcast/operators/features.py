"""Build the feature table from current sales: context, calendar fields, lag and trailing mean.

Every function expects sales with one row per day, store and product. Each series therefore has at most
one row per calendar day, which bounds window partition sizes regardless of skew in the raw reports.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.dates import explode_date_range
from shelfcast.functions.numbers import bit_mask, zero_if_null, sum_or_zero
from shelfcast.operators.combine import prefilter_by_keys
from shelfcast.operators.context import with_day_inputs
from shelfcast.operators.versions import get_current_rows
from shelfcast.schemas import SALE_KEY, SERIES, Context
from shelfcast.scratch import stage

# First day of the holdout period, and the number of preceding rows used for the lag and trailing mean.
HOLDOUT_START = date(2025, 10, 1)
LAG_ROWS = 7
# Most series have at least LAG_ROWS rows within this many days.
LOOKBACK_DAYS = 21

# Non-key sales columns required by the feature table.
SALE_INPUTS = ("city", "category", "units_sold", "stock_on_hand")


def series_date_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*SERIES).orderBy("sale_date")


def is_training_row(cutoff: date) -> Column:
    """Return whether a sale is eligible for training: it has a label and precedes the cutoff."""
    return (F.col("sale_date") < cutoff) & F.col("units_sold").isNotNull()


def with_lags(sales: DataFrame) -> DataFrame:
    """Add the seven-row lag and trailing mean of units sold, both defaulting to 0.

    Offsets are in rows, not days. Apply ``fill_missing_days`` first to get calendar-day offsets.
    """
    lagged_units = F.lag("units_sold", LAG_ROWS).over(series_date_window())
    trailing_mean = F.avg("units_sold").over(
        series_date_window().rowsBetween(-LAG_ROWS, -1)
    )
    return sales.withColumns(
        {"lag_7": zero_if_null(lagged_units), "mean_7": zero_if_null(trailing_mean)}
    )


def feature_table(
    sales: DataFrame, context: Context, reports: DataFrame | None = None
) -> DataFrame:
    """Build all model inputs. Lags come first so a later date filter can be pushed below the context join.

    Pass the source ``reports`` to avoid computing the sales twice.
    """
    return with_day_inputs(with_lags(sales), context, reports)


def prune_lag_history(
    rows: DataFrame, as_of_date: date, sold_since: Column | date | None = None
) -> DataFrame:
    """Drop undated ``rows`` and most history not needed for lags from ``as_of_date`` onward.

    The input may contain multiple versions. A series with fewer than seven dates in the preceding
    ``LOOKBACK_DAYS`` keeps its full history, unless it has no row on or after ``sold_since``.
    """
    sale_date = F.col("sale_date")
    start = as_of_date - timedelta(LOOKBACK_DAYS)
    date_bit = F.when(
        (sale_date >= start) & (sale_date < as_of_date),
        bit_mask(F.datediff(sale_date, F.lit(start))),
    )
    series_stats = rows.groupBy(*SERIES).agg(
        F.min(sale_date).alias("first_date"),
        F.max(sale_date).alias("last_date"),
        zero_if_null(F.bit_count(F.bit_or(date_bit))).alias("lead_in"),
    )
    sparse_series = series_stats.filter(
        (F.col("lead_in") < LAG_ROWS) & (F.col("first_date") < start)
    )
    if sold_since is not None:
        sparse_series = sparse_series.filter(F.col("last_date") >= sold_since)
    # Matching on a hash is null-safe, and a collision only retains extra rows.
    series_hash = F.xxhash64(*SERIES).alias("series_hash")
    history = prefilter_by_keys(
        rows.filter(sale_date < start).select("*", series_hash),
        stage(sparse_series.select(series_hash)),
    )
    return rows.filter(sale_date >= start).unionByName(history.drop("series_hash"))


def latest_rows(sales: DataFrame) -> DataFrame:
    """Return the last seven rows per series, which determine its next lag and trailing mean."""
    recency_rank = F.row_number().over(
        Window.partitionBy(*SERIES).orderBy(F.desc("sale_date"))
    )
    return (
        sales.withColumn("age", recency_rank)
        .filter(F.col("age") <= LAG_ROWS)
        .drop("age")
    )


def recent_units() -> Column:
    """Aggregate the units in ``latest_rows`` into an array of up to seven doubles, oldest first, keeping nulls."""
    sorted_sales = F.sort_array(F.collect_list(F.struct("sale_date", "units_sold")))
    return sorted_sales["units_sold"].cast("array<double>")


def compute_next_day_features(latest_sales: DataFrame) -> DataFrame:
    """Compute the lag and trailing mean for the next row of each series from the output of ``latest_rows``."""
    row_count = F.count("*")
    return latest_sales.groupBy(*SERIES).agg(
        row_count.cast("int").alias("kept_rows"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        zero_if_null(
            F.when(row_count == LAG_ROWS, F.min_by("units_sold", "sale_date"))
        ).alias("next_lag_7"),
        zero_if_null(F.avg("units_sold")).alias("next_mean_7"),
    )


def fill_missing_days(sales: DataFrame) -> DataFrame:
    """Fill date gaps between the first and last day of each series, using 0 for unknown units.

    Each sale is exploded into the days up to the next sale, which avoids a calendar join.
    """
    day_before_next = F.date_sub(F.lead("sale_date").over(series_date_window()), 1)
    date_ranges = sales.withColumn("until", F.coalesce(day_before_next, "sale_date"))
    daily_rows = date_ranges.withColumn("day", explode_date_range("sale_date", "until"))
    is_filled = F.col("day") != F.col("sale_date")
    return daily_rows.select(
        F.col("day").alias("sale_date"),
        *SERIES,
        is_filled.alias("is_filled"),
        zero_if_null(F.when(~is_filled, F.col("units_sold"))).alias("units_sold"),
    )


def recompute_lags(
    recent_sales: DataFrame,
    history: DataFrame,
    updates: DataFrame,
    since: date | None = None,
) -> DataFrame:
    """Recompute lags for the sales on or after ``since`` that ``updates`` may have affected.

    ``recent_sales`` and ``history`` together form the current sales, including the updates, and
    ``recent_sales`` must contain every row to be returned. ``history`` is read only for series with
    fewer than seven earlier rows in ``recent_sales``, so shuffles scale with the change, not the history.
    ``history`` may contain superseded versions, which are deduplicated for those series only.
    """
    update_ranges = updates.groupBy(*SERIES).agg(
        F.greatest(F.min("sale_date"), F.lit(since)).alias("span_start"),
        F.max("sale_date").alias("span_end"),
    )
    recent_rows = recent_sales.join(
        update_ranges.filter(F.col("span_end").isNotNull()), SERIES
    )
    is_lookback = F.col("sale_date") < F.col("span_start")
    lookback_counts = recent_rows.groupBy(*update_ranges.columns).agg(
        F.count_if(is_lookback).alias("lead_in")
    )
    sparse_series = stage(
        lookback_counts.filter(F.col("lead_in") < LAG_ROWS).drop("lead_in")
    )
    history_rows = get_current_rows(
        prefilter_by_keys(history, sparse_series.select(*SERIES)), SALE_KEY
    ).join(sparse_series.hint("merge"), SERIES)
    rows = with_lags(recent_rows.unionByName(latest_rows(history_rows)))
    is_past_lag_window = F.lag("sale_date", LAG_ROWS).over(
        series_date_window()
    ) > F.col("span_end")
    rows = rows.withColumn(
        "unaffected", is_lookback | F.coalesce(is_past_lag_window, F.lit(False))
    )
    return rows.filter(~F.col("unaffected")).select(
        *recent_sales.columns, "lag_7", "mean_7"
    )


def get_changed_features(
    new_features: DataFrame, stored_features: DataFrame
) -> DataFrame:
    """Return the new feature rows that differ from the stored ones, with a ``change_kind`` column.

    ``change_kind`` is ``inserted``, ``updated``, or null if a correction changed only ``record_id``.
    """
    values = F.struct("units_sold", "lag_7", "mean_7")
    previous = stored_features.select(
        *SALE_KEY, F.col("record_id").alias("old_id"), values.alias("old_values")
    )
    change_kind = F.when(F.col("old_id").isNull(), "inserted").when(
        values != F.col("old_values"), "updated"
    )
    return (
        new_features.join(previous, SALE_KEY, "left")
        .withColumn("change_kind", change_kind)
        .filter(
            F.col("change_kind").isNotNull() | (F.col("record_id") != F.col("old_id"))
        )
        .drop("old_id", "old_values")
    )


def summarize_splits(rows: DataFrame) -> DataFrame:
    """Compute counts, date range and control totals of lagged sales per ``split_name``."""
    return rows.groupBy("split_name").agg(
        F.count("*").alias("sale_rows"),
        F.count("units_sold").alias("labelled_rows"),
        F.count_distinct(*SERIES).alias("series_count"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        sum_or_zero("units_sold").alias("units_sum"),
        sum_or_zero("lag_7").alias("lag_7_sum"),
        sum_or_zero("mean_7").alias("mean_7_sum"),
    )
