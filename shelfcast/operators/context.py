"""Enrich sales with daily weather, promotions and city events.

The feeds are passed in raw. Corrections and replays are deduplicated here, so no join can
duplicate or drop a sale.

Each feed is joined as one row per month and store, product or city; a daily join would scatter the rows
of a series, which only compress well when adjacent. Feeds grow with the retail chain and their Parquet
size greatly understates their actual size, so they are never broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.conditions import any_of
from shelfcast.functions.dates import (
    calendar_fields,
    first_day_of,
    in_month_range,
    month_key,
)
from shelfcast.functions.numbers import bit_mask, zero_if_null
from shelfcast.operators.combine import join_lookup, union_by_name
from shelfcast.operators.versions import get_current_rows, has_string_columns
from shelfcast.schemas import EVENTS, PROMOTIONS, SERIES, WEATHER, Context, SourceFeed
from shelfcast.scratch import stage
from shelfcast.session import get_shuffle_partitions, map_concurrently

_MONTH = "_month"
_PLACES = "_places"
_MONTHS = "_months"
_DAY_BITS = "_day_bits"


class _DailyFeed(NamedTuple):
    """A lookup over selected columns of a feed's current rows. ``rows`` is the raw feed or the output of ``packed``."""

    feed: SourceFeed
    rows: DataFrame
    columns: Sequence[str]
    skips_zeros: bool = False

    def packed(self, num_partitions: int | None = None) -> DataFrame:
        """Aggregate to one row per member and month, with its earliest ``sale_date`` and a struct named after the feed.

        The struct holds a bitmask of the days present and, for each column, an array of their values in date order.
        """
        key_cols = [*self.feed.members, _MONTH]
        packed_col = self.name
        day = F.dayofmonth("sale_date")
        by_month = (
            self._current(num_partitions)
            .withColumn(_MONTH, month_key("sale_date"))
            .groupBy(*key_cols)
        )
        sorted_days = F.sort_array(F.collect_list(F.struct("sale_date", *self.columns)))
        first_date = F.min("sale_date").alias("sale_date")
        monthly_df = by_month.agg(
            first_date,
            F.bit_or(bit_mask(day)).alias(_DAY_BITS),
            sorted_days.alias(packed_col),
        )
        packed_struct = F.struct(
            _DAY_BITS, *[F.col(packed_col)[name].alias(name) for name in self.columns]
        )
        return monthly_df.select(
            *key_cols, "sale_date", packed_struct.alias(packed_col)
        )

    def joined_to(self, fact_df: DataFrame) -> DataFrame:
        """Join each fact row to the ``packed`` struct for its member and month."""
        key_cols = [*self.feed.members, _MONTH]
        monthly_df = self.rows if self.name in self.rows.columns else self.packed()
        return join_lookup(
            fact_df, monthly_df.select(*key_cols, self.name).hint("merge"), key_cols
        )

    def on_sale_date(self, packed_struct: Column) -> list[Column]:
        """Extract each column's value for ``sale_date`` from the struct added by ``joined_to``."""
        day_bit = bit_mask(F.dayofmonth("sale_date"))
        presence_mask = packed_struct[_DAY_BITS]
        day_idx = F.when(
            presence_mask.bitwiseAND(day_bit) != 0,
            F.bit_count(presence_mask.bitwiseAND(day_bit - 1)),
        )
        return [
            F.get(packed_struct[name], day_idx).alias(name) for name in self.columns
        ]

    @property
    def name(self) -> str:
        """Name of the struct column added by ``joined_to``."""
        return f"_{self.feed.name}"

    def _current(self, num_partitions: int | None) -> DataFrame:
        df, member_cols = self.rows, self.feed.members
        # Deduplicate within member partitions, as always happens with string columns, so packing needs no extra shuffle.
        if not has_string_columns(df, self.columns):
            df = (
                df.repartition(num_partitions, *member_cols)
                if num_partitions
                else df.repartition(*member_cols)
            )
        current_df = get_current_rows(df, self.feed.key, self.columns)
        return (
            current_df.filter(any_of(F.col(name) != 0 for name in self.columns))
            if self.skips_zeros
            else current_df
        )


class StagedContext:
    """A context reused across ``with_context`` calls: each month is packed once and staged in a scratch table.

    Months before the earliest one requested are skipped, so recent sales avoid processing the full history.
    """

    def __init__(self, context: Context) -> None:
        self._earlier = context
        self._by_first_month: dict[int, Context] = {}

    def covering(self, months: list[int]) -> Context:
        """Return a context covering at least the given month keys and all later months."""
        if not months:
            return self._earlier
        if all(min(months) < first_month for first_month in self._by_first_month):
            needs_staging = F.col("sale_date") >= first_day_of(min(months))
            self._by_first_month[min(months)] = _stage_context(
                Context(*(df.filter(needs_staging) for df in self._earlier))
            )
            self._earlier = Context(
                *(df.filter(~needs_staging) for df in self._earlier)
            )
        return Context(
            *(
                union_by_name(period_dfs)
                for period_dfs in zip(*self._by_first_month.values(), strict=True)
            )
        )


def with_readings(
    sales_df: DataFrame, feed: SourceFeed, feed_df: DataFrame, *columns: str
) -> DataFrame:
    """Add the given columns from the feed's current row for each sale, or null where there is no match."""
    return _join_feed(sales_df, _build_feed_lookup(feed, feed_df, *columns))


def with_effects(
    sales_df: DataFrame, feed: SourceFeed, feed_df: DataFrame, *columns: str
) -> DataFrame:
    """Like ``with_readings``, but for numeric columns that default to 0 when missing.

    Most days have no promotion or event. Those rows don't affect the result and are filtered out before the join.
    """
    return _join_feed(
        sales_df, _build_nonzero_feed_lookup(feed, feed_df, *columns)
    ).withColumns({name: zero_if_null(name) for name in columns})


def with_context(
    sales_df: DataFrame, context: Context, reports_df: DataFrame | None = None
) -> DataFrame:
    """Add the day's weather, promotion and named city event. Missing rain, promotion and impact default to 0.

    The context is aggregated per series first, so the sales need one join, and no shuffle if they are
    partitioned by series. The sales are scanned twice unless their source ``reports_df`` is provided.
    """
    return _join_all_feeds(
        sales_df, reports_df or sales_df, context, _build_event_lookup(context)
    )


def with_day_inputs(
    sales_df: DataFrame, context: Context, reports_df: DataFrame | None = None
) -> DataFrame:
    """Add all features that depend only on the day: the numeric ``with_context`` columns and calendar fields."""
    enriched_df = _join_all_feeds(
        sales_df,
        reports_df or sales_df,
        context,
        _build_nonzero_feed_lookup(EVENTS, context.events, "event_impact"),
    )
    return enriched_df.withColumns(calendar_fields("sale_date"))


def join_weather_and_discount(
    sales_df: DataFrame,
    weather_df: DataFrame,
    promotions_df: DataFrame,
    reports_df: DataFrame | None = None,
) -> DataFrame:
    """Like ``with_context``, but add only the weather readings (null if missing) and discount (0 if missing)."""
    lookups = [
        _build_feed_lookup(WEATHER, weather_df, "avg_temp", "rain_mm"),
        _build_nonzero_feed_lookup(PROMOTIONS, promotions_df, "discount"),
    ]
    enriched_df = _join_feeds_by_series(
        sales_df, (reports_df or sales_df).select(*SERIES, "sale_date"), lookups
    )
    return enriched_df.withColumn("discount", zero_if_null("discount"))


def filter_context_by_months(context: Context, months: list[int]) -> Context:
    """Filter each feed to the date range spanned by the given month keys."""
    return Context(
        *(df.filter(in_month_range(F.col("sale_date"), months)) for df in context)
    )


def _build_feed_lookup(
    feed: SourceFeed, feed_df: DataFrame, *columns: str
) -> _DailyFeed:
    return _DailyFeed(feed, feed_df, columns)


def _build_nonzero_feed_lookup(
    feed: SourceFeed, feed_df: DataFrame, *columns: str
) -> _DailyFeed:
    return _build_feed_lookup(feed, feed_df, *columns)._replace(skips_zeros=True)


def _build_event_lookup(context: Context) -> _DailyFeed:
    return _build_feed_lookup(EVENTS, context.events, "event_name", "event_impact")


def _build_context_lookups(
    context: Context, event_lookup: _DailyFeed
) -> list[_DailyFeed]:
    weather_lookup = _build_feed_lookup(WEATHER, context.weather, "avg_temp", "rain_mm")
    return [
        weather_lookup,
        _build_nonzero_feed_lookup(
            PROMOTIONS, context.promotions, "promo_active", "discount"
        ),
        event_lookup,
    ]


def _stage_context(context: Context) -> Context:
    spark = context.weather.sparkSession

    def stage_lookup(lookup: _DailyFeed) -> DataFrame:
        # The values compress so well that coalescing partitions by size would cause memory pressure in tasks.
        # Clustering files by month lets readers skip the months they don't need.
        return stage(
            lookup.packed(get_shuffle_partitions(spark)).hint("rebalance", _MONTH)
        )

    return Context(
        *map_concurrently(
            spark,
            stage_lookup,
            _build_context_lookups(context, _build_event_lookup(context)),
        )
    )


def _array_index(values: Column, value: Column) -> Column:
    return (F.array_position(values, value) - 1).cast("int")


def _join_feed(sales_df: DataFrame, lookup: _DailyFeed) -> DataFrame:
    joined_df = lookup.joined_to(sales_df.withColumn(_MONTH, month_key("sale_date")))
    return joined_df.select(*sales_df.columns, *lookup.on_sale_date(F.col(lookup.name)))


def _join_all_feeds(
    sales_df: DataFrame,
    reports_df: DataFrame,
    context: Context,
    event_lookup: _DailyFeed,
) -> DataFrame:
    enriched_df = _join_feeds_by_series(
        sales_df,
        reports_df.select(*SERIES, "sale_date", "city"),
        _build_context_lookups(context, event_lookup),
    )
    return enriched_df.withColumns(
        {
            name: zero_if_null(name)
            for name in ("rain_mm", "promo_active", "discount", "event_impact")
        }
    )


def _join_feeds_by_series(
    sales_df: DataFrame, keys_df: DataFrame, lookups: Sequence[_DailyFeed]
) -> DataFrame:
    """Join the feeds by series. ``keys_df`` must hold every sale's series, date and any other feed join keys."""
    extra_key_cols = keys_df.drop(*SERIES, "sale_date").columns
    month = month_key("sale_date").alias(_MONTH)
    monthly_df = keys_df.select(*SERIES, month, *extra_key_cols).distinct()
    # Weather changes daily and compresses worst, so it is joined last.
    for lookup in reversed(lookups):
        monthly_df = lookup.joined_to(monthly_df)
    month_entry = F.struct(
        F.struct(_MONTH, *extra_key_cols).alias(_PLACES),
        *[lookup.name for lookup in lookups],
    )
    per_series_df = (
        monthly_df.repartition(*SERIES)
        .groupBy(*SERIES)
        .agg(F.collect_list(month_entry).alias(_MONTHS))
    )
    return (
        sales_df.join(
            per_series_df.withColumn(_PLACES, F.col(_MONTHS)[_PLACES]).hint("merge"),
            SERIES,
            "left",
        )
        .withColumn(
            _MONTH,
            F.get(
                _MONTHS, _array_index(F.col(_PLACES), F.struct(month, *extra_key_cols))
            ),
        )
        .select(
            *sales_df.columns,
            *[
                value
                for lookup in lookups
                for value in lookup.on_sale_date(F.col(_MONTH)[lookup.name])
            ],
        )
    )
