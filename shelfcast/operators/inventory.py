"""Stock availability metrics per store and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import zero_if_null, positive_part, safe_divide
from shelfcast.operators.features import series_date_window
from shelfcast.schemas import SERIES


def compute_stock_health(sales: DataFrame) -> DataFrame:
    """Compute stockout days, stockout spells and days of cover at mean stock for each series.

    Days with null stock are ignored. A spell is a run of consecutive out-of-stock dates; the longest is
    reported, with ties broken by earliest date. The window and the aggregation share one shuffle.
    """
    sale_date = F.col("sale_date")
    is_stockout = F.col("stock_on_hand") <= 0
    follows_stockout = F.datediff(
        sale_date, F.lag(F.when(is_stockout, sale_date)).over(series_date_window())
    ).eqNullSafe(1)
    spell_start = F.when(
        is_stockout,
        F.max(F.when(F.col("opens_spell"), sale_date)).over(series_date_window()),
    )
    return (
        sales.dropna(subset="stock_on_hand")
        .withColumn("opens_spell", is_stockout & ~follows_stockout)
        .withColumn("spell_start", spell_start)
        .withColumn(
            "spell_days", (F.datediff(sale_date, "spell_start") + 1).cast("long")
        )
        .groupBy(*SERIES)
        .agg(
            F.count("*").alias("stock_days"),
            F.count_if(is_stockout).alias("empty_days"),
            F.count_if("opens_spell").alias("spell_count"),
            zero_if_null(F.max("spell_days")).alias("longest_spell_days"),
            F.max_by(
                "spell_start", F.struct("spell_days", -F.unix_date(sale_date))
            ).alias("longest_spell_start"),
            F.avg(positive_part(F.col("stock_on_hand"))).alias("mean_stock"),
            F.avg("units_sold").alias("mean_units"),
        )
        .withColumn("cover_days", safe_divide(F.col("mean_stock"), F.col("mean_units")))
        .drop("mean_units")
    )
