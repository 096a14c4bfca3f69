"""What-if analysis with a trained demand model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import finite_or_null, sum_or_zero
from shelfcast.models.training import DemandModel
from shelfcast.schemas import SERIES


def simulate_discounts(
    encoded: DataFrame, prices: DataFrame, model: DemandModel, percents: Sequence[int]
) -> DataFrame:
    """Predict units and revenue per series and discount, assuming the discount applies on every day in ``encoded``.

    ``extra_units`` is the uplift over no discount. ``prices`` holds the ``unit_price`` for the same days.
    All other inputs, including lags, are held fixed. All discounts are scored in a single pass over the rows.
    """
    scored_percents = sorted({0, *percents})
    for percent in scored_percents:
        overrides = {
            "discount": F.lit(percent / 100),
            "promo_active": F.lit(float(percent > 0)),
        }
        encoded = model.predict_encoded(encoded.withColumns(overrides), f"at_{percent}")
    totals = encoded.groupBy(*SERIES).agg(
        F.count("*").alias("sale_rows"),
        sum_or_zero("units_sold").alias("units_sold"),
        *[
            sum_or_zero(finite_or_null(F.col(f"at_{percent}"))).alias(f"at_{percent}")
            for percent in scored_percents
        ],
    )
    mean_prices = prices.groupBy(*SERIES).agg(
        F.avg(finite_or_null(F.col("unit_price"))).alias("mean_price")
    )
    scenarios = [
        F.struct(
            F.lit(percent).alias("discount_percent"),
            F.col(f"at_{percent}").alias("predicted_units"),
        )
        for percent in percents
    ]
    units = F.col("predicted_units")
    price_factor = 1 - F.col("discount_percent") / 100
    return (
        totals.join(mean_prices, SERIES, "left")
        .select("*", F.inline(F.array(*scenarios)))
        .select(
            *SERIES,
            "discount_percent",
            "sale_rows",
            "units_sold",
            "mean_price",
            units,
            (units - F.col("at_0")).alias("extra_units"),
            (units * F.col("mean_price") * price_factor).alias("predicted_revenue"),
        )
    )
