"""Score streaming sales reports to detect days that deviate from the model's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions.accuracy import compare_to_band
from shelfcast.functions.dates import month_key_from_date
from shelfcast.models.training import DemandModel
from shelfcast.operators.context import filter_context_by_months, with_day_inputs
from shelfcast.operators.features import SALE_INPUTS, recompute_lags
from shelfcast.operators.versions import get_current_rows
from shelfcast.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    SALE_KEY,
    TEXT,
    Context,
    struct,
)
from shelfcast.scratch import stage
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.store import Update
from shelfcast.sources.upserts import merge_versions, split_months, upsert
from shelfcast.streaming.monitors import CURRENT_SALES
from shelfcast.streaming.sink import create_batch_writer

SCORED_SALES = "scored_sales"
SCORING_COLUMNS = ("record_id", *SALE_KEY, *SALE_INPUTS)
_SCORED_SCHEMA = struct(
    sale_date=DATE,
    store_id=TEXT,
    product_id=TEXT,
    units_sold=BIGINT,
    prediction=DOUBLE,
    outside_band=BOOLEAN,
)


def score_reports(
    reports: DataFrame, context: Context, model: DemandModel, outputs: Outputs
) -> DataStreamWriter:
    """Score each current sale on or after the model's cutoff, and flag those outside the prediction band.

    A late or corrected report changes the lag features of up to seven later rows, which are rescored.
    """

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        affected_months = merge_versions(update, CURRENT_SALES, batch_df, SALE_KEY)
        first_month = max([month_key_from_date(model.cutoff), *affected_months[:1]])
        months = [
            month for month in update.months(CURRENT_SALES) if month >= first_month
        ]
        if not months:
            update.declare(SCORED_SALES, _SCORED_SCHEMA)
            return
        periods = split_months(update, CURRENT_SALES, first_month)
        recent_df, older_df = (
            update.versions(CURRENT_SALES, period) for period in periods
        )
        lagged_df = stage(
            recompute_lags(
                get_current_rows(recent_df, SALE_KEY),
                older_df,
                batch_df,
                since=model.cutoff,
            )
        )
        scored_df = model.predict(
            with_day_inputs(lagged_df, filter_context_by_months(context, months))
        )
        outside_band = compare_to_band(F.col("units_sold"), F.col("prediction")) != 0
        upsert(
            update,
            SCORED_SALES,
            scored_df.withColumn("outside_band", outside_band).select(
                *_SCORED_SCHEMA.names
            ),
            SALE_KEY,
        )

    return create_batch_writer(reports.select(*SCORING_COLUMNS), outputs, process_batch)
