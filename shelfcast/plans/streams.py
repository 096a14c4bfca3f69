"""Backfills that replay stored history through a streaming job and return its output table.

Rerunning a plan with the same output directory processes only new files in its source table. Any stream
with the same schema can replace that table. The jobs are defined in ``shelfcast.streaming``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.persistence import has_model, load_model
from shelfcast.models.regressors import LINEAR, Regressor
from shelfcast.operators.features import HOLDOUT_START
from shelfcast.plans.forecasting import train_and_save_model
from shelfcast.schemas import SALES
from shelfcast.sources.deliveries import LEDGER
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import ingest, monitors, scoring
from shelfcast.streaming.inbox import read_table_stream
from shelfcast.streaming.sink import run_available_now


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Route incoming lines to typed tables or quarantine and return the file ledger."""
    outputs = Outputs(spark, output_dir)
    run_available_now(
        ingest.ingest_deliveries(
            lines or read_table_stream(spark, data_dir, "landing_lines"), outputs
        )
    )
    return outputs.tables.read(LEDGER)


def stream_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Upsert reports into the current sales table, handling late data, corrections and replays."""
    outputs = Outputs(spark, output_dir)
    run_available_now(
        ingest.keep_current_sales(
            reports or read_table_stream(spark, data_dir, SALES.table), outputs
        )
    )
    return outputs.tables.read(SALES.table)


def stream_enriched_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Enrich each incoming sales report once with weather, promotion and event data."""
    context = Warehouse(spark, data_dir).context()
    outputs = Outputs(spark, output_dir)
    run_available_now(
        ingest.enrich_reports(
            reports or read_table_stream(spark, data_dir, SALES.table), context, outputs
        )
    )
    return outputs.tables.read(ingest.ENRICHED_REPORTS)


def stream_weekly_category_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Maintain weekly unit totals per store and category, retracting values superseded by corrections."""
    outputs = Outputs(spark, output_dir)
    run_available_now(
        monitors.keep_weekly_totals(
            reports or read_table_stream(spark, data_dir, SALES.table), outputs
        )
    )
    return outputs.tables.read(monitors.WEEKLY_TOTALS)


def stream_series_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Maintain the lag and trailing mean features for each series' next forecast."""
    outputs = Outputs(spark, output_dir)
    run_available_now(
        monitors.keep_series_features(
            reports or read_table_stream(spark, data_dir, SALES.table), outputs
        )
    )
    return outputs.tables.read(monitors.SERIES_FEATURES)


def stream_reorder_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Open, update and close reorder alerts as stock reports arrive."""
    forecasts = Warehouse(spark, data_dir).table("published_forecasts")
    outputs = Outputs(spark, output_dir)
    run_available_now(
        monitors.maintain_reorder_alerts(
            reports or read_table_stream(spark, data_dir, SALES.table),
            forecasts,
            outputs,
        )
    )
    return outputs.tables.read(monitors.OPEN_ALERTS)


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores: DataFrame | None = None,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Track daily error metrics per model from the score and sales streams."""
    outputs = Outputs(spark, output_dir)
    scores = scores or read_table_stream(spark, data_dir, "model_scores")
    run_available_now(
        monitors.maintain_daily_error_metrics(
            scores, reports or read_table_stream(spark, data_dir, SALES.table), outputs
        )
    )
    return outputs.tables.read(monitors.DAILY_ERRORS)


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regressor: Regressor = LINEAR,
    cutoff: date = HOLDOUT_START,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Score incoming reports and flag those outside the prediction interval. Train a model only if none is saved."""
    context = Warehouse(spark, data_dir).context()
    outputs = Outputs(spark, output_dir)
    if has_model(spark, outputs.model_dir):
        model = load_model(spark, outputs.model_dir)
    else:
        model = train_and_save_model(
            spark, data_dir, outputs.model_dir, regressor, cutoff
        )
    run_available_now(
        scoring.score_reports(
            reports or read_table_stream(spark, data_dir, SALES.table),
            context,
            model,
            outputs,
        )
    )
    return outputs.tables.read(scoring.SCORED_SALES)
