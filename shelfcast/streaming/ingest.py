"""Streaming jobs that ingest deliveries and sales reports into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions.dates import month_start
from shelfcast.operators.context import (
    StagedContext,
    filter_context_by_months,
    with_context,
)
from shelfcast.operators.headers import with_layouts
from shelfcast.operators.lines import validate_lines
from shelfcast.operators.versions import count_rows_per_month
from shelfcast.schemas import SALE_KEY, SALES, SERIES, SOURCE_FEEDS, Context
from shelfcast.scratch import stage
from shelfcast.session import SHUFFLE_CLEANUP_SETTING
from shelfcast.sources.csv_files import add_line_numbers
from shelfcast.sources.deliveries import QUARANTINE, store_delivery
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.store import Update
from shelfcast.sources.upserts import merge_versions, months_of, stored_like
from shelfcast.streaming.sink import create_batch_writer

ENRICHED_REPORTS = "enriched_reports"

# The sales report columns that each job reads.
UPSERT_COLUMNS = ("record_id", *SALES.fields.names)
ENRICH_COLUMNS = ("record_id", *SALE_KEY, "city", "units_sold")


def ingest_deliveries(lines_df: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Append each feed's accepted rows, quarantine rejected lines, and update the file ledger."""

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        store_delivery(update, batch_df, SOURCE_FEEDS, append=True)

    return create_batch_writer(
        validate_lines(lines_df, SOURCE_FEEDS), outputs, process_batch
    )


def ingest_files(raw_lines_df: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Like ``ingest_deliveries``, but for ``read_delivery_stream`` output. Line IDs increase across batches."""

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        line_offset = update.notes.get("line_count", 0)
        update.notes["line_count"] = line_offset + batch_df.count()
        lines_df = with_layouts(
            add_line_numbers(batch_df, first_id=line_offset + 1), SOURCE_FEEDS
        )
        store_delivery(
            update, validate_lines(lines_df, SOURCE_FEEDS), SOURCE_FEEDS, append=True
        )

    return create_batch_writer(raw_lines_df, outputs, process_batch)


def keep_current_sales(reports: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Upsert the latest version of each sale, regardless of arrival order. Quarantine rows with a null date.

    Every pass over a batch scans all rows and columns, so the quarantine write also collects row counts per month.
    """

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        observation = Observation()
        update.append(
            QUARANTINE,
            batch_df.observe(observation, count_rows_per_month().alias("sizes")).filter(
                F.isnull("sale_date")
            ),
        )
        # Spark optimizes that scan away if sale_date is not nullable.
        month_counts = (
            observation.get["sizes"] if batch_df.schema["sale_date"].nullable else None
        )
        # Shuffle files from the final write would otherwise outlive the batch. This session is the stream's own clone.
        batch_df.sparkSession.conf.set(SHUFFLE_CLEANUP_SETTING, True)
        merge_versions(update, SALES.table, batch_df, SALE_KEY, month_counts)

    return create_batch_writer(reports.select(*UPSERT_COLUMNS), outputs, process_batch)


def enrich_reports(
    reports: DataFrame, context: Context, outputs: Outputs
) -> DataStreamWriter:
    """Deduplicate dated reports and append them with their daily context. Corrections count as separate reports.

    A replay has the same date as its original, so deduplication only needs that month's record IDs.
    The IDs grow with the history and their Parquet size greatly understates them, so they are never broadcast.

    The context is static: each month is resolved once and reused by this writer's later batches.
    """
    staged_context = StagedContext(context)

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        keys_df = stage(
            batch_df.select(
                *SERIES, month_start("sale_date").alias("sale_date"), "city"
            ).distinct()
        )
        months = months_of(keys_df)
        seen_ids_df = stored_like(
            update, ENRICHED_REPORTS, batch_df.select("record_id"), months
        )
        new_df = (
            batch_df.repartition("record_id")
            .distinct()
            .join(seen_ids_df.hint("merge"), "record_id", "left_anti")
        )
        enriched_df = with_context(
            new_df,
            filter_context_by_months(staged_context.covering(months), months),
            keys_df,
        ).drop("city")
        update.append(ENRICHED_REPORTS, enriched_df, by_month="sale_date")

    dated_df = reports.filter(F.isnotnull("sale_date")).select(*ENRICH_COLUMNS)
    return create_batch_writer(dated_df, outputs, process_batch)
