"""CSV ingestion jobs: validation, quarantine, upserts and result file loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.cells import parse_typed_cell
from shelfcast.operators import lines
from shelfcast.operators.combine import union_by_name
from shelfcast.operators.headers import with_layouts
from shelfcast.schemas import (
    CONTEXT_FEEDS,
    RESULT_FEEDS,
    SALE_KEY,
    SALES,
    SOURCE_FEEDS,
    SourceFeed,
)
from shelfcast.scratch import stage
from shelfcast.sources import deliveries
from shelfcast.sources.csv_files import read_feeds, read_lines
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.store import Snapshot
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.inbox import read_delivery_stream
from shelfcast.streaming.ingest import ingest_files
from shelfcast.streaming.sink import run_available_now


def _ingest(
    raw_lines: DataFrame, feeds: Sequence[SourceFeed], output_dir: str | None
) -> Snapshot:
    with Outputs(raw_lines.sparkSession, output_dir).tables.update() as update:
        deliveries.store_delivery(update, lines.validate_lines(raw_lines, feeds), feeds)
    return update


def ingest_folder(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the typed tables from the source files in ``csv_dir`` and return the file ledger."""
    raw_lines = read_feeds(spark, csv_dir, SOURCE_FEEDS)
    return _ingest(
        _require_non_empty(raw_lines, csv_dir), SOURCE_FEEDS, output_dir
    ).read(deliveries.LEDGER)


def ingest_new_files(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Append files added to the feed directories since the last run and return the full file ledger."""
    outputs = Outputs(spark, output_dir)
    run_available_now(ingest_files(read_delivery_stream(spark, csv_dir), outputs))
    return outputs.tables.read(deliveries.LEDGER)


def load_result_folder(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the three serving tables from the result files in ``csv_dir`` and return the load counts."""
    raw_lines = read_feeds(spark, csv_dir, RESULT_FEEDS)
    return deliveries.load_results(
        Outputs(spark, output_dir).tables, _require_non_empty(raw_lines, csv_dir)
    )


def _require_non_empty(raw_lines: DataFrame, csv_dir: str) -> DataFrame:
    """Raise on empty input so that a mistyped path cannot truncate every table."""
    if raw_lines.isEmpty():
        raise FileNotFoundError(f"{csv_dir} holds no files of any feed")
    return raw_lines


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales lines that pass schema validation to a typed table and quarantine the rest."""
    return _ingest(
        Warehouse(spark, data_dir).table("landing_lines"), [SALES], output_dir
    ).read(SALES.name)


def ingest_context_csvs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest weather, promotions and events into separate typed tables and return their union."""
    snapshot = _ingest(
        Warehouse(spark, data_dir).table("landing_lines"), CONTEXT_FEEDS, output_dir
    )
    context_df = union_by_name(
        snapshot.read(feed.name).withColumn("feed", F.lit(feed.name))
        for feed in CONTEXT_FEEDS
    )
    leading_cols = ["line_id", "feed", *SALE_KEY]
    return context_df.select(*leading_cols, *context_df.drop(*leading_cols).columns)


def ingest_by_header(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Parse each file with strict header matching and store the latest valid line per key.

    Reads from ``csv_dir`` if given, otherwise from the ``landing_lines`` table. Returns every data line
    with its status. A file with an invalid header is quarantined in full without blocking other files.
    """
    if csv_dir:
        raw_lines = _require_non_empty(
            read_lines(spark, csv_dir, [feed.name for feed in SOURCE_FEEDS]), csv_dir
        )
    else:
        raw_lines = Warehouse(spark, data_dir).table("landing_lines")
    validated_df = stage(
        lines.validate_lines(
            with_layouts(raw_lines, SOURCE_FEEDS, strict=True), SOURCE_FEEDS
        )
    )
    status_df = stage(lines.with_line_status(validated_df, SOURCE_FEEDS))
    current_df = status_df.filter(F.col("status") == lines.CURRENT)
    with Outputs(spark, output_dir).tables.update() as update:
        tables = {
            feed.name: lines.get_accepted_rows(current_df, feed)
            for feed in SOURCE_FEEDS
        }
        update.replace_all(
            {**tables, deliveries.QUARANTINE: lines.get_rejected_lines(status_df)}
        )
    field_names = dict.fromkeys(
        name for feed in SOURCE_FEEDS for name in feed.fields.names
    )
    field_cols = [
        F.when(F.isnull("reason"), F.col(name)).alias(name) for name in field_names
    ]
    return status_df.select("line_id", "feed", "file_name", "status", *field_cols)


def ingest_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all four feeds and return the rejected lines so that producers can fix their files."""
    with Outputs(spark, output_dir).tables.update() as update:
        deliveries.review_delivery(
            update, Warehouse(spark, data_dir).table("landing_lines"), SOURCE_FEEDS
        )
    return update.read(deliveries.QUARANTINE)


def merge_delivery_into_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming sales into the history table, initialising it from current sales on the first run."""
    warehouse = Warehouse(spark, data_dir)
    store = Outputs(spark, output_dir).tables
    deliveries.start_histories(store, warehouse.current_by_month)
    deliveries.merge_delivery(store, warehouse.table("landing_lines"))
    return deliveries.read_history(store.latest())


def column_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each incoming feed and report type mismatches."""
    return lines.profile_columns(Warehouse(spark, data_dir).table("landing_lines"))


def load_result_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the three serving tables from ``result_lines`` and return the load counts."""
    result_lines = Warehouse(spark, data_dir).table("result_lines")
    return deliveries.load_results(Outputs(spark, output_dir).tables, result_lines)


def coerce_result_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the loader's type coercion (empty, integer, float or text) to every cell in the result files."""
    cells = lines.explode_cells(Warehouse(spark, data_dir).table("result_lines"))
    return cells.withColumn("typed", parse_typed_cell(F.col("cell"))).select(
        "line_id", "field_no", "typed.*"
    )
