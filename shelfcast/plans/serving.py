"""Batch computation of read API responses: request validation, lookups and schema conformance."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.reorder import DEFAULT_POLICY, ReorderPolicy
from shelfcast.operators import lines, requests
from shelfcast.operators.ranking import get_top_n
from shelfcast.operators.replenishment import find_rule_violations
from shelfcast.operators.requests import DEFAULT_LIMIT, METRICS_LIMIT, PRIORITY_FILTERS
from shelfcast.plans.replenishment import build_published_plan
from shelfcast.schemas import FORECASTS, METRICS, REPLENISHMENT, SERIES, ResultFeed
from shelfcast.sources.deliveries import load_results
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged request's parameters and return the outcome and effective row limit."""
    validated_df = requests.validate_requests(
        Warehouse(spark, data_dir).table("api_requests")
    )
    return validated_df.select("request_id", "endpoint", "verdict", "effective_limit")


def forecast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all forecast requests, applying each request's optional filters and row limit."""
    warehouse = Warehouse(spark, data_dir)
    return requests.build_forecast_responses(
        warehouse.table("api_requests"), warehouse.table("published_forecasts")
    )


def product_forecast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all single-product forecast requests, flagging products that were not found."""
    warehouse = Warehouse(spark, data_dir)
    return requests.build_product_responses(
        warehouse.table("api_requests"), warehouse.table("published_forecasts")
    )


def replenishment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all reorder requests, applying each request's optional priority filter and row limit."""
    warehouse = Warehouse(spark, data_dir)
    return requests.build_reorder_responses(
        warehouse.table("api_requests"), build_published_plan(warehouse)
    )


def replenishment_by_priority(
    spark: SparkSession,
    data_dir: str,
    priorities: Sequence[str] = PRIORITY_FILTERS,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the largest orders per priority and overall. Unknown priorities and limits over 500 are rejected."""
    return requests.get_top_reorders_by_priority(
        build_published_plan(Warehouse(spark, data_dir)), priorities, limit
    )


def serve_loaded_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the result files and summarise responses to all logged requests, excluding schema-invalid records."""
    warehouse = Warehouse(spark, data_dir)
    store = Outputs(spark, output_dir).tables
    load_results(store, warehouse.table("result_lines"))
    snapshot = store.latest()
    results = [snapshot.read(feed.name) for feed in (FORECASTS, METRICS, REPLENISHMENT)]
    return requests.summarize_responses(warehouse.table("api_requests"), *results)


def _read_result_lines(
    spark: SparkSession, data_dir: str, feed: ResultFeed
) -> DataFrame:
    result_lines = Warehouse(spark, data_dir).table_or_empty("result_lines")
    return lines.split_lines(result_lines.filter(F.col("feed") == feed.name))


def _check_conformance(
    spark: SparkSession, data_dir: str, feed: ResultFeed
) -> DataFrame:
    records = lines.conform_to_schema(_read_result_lines(spark, data_dir, feed), feed)
    return records.select("line_id", *feed.response.names, "violations", "is_valid")


def conform_forecast_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform forecast file rows to the response schema and list the fields that fail validation."""
    return _check_conformance(spark, data_dir, FORECASTS)


def conform_replenishment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform replenishment file rows to the response schema and list the fields that fail validation."""
    return _check_conformance(spark, data_dir, REPLENISHMENT)


def replenishment_rule_audit(
    spark: SparkSession, data_dir: str, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find schema-valid replenishment file rows that violate the reorder policy, such as manual edits."""
    records = conform_replenishment_records(spark, data_dir).filter("is_valid")
    return find_rule_violations(records, ["line_id", *SERIES], policy)


def metrics_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 valid metrics file rows in the response schema and log the number of invalid rows."""
    parsed_df = _read_result_lines(spark, data_dir, METRICS)
    valid_df = lines.conform_to_schema(parsed_df, METRICS).filter("is_valid")
    if invalid_count := parsed_df.count() - valid_df.count():
        log.warning(
            "%d lines of the metrics files break the response schema", invalid_count
        )
    return get_top_n(valid_df, ["line_id"], METRICS_LIMIT).select(
        "row_no", *METRICS.response.names
    )
