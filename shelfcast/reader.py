"""Queries over a job's output directory for APIs and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import requests
from shelfcast.operators.combine import union_by_name
from shelfcast.operators.requests import ANY_PRIORITY, DEFAULT_LIMIT, METRICS_LIMIT
from shelfcast.operators.summaries import compute_demand_by_category
from shelfcast.schemas import (
    FORECASTS,
    METRICS,
    REPLENISHMENT,
    RESULT_FEEDS,
    ResultFeed,
)
from shelfcast.session import create_summary_df
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.results import API_RULE, FallbackRule, choose_source, read_result


class ResultReader:
    """Read results from a snapshot of the serving tables taken at construction, falling back to the CSV files.

    All table reads therefore come from the same run. Create a new reader to see a later run.
    Records that violate their response schema are excluded. Out-of-range parameters raise ``ValueError``.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, rule: FallbackRule = API_RULE
    ) -> None:
        outputs = Outputs(spark, output_dir)
        self._tables = outputs.tables.latest()
        self._csv_root = outputs.csv_root
        self._rule = rule

    def rows(self, feed: ResultFeed) -> DataFrame:
        """Return all valid records of a result feed in its response schema."""
        return self._valid(feed).select(*feed.response.names)

    def figures(self, feed: ResultFeed, measure_col: str) -> DataFrame:
        """Return records with a non-null ``measure_col``. They count towards totals even if other fields are missing."""
        return self._records(feed).filter(F.isnotnull(measure_col)).drop("is_valid")

    def withheld(self) -> DataFrame:
        """Count the records excluded from each result feed for violating its response schema."""
        invalid_count = F.count_if(~F.col("is_valid")).alias("withheld_rows")
        return union_by_name(
            self._records(feed).agg(F.lit(feed.name).alias("result"), invalid_count)
            for feed in RESULT_FEEDS
        )

    def status(self) -> DataFrame:
        """Return the source of each result feed: the primary table, the CSV files, or none."""
        sources = [
            (feed.name, choose_source(feed, self._tables, self._csv_root, self._rule))
            for feed in RESULT_FEEDS
        ]
        return create_summary_df(
            self._tables.spark, sources, "result string, served_from string"
        )

    def metrics(self) -> DataFrame:
        """Return up to 20 rows of model metrics, ordered by ascending RMSE."""
        metrics_df = self.rows(METRICS)
        return metrics_df.orderBy(
            metrics_df["rmse"].asc_nulls_last(), *metrics_df.columns
        ).limit(METRICS_LIMIT)

    def forecasts(
        self,
        store_id: str | None = None,
        product_id: str | None = None,
        category: str | None = None,
        limit: int = DEFAULT_LIMIT,
    ) -> DataFrame:
        """Return the first ``limit`` forecasts that match all given filters."""
        return requests.find_forecasts(
            self._valid(FORECASTS), store_id, product_id, category, limit
        )

    def product_forecasts(
        self, product_id: str, limit: int = DEFAULT_LIMIT
    ) -> DataFrame:
        """Return the first ``limit`` forecasts for a product.

        Raises ``LookupError`` if the product has no forecasts.
        """
        return requests.find_product_forecasts(
            self._valid(FORECASTS), product_id, limit
        )

    def replenishment(
        self, priority: str = ANY_PRIORITY, limit: int = DEFAULT_LIMIT
    ) -> DataFrame:
        """Return the largest orders, optionally filtered by priority."""
        return requests.find_reorders(self.rows(REPLENISHMENT), priority, limit)

    def demand_summary(self) -> DataFrame:
        """Return total forecast units per category, largest first."""
        return compute_demand_by_category(self.figures(FORECASTS, "predicted_units"))

    def _records(self, feed: ResultFeed) -> DataFrame:
        return read_result(feed, self._tables, self._csv_root, self._rule).records

    def _valid(self, feed: ResultFeed) -> DataFrame:
        return self._records(feed).filter("is_valid")
