"""The layout of a job's output folder: serving tables in ``tables/``, CSV files in ``csv/<name>/export-<number>/``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast import scratch
from shelfcast.schemas import ResultFeed
from shelfcast.sources import files
from shelfcast.sources.csv_files import export_csv, list_superseded_exports
from shelfcast.sources.store import TableStore

log = logging.getLogger(__name__)


class Outputs:
    """A job's output folder. Defaults to a new folder under the shared scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or scratch.new_folder(spark, "output")
        self.csv_root = f"{self.folder}/csv"
        self.model_dir = f"{self.folder}/model"
        self.tables = TableStore(spark, f"{self.folder}/tables")

    def export(self, name: str, df: DataFrame) -> str:
        """Write the named CSV export, superseding the previous one, and return its path."""
        return export_csv(df, f"{self.csv_root}/{name}")

    def export_result(self, feed: ResultFeed, df: DataFrame) -> str:
        """Export a result in the standard column order, followed by any of the feed's extra fields in ``df``."""
        extra_cols = [name for name in feed.extra_fields if name in df.columns]
        return self.export(feed.name, df.select(*feed.file_fields, *extra_cols))

    def publish(self, feed: ResultFeed, df: DataFrame) -> int:
        """Overwrite a serving table and return the published row count."""
        row_count = self.tables.replace(feed.name, df).count()
        log.info("published %d rows to %s", row_count, feed.name)
        return row_count

    def publish_and_export(self, feed: ResultFeed, df: DataFrame) -> DataFrame:
        """Overwrite the serving table, then export and return the published data."""
        self.publish(feed, df)
        published_df = self.tables.read(feed.name)
        self.export_result(feed, published_df)
        return published_df

    def unused_folders(self) -> list[str]:
        """List superseded table versions and exports, for a retention job to expire."""
        names = files.list_names(self.spark, self.csv_root)
        exports = [
            path
            for name in names
            for path in list_superseded_exports(self.spark, f"{self.csv_root}/{name}")
        ]
        return self.tables.unused_folders() + exports
