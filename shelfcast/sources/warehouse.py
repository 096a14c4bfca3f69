"""The retail chain's tables in a shared folder, each either a ``<name>.parquet`` or a table in the table store.

A source table maintained in the store by deliveries or a stream takes precedence over its Parquet
table. If neither exists, reads fall back to the typed table written by ``ingest``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.lines import validate_lines, get_latest_accepted_rows
from shelfcast.operators.versions import (
    current_by_month,
    get_current_rows,
    current_sales,
)
from shelfcast.schemas import (
    CONTEXT_FEEDS,
    SALES,
    SOURCE_FEEDS,
    TABLE_SCHEMAS,
    Context,
    SourceFeed,
)
from shelfcast.session import limit_scan_partition_size, create_empty_df
from shelfcast.sources import files
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.store import Snapshot

_FEED_NAME_BY_TABLE = {feed.table: feed.name for feed in SOURCE_FEEDS}


class Warehouse:
    """Reads tables by name with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def stored(self) -> Snapshot:
        """A snapshot of the folder's table store, cached on first access."""
        return Outputs(self.spark, self.data_dir).tables.latest()

    def path(self, name: str) -> str:
        """Return the path of the Parquet table."""
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read all stored rows, including replays and corrected versions."""
        limit_scan_partition_size(self.spark)
        if stored_name := self._stored_name(name):
            return (
                self.stored.read(stored_name)
                .withColumnRenamed("line_id", "record_id")
                .to(TABLE_SCHEMAS[name])
            )
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def state(self, names: Iterable[str]) -> str:
        """Return a digest that changes whenever any of the given tables changes."""
        stored_names = {name: self._stored_name(name) for name in names}
        paths = [
            self.path(name)
            for name, stored_name in stored_names.items()
            if not stored_name
        ]
        folders = [
            self.stored.folders(stored_name)
            for stored_name in stored_names.values()
            if stored_name
        ]
        return sha256(
            repr(
                (folders, paths and files.compute_fingerprint(self.spark, *paths))
            ).encode()
        ).hexdigest()

    def table_or_empty(self, name: str) -> DataFrame:
        """Like ``table``, but return an empty DataFrame if the Parquet table does not exist."""
        if files.exists(self.spark, self.path(name)):
            return self.table(name)
        return create_empty_df(self.spark, TABLE_SCHEMAS[name])

    def sales(self, *columns: str) -> DataFrame:
        """Return the key and given columns of each sale's current version, excluding null dates."""
        return current_sales(self.table(SALES.table), *columns)

    def current(self, feed: SourceFeed) -> DataFrame:
        """Return the current version of each row in a feed, excluding null dates."""
        return get_current_rows(self.table(feed.table), feed.key)

    def current_by_month(self, feed: SourceFeed) -> DataFrame:
        """Return the feed's fields for its ``current`` rows, partitioned for writing by month."""
        return current_by_month(
            self.table(feed.table).select("record_id", *feed.fields.names), feed.key
        )

    def delivered(self, feed: SourceFeed) -> DataFrame:
        """Return one accepted row per key from the latest delivery, which is not yet merged into the feed's table."""
        return get_latest_accepted_rows(
            validate_lines(self.table("landing_lines"), [feed]), feed
        )

    def context(self) -> Context:
        """Read the weather, promotions and events tables as stored."""
        return Context(*(self.table(feed.table) for feed in CONTEXT_FEEDS))

    def _stored_name(self, name: str) -> str | None:
        if self.stored.has(name):
            return name
        feed_name = _FEED_NAME_BY_TABLE.get(name, name)
        return (
            feed_name
            if self.stored.has(feed_name)
            and not files.exists(self.spark, self.path(name))
            else None
        )
