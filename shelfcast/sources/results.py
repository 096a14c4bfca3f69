"""Read a result from its serving table, with a fallback to CSV files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.conditions import any_null
from shelfcast.operators.lines import (
    conform_to_schema,
    expected_cell_count,
    split_lines,
)
from shelfcast.schemas import BIGINT, BOOLEAN, ResultFeed, struct
from shelfcast.session import create_empty_df
from shelfcast.sources.csv_files import find_feed_path, read_feeds
from shelfcast.sources.store import Snapshot

PRIMARY = "primary"
FILES = "files"
NOTHING = "nothing"


class FallbackRule(NamedTuple):
    """Controls when a reader falls back to CSV files, and whether missing files are an error."""

    accepts_empty_table: bool
    requires_files: bool


API_RULE = FallbackRule(accepts_empty_table=True, requires_files=False)
DASHBOARD_RULE = FallbackRule(accepts_empty_table=False, requires_files=True)


class ServedResult(NamedTuple):
    """A result's records and their ``source``: ``primary``, ``files`` or ``nothing``.

    ``records`` contains the response fields, ``is_valid`` and, if the source is ordered, ``doc_id``.
    """

    records: DataFrame
    source: str

    @property
    def rows(self) -> DataFrame:
        """All records, valid or not, in the response schema."""
        return self.records.drop("is_valid", "doc_id")


def choose_source(
    feed: ResultFeed, snapshot: Snapshot, csv_root: str, rule: FallbackRule = API_RULE
) -> str:
    """Choose a source based on the available data. Raises ``FileNotFoundError`` if required files are missing."""
    if snapshot.has(feed.name) and (
        rule.accepts_empty_table or not snapshot.read(feed.name).isEmpty()
    ):
        return PRIMARY
    if find_feed_path(snapshot.spark, csv_root, feed.name):
        return FILES
    if rule.requires_files:
        raise FileNotFoundError(
            f"{feed.name} has no rows in {snapshot.root} and no files in {csv_root}"
        )
    return NOTHING


def read_result(
    feed: ResultFeed, snapshot: Snapshot, csv_root: str, rule: FallbackRule = API_RULE
) -> ServedResult:
    """Read a result from the source ``choose_source`` selects, skipping CSV lines with the wrong field count."""
    source = choose_source(feed, snapshot, csv_root, rule)
    if source == PRIMARY:
        df = snapshot.read(feed.name)
    elif source == FILES:
        lines_df = split_lines(read_feeds(snapshot.spark, csv_root, [feed]))
        df = conform_to_schema(
            lines_df.filter(
                F.array_size("cells") == expected_cell_count(lines_df, [feed])
            ),
            feed,
        )
    else:
        df = create_empty_df(snapshot.spark, feed.response)
    is_valid = (
        F.col("is_valid") if "is_valid" in df.columns else ~any_null(feed.required)
    )
    metadata_schema = (
        struct(is_valid=BOOLEAN, doc_id=BIGINT)
        if "line_id" in df.columns
        else struct(is_valid=BOOLEAN)
    )
    records_df = df.withColumn("is_valid", is_valid).withColumnRenamed(
        "line_id", "doc_id"
    )
    return ServedResult(
        records_df.to(StructType([*feed.response, *metadata_schema])), source
    )
