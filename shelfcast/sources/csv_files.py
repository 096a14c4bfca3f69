"""CSV I/O: lossless exports, typed reads, and raw reads that preserve file names and line numbers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.combine import union_by_name
from shelfcast.operators.headers import merge_multiline_records, with_layouts
from shelfcast.schemas import LINES_SCHEMA, Feed, SourceFeed
from shelfcast.scratch import stage
from shelfcast.session import create_empty_df
from shelfcast.sources import files

# RFC 4180 in UTF-8, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the size of exported files.
ROWS_PER_FILE = 2_000_000
# Name prefixes of the hidden files Spark skips on read, and of the part files it writes.
_HIDDEN, _PART = ("_", "."), "part-"
_EXPORT_PATTERN = re.compile(r"export-(\d+)")
_COMPLETE = "_COMPLETE"


def find_feed_path(spark: SparkSession, folder: str, feed_name: str) -> str | None:
    """Return the feed's path, if any: ``<feed_name>.csv``, else the latest export or files in ``<feed_name>/``."""
    path = f"{folder}/{feed_name}"
    if files.exists(spark, f"{path}.csv"):
        return f"{path}.csv"
    if export_path := find_latest_export(spark, path):
        return export_path
    return path if _list_non_export_files(spark, path) else None


def require_feed_path(spark: SparkSession, folder: str, feed: SourceFeed) -> str:
    """Like ``find_feed_path``, but raise ``FileNotFoundError`` if the feed has no files."""
    if path := find_feed_path(spark, folder, feed.name):
        return path
    raise FileNotFoundError(
        f"{folder} has neither {feed.name}.csv nor files in {feed.name}/"
    )


def export_csv(df: DataFrame, folder: str) -> str:
    """Write CSV files with headers to the folder's next ``export-<number>`` and return its path.

    Nulls are written as empty fields and empty strings as two quotes. Once complete, the export supersedes
    earlier ones without deleting them. Raises ``FileExistsError`` if the folder contains unrelated files.
    """
    spark = df.sparkSession
    if unexpected_files := [
        name
        for name in _list_non_export_files(spark, folder)
        if not name.startswith(_PART)
    ]:
        raise FileExistsError(
            f"{folder} holds {unexpected_files[0]}, which is no part of an export"
        )
    path = f"{folder}/export-{max(_list_exports(spark, folder), default=0) + 1:06d}"
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    files.create_text_file(spark, path, _COMPLETE, "")
    return path


def find_latest_export(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the folder's latest completed export, if any."""
    latest_first = reversed(_list_exports(spark, folder).values())
    return next(
        (path for path in latest_first if files.exists(spark, f"{path}/{_COMPLETE}")),
        None,
    )


def list_superseded_exports(spark: SparkSession, folder: str) -> list[str]:
    """List all exports, complete or not, older than the latest completed one, for a retention job to expire."""
    latest_export = find_latest_export(spark, folder)
    paths = list(_list_exports(spark, folder).values())
    return paths[: paths.index(latest_export)] if latest_export else []


def _list_exports(spark: SparkSession, folder: str) -> dict[int, str]:
    matches = filter(
        None, map(_EXPORT_PATTERN.fullmatch, files.list_names(spark, folder))
    )
    return dict(sorted((int(match[1]), f"{folder}/{match[0]}") for match in matches))


def _list_non_export_files(spark: SparkSession, folder: str) -> list[str]:
    names = files.list_names(spark, folder)
    return [
        name
        for name in names
        if not name.startswith(_HIDDEN) and not _EXPORT_PATTERN.fullmatch(name)
    ]


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read an export, or a folder's latest export, with the given schema. File headers must match the schema.

    ``multi_line`` allows line breaks inside quoted fields, but limits parallelism to one task per file.
    """
    # By default Spark also reads quoted empty strings as null; a sentinel that never occurs prevents this.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid4().hex,
        "multiLine": multi_line,
        "enforceSchema": False,
    }
    return (
        spark.read.schema(schema)
        .options(**options)
        .csv(find_latest_export(spark, path) or path)
    )


def read_lines(
    spark: SparkSession,
    folder: str,
    feed_names: Iterable[str],
    multi_line: bool = False,
) -> DataFrame:
    """Read the given feeds as one numbered row per line, skipping feeds that have no files.

    With ``multi_line``, a record that spans several lines takes the number of its first line.
    """
    feed_paths = {
        name: path
        for name in feed_names
        if (path := find_feed_path(spark, folder, name))
    }
    if not feed_paths:
        return create_empty_df(spark, LINES_SCHEMA)
    text_dfs = {
        name: spark.read.text(path, lineSep="\n" if multi_line else None)
        for name, path in feed_paths.items()
    }
    lines_df = add_line_numbers(
        union_by_name(to_raw_lines(df, F.lit(name)) for name, df in text_dfs.items())
    )
    return merge_multiline_records(lines_df) if multi_line else lines_df


def read_feeds(
    spark: SparkSession, folder: str, feeds: Sequence[Feed], multi_line: bool = False
) -> DataFrame:
    """Like ``read_lines``, but add each line's column layout from its file header."""
    return with_layouts(
        read_lines(spark, folder, [feed.name for feed in feeds], multi_line), feeds
    )


def to_raw_lines(text_df: DataFrame, feed_col: Column) -> DataFrame:
    """Select the lines of a batch or streaming text source with their feed, file name and split offset."""
    return text_df.select(
        feed_col.alias("feed"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def add_line_numbers(raw_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Add ``line_no`` and a ``line_id`` ordered by file name and line to unshuffled ``to_raw_lines`` output.

    Each split is numbered by the task that reads it, so a large file never goes through a single task.
    The windows process one row per split. Their result is materialized so Spark can tell whether to broadcast it.
    """
    split_key = F.struct("file_name", "feed", "split_start")
    lines_df = stage(
        raw_df.withColumn("place", F.monotonically_increasing_id())
    ).withColumn("split", split_key)
    split_stats_df = lines_df.groupBy("split").agg(
        F.count("*").alias("size"), F.min("place").alias("first_place")
    )

    def get_offset(start: int, *partition_cols: Column | str) -> Column:
        lines_before = F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy("split")
        ) - F.col("size")
        return lines_before - F.col("first_place") + start

    offsets = {
        "line_no": get_offset(1, "split.file_name", "split.feed"),
        "line_id": get_offset(first_id, F.isnull("split")),
    }
    joined_df = lines_df.join(
        stage(split_stats_df.withColumns(offsets).select("split", *offsets)), "split"
    )
    numbered_df = joined_df.withColumns(
        {name: F.col(name) + F.col("place") for name in offsets}
    )
    return numbered_df.select(
        *[F.col(field.name).cast(field.dataType) for field in LINES_SCHEMA]
    )
