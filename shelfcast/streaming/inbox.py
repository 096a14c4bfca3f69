"""Streaming sources: a landing folder, or a stored table replayed for a backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.schemas import SOURCE_FEEDS, TABLE_SCHEMAS
from shelfcast.sources.csv_files import to_raw_lines

BATCH_BYTES = 64 << 30


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a landing folder using the declared schema of ``table``.

    Each micro-batch contains whole files totalling up to ``batch_bytes``, regardless of the backlog.
    """
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def read_delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw, unnumbered lines from CSV files that land in ``<folder>/<feed>/``."""
    feed_col = F.element_at(F.split("_metadata.file_path", "/"), -2)
    feed_folders = ",".join(source.name for source in SOURCE_FEEDS)
    reader = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    return to_raw_lines(reader.text(f"{folder}/{{{feed_folders}}}"), feed_col)


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a stored table in place. After a restart, the stream resumes with newly added files."""
    # The file stream source rejects a single file path, but accepts a glob that matches a file or folder.
    return read_parquet_stream(
        spark, f"{data_dir}/{{{table}.parquet}}", table, batch_bytes
    )
