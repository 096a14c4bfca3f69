"""Helpers for building small DataFrames, tables and files from inline test data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.schemas import CONTEXT_FEEDS, TABLE_SCHEMAS, Context
from shelfcast.session import create_summary_df


def day(number: int) -> date:
    """Return the date ``number`` days after the start of the holdout, Wednesday 2025-10-01."""
    return date(2025, 10, 1) + timedelta(number)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    return create_summary_df(spark, rows, schema)


def evaluate(
    spark: SparkSession, expression: Column, schema: str, values: Iterable
) -> list:
    """Evaluate a column expression for each value or tuple of values, preserving input order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        result
        for (result,) in create_df(spark, schema, rows).select(expression).collect()
    ]


def _to_arrow_table(table_name: str, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def table(
    spark: SparkSession, table_name: str, records: Iterable[dict] = ()
) -> DataFrame:
    """Create a DataFrame with the named table's schema. Missing fields default to null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def context(spark: SparkSession, **records_by_feed: Iterable[dict]) -> Context:
    """Build a Context of weather, promotions and events, keyed by feed name. Omitted feeds are empty."""
    return Context(
        *(
            table(spark, feed.table, records_by_feed.get(feed.name, ()))
            for feed in CONTEXT_FEEDS
        )
    )


def make_report(
    record_id: int, day_offset: int | None, units: int | None = None, **fields: object
) -> dict:
    """Build a sales report record, defaulting to store ``S`` and product ``P``."""
    sale_date = None if day_offset is None else day(day_offset)
    return (
        dict(
            record_id=record_id,
            sale_date=sale_date,
            store_id="S",
            product_id="P",
            units_sold=units,
        )
        | fields
    )


def make_file_lines(
    feed: str, lines: Iterable[str | None], first_id: int = 1
) -> list[dict]:
    """Build the line records for one landing file, prepending a header line."""
    return [
        dict(
            line_id=first_id + i,
            feed=feed,
            file_name=f"{feed}-{first_id}.csv",
            line_no=i + 1,
            line_text=text,
        )
        for i, text in enumerate(["header", *lines])
    ]


def write_parquet(path: Path, table_name: str, records: Iterable[dict]) -> None:
    """Write records to a single Parquet file with the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, records), path)


def write_tables(output_dir: Path, **records_by_table: Iterable[dict]) -> str:
    """Write all tables and return the output directory. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_parquet(
            output_dir / f"{table_name}.parquet",
            table_name,
            records_by_table.get(table_name, ()),
        )
    return str(output_dir)


def write_lines(path: Path, *lines: str) -> None:
    """Write lines to a UTF-8 text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
