"""Deduplicate corrected and replayed records by keeping the row with the highest ``record_id`` per key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfcast.functions.dates import month_key
from shelfcast.functions.numbers import is_finite
from shelfcast.operators.combine import in_skewed_partition, cluster_by_key
from shelfcast.schemas import SALE_KEY, SCORE_KEY, SERIES

# Partition column for tables stored by month.
MONTH_COLUMN = "part_month"
MIN_ROWS_PER_WRITER = 20_000
MAX_ROWS_PER_WRITER = 1_000_000
_CALENDAR_MONTHS = 12 * 9999
_MAX_ID = 2**63 - 1
_TASK = "_task"

MonthSizes = Sequence[tuple[int | None, int]]


def get_current_rows(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] | None = None,
    by_series: bool = False,
) -> DataFrame:
    """Return one row per key, with ``columns`` (default: all) from its highest ``record_id``. Null dates are dropped.

    The aggregation holds one row per key regardless of the number of duplicates. Nulls in the
    latest version are preserved. For ``by_series``, see ``get_latest_versions``.
    """
    return get_latest_versions(
        df.filter(F.col("sale_date").isNotNull()), key, "record_id", columns, by_series
    )


def count_rows_per_month() -> Column:
    """Return an aggregate expression for ``MonthSizes``. It needs no ``groupBy``, so it works with ``observe``.

    Undated rows are counted under null. The sketch can track every possible month, so the counts are exact.
    """
    capacity = F.lit(_CALENDAR_MONTHS)
    return F.call_function("approx_top_k", month_key("sale_date"), capacity, capacity)


def current_by_month(
    df: DataFrame, key: Sequence[str], month_sizes: MonthSizes | None = None
) -> DataFrame:
    """Return ``get_current_rows`` output with ``MONTH_COLUMN``, partitioned so that writing needs no further shuffle.

    Cumulative monthly row counts are divided into equal ranges, one per partition. Large months are
    split across partitions by series, and small months share one. Passing ``month_sizes`` skips the count;
    the sizes only affect partition assignment.
    """
    dated_rows = df.filter(F.isnotnull("sale_date")).withColumn(
        MONTH_COLUMN, month_key("sale_date")
    )
    if month_sizes is None:
        month_sizes = dated_rows.groupBy(MONTH_COLUMN).count().collect()
    sorted_month_sizes = sorted(
        (month, size) for month, size in month_sizes if month is not None
    )
    months, sizes = zip(*sorted_month_sizes or [(0, 1)], strict=True)
    *offsets, total_rows = accumulate(sizes, initial=0)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        parallelism * math.ceil(total_rows / (parallelism * MAX_ROWS_PER_WRITER)),
        math.ceil(total_rows / MIN_ROWS_PER_WRITER),
    )
    month_index = (
        F.array_position(F.lit(list(months)), F.col(MONTH_COLUMN)).cast("int") - 1
    )
    offset, size = (
        F.get(F.lit(list(values)), month_index) for values in (offsets, sizes)
    )
    series_key = [name for name in key if name != "sale_date"]
    partition_id = F.floor(
        (offset + F.pmod(F.xxhash64(*series_key), size)) * num_partitions / total_rows
    ).cast("int")
    partitioned = (
        dated_rows.sortWithinPartitions(F.xxhash64(*series_key))
        .withColumn(_TASK, partition_id)
        .repartitionById(num_partitions, _TASK)
    )
    if has_string_columns(df, df.drop(*key).columns):
        series_window = Window.partitionBy(MONTH_COLUMN, *series_key, _TASK).orderBy(
            "sale_date", F.desc("record_id")
        )
        is_duplicate = (
            F.lag("sale_date").over(series_window).eqNullSafe(F.col("sale_date"))
        )
        deduplicated = partitioned.withColumn("is_repeat", is_duplicate).filter(
            ~F.col("is_repeat")
        )
    else:
        deduplicated = get_latest_versions(
            partitioned, [MONTH_COLUMN, _TASK, *key], "record_id"
        )
    return deduplicated.select(*df.columns, MONTH_COLUMN)


def get_latest_versions(
    df: DataFrame,
    key: Sequence[str],
    version_column: str,
    columns: Sequence[str] | None = None,
    by_series: bool = False,
) -> DataFrame:
    """Return one row per key, with ``columns`` (default: all) from the row with the highest ``version_column``.

    ``by_series`` deduplicates dated rows using the shuffle and sort that a per-series window already requires.
    This sends all versions of a key to one task, so apply ``deduplicate_skewed_series`` first if there may be many.
    """
    columns = (
        [name for name in df.columns if name not in key] if columns is None else columns
    )
    if not columns:
        return df.select(*key).distinct()
    if by_series:
        return _get_latest_versions_by_series(df, key, version_column, columns)
    if not has_string_columns(df, columns):
        return df.groupBy(*key).agg(
            *[F.max_by(name, version_column).alias(name) for name in columns]
        )
    # String values repeat across days, so shuffle by series. This also prepares the output for date-ordered windows.
    series_key = [name for name in key if name != "sale_date"] or key
    clustered = cluster_by_key(
        df.select(*dict.fromkeys([*key, version_column, *columns])), series_key
    )
    latest_values = F.max_by(F.struct(*columns), version_column)
    return (
        clustered.groupBy(*dict.fromkeys([*series_key, *key]))
        .agg(latest_values.alias("newest"))
        .select(*key, "newest.*")
    )


def _get_latest_versions_by_series(
    df: DataFrame, key: Sequence[str], version_column: str, columns: Sequence[str]
) -> DataFrame:
    series_window = Window.partitionBy(
        *[name for name in key if name != "sale_date"]
    ).orderBy("sale_date", version_column)
    is_latest = ~F.lead("sale_date").over(series_window).eqNullSafe(F.col("sale_date"))
    # Match ``max_by`` semantics: a row with a null version yields null values.
    values = [
        F.when(F.isnotnull(version_column), F.col(name)).alias(name) for name in columns
    ]
    return df.withColumn("is_last", is_latest).filter("is_last").select(*key, *values)


def has_string_columns(df: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether any of the columns is a string, which makes Spark use sort-based aggregation."""
    return any(isinstance(df.schema[name].dataType, StringType) for name in columns)


def append_corrections(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Append ``corrections`` (one per key) with the maximum ``record_id``, so they supersede existing versions."""
    return df.unionByName(
        corrections.withColumn("record_id", F.lit(_MAX_ID)), allowMissingColumns=True
    )


def deduplicate_skewed_series(reports: DataFrame) -> DataFrame:
    """Return the dated ``reports``, deduplicating those that a shuffle by series would put in a skewed partition.

    Only duplicates give a series more than one row per day. Numeric columns are reduced map-side, before the shuffle.
    """
    dated_reports = reports.filter(F.isnotnull("sale_date"))
    is_skewed = in_skewed_partition(dated_reports, SERIES)
    return dated_reports.filter(~is_skewed).unionByName(
        get_current_rows(dated_reports.filter(is_skewed), SALE_KEY)
    )


def current_sales(
    reports: DataFrame, *columns: str, by_series: bool = False
) -> DataFrame:
    """Return the key and the given columns of the latest report for each day, store and product."""
    return get_current_rows(reports, SALE_KEY, columns, by_series)


def current_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Return each model's latest predictions, with the given columns.

    If the latest prediction is null or non-finite, the key is dropped without falling back to an earlier version.
    """
    return get_current_rows(scores, SCORE_KEY, [*columns, "prediction"]).filter(
        is_finite(F.col("prediction"))
    )
