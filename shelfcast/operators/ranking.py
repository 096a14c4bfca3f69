"""Row numbering and top-N selection that avoid moving a whole table or skewed group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.scratch import stage

PIECE, PLACE = "_piece", "_place"
_GROUP, _SALT = "_group", "_salt"
SALT_BUCKETS = 256

SortOrder = Sequence[Column | str]


def add_row_numbers(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    within: Sequence[str] = (),
    start: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Add consecutive bigint row numbers per ``within`` group. ``order_by`` must define a total order.

    A ``row_number`` window would sort each group in a single task. Range partitioning instead splits
    the sorted rows into even chunks regardless of group size, and each task numbers its own chunk.
    If ``tasks`` is not set, Spark sizes the chunks by their compressed bytes.
    """
    sort_keys = [*within, *order_by]
    partitioned = (
        df.repartitionByRange(tasks, *sort_keys)
        if tasks
        else df.repartitionByRange(*sort_keys)
    )
    chunks = partitioned.sortWithinPartitions(*sort_keys).withColumns(
        {PIECE: F.spark_partition_id(), PLACE: F.monotonically_increasing_id()}
    )
    # Range boundaries are sampled, so materialize the chunks before reading them twice.
    return add_row_numbers_from_chunks(
        stage(chunks), within, output_col, start, one_per_partition=not within
    )


def add_row_numbers_from_chunks(
    df: DataFrame,
    within: Sequence[str],
    output_col: str,
    start: int = 1,
    one_per_partition: bool = False,
) -> DataFrame:
    """Convert consecutive positions (``PLACE``) within ordered chunks (``PIECE``) to row numbers per group.

    The only window runs over one row per group and chunk. With ``one_per_partition``, the number
    of shuffle partitions bounds that row count, so the offsets are broadcast.
    """
    grouped = df.withColumn(_GROUP, F.struct(*within) if within else F.isnull(PIECE))
    chunk_sizes = grouped.groupBy(_GROUP, PIECE).agg(
        F.count("*").alias("size"), F.min(PLACE).alias("first_place")
    )
    rows_before = F.sum("size").over(Window.partitionBy(_GROUP).orderBy(PIECE)) - F.col(
        "size"
    )
    offsets = chunk_sizes.select(
        _GROUP, PIECE, (rows_before - F.col("first_place") + start).alias(output_col)
    )
    if one_per_partition:
        offsets = F.broadcast(offsets)
    numbered = grouped.join(offsets, [_GROUP, PIECE]).withColumn(
        output_col, F.col(output_col) + F.col(PLACE)
    )
    return numbered.drop(_GROUP, PIECE, PLACE)


def get_top_n(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in sort order, with a 1-based ``row_no``. Each task keeps only its local top N."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("row_no", F.row_number().over(Window.orderBy(*order_by)))
    )


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group in sort order, with a 1-based ``row_no``.

    The limit is first applied within salted buckets, so the final task for a group receives at most
    ``SALT_BUCKETS * limit`` of its rows. The salt is constant within an input task, which lets
    Spark apply the limit before the shuffle as well.
    """

    def limit_per_partition(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_no = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("row_no", row_no).filter(F.col("row_no") <= limit)

    # Including the group columns in the hash leaves the buckets unchanged and lets the sort compare numbers first.
    salted = df.withColumn(
        _SALT,
        F.xxhash64(*group_cols, F.pmod(F.spark_partition_id(), F.lit(SALT_BUCKETS))),
    )
    return limit_per_partition(
        limit_per_partition(salted, _SALT, *group_cols).drop(_SALT, "row_no"),
        *group_cols,
    )
