"""Join and union helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import is_broadcast_enabled, get_shuffle_partitions

MAX_SIFTING_KEYS = 200_000
MIN_CROWDED_ROWS = 100_000
_KEY_HASH = "_key_hash"


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table that is unique on ``key_cols``.

    No broadcast is forced: Spark chooses one when the lookup table is below its size threshold.
    Above it, adaptive query execution splits a hot key's partition across tasks, but only if both
    sides come directly from a shuffle. A deduplicated table is already partitioned by its key, which
    would prevent that, so a hash of the key is added to the join keys to force a separate shuffle
    on each side.
    """
    key_hash = F.xxhash64(*key_cols)
    joined_df = fact_df.withColumn(_KEY_HASH, key_hash).join(
        lookup_df.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *key_cols], how
    )
    lookup_cols = [
        name
        for name in joined_df.columns
        if name != _KEY_HASH and name not in fact_df.columns
    ]
    return joined_df.select(*fact_df.columns, *lookup_cols)


def cluster_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``key_cols``, sorting first so rows with the same key are adjacent in the shuffle.

    Shuffle data is compressed in small blocks, so values shared by a key's rows are transferred roughly once.
    """
    return df.sortWithinPartitions(F.xxhash64(*key_cols)).repartition(*key_cols)


def in_skewed_partition(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Flag rows that a shuffle by ``key_cols`` would send to a large partition over twice the average size.

    Triggers a scan of the key columns to compute the partition sizes.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = F.pmod(F.hash(*key_cols), F.lit(num_partitions))
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    skew_threshold = max(
        2 * sum(partition_sizes.values()) / num_partitions, MIN_CROWDED_ROWS
    )
    return partition_id.isin(
        [idx for idx, size in partition_sizes.items() if size > skew_threshold]
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the materialized ``keys_df`` if it can be broadcast; otherwise return ``df`` unchanged.

    For a small update, this keeps most rows out of a later shuffle. Callers must still join on the keys.
    """
    if is_broadcast_enabled(df.sparkSession) and keys_df.count() <= MAX_SIFTING_KEYS:
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    return df


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    change_type_col: str | None = None,
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing matched rows in full and inserting the rest.

    Both must be unique on the key. If given, ``change_type_col`` labels rows ``kept``, ``updated`` or ``inserted``.
    """
    value_cols = [name for name in updates_df.columns if name not in key_cols]
    joined_df = target_df.select(*key_cols, F.struct(*value_cols).alias("old")).join(
        updates_df.select(*key_cols, F.struct(*value_cols).alias("new")),
        list(key_cols),
        "full",
    )
    merged_df = joined_df.withColumns(
        {name: F.coalesce("new", "old")[name] for name in value_cols}
    )
    change_type = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
    )
    return merged_df.select(
        *updates_df.columns,
        *([change_type.alias(change_type_col)] if change_type_col else []),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
