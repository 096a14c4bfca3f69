"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.scratch import stage

MAX_BROADCAST_VALUES = 2_000_000
MAX_STRATA = 1_000


def unique_column_name(rows: DataFrame) -> str:
    """Return a name that is neither a column name in ``rows`` nor a prefix of one."""
    candidates = (f"_spare{index}_" for index in count())
    return next(
        name
        for name in candidates
        if not any(column.lower().startswith(name) for column in rows.columns)
    )


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame of IDs and numbers, adding a broadcast hint if it fits ``MAX_BROADCAST_VALUES``."""
    staged_df = stage(rows)
    return (
        F.broadcast(staged_df)
        if staged_df.count() * len(rows.columns) <= MAX_BROADCAST_VALUES
        else staged_df
    )


def semi_join_ids(
    docs: DataFrame, ids: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Keep rows whose ``join_key`` (default ``doc_id``) is in ``ids.doc_id``. Small ID sets are broadcast to avoid a shuffle."""
    return _join_on_ids(docs, ids, join_key, "left_semi")


def anti_join_ids(
    docs: DataFrame, ids: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Keep rows with no match in ``ids``, the complement of ``semi_join_ids``."""
    return _join_on_ids(docs, ids, join_key, "left_anti")


def _join_on_ids(
    docs: DataFrame, ids: DataFrame, join_key: Column | None, how: str
) -> DataFrame:
    lookup_col = unique_column_name(docs)
    lookup_df = broadcast_if_small(
        ids.select(F.col("doc_id").alias(lookup_col)).distinct()
    )
    return docs.join(
        lookup_df,
        (F.col("doc_id") if join_key is None else join_key) == F.col(lookup_col),
        how,
    )


def bounded_sample(
    rows: DataFrame, max_rows: int, stratum_col: str | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` distinct training rows, adding a pseudorandom sort key ``draw``.

    Each value of ``stratum_col``, which must be non-null, gets an equal share of the sample, or all of
    its rows if it has fewer. Sampling uses a content hash, so it is unaffected by partitioning and
    retries, and duplicate rows count once.
    """
    stratum = F.col(stratum_col) if stratum_col else F.lit("")
    row_hash = F.xxhash64(*rows.columns)
    distinct_count = F.least(F.count("*"), F.approx_count_distinct(row_hash))
    stratum_sizes = (
        rows.groupBy(stratum.alias("stratum"))
        .agg(distinct_count)
        .limit(MAX_STRATA + 1)
        .collect()
    )
    if len(stratum_sizes) > MAX_STRATA:
        raise ValueError(f"{stratum_col} has more than {MAX_STRATA} values")
    if not stratum_sizes:
        return rows.withColumn("draw", F.lit(0.0))
    stratum_size = F.create_map(
        *[F.lit(value) for entry in stratum_sizes for value in entry]
    )[stratum]
    uniform = F.shiftrightunsigned(row_hash, 11) / float(1 << 53)
    sampled_df = rows.withColumn("draw", uniform * stratum_size).filter(
        F.col("draw") < max_rows / len(stratum_sizes)
    )
    return sampled_df.distinct().orderBy("draw").limit(max_rows)


def excerpt(length: Column | int) -> Column:
    """Return up to ``length`` characters of the ``text`` column, starting at an offset derived from its hash."""
    n_offsets = F.greatest(F.length("text") - length + 1, F.lit(1))
    return F.substr(
        text_or_empty(), F.pmod(F.hash("text"), n_offsets) + 1, F.lit(length)
    )
