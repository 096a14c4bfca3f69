"""Shards balanced by byte size, whose count or capacities can be changed with minimal data movement.

A shard is a set of Parquet files, and a file is a set of blocks: rows bucketed by text hash. Each
version of a sharded folder has a manifest with one row per file and block. Resharding plans the
transfers from the manifest, rewrites only the files that lose a block, and reuses the others.
Nothing is deleted, so readers of older versions are unaffected.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.frames import broadcast_if_small, unique_column_name, text_bytes
from shelfcast.llm.transfers import assign_blocks_to_shards
from shelfcast.scratch import stage
from shelfcast.session import create_empty_df
from shelfcast.sources import files

ROW_BYTES = 8
MANIFEST_SCHEMA = "file string, shard int, block long, bytes long, rows long"
# Written last, so it also serves as the version's commit marker.
SCHEMA_FILE = "schema.json"


@dataclass(frozen=True)
class ShardLayout:
    """Shard sizing. Files hold up to about ``file_bytes`` of text; more files and blocks allow finer rebalancing."""

    file_bytes: int = 512 << 20
    min_files_per_shard: int = 8
    min_blocks_per_shard: int = 1_024


@dataclass(frozen=True)
class ReshardingStats:
    """Data movement metrics for a resharding operation."""

    total_bytes: int
    moved_bytes: int
    rewritten_files: int


def row_size() -> Column:
    """Return the row size in bytes: the UTF-8 length of the text (0 if null) plus 8 for the id."""
    return F.length(text_bytes()).cast("long") + ROW_BYTES


class ShardedFolder:
    """A versioned folder of sharded documents. Supports one writer at a time.

    All rows are preserved, including nulls and duplicates. All columns are too, except that ``size``, ``block``,
    ``shard`` and ``slot`` are overwritten. Identical texts are co-located in one shard unless together they
    exceed a file or half a shard; then they are salted by ``doc_id``, and per row if one id is still too large.
    A text is never split, regardless of length, and empty input produces shards with no files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def write(
        self, docs: DataFrame, n_shards: int, layout: ShardLayout = ShardLayout()
    ) -> None:
        """Write ``docs`` as a new version, hash-partitioned by text into ``n_shards`` shards."""
        if n_shards < 1:
            raise ValueError("there must be a shard at least")
        hashed = docs.withColumns(
            {"size": row_size(), "block": F.xxhash64(text_bytes())}
        )
        group_sizes = stage(_group_bytes(hashed))
        shard_bytes = (group_sizes.agg(F.sum("bytes")).first()[0] or 0) // n_shards
        salted = _split_oversized_groups(
            hashed, group_sizes, min(layout.file_bytes, shard_bytes / 2)
        )

        files_per_shard = max(
            layout.min_files_per_shard, -(-shard_bytes // layout.file_bytes)
        )
        blocks_per_file = -(-layout.min_blocks_per_shard // files_per_shard)
        block_id = F.pmod("block", F.lit(n_shards * files_per_shard * blocks_per_file))
        file_id = F.floor(F.col("block") / blocks_per_file).cast("int")
        partitioned = salted.withColumn("block", block_id).repartitionById(
            n_shards * files_per_shard, file_id
        )
        self._commit(
            partitioned.withColumn(
                "shard", F.floor(file_id / files_per_shard).cast("int")
            )
        )

    def reshard(
        self,
        capacities: int | Sequence[int],
        cost: Sequence[Sequence[int]] | None = None,
    ) -> ReshardingStats:
        """Reshard to the given capacities in bytes or, given an integer, to that many equally sized shards.

        ``cost[a][b]`` is the cost of moving a byte from shard ``a`` to ``b``, e.g. based on their locations.
        Planning uses one row per block, so it scales with the number of files and shards.
        """
        manifest = self.manifest()
        blocks = manifest.groupBy("block", "shard").agg(
            F.sum("bytes").alias("bytes"), F.min("file").alias("file")
        )
        table = blocks.toArrow().sort_by(
            [("file", "ascending"), ("block", "ascending")]
        )
        block_ids, source_shards, sizes = (
            table[name].to_numpy().astype(np.int64)
            for name in ("block", "shard", "bytes")
        )
        if isinstance(capacities, int):
            capacities = [-(-sizes.sum() // capacities) for _ in range(capacities)]
        padded = np.pad(
            np.array(capacities, np.int64),
            (0, max(0, source_shards.max(initial=0) + 1 - len(capacities))),
        )
        target_shards = assign_blocks_to_shards(
            source_shards, sizes, padded, None if cost is None else np.array(cost)
        )
        is_moved = target_shards != source_shards
        if not is_moved.any():
            return ReshardingStats(int(sizes.sum()), 0, 0)

        moves = broadcast_if_small(
            self.spark.createDataFrame(
                pa.table(
                    {"block": block_ids[is_moved], "target": target_shards[is_moved]}
                )
            )
        )
        affected_files = (
            manifest.join(moves, "block", "left_semi").select("file").distinct()
        )
        affected_entries = stage(manifest.join(affected_files, "file", "left_semi"))
        df = self._read_files(affected_entries).drop("slot")
        target_col = unique_column_name(df)
        with_targets = df.join(moves.toDF("block", target_col), "block", "left")
        resharded = with_targets.withColumn(
            "shard", F.coalesce(F.col(target_col).cast("int"), "shard")
        ).drop(target_col)
        self._commit(resharded, kept=manifest.join(affected_files, "file", "left_anti"))
        return ReshardingStats(
            int(sizes.sum()), int(sizes[is_moved].sum()), affected_files.count()
        )

    def manifest(self) -> DataFrame:
        """Read the current manifest: ``file``, ``shard``, ``block``, ``bytes`` and ``rows`` per file and block."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self._current()}/manifest"
        )

    def read(self) -> DataFrame:
        """Read all current rows with their ``size``, ``shard`` and ``slot`` (zero-based index within the shard)."""
        return self._read_files(self.manifest()).drop("block")

    def _read_files(self, entries: DataFrame) -> DataFrame:
        """Read the files in the manifest ``entries``. Slots come from per-file row counts to avoid shuffling rows."""
        schema = StructType.fromJson(
            json.loads(files.read_text(self.spark, f"{self._current()}/{SCHEMA_FILE}"))
        )
        row_counts = entries.groupBy("shard", "file").agg(F.sum("rows").alias("rows"))
        row_offset = F.sum("rows").over(
            Window.partitionBy("shard").orderBy("file")
        ) - F.col("rows")
        file_offsets = broadcast_if_small(
            row_counts.select("file", "shard", row_offset.alias("slot"))
        )
        paths = [
            f"{self.folder}/{row.file}" for row in file_offsets.select("file").collect()
        ]
        if not paths:
            return create_empty_df(
                self.spark, schema.add("shard", "integer").add("slot", "long")
            )
        df = self.spark.read.schema(schema).parquet(*paths)
        file_col = f"{unique_column_name(df)}file"
        index_col = f"{unique_column_name(df)}place"
        with_metadata = df.withColumns(
            {
                file_col: _relative_file_path(df),
                index_col: df.metadataColumn("_metadata").row_index,
            }
        )
        with_offsets = with_metadata.join(
            file_offsets.withColumnRenamed("file", file_col), file_col
        )
        return with_offsets.withColumn("slot", F.col("slot") + F.col(index_col)).drop(
            file_col, index_col
        )

    def _versions(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.folder)
            if name.startswith("version-")
        ]

    def _current(self) -> str:
        for name in reversed(self._versions()):
            if files.exists(self.spark, f"{self.folder}/{name}/{SCHEMA_FILE}"):
                return f"{self.folder}/{name}"
        raise FileNotFoundError(f"{self.folder} holds no complete version")

    def _commit(self, df: DataFrame, kept: DataFrame | None = None) -> None:
        """Write ``df`` as the next version, partitioned by shard, carrying over the ``kept`` manifest entries."""
        next_version = (
            max(
                (int(name.removeprefix("version-")) for name in self._versions()),
                default=0,
            )
            + 1
        )
        version_dir = f"{self.folder}/version-{next_version:06d}"
        df = df.drop("slot")
        df.write.partitionBy("shard").parquet(f"{version_dir}/data", compression="zstd")
        written = self.spark.read.schema("size long, block long, shard int").parquet(
            f"{version_dir}/data"
        )
        per_block = written.groupBy(
            _relative_file_path(written).alias("file"), "shard", "block"
        )
        entries = per_block.agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")
        )
        (entries if kept is None else entries.unionByName(kept)).write.parquet(
            f"{version_dir}/manifest"
        )
        files.create_text_file(
            self.spark, version_dir, SCHEMA_FILE, df.drop("shard").schema.json()
        )


def _group_bytes(df: DataFrame) -> DataFrame:
    return df.groupBy("block").agg(F.sum("size").alias("bytes"))


def _split_oversized_groups(
    df: DataFrame, group_sizes: DataFrame, max_bytes: float
) -> DataFrame:
    """Salt the ``block`` hash of groups over ``max_bytes`` with ``doc_id``, then with a row id if still too large."""

    def build_oversized_filter(sizes: DataFrame) -> Column | None:
        # Safe to collect: the count is bounded by the number of files or twice the number of shards.
        oversized_blocks = [
            row.block for row in sizes.filter(F.col("bytes") > max_bytes).collect()
        ]
        return F.col("block").isin(oversized_blocks) if oversized_blocks else None

    if (is_skewed_text := build_oversized_filter(group_sizes)) is None:
        return df
    salted_by_id = df.withColumn(
        "block",
        F.when(is_skewed_text, F.xxhash64("doc_id", "block")).otherwise(F.col("block")),
    )
    if (is_skewed_id := build_oversized_filter(_group_bytes(salted_by_id))) is None:
        return salted_by_id
    # Materialise the non-deterministic salts before shuffling on them, so a retried task cannot produce different ones.
    salted_by_row = stage(
        salted_by_id.filter(is_skewed_id).withColumn(
            "block", F.xxhash64(F.monotonically_increasing_id(), "block")
        )
    )
    return salted_by_id.filter(~is_skewed_id).union(salted_by_row)


def _relative_file_path(df: DataFrame) -> Column:
    """Return each row's file path relative to the sharded folder: ``<version>/data/<shard>/<name>``."""
    return F.substring_index(df.metadataColumn("_metadata").file_path, "/", -4)
