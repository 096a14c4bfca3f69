"""Approximate maximum inner product search (MIPS) using random projection forests.

Vectors are hash-partitioned into shards of bounded size, each indexed by its own forest. Each task
searches one shard for one block of queries. A query traverses all trees using a single priority queue,
candidates in the visited leaves are scored exactly, and the top results of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from heapq import heappop, heappush
from io import BytesIO
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import broadcast_if_small

CALIBRATION_QUERIES = 64
MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestSettings:
    """Index settings. A shard holds about ``shard_values`` scalars, and a leaf one to two times ``leaf_rows`` rows."""

    trees: int = 64
    leaf_rows: int = 32
    shard_values: int = 1 << 20
    seed: int = 42


@dataclass(frozen=True)
class Forest:
    """Balanced random projection trees with one direction per level and median splits.

    Node ``n`` has children ``2n`` and ``2n + 1``. Vectors are augmented with an extra component that
    equalises their norms, which reduces maximum inner product search to nearest neighbour search.
    """

    ids: np.ndarray
    vectors: np.ndarray
    directions: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
    ) -> Forest:
        """Build a forest from rows sorted by id. Some rows are repeated to pad all leaves to the same size."""
        points = vectors / np.abs(vectors).max()
        sq_norms = np.square(points).sum(axis=1)
        points = np.column_stack(
            [points, np.sqrt(sq_norms.max() - sq_norms)]
        ) / np.sqrt(sq_norms.max())
        depth = max(1, len(ids) // settings.leaf_rows).bit_length() - 1
        rng = np.random.default_rng(settings.seed)
        directions = rng.normal(size=(settings.trees, depth, points.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        thresholds = np.zeros((settings.trees, 1 << depth))
        leaves = []
        for tree in range(settings.trees):
            nodes = np.sort(
                np.arange(len(ids) + -len(ids) % (1 << depth), dtype=np.int32)
                % len(ids)
            )[None]
            for projections in directions[tree] @ points.T:
                nodes = np.take_along_axis(
                    nodes, np.argsort(projections[nodes], axis=1, kind="stable"), axis=1
                )
                half = nodes.shape[1] // 2
                thresholds[tree, len(nodes) : 2 * len(nodes)] = projections[
                    nodes[:, half - 1 : half + 1]
                ].mean(axis=1)
                nodes = nodes.reshape(-1, half)
            leaves.append(nodes)
        return cls(ids, vectors, directions, thresholds, np.concatenate(leaves))

    def to_bytes(self) -> bytes:
        """Serialise the forest, downcasting vectors and leaves where this is lossless."""
        with np.errstate(over="ignore"):
            vectors_f32 = self.vectors.astype(np.float32)
        vectors = (
            vectors_f32 if np.array_equal(vectors_f32, self.vectors) else self.vectors
        )
        compact = replace(
            self,
            vectors=vectors,
            leaves=self.leaves.astype(np.min_scalar_type(len(self.ids))),
        )
        buffer = BytesIO()
        np.savez(buffer, **vars(compact))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Forest:
        compact = cls(**np.load(BytesIO(data)))
        return replace(compact, vectors=compact.vectors.astype(float))

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees best-first, by the query's total distance to the splits crossed."""
        scaled = query / np.abs(query).max()
        projections = (
            self.directions[:, :, :-1] @ (scaled / np.linalg.norm(scaled))
        ).tolist()
        thresholds = memoryview(self.thresholds)
        leaves_per_tree = self.thresholds.shape[1]
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            distance, tree, node = heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - thresholds[tree, node]
                node = 2 * node + (margin > 0)
                heappush(queue, (distance + abs(margin), tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node

    def rerank(
        self, rows: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and their exact scores, excluding the query's id. ``rows`` must be ascending."""
        rows = rows[self.ids[rows] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so equal vectors get identical scores.
        scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
        if len(rows) > k:
            top_k_mask = scores >= np.partition(scores, -k)[-k]
            rows = rows[top_k_mask]
            scores = scores[top_k_mask]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]

    def search(
        self, query_id: int, query: np.ndarray, k: int, n_leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerank candidates from the first ``n_leaves`` leaves, visiting more if fewer than ``k`` are found."""
        leaf_iter = self.walk(query)
        is_candidate = np.zeros(len(self.ids), bool)
        while leaf_batch := list(islice(leaf_iter, n_leaves)):
            is_candidate[self.leaves[leaf_batch]] = True
            if np.count_nonzero(is_candidate & (self.ids != query_id)) >= k:
                break
        return self.rerank(np.flatnonzero(is_candidate), query_id, query, k)

    def leaves_for_recall(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> int:
        """Return the number of leaves these queries must visit to reach ``recall`` relative to brute force."""
        steps_needed = []
        for query_id, query in zip(query_ids, queries):
            missing = set(
                self.rerank(np.arange(len(self.ids)), query_id, query, k)[0].tolist()
            )
            for step, leaf in enumerate(self.walk(query), start=1):
                found = missing.intersection(self.leaves[leaf].tolist())
                steps_needed += [step] * len(found)
                missing -= found
                if not missing:
                    break
        return max(
            len(self.thresholds),
            int(np.quantile(steps_needed or [0], recall, method="higher")),
        )


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and its dimension ``dims`` for valid vectors, deduplicated by id.

    Drops rows with a null id and vectors that are null, empty, all zero, or contain a null or
    non-finite component. For duplicate ids, the lexicographically greatest vector is kept. Other
    columns are ignored, and empty input results in an empty index or no matches.
    """
    vectors = df.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return (
        valid.groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dims", F.size("embedding"))
    )


def build_index(
    df: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Index the result of ``get_valid_vectors``, returning ``dims``, ``shard`` and a serialised ``forest`` per shard."""

    def index_shard(shard: pa.Table) -> pa.Table:
        forest = Forest.grow(*_as_arrays(shard), settings)
        return (
            shard.select(["dims", "shard"])
            .slice(0, 1)
            .append_column("forest", [[forest.to_bytes()]])
        )

    shard_counts = _parts(df, F.sum(F.size("embedding")) / settings.shard_values)
    sharded = (
        get_valid_vectors(df)
        .join(shard_counts, "dims")
        .withColumn("shard", F.pmod(F.xxhash64("vec_id"), "parts"))
    )
    return sharded.groupBy("dims", "shard").applyInArrow(
        index_shard, "dims int, shard long, forest binary"
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    block_queries: int = 8_192,
) -> DataFrame:
    """Return each query's approximate top ``k`` matches as ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    ``index`` is a persisted result of ``build_index``, and ``queries`` are filtered by ``get_valid_vectors``.
    Each query searches vectors of the same dimension, excluding its own id, and returns all of them if
    there are fewer than ``k``. Ties are broken by the smaller id. Each task calibrates the number of leaves
    needed for ``recall`` against brute force on up to ``CALIBRATION_QUERIES`` of its queries, so harder
    datasets get a longer search.
    """

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        forest, (query_ids, vectors) = Forest.from_bytes(
            shard["forest"][0].as_py()
        ), _as_arrays(block)
        sample = slice(None, None, -(-len(block) // CALIBRATION_QUERIES))
        n_leaves = forest.leaves_for_recall(
            query_ids[sample], vectors[sample], k, recall
        )
        rows, scores = zip(
            *(forest.search(*query, k, n_leaves) for query in zip(query_ids, vectors))
        )
        repeated_query_ids = np.repeat(query_ids, list(map(len, rows)))
        match_ids = forest.ids[np.concatenate(rows)]
        return pa.table(
            {
                "query_id": repeated_query_ids,
                "vec_id": match_ids,
                "score": np.concatenate(scores),
            }
        )

    block_counts = _parts(queries, F.count("*") / block_queries)
    query_blocks = (
        get_valid_vectors(queries)
        .join(block_counts, "dims")
        .withColumn("block", F.pmod(F.hash("vec_id"), "parts"))
    )
    shard_per_block = index.join(
        broadcast_if_small(query_blocks.select("dims", "block").distinct()), "dims"
    )
    block_per_shard = query_blocks.join(
        broadcast_if_small(index.select("dims", "shard")), "dims"
    )
    cogrouped = _group_by_cell(shard_per_block, "forest").cogroup(
        _group_by_cell(block_per_shard, "vec_id", "embedding")
    )
    matches = cogrouped.applyInArrow(search_shard, MATCH_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _parts(df: DataFrame, n_partitions: Column) -> DataFrame:
    """Return the number of partitions, ``parts``, for each embedding size."""
    return broadcast_if_small(
        df.groupBy(F.size("embedding").alias("dims")).agg(
            F.ceil(n_partitions).alias("parts")
        )
    )


def _group_by_cell(df: DataFrame, *columns: str) -> GroupedData:
    return df.select(
        F.concat_ws("/", "dims", "shard", "block").alias("cell"), *columns
    ).groupBy("cell")


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_table = table.sort_by("vec_id")
    values = sorted_table["embedding"].combine_chunks().flatten().to_numpy()
    return sorted_table["vec_id"].to_numpy(), values.astype(float).reshape(
        len(table), -1
    )
