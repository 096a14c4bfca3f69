"""Tests for forest-based approximate nearest neighbour search against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from shelfcast.llm.neighbours import (
    Forest,
    ForestSettings,
    build_index,
    nearest_neighbours,
)
from shelfcast.llm.queries import nearest_embeddings, table
from shelfcast.scratch import stage
from shelfcast.session import create_summary_df
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def collect_ranked_matches(matches_df):
    neighbours = defaultdict(list)
    for row in sorted(matches_df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def compute_recall(neighbours, vectors, k):
    hits = 0
    for query_id, matches in neighbours.items():
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -np.inf
        ids, actual_scores = zip(*matches)
        assert len(ids) == k and actual_scores == pytest.approx(
            exact_scores[list(ids)], rel=1e-12
        )
        hits += len(
            set(ids) & set(np.argsort(-exact_scores.round(9), kind="stable")[:k])
        )
    return hits / (k * len(neighbours))


def test_recall_across_shards_and_blocks_with_varying_norms_and_duplicate_vectors(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(9_000, 24)) * rng.lognormal(0, 0.3, (9_000, 1))
    vectors[::3] = vectors[0]
    vectors_df = create_summary_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index_df = stage(
        build_index(vectors_df, ForestSettings(trees=16, shard_values=80_000))
    )
    neighbours = collect_ranked_matches(
        nearest_neighbours(
            index_df, vectors_df.filter("vec_id % 20 = 0"), 20, block_queries=200
        )
    )
    assert (
        index_df.count() == 3
        and len(neighbours) == 450
        and compute_recall(neighbours, vectors, 20) >= 0.9
    )


def test_clustered_vectors_reach_target_recall_with_few_leaves():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(200, 32)), 50, axis=0) + 0.2 * rng.normal(
        size=(10_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.from_bytes(
        Forest.grow(np.arange(10_000), vectors, ForestSettings(trees=8)).to_bytes()
    )
    assert sorted(forest.walk(vectors[0])) == list(range(len(forest.leaves)))
    assert all(len(np.unique(tree)) == 10_000 for tree in np.split(forest.leaves, 8))
    assert (
        forest.leaves_for_recall(forest.ids[::200], vectors[::200], 20, 0.95)
        * forest.leaves.shape[1]
        < 1_000
    )


def test_handles_invalid_vectors_duplicates_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-9.0, 0.0]),
        (1, [-1.0, 0.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (4, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = with_conflicting_columns(
        create_summary_df(spark, rows, VECTORS_SCHEMA)
    )
    neighbours = collect_ranked_matches(
        nearest_neighbours(stage(build_index(vectors_df)), vectors_df, 20)
    )
    assert set(neighbours) == {0, 1, 2, 3} and neighbours[0] == [
        (2, 2.0),
        (3, 2.0),
        (1, -1.0),
    ]
    assert nearest_neighbours(
        stage(build_index(vectors_df.limit(0))), vectors_df, 20
    ).isEmpty()


def test_recall_on_sample_data(spark, corpus_dir):
    vectors = np.array(
        [
            row.embedding
            for row in table(spark, corpus_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    neighbours = collect_ranked_matches(nearest_embeddings(spark, corpus_dir))
    assert (
        set(neighbours) == set(range(0, len(vectors), 20))
        and compute_recall(neighbours, vectors, 20) >= 0.9
    )
