"""Tests for transfer planning, checked against brute force, and for resharding the data files."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest

from shelfcast.llm.queries import resharded_documents, table
from shelfcast.llm.resharding import ShardedFolder, ShardLayout
from shelfcast.llm.transfers import min_cost_flow, assign_blocks_to_shards
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

FEW_FILES_LAYOUT = ShardLayout(min_files_per_shard=2)


def get_shard_sizes(rows):
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    supply = rng.multinomial(6, [1 / 3] * 3)
    capacity = rng.multinomial(7, [1 / 4] * 4)
    cost = rng.integers(9, size=(3, 4))
    flow = min_cost_flow(supply, capacity, cost)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supply).all()
        and (flow.sum(axis=0) <= capacity).all()
    )
    assignments = np.array(list(permutations(np.repeat(range(4), capacity), 6)))
    assert (flow * cost).sum() == cost[np.repeat(range(3), supply), assignments].sum(
        axis=1
    ).min()


def test_block_assignment_minimizes_cost_and_drains_zero_capacity_shards():
    cost = np.array([[0, 1, 9, 1], [1, 0, 1, 9]])
    assignments = assign_blocks_to_shards(
        np.repeat([0, 1], 4), np.full(8, 10), np.array([20, 0, 40, 20]), cost
    )
    assert assignments.tolist() == [3, 3, 0, 0, 2, 2, 2, 2]
    with pytest.raises(ValueError, match="capacities"):
        assign_blocks_to_shards(np.array([0]), np.array([10]), np.array([4, 5]))


def test_adding_shard_minimizes_data_movement_and_file_rewrites(spark, tmp_path):
    shards = ShardedFolder(spark, str(tmp_path / "sharded docs"))
    shards.write(
        documents(spark, [(n, generate_text(20, n % 3_000)) for n in range(4_000)]), 4
    )
    old_shard_by_id = collect_by_id(shards.read(), "shard")
    old_files = {row.file for row in shards.manifest().collect()}
    (tmp_path / "sharded docs" / "version-000002" / "data").mkdir(parents=True)
    stats = shards.reshard(5)
    resharded_rows = shards.read().collect()
    sizes = get_shard_sizes(resharded_rows)
    assert sorted(row.doc_id for row in resharded_rows) == list(range(4_000)) and set(
        sizes
    ) == set(range(5))
    assert max(sizes.values()) < 1.005 * min(sizes.values())
    assert stats.moved_bytes == sum(
        row.size for row in resharded_rows if row.shard != old_shard_by_id[row.doc_id]
    )
    assert stats.moved_bytes == pytest.approx(stats.total_bytes / 5, rel=0.02)
    assert (
        len(old_files - {row.file for row in shards.manifest().collect()})
        == stats.rewritten_files
        <= 16
    )
    assert len({(row.text, row.shard) for row in resharded_rows}) == 3_000
    shards.reshard([0, stats.total_bytes, 0, sizes[3]])
    assert get_shard_sizes(shards.read().collect()) == {
        1: stats.total_bytes - sizes[3],
        3: sizes[3],
    }


def test_resharding_handles_edge_case_rows_and_skewed_text(spark, tmp_path):
    rows = [
        (None, None),
        (1, ""),
        (2, "é"),
        (2, "é"),
        (3, "x" * 3_000),
        *((n, "hot " * 10) for n in range(10, 400)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    shards = ShardedFolder(spark, str(tmp_path))
    shards.write(
        docs_df.withColumns({"shard": docs_df.source, "slot": docs_df.source}),
        2,
        FEW_FILES_LAYOUT,
    )
    resharded_rows = resharded_documents(shards, 4).collect()
    expected = [
        (doc_id, len(data) + 8, crc32(data))
        for doc_id, text in rows
        for data in [(text or "").encode()]
    ]
    assert Counter(tuple(row[:3]) for row in resharded_rows) == Counter(expected)
    assert (
        max(get_shard_sizes(resharded_rows).values())
        - min(get_shard_sizes(resharded_rows).values())
        <= 48
    )
    assert set(shards.read().columns) == {*docs_df.columns, "size", "shard", "slot"}
    shards.write(docs_df.limit(0), 2, FEW_FILES_LAYOUT)
    assert resharded_documents(shards, 4).isEmpty()


@pytest.mark.parametrize("doc_id", [None, 7])
def test_shards_stay_balanced_with_heavily_duplicated_row(spark, tmp_path, doc_id):
    rows = [(n, generate_text(8, n)) for n in range(100, 700)] + [
        (doc_id, "hot " * 10)
    ] * 600
    shards = ShardedFolder(spark, str(tmp_path))
    shards.write(with_conflicting_columns(documents(spark, rows)), 4, FEW_FILES_LAYOUT)
    resharded_rows = resharded_documents(shards, 6).collect()
    assert Counter(row.doc_id for row in resharded_rows) == Counter(
        key for key, _ in rows
    )
    assert max(get_shard_sizes(resharded_rows).values()) < 1.02 * min(
        get_shard_sizes(resharded_rows).values()
    )


def test_resharding_balances_sample_corpus(spark, corpus_dir, tmp_path):
    shards = ShardedFolder(spark, str(tmp_path))
    shards.write(table(spark, corpus_dir, "documents"), 16, FEW_FILES_LAYOUT)
    sizes = get_shard_sizes(resharded_documents(shards, 24).collect())
    assert set(sizes) == set(range(24)) and max(sizes.values()) < 1.02 * min(
        sizes.values()
    )
