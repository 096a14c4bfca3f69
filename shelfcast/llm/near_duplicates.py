"""Near-duplicate document detection using HyperMinHash LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Sketches that match in a band share a bucket. Buckets with the same smallest id, their *anchor*,
   form a *neighbourhood*, so each text is shuffled once per anchor rather than once per band or pair.
3. Neighbourhoods are partitioned into *cells* of bounded size. Each task estimates similarities within
   a cell, verifies candidate pairs on the full shingle sets, and emits only links that merge two groups.
4. This resolves large clusters of near-duplicates in linear time. If a multi-cell neighbourhood still
   contains several groups, members outside the largest group are compared with all other members,
   one block pair at a time, so that partitioning loses no links.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfcast.llm import hyperminhash
from shelfcast.llm.batches import with_computed_columns, sizes_to_offsets
from shelfcast.llm.components import connected_components
from shelfcast.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    text_bytes,
    semi_join_ids,
    anti_join_ids,
)
from shelfcast.operators.combine import join_lookup
from shelfcast.scratch import stage

SKETCH_SCHEMA = "n_shingles long, digest binary, registers binary, bands array<long>"
# Per-document overhead added to the text size, which bounds the number of documents in a cell.
DOCUMENT_BYTES = 1_000


@dataclass(frozen=True)
class SimilarityRule:
    """Links two documents if their ``words``-word shingles have a Jaccard similarity of at least ``percent``%.

    ``cell_bytes`` is the approximate amount of text a task compares at once. It does not affect the result.
    """

    words: int = 5
    percent: int = 80
    cell_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the similarity is a percentage above 0"
            )


def sketch_documents(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Add each text's shingle count, shingle set ``digest``, HyperMinHash ``registers`` and LSH ``bands``."""
    band_size = hyperminhash.registers_per_band(rule.percent / 100)

    def sketch_batch(batch: pa.Array) -> tuple:
        shingle_sets, registers = hyperminhash.compute_sketches(
            batch.to_pylist(), rule.words
        )
        digests = [xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets]
        bands = hyperminhash.band_keys(registers, band_size)
        return (
            [len(hashes) for hashes in shingle_sets],
            digests,
            [row.tobytes() for row in registers],
            list(bands),
        )

    return with_computed_columns(
        docs, text_bytes(), SKETCH_SCHEMA, lambda: sketch_batch
    )


def find_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Null texts and texts without words have no shingles and no links. Rows that share a ``doc_id`` form
    a single node with their combined links. Rows with a null id cannot be linked: they get a null
    component and are kept. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    weight = (F.octet_length("text") + DOCUMENT_BYTES).alias("weight")
    sketches = stage(
        sketch_documents(texts, rule).select(
            "doc_id", "n_shingles", "digest", "bands", weight
        )
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    canonical_ids = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original")
    )
    with_canonical_id = join_lookup(valid_sketches, canonical_ids, ["digest"], "inner")

    members = stage(
        _candidate_neighbourhoods(
            with_canonical_id.filter(F.col("doc_id") == F.col("original"))
        )
    )
    candidates = semi_join_ids(texts, members).distinct()
    sketched_docs = stage(
        sketch_documents(candidates, rule).filter(F.col("n_shingles") > 0).drop("bands")
    )
    cell_counts = members.groupBy("anchor").agg(
        _cell_count(F.col("weight"), rule).alias("cells")
    )
    members = join_lookup(members, cell_counts, ["anchor"], "inner")
    links = _verify_links(_assign_initial_cells(members), sketched_docs, rule)
    components = connected_components(
        with_canonical_id.select("doc_id", "original").union(links)
    )

    unresolved = stage(
        _find_unresolved_members(members.filter(F.col("cells") > 1), components)
    )
    if not unresolved.isEmpty():
        block_pairs = _assign_block_pairs(
            stage(_prune_candidates(unresolved, sketched_docs, rule)), rule
        )
        components = connected_components(
            components.union(_verify_links(block_pairs, sketched_docs, rule))
        )

    grouped = join_lookup(
        sketches.select("doc_id", "n_shingles"), components, ["doc_id"]
    )
    return grouped.withColumns(
        {
            "component_id": F.coalesce("component_id", "doc_id"),
            "kept": F.isnull("component_id"),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each group found by ``find_duplicate_groups``.

    Duplicates are identified by text only. A row whose id is null or shared with a different text gets
    a large surrogate id hashed from its content, so duplicates with an unambiguous id take precedence.
    """
    doc_id = F.col("doc_id").cast("long")
    conflict_col = unique_column_name(docs)
    flagged = docs.join(
        broadcast_if_small(_find_conflicting_ids(docs).toDF(conflict_col)),
        doc_id == F.col(conflict_col),
        "left",
    )
    surrogate_id = F.shiftrightunsigned(F.xxhash64(doc_id, "text"), 2) + (1 << 62)
    effective_id = F.coalesce(F.when(F.isnull(conflict_col), doc_id), surrogate_id)
    id_counts = (
        find_duplicate_groups(
            flagged.select(effective_id.alias("doc_id"), "text"), rule
        )
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = stage(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    rank_col = unique_column_name(flagged)
    window = Window.partitionBy(effective_id).orderBy(F.to_json(F.struct("*")))
    ranked = semi_join_ids(
        flagged, duplicate_ids.filter("kept"), effective_id
    ).withColumn(rank_col, F.row_number().over(window))
    return (
        anti_join_ids(flagged, duplicate_ids, effective_id)
        .union(ranked.filter(F.col(rank_col) == 1).drop(rank_col))
        .drop(conflict_col)
    )


def _find_conflicting_ids(docs: DataFrame) -> DataFrame:
    """Return ids that map to more than one distinct text. Only texts with a repeated id are compared."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    repeated = semi_join_ids(
        texts, texts.groupBy("doc_id").count().filter(F.col("count") > 1)
    )
    has_conflict = F.min(F.xxhash64("text")) != F.max(F.xxhash64("text"))
    return (
        repeated.groupBy("doc_id")
        .agg(has_conflict.alias("differ"))
        .filter("differ")
        .select("doc_id")
    )


def _candidate_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return ``anchor``, ``doc_id`` and ``weight`` for the members of LSH buckets with multiple documents."""
    banded = sketches.select("doc_id", "weight", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.min("doc_id").alias("anchor"), F.max("doc_id").alias("last")
    )
    shared_buckets = buckets.filter(F.col("anchor") < F.col("last")).drop("last")
    return (
        join_lookup(banded, shared_buckets, ["band"], "inner")
        .select("anchor", "doc_id", "weight")
        .distinct()
    )


def _cell_count(weight: Column, rule: SimilarityRule) -> Column:
    return F.ceil(F.sum(weight) / rule.cell_bytes)


def _salt(n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("anchor", "doc_id"), n_buckets)


def _assign_initial_cells(members: DataFrame) -> DataFrame:
    """Assign each member to one cell of its neighbourhood, replicating the anchor to all cells to connect them."""
    anchor_cells = F.when(
        F.col("doc_id") == F.col("anchor"), F.sequence(F.lit(0), F.col("cells") - 1)
    )
    cell = F.explode(anchor_cells.otherwise(F.array(_salt(F.col("cells")))))
    return members.select(
        "anchor", cell.alias("cell"), "doc_id", F.col("doc_id").alias("group")
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of neighbourhoods with multiple groups. ``stray`` flags those outside the largest group."""
    grouped = join_lookup(members, components, ["doc_id"]).withColumn(
        "group", F.coalesce("component_id", "doc_id")
    )
    largest = F.max_by("group", F.struct("count", "group")).alias("largest")
    anchor_stats = (
        grouped.groupBy("anchor", "group")
        .count()
        .groupBy("anchor")
        .agg(largest, F.count("*").alias("groups"))
    )
    unresolved = join_lookup(
        grouped, anchor_stats.filter(F.col("groups") > 1), ["anchor"], "inner"
    )
    return unresolved.select(
        "anchor",
        "doc_id",
        "weight",
        "group",
        (F.col("group") != F.col("largest")).alias("stray"),
    )


def _prune_candidates(
    members: DataFrame, sketched_docs: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Drop members that share too few shingles with other members to reach the similarity threshold.

    This removes large clusters of documents that share only boilerplate in linear time.
    """

    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        hashes = [
            hyperminhash.shingle_hashes(text, rule.words) for text in batch.to_pylist()
        ]
        return [
            pa.ListArray.from_arrays(
                sizes_to_offsets(list(map(len, hashes))),
                np.concatenate(hashes).view(np.int64),
            )
        ]

    texts = semi_join_ids(sketched_docs, members).withColumn(
        "owner", F.xxhash64("doc_id", "digest")
    )
    shingles = with_computed_columns(
        texts, text_bytes(), "shingles array<long>", lambda: shingle_batch
    )
    by_shingle = shingles.select(
        "owner", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    singletons = by_shingle.agg(
        F.min("owner").alias("owner"), F.count("*").alias("holders")
    ).filter(F.col("holders") == 1)
    counts = texts.select("doc_id", "n_shingles", "owner").join(
        singletons.groupBy("owner").count(), "owner", "left"
    )
    n_shared = F.col("n_shingles") - F.coalesce("count", F.lit(0))
    return members.join(
        counts.filter(100 * n_shared >= rule.percent * F.col("n_shingles")),
        "doc_id",
        "left_semi",
    )


def _assign_block_pairs(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Pair each ``stray`` block with every block, so each flagged member shares a cell with every other member."""
    is_outlier = F.col("stray")
    weight = F.col("weight")
    block_counts = members.groupBy("anchor").agg(
        _cell_count(F.when(is_outlier, weight), rule).alias("stray_blocks"),
        _cell_count(F.when(is_outlier, 0).otherwise(weight), rule).alias(
            "other_blocks"
        ),
    )
    n_outlier_blocks = F.col("stray_blocks")
    n_other_blocks = F.col("other_blocks")
    block_id = F.when(is_outlier, _salt(n_outlier_blocks)).otherwise(
        n_outlier_blocks + _salt(n_other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_outlier, n_outlier_blocks + n_other_blocks).otherwise(
            n_outlier_blocks
        )
        - 1,
    )
    replicated = join_lookup(
        members, block_counts.filter(n_outlier_blocks > 0), ["anchor"], "inner"
    ).withColumn("partner", F.explode(paired_blocks))
    cell = F.greatest(block_id, "partner") * n_outlier_blocks + F.least(
        block_id, "partner"
    )
    return replicated.select("anchor", cell.alias("cell"), "doc_id", "group")


def _verify_links(
    cells: DataFrame, sketched_docs: DataFrame, rule: SimilarityRule
) -> DataFrame:
    def verify_cell(cell: pa.Table) -> pa.Table:
        columns = cell.to_pydict()
        registers = np.frombuffer(
            b"".join(columns["registers"]), hyperminhash.REGISTER_DTYPE
        ).reshape(len(cell), -1)
        groups = np.array(columns["group"])
        sizes = np.array(columns["n_shingles"])
        merged = merge_groups(groups, columns["text"], sizes, registers, rule)
        return pa.table(
            {"group": groups[merged != groups], "merged_into": merged[merged != groups]}
        )

    cell_docs = cells.join(
        sketched_docs.select(
            "doc_id", "n_shingles", "registers", text_bytes().alias("text")
        ),
        "doc_id",
    )
    return cell_docs.groupBy("anchor", "cell").applyInArrow(
        verify_cell, "group long, merged_into long"
    )


def merge_groups(
    groups: np.ndarray,
    texts: Sequence[bytes],
    sizes: np.ndarray,
    registers: np.ndarray,
    rule: SimilarityRule,
) -> np.ndarray:
    """Return the smallest group id reachable through verified links for each document in a cell."""
    merged = groups.copy()
    threshold = rule.percent / 100
    shingles = cache(lambda row: hyperminhash.get_shingles(texts[row], rule.words))
    for row in range(1, len(texts)):
        size, previous_sizes = sizes[row], sizes[:row]
        passes_size_filter = 100 * np.minimum(
            size, previous_sizes
        ) >= rule.percent * np.maximum(size, previous_sizes)
        candidates = np.flatnonzero(passes_size_filter & (merged[:row] != merged[row]))
        if not len(candidates):
            continue
        estimates, n_filled = hyperminhash.estimate_jaccard(
            registers[row], size, registers[candidates], sizes[candidates]
        )
        may_match = hyperminhash.may_reach_threshold(
            estimates, n_filled, size + sizes[candidates], threshold
        )
        for candidate in candidates[may_match][
            np.argsort(-estimates[may_match])
        ].tolist():
            if merged[candidate] != merged[row]:
                n_shared = len(shingles(row) & shingles(candidate))
                if 100 * n_shared >= rule.percent * (
                    len(shingles(row)) + len(shingles(candidate)) - n_shared
                ):
                    min_group, max_group = sorted(merged[[row, candidate]])
                    merged[merged == max_group] = min_group
    return merged
