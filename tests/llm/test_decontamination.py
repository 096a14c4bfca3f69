"""Tests for spaced-seed search against brute force. Benchmark items and their perturbed copies are synthetic."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest

from shelfcast.llm import frames
from shelfcast.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from shelfcast.llm.queries import benchmark_contamination, table
from shelfcast.session import create_summary_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"
OVERLAP_RULE = OverlapRule()


def is_contaminated(document, item):
    min_matches = min(OVERLAP_RULE.matches, len(item))
    for offset in range(-len(item), len(document)):
        matches = [
            i
            for i, word in enumerate(item)
            if 0 <= i + offset < len(document) and document[i + offset] == word
        ]
        if any(
            last - first < OVERLAP_RULE.window
            for first, last in zip(matches, matches[min_matches - 1 :])
        ):
            return len(item) >= min(map(len, OVERLAP_RULE.masks))
    return False


def test_seed_masks_are_lossless():
    placements = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in OVERLAP_RULE.masks
        for start in range(OVERLAP_RULE.window - len(mask) + 1)
    ]
    for mismatches in combinations(
        range(OVERLAP_RULE.window), OVERLAP_RULE.window - OVERLAP_RULE.matches
    ):
        assert any(placement.isdisjoint(mismatches) for placement in placements)


@pytest.mark.parametrize("broadcast_values", [0, frames.MAX_BROADCAST_VALUES])
def test_overlaps_match_brute_force_for_perturbed_passages(
    spark, configure, monkeypatch, broadcast_values
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", broadcast_values)
    rng = Random(0)
    items = [words(size, size) for size in (5, 8, 11, 14, 20, 45)]
    texts = []
    for i in range(300):
        edit_rate = rng.choice([0, 0.1, 0.3])
        passage = [
            word if rng.random() >= edit_rate else "other" for word in rng.choice(items)
        ]
        texts.append(
            words(rng.choice([0, 9]), i + 100)
            + passage[rng.choice([0, 0, 3, 9]) :]
            + words(i % 4, -i)
        )
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    overlaps_df = find_overlaps(
        docs_df, create_summary_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    )
    expected = {
        (i, j)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
        if is_contaminated(text, item)
    }
    assert {
        (row.doc_id, row.item_id) for row in overlaps_df.collect()
    } == expected and 50 < len(expected) < 200
    assert not uses_python_udf(overlaps_df)


def test_locates_overlap_at_end_of_long_document(spark):
    item = words(30, 1)
    passage = ",\n".join([*item[2:10], "other", *item[11:]]).upper()
    docs_df = documents(spark, [(1, f"{generate_text(50_000, 2)} {passage}!")])
    items = [(7, " ".join(item))]
    assert find_overlaps(
        docs_df, create_summary_df(spark, items, ITEMS_SCHEMA)
    ).collect() == [(1, 7, 50_000, 2, 28, 1)]


def test_reports_one_overlap_per_occurrence_of_repeated_item(spark):
    item = generate_text(30, 1)
    overlaps_df = find_overlaps(
        documents(spark, [(1, f"{item} " * 5_000)]),
        create_summary_df(spark, [(7, item)], ITEMS_SCHEMA),
    )
    assert sorted(row.doc_start for row in overlaps_df.collect()) == list(
        range(0, 150_000, 30)
    )


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    item = generate_text(20, 1)
    rows = [(1, None), (2, ""), (3, item), (3, item), (3, "la " * 5_000), (None, item)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    items = [(1, item), (1, item), (None, item), (2, None), (3, "")]
    benchmark_df = with_conflicting_columns(
        create_summary_df(spark, items, ITEMS_SCHEMA)
    )
    report = contamination_report(docs_df, benchmark_df).collect()
    flagged = sorted((tuple(row) for row in report if row.contaminated), key=str)
    assert len(report) == len(rows) and flagged == [
        (doc_id, True, 2, 20) for doc_id in (3, 3, None)
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_by_id(clean_df, "text") == {
        1: None,
        2: "",
        3: "la " * 5_000,
    }
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
    assert contamination_report(docs_df.limit(0), benchmark_df).isEmpty()


def test_contamination_matches_substring_search_on_sample_data(spark, corpus_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [
        normalize(row.text) for row in table(spark, corpus_dir, "benchmark").collect()
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in collect_by_id(
            table(spark, corpus_dir, "documents"), "text"
        ).items()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert collect_by_id(
        benchmark_contamination(spark, corpus_dir), "contaminated"
    ) == expected and any(expected.values())
