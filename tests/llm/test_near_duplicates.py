"""Tests for near-duplicate detection against brute force, using synthetic texts and edited copies."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from shelfcast.llm import frames, hyperminhash
from shelfcast.llm.components import connected_components
from shelfcast.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    find_duplicate_groups,
)
from shelfcast.llm.queries import NEAR_DUPLICATE_RULE, near_duplicate_groups, table
from shelfcast.session import create_summary_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def deduplicate_brute_force(rows, rule):
    def extract_shingles(text):
        tokens = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        return {
            " ".join(tokens[i : i + rule.words])
            for i in range(max(1, len(tokens) - rule.words + 1))
        } - {""}

    shingles = {doc_id: extract_shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * (overlap := len(left & right)) >= rule.percent * (
            len(left) + len(right) - overlap
        ):
            min_root, max_root = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    }


def groups(docs_df, rule):
    return collect_by_id(
        find_duplicate_groups(docs_df, rule), "n_shingles", "component_id", "kept"
    )


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"x{rng.randrange(4)}"
    return " ".join(edited)


def test_jaccard_estimates_are_unbiased_and_collisions_match_expectation():
    tokens = [str(i).encode() for i in range(600_000)]
    _, disjoint = hyperminhash.compute_sketches(
        [b" ".join(tokens[i : i + 3000]) for i in range(0, 600_000, 3000)], 1
    )
    mean_collisions = np.mean(
        [np.count_nonzero(a == b) for a, b in combinations(disjoint, 2)]
    )
    assert mean_collisions == pytest.approx(
        hyperminhash.expected_collisions(3000, np.array([3000]))[0], rel=0.15
    )
    _, shifted = hyperminhash.compute_sketches(
        [b" ".join(tokens[i : i + 3000]) for i in range(1000, 300_000, 3000)], 1
    )
    pairs = zip(disjoint, shifted[:, None])
    estimates = [
        hyperminhash.estimate_jaccard(a, 3000, b, np.array([3000]))[0] for a, b in pairs
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize("union", [20, 100, 400, 3000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_prefilter(union):
    for seed in range(150):
        tokens = [f"{seed}-{i}".encode() for i in range(union)]
        texts = [
            b" ".join(tokens[: union * 19 // 20]),
            b" ".join(tokens[union // 10 :]),
        ]
        (left, right), registers = hyperminhash.compute_sketches(texts, 1)
        assert np.equal(
            *hyperminhash.band_keys(registers, hyperminhash.registers_per_band(0.85))
        ).any()
        estimate = hyperminhash.estimate_jaccard(
            registers[0], len(left), registers[1:], np.array([len(right)])
        )
        assert hyperminhash.may_reach_threshold(
            *estimate, len(left) + len(right), 0.85
        ).all()


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, node) for node in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    actual = collect_by_id(
        connected_components(create_summary_df(spark, edges, "a long, b long")),
        "component_id",
    )
    assert actual == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 200), 500], 100),
    }


def test_splitting_large_buckets_preserves_duplicate_groups(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", 0)
    rng = Random(3)
    boilerplate = generate_text(100, "shared")
    texts = [
        apply_random_edits(words(120, "loose"), rng.randint(1, 6), rng)
        for _ in range(160)
    ]
    texts += [apply_random_edits(words(300, "tight"), 1, rng) for _ in range(60)]
    texts += [f"{boilerplate} {generate_text(30, i // 2)} {i}" for i in range(120)] + [
        boilerplate
    ] * 100
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rule = SimilarityRule(words=3, percent=85, cell_bytes=8_000)
    assert groups(documents(spark, rows), rule) == deduplicate_brute_force(rows, rule)


def test_handles_short_empty_long_and_borderline_texts(spark):
    tokens = [f"w{i}" for i in range(22)]
    long_tokens = words(40_000, 1)
    texts = [
        None,
        "",
        " \t\n",
        " ",
        "A b",
        "a\x0bB ",
        "É",
        "é",
        "a b",
        "a b a b a",
        "b a b a",
    ]
    texts += [" ".join(tokens), " ".join(tokens[:19]), " ".join(tokens[4:])]
    texts += [
        " ".join(long_tokens),
        apply_random_edits(long_tokens, 300, Random(1)),
        " ".join(long_tokens[:30_000]),
    ]
    rows = list(enumerate(texts))
    actual = groups(
        with_conflicting_columns(documents(spark, rows)), NEAR_DUPLICATE_RULE
    )
    assert actual == deduplicate_brute_force(rows, NEAR_DUPLICATE_RULE)
    assert [
        doc_id for doc_id, (_, _, is_kept) in sorted(actual.items()) if not is_kept
    ] == [5, 10, 12, 15]
    assert groups(documents(spark, []), NEAR_DUPLICATE_RULE) == {}


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    rows = [
        (1, text),
        (1, text),
        (2, text + " end"),
        (3, other_text),
        (3, "a"),
        (4, other_text),
        (5, None),
        (6, None),
    ]
    rows += [(None, text), (None, "no id"), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (1, text),
        (3, "a"),
        (4, other_text),
        (5, None),
        (6, None),
        (None, "no id"),
    ]
    assert (
        sorted(map(tuple, deduped_df.select("doc_id", "text").collect()), key=str)
        == expected
    )


@pytest.mark.parametrize("broadcast_values", [0, frames.MAX_BROADCAST_VALUES])
def test_unrelated_texts_with_same_id_are_not_duplicates(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", broadcast_values)
    text_a, text_b, text_c = (generate_text(200, seed) for seed in range(3))
    same_id_rows = [(7, generate_text(30, seed)) for seed in range(10, 60)]
    rows = [
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (2, text_c),
        (2, text_c),
        (3, text_b + " end"),
        *same_id_rows,
    ]
    deduped_rows = (
        drop_near_duplicates(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert sorted(deduped_rows) == sorted(
        [(1, text_a), (2, text_c), (3, text_b + " end"), *same_id_rows]
    )


def test_duplicate_groups_match_brute_force_on_sample_data(spark, sample_dir):
    rows = table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    actual = collect_by_id(
        near_duplicate_groups(spark, sample_dir), "n_shingles", "component_id", "kept"
    )
    assert actual == deduplicate_brute_force(rows, NEAR_DUPLICATE_RULE)
