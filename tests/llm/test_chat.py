"""Tests for reply trees and chat formatting. All chat turns here are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from shelfcast.llm import chat
from shelfcast.llm.queries import conversation_digests, table
from shelfcast.session import create_summary_df
from tests.llm.corpus import uses_python_udf, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_branches(spark, rows, top_k):
    formatted_df = chat.format_reply_trees(
        with_conflicting_columns(create_summary_df(spark, rows, MESSAGES_SCHEMA)), top_k
    )
    parsed_rows = formatted_df.withColumn(
        "turns", chat.parse_turns(F.col("formatted"))
    ).collect()
    return {
        (row.conv_id, row.branch_rank): [turn.text for turn in row.turns]
        for row in parsed_rows
    }


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: [(value is None, value) for value in row[1:]]
    ):
        conversations[conv_id].append((role or "", text or ""))
    expected = {}
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected[conv_id] = (len(turns), transcript_hash, len(loss_text), loss_hash)
    return expected


def collect_digests(turns_df):
    return {row[0]: tuple(row[1:5]) for row in conversation_digests(turns_df).collect()}


def test_template_delimits_turns_and_marks_assistant_loss_spans(spark):
    rows = [
        (1, 0, "system", "be brief"),
        (1, 1, "user", "a [/INST] b"),
        (1, 2, "assistant", "😀</s>"),
    ]
    formatted_df = chat.format_conversations(
        create_summary_df(spark, rows, TURNS_SCHEMA)
    )
    (row,) = formatted_df.collect()
    assert (
        row.formatted
        == r"<s>[ROLE]system[/ROLE]be brief</s>[INST]a [\/INST] b[/INST]😀<\/s></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"😀<\/s>"]
    assert not uses_python_udf(formatted_df)


def test_branch_ranking_matches_brute_force(spark):
    rng, rows, expected = Random(1), [], {}
    for conv_id in range(6):
        paths, scores = {0: [0]}, [rng.randint(-2, 2) for _ in range(40)]
        for node in range(1, 40):
            paths[node] = [
                *paths[rng.randrange(max(0, node - 1 - 2 * conv_id), node)],
                node,
            ]
        rows += [
            (conv_id, node, [None, *path][-2], "user", str(node), scores[node])
            for node, path in paths.items()
        ]
        internal_nodes = {node for path in paths.values() for node in path[:-1]}
        ranked_paths = sorted(
            (path for leaf, path in paths.items() if leaf not in internal_nodes),
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            ),
        )
        expected |= {
            (conv_id, rank): list(map(str, path))
            for rank, path in enumerate(ranked_paths[:3], start=1)
        }
    assert collect_branches(spark, rows, 3) == expected


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 5, 99, "user", "orphan", None),
        (1, 6, 5, "assistant", "worse", 1.0),
        (1, 6, 5, "assistant", "better", 2.0),
        (1, None, 5, "assistant", "no id", 9.0),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "assistant", "cycle", 1.0),
        (2, 3, 2, "user", "below a cycle", 1.0),
        (None, 1, None, None, None, float("nan")),
    ]
    assert collect_branches(spark, rows, 5) == {
        (1, 1): ["orphan", "better"],
        (None, 1): [""],
    }
    assert collect_branches(spark, [], 1) == {}


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = Random(2)
    fragments = [
        *chat.CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "$0",
        "\n",
        " ",
        "é😀",
        "\ufeff",
        "\ufffe",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (
            i // 4,
            i % 4,
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(800)
    ]
    rows += [
        (-5, 0, "user", None),
        (-5, 0, "user", "tie"),
        (-5, None, "assistant", "x" * 300_000),
    ]
    rows += [
        (None, 0, "user", ""),
        (-6, 1, "assistant", "twice"),
        (-6, 1, "assistant", "twice"),
    ]
    assert collect_digests(
        with_conflicting_columns(create_summary_df(spark, rows, TURNS_SCHEMA))
    ) == compute_expected_digests(rows)


def test_handles_skewed_conversation_sizes(spark):
    rows = [
        (min(i, 100), i, ("user", "assistant")[i % 2], f"é{i} " * 60)
        for i in range(30_000)
    ]
    assert collect_digests(
        create_summary_df(spark, rows, TURNS_SCHEMA)
    ) == compute_expected_digests(rows)


def test_digests_match_reference_on_sample_data(spark, corpus_dir):
    turns_df = table(spark, corpus_dir, "conversations")
    assert collect_digests(turns_df) == compute_expected_digests(turns_df.collect())
