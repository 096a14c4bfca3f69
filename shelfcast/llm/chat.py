"""Format conversations and reply trees as training texts with a loss mask, using only Spark SQL.

    <s>[ROLE]system[/ROLE]any other role's text</s>[INST]the user's text[/INST]the assistant's text</s>

To prevent turn injection, control strings in a message are escaped with a backslash after their first
character. Any that already have backslashes there get one more, so escaping is always reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import broadcast_if_small, text_or_empty
from shelfcast.llm.reply_trees import select_best_branches

BEGIN, END = "<s>", "</s>"
USER_OPEN, USER_CLOSE = "[INST]", "[/INST]"
ROLE_OPEN, ROLE_CLOSE = "[ROLE]", "[/ROLE]"
CONTROL_STRINGS = (BEGIN, END, USER_OPEN, USER_CLOSE, ROLE_OPEN, ROLE_CLOSE)
USER, ASSISTANT = "user", "assistant"

_BRANCH_COLUMNS = ["conv_id", "branch_rank", "branch_score"]
_CONTROL_PREFIX_PATTERNS = [
    (re.escape(control[0]), rf"(?=\\*+{re.escape(control[1:])})")
    for control in CONTROL_STRINGS
]


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``."""
    return F.regexp_replace(
        text,
        "|".join(first + rest for first, rest in _CONTROL_PREFIX_PATTERNS),
        r"$0\\",
    )


def unescape(text: Column) -> Column:
    """Restore text that was escaped by ``escape``."""
    return F.regexp_replace(
        text,
        r"\\(?:"
        + "|".join(rf"(?<={first}\\){rest}" for first, rest in _CONTROL_PREFIX_PATTERNS)
        + ")",
        "",
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as single-branch reply trees.

    All rows are kept, including duplicates. Rows are ordered by turn (nulls last), then by role and
    text. The output otherwise matches ``format_reply_trees``.
    """
    keyed_df = turns.select(
        _tree_join_key(), F.struct("turn").alias("node"), "role", "text"
    )
    parent = F.lag("node").over(
        Window.partitionBy("tree").orderBy(F.asc_nulls_last("node.turn"))
    )
    nodes = (
        keyed_df.select("tree", "node")
        .distinct()
        .withColumns({"parent": parent, "score": F.lit(0.0)})
    )
    return _render_conversations(_filter_to_best_branches(keyed_df, nodes, 1))


def format_reply_trees(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Format the top ``max_branches`` root-to-leaf paths of each tree as separate conversations.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. The output
    has ``conv_id``, ``branch_rank``, ``branch_score``, ``formatted`` and ``loss_spans`` (start and end code
    point offsets of the assistant's messages in ``formatted``). See ``select_best_branches`` for the ranking.

    A null text or role is treated as empty, and a null or NaN score as 0. Rows with a null ``conv_id`` form
    one tree. Rows with a null ``message_id`` are dropped, and duplicate IDs keep the highest-scoring row.
    Texts are never truncated, extra columns are ignored, and empty input returns no rows.
    """
    edge = F.struct(
        F.nanvl(
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("score"),
        F.col("parent_id").cast(messages.schema["message_id"].dataType).alias("parent"),
    )
    keyed_df = messages.select(
        _tree_join_key(),
        F.col("message_id").alias("node"),
        edge.alias("link"),
        "role",
        "text",
    )
    edges = (
        keyed_df.dropna(subset="node")
        .groupBy("tree", "node")
        .agg(F.max("link").alias("link"))
    )
    message_versions = _filter_to_best_branches(
        keyed_df, edges.select("tree", "node", "link.*"), max_branches
    )
    turns = message_versions.groupBy(*_BRANCH_COLUMNS, "depth").agg(
        F.max(F.struct("link", "role", "text")).alias("best")
    )
    return _render_conversations(
        turns.select(*_BRANCH_COLUMNS, "depth", "best.role", "best.text")
    )


def _tree_join_key() -> Column:
    """Wrap ``conv_id`` in a struct to make it a null-safe join key."""
    return F.struct("conv_id").alias("tree")


def _filter_to_best_branches(
    keyed_df: DataFrame, nodes: DataFrame, max_branches: int
) -> DataFrame:
    """Keep the rows on the top-ranked paths. Texts are joined in only after the paths are selected."""
    selected_df = keyed_df.join(
        broadcast_if_small(select_best_branches(nodes, max_branches)), ["tree", "node"]
    )
    return selected_df.withColumn("conv_id", F.col("tree.conv_id"))


def _render_conversations(turns: DataFrame) -> DataFrame:
    role = text_or_empty("role")
    text = escape(text_or_empty())
    rendered_turn = (
        F.when(role == USER, F.concat(F.lit(USER_OPEN), text, F.lit(USER_CLOSE)))
        .when(role == ASSISTANT, F.concat(text, F.lit(END)))
        .otherwise(
            F.concat(
                F.lit(ROLE_OPEN), escape(role), F.lit(ROLE_CLOSE), text, F.lit(END)
            )
        )
    )
    turn_window = Window.partitionBy("conv_id", "branch_rank").orderBy(
        "depth", *map(F.asc_nulls_last, ["role", "text"])
    )
    cumulative_length = F.sum(F.length(rendered_turn)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rendered_df = turns.withColumn("until", cumulative_length + len(BEGIN)).withColumn(
        "piece", rendered_turn
    )
    span = F.struct(
        (F.col("until") - F.length("piece")).alias("start"),
        (F.col("until") - len(END)).alias("end"),
    )
    ordered_turns = F.sort_array(F.collect_list(F.struct("until", "piece")))["piece"]
    return rendered_df.groupBy(*_BRANCH_COLUMNS).agg(
        F.concat(F.lit(BEGIN), F.array_join(ordered_turns, "")).alias("formatted"),
        F.sort_array(F.collect_list(F.when(role == ASSISTANT, span))).alias(
            "loss_spans"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs, one per turn."""

    def extract_content(
        segment: Column, prefix_length: Column | int, suffix: str
    ) -> Column:
        return unescape(
            F.substr(
                segment,
                F.lit(prefix_length + 1),
                F.length(segment) - prefix_length - len(suffix),
            )
        )

    def parse_turn(segment: Column) -> Column:
        header = F.concat(F.substring_index(segment, ROLE_CLOSE, 1), F.lit(ROLE_CLOSE))
        is_user = segment.startswith(USER_OPEN)
        is_other_role = segment.startswith(ROLE_OPEN)
        role = (
            F.when(is_user, USER)
            .when(is_other_role, extract_content(header, len(ROLE_OPEN), ROLE_CLOSE))
            .otherwise(ASSISTANT)
        )
        text = (
            F.when(is_user, extract_content(segment, len(USER_OPEN), USER_CLOSE))
            .when(is_other_role, extract_content(segment, F.length(header), END))
            .otherwise(extract_content(segment, 0, END))
        )
        return F.struct(role.alias("role"), text.alias("text"))

    turn_pattern = f"(?s).*?(?:{re.escape(USER_CLOSE)}|{re.escape(END)})"
    return F.transform(
        F.regexp_extract_all(
            F.substr(formatted, F.lit(len(BEGIN) + 1)), F.lit(turn_pattern), 0
        ),
        parse_turn,
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # Start one character early so that decoding does not strip a leading byte-order mark.
        span_bytes = F.substr(
            utf32, 4 * span.start - 3, 4 * (span.end - span.start + 1)
        )
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    # UTF-32 is fixed-width, so spans can be sliced by byte offset without scanning from the start.
    encoded = F.array(F.encode(formatted, "UTF-32"))
    return F.array_join(
        F.transform(
            encoded,
            lambda utf32: F.transform(
                loss_spans, lambda span: extract_span(utf32, span)
            ),
        )[0],
        "",
    )
