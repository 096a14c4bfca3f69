"""Detect benchmark contamination in training documents with spaced seeds (Ma, Tromp and Li, 2002), using only Spark SQL.

A seed is a hash of the words that a fixed mask selects from a window of text. Skipped words may
differ, so a passage is detected even if some of its words were substituted. Matching seeds give a
candidate alignment between a document and a benchmark item, which is then verified word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import zero_if_null
from shelfcast.llm.frames import (
    broadcast_if_small,
    text_or_empty,
    semi_join_ids,
    anti_join_ids,
)
from shelfcast.operators.combine import join_lookup
from shelfcast.scratch import stage

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
BLOOM_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if they agree on at least ``matches`` of ``window`` consecutive words.

    Items with fewer than ``matches`` words must appear in full. Items shorter than every mask are too
    short to indicate contamination and never match. The default masks are lossless: whichever 4 of 16
    words differ, at least one mask selects only matching words. Other settings need their own masks
    to keep this guarantee.
    """

    window: int = 16
    matches: int = 12
    masks: tuple[str, ...] = (
        "11101011",
        "110110011",
        "11000010111",
        "1110000001011",
        "1000010100111",
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per document, benchmark item and alignment that satisfies ``rule``.

    The output has ``doc_id``, ``item_id``, ``doc_start`` and ``item_start`` (zero-based word offsets),
    ``n_words`` and ``n_substitutions``. Case and punctuation are ignored. Null and empty texts never
    match, null IDs are treated as regular values, and duplicate rows count once. Texts are never
    truncated, extra columns are ignored, and the result is empty if either input is empty.
    """
    doc_hashes = docs.select("doc_id", _text_hash().alias("text_id")).distinct()
    overlaps = _overlaps_by_text(docs, benchmark, rule).withColumnRenamed(
        "doc_id", "text_id"
    )
    return doc_hashes.join(overlaps, "text_id").drop("text_id")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and the maximum ``matched_words`` for each input row."""
    grouped_overlaps = _overlaps_by_text(docs, benchmark, rule).groupBy(
        F.col("doc_id").alias("text_id")
    )
    counts = grouped_overlaps.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max(F.col("n_words") - F.col("n_substitutions")).alias("matched_words"),
    )
    report = join_lookup(
        docs.select("doc_id", _text_hash().alias("text_id")), counts, ["text_id"]
    )
    metric_cols = [
        zero_if_null(name).alias(name) for name in ("n_items", "matched_words")
    ]
    return report.select(
        "doc_id", F.isnotnull("n_items").alias("contaminated"), *metric_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose own text overlaps a benchmark item, leaving the rest unchanged."""
    return anti_join_ids(docs, _overlaps_by_text(docs, benchmark, rule), _text_hash())


def _text_hash() -> Column:
    return F.xxhash64("text")


def _overlaps_by_text(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Like ``find_overlaps``, but with the text hash as ``doc_id``. Duplicate documents and items are verified once."""
    texts = docs.select(_text_hash().alias("doc_id"), "text")
    items = benchmark.select("item_id", _words().alias("item_words")).withColumn(
        "item", F.xxhash64("item_words")
    )
    distinct_items = items.select("item", "item_words").distinct()
    item_seeds = stage(
        _generate_seeds(
            distinct_items, "item", F.col("item_words"), rule
        ).withColumnRenamed("at", "item_at")
    )

    hits = _apply_bloom_filter(
        _generate_seeds(texts, "doc_id", _words(), rule), item_seeds
    ).join(broadcast_if_small(item_seeds), "seed")
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    hit_bounds = [
        F.min("item_at").alias("first_hit"),
        F.max("item_at").alias("last_hit"),
    ]
    alignments = stage(hits.groupBy("doc_id", "item", shift).agg(*hit_bounds))

    # Slice only the span around the seed hits from the document and the item, regardless of their length.
    span_start = F.greatest(F.col("first_hit") - rule.window, -F.col("shift"), F.lit(0))
    span_length = F.col("last_hit") + rule.window - F.col("first")
    spans = join_lookup(alignments, distinct_items, ["item"], "inner").withColumn(
        "first", span_start
    )
    expected_words = F.slice("item_words", F.col("first") + 1, span_length)
    min_matches = F.least(F.size("item_words"), F.lit(rule.matches))
    span = F.struct(
        "item",
        "shift",
        "first",
        expected_words.alias("wanted"),
        min_matches.alias("needed"),
    )
    spans_by_doc = spans.groupBy("doc_id").agg(F.collect_list(span).alias("stretches"))
    candidate_docs = join_lookup(
        semi_join_ids(texts, alignments).distinct(), spans_by_doc, ["doc_id"], "inner"
    )
    tokenized_docs = candidate_docs.select(
        "doc_id", _words().alias("words"), "stretches"
    )
    candidate_spans = tokenized_docs.select(
        "doc_id", F.inline(F.transform("stretches", _with_candidate_words))
    )
    overlaps = _verify_alignments(candidate_spans, rule).join(
        items.select("item", "item_id"), "item"
    )
    return overlaps.select(
        "doc_id", "item_id", "doc_start", "item_start", "n_words", "n_substitutions"
    ).distinct()


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _generate_seeds(
    df: DataFrame, key_col: str, words: Column, rule: OverlapRule
) -> DataFrame:
    """Return ``key_col``, word offset ``at`` and ``seed`` for every mask at every position where it fits."""
    hashes, position = F.col("hashes"), F.col("at")

    def build_seed(mask_index: int, mask: str) -> Column:
        selected_hashes = [
            F.get(hashes, position + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        return F.when(
            position + len(mask) <= F.size(hashes),
            F.xxhash64(F.lit(mask_index), *selected_hashes),
        )

    hashed_df = df.select(
        key_col, F.transform(words, lambda word: F.xxhash64(word)).alias("hashes")
    )
    # Plain posexplode would add a filter on the array size, which tokenizes every text a second time.
    exploded_df = hashed_df.select(
        key_col, "hashes", F.posexplode_outer("hashes").alias("at", "word")
    )
    seeds = F.stack(
        F.lit(len(rule.masks)),
        *[build_seed(mask_index, mask) for mask_index, mask in enumerate(rule.masks)],
    )
    return exploded_df.select(key_col, "at", seeds.alias("seed")).filter(
        F.col("seed").isNotNull()
    )


def _apply_bloom_filter(seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Prefilter ``seeds`` with a Bloom filter built from ``item_seeds``. There are no false negatives.

    The filter is a table of at most ``BLOOM_FILTER_WORDS`` 64-bit words, and each seed sets four bits in
    one word. This avoids shuffling all corpus seeds even when the benchmark is too large to broadcast.
    """
    word_index = F.pmod(F.shiftright("seed", 24), F.lit(BLOOM_FILTER_WORDS)).alias(
        "word"
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {6 * n}) & 63))" for n in range(4)
        )
    )
    bloom_filter = item_seeds.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits"))
    joined_df = seeds.select("*", word_index).join(F.broadcast(bloom_filter), "word")
    return joined_df.filter(F.col("bits").bitwiseAND(bitmask) == bitmask).select(
        *seeds.columns
    )


def _with_candidate_words(stretch: Column) -> Column:
    """Add the aligned document words to a span. Slicing before exploding avoids copying the full text into each row."""
    return stretch.withField(
        "found",
        F.slice(
            "words", stretch["first"] + stretch["shift"] + 1, F.size(stretch.wanted)
        ),
    )


def _verify_alignments(candidate_spans: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep alignments with enough matching words in a window. Each overlap runs from the first such window to the last."""
    match_positions = F.col("equal")
    min_matches = F.col("needed")
    nullable_positions = F.transform(
        F.zip_with("wanted", "found", lambda a, b: a == b),
        lambda is_match, pos: F.when(is_match, pos),
    )
    window_starts = F.transform(
        match_positions,
        lambda pos, i: F.when(
            F.get(match_positions, i + min_matches - 1) - pos < rule.window, i
        ),
    )
    first_match = F.array_min("windows")
    last_match = F.array_max("windows") + min_matches - 1
    n_words = (
        F.get(match_positions, last_match) - F.get(match_positions, first_match) + 1
    )
    item_start = F.col("first") + F.get(match_positions, first_match)
    overlap = F.struct(
        (item_start + F.col("shift")).alias("doc_start"),
        item_start.alias("item_start"),
        n_words.alias("n_words"),
        (n_words - (last_match - first_match + 1)).alias("n_substitutions"),
    )
    return (
        candidate_spans.withColumn("equal", F.array_compact(nullable_positions))
        .withColumn("windows", window_starts)
        .select(
            "doc_id",
            "item",
            F.inline(F.when(first_match.isNotNull(), F.array(overlap))),
        )
    )
