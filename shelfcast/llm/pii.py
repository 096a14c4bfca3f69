"""PII detection and redaction for e-mail and IP addresses, card and phone numbers, and access keys.

Regex patterns match the standard formats. A character-level BiLSTM-CRF detects what they miss, such as
``name [at] host [dot] org``, national phone formats, keys, and any other kind with labelled training data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import with_computed_columns
from shelfcast.llm.frames import (
    bounded_sample,
    excerpt,
    unique_column_name,
    text_or_empty,
)
from shelfcast.llm.pii_patterns import PATTERNS, is_valid, find_pattern_spans
from shelfcast.llm.pii_surrogates import generate_surrogate_examples
from shelfcast.llm.tagger import Span, Tagger, TaggerSettings, train_tagger

PATTERN_KINDS = tuple(PATTERNS)
EXCERPT_LENGTH = 500
INSIDE_WORD = re.compile(r"(?<=[A-Za-z0-9])[A-Za-z0-9]")
SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


def fit_tagger(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    max_documents: int = 2_000,
    n_surrogates: int = 10_000,
    settings: TaggerSettings = TaggerSettings(),
) -> Tagger:
    """Train a tagger on ``n_surrogates`` synthetic values inserted into excerpts of the corpus.

    ``labelled`` adds manually labelled examples, with ``text`` and ``spans`` as an array of
    (kind, start, end). At most ``max_documents`` rows are sampled from each DataFrame. Incomplete, empty
    or out-of-bounds spans are ignored. If there is no training text, the tagger detects nothing.
    """
    sample = bounded_sample(
        docs.select("text").filter(F.col("text") != ""), max_documents
    )
    excerpts = [
        text
        for _, text in sorted(sample.select("draw", excerpt(EXCERPT_LENGTH)).collect())
    ]
    examples = generate_surrogate_examples(excerpts, n_surrogates, settings.seed)
    if labelled is not None:
        for row in bounded_sample(
            labelled.select("text", "spans").dropna(), max_documents
        ).collect():
            spans = [
                Span(span.kind, span.start, span.end)
                for span in row.spans
                if span and None not in tuple(span)
            ]
            examples.append(
                (
                    row.text,
                    [
                        span
                        for span in spans
                        if 0 <= span.start < span.end <= len(row.text)
                    ],
                )
            )
    return train_tagger(examples, settings)


def detect_pii_spans(
    texts: Sequence[str], tagger: Tagger
) -> list[list[tuple[str, int, int, bool]]]:
    """Return (kind, start, end, by_pattern) spans for each text, sorted by start, then in ``PATTERN_KINDS`` order.

    Tagger spans are expanded so they do not split a number or ASCII word. They are included only if
    they then pass validation for their kind and do not overlap a regex match.
    """
    results = []
    for text, tagger_spans in zip(texts, tagger.tag(texts)):
        pattern_spans = find_pattern_spans(text)
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False)
            for span in _additional_tagger_spans(text, tagger_spans, pattern_spans)
        ]
        results.append(sorted(spans, key=lambda span: span[1]))
    return results


def _additional_tagger_spans(
    text: str, tagger_spans: Sequence[Span], pattern_spans: Sequence[Span]
) -> Iterator[Span]:
    matched_positions = {
        position for span in pattern_spans for position in range(span.start, span.end)
    }
    prev_end = 0
    for kind, start, end in tagger_spans:
        if start < prev_end:
            continue
        while start > prev_end and INSIDE_WORD.match(text, start):
            start -= 1
        while INSIDE_WORD.match(text, end):
            end += 1
        prev_end = end
        if matched_positions.isdisjoint(range(start, end)) and is_valid(
            kind, text[start:end]
        ):
            yield Span(kind, start, end)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace a ``spans`` column with the PII detected in each row's full ``text``.

    Offsets are in code points, with exclusive ends. Null or empty texts have no spans. Duplicate rows
    get identical spans, other columns pass through, and empty input produces empty output.
    """
    return with_computed_columns(
        docs,
        text_or_empty(),
        SPANS_SCHEMA,
        lambda: lambda batch: [detect_pii_spans(batch.to_pylist(), tagger)],
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans (including
    nulls) and other columns are unchanged, except that ``n_chars``, if present, is updated for redacted texts.
    """

    def mask_batch(batch: pa.Array) -> list[list[str | None]]:
        texts = batch.to_pylist()
        return [
            [
                _mask_spans(text, spans) if spans else None
                for text, spans in zip(texts, detect_pii_spans(texts, tagger))
            ]
        ]

    masked_col = unique_column_name(docs)
    updates = {"text": F.coalesce(masked_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(masked_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return (
        with_computed_columns(
            docs, text_or_empty(), f"{masked_col} string", lambda: mask_batch
        )
        .withColumns(updates)
        .drop(masked_col)
    )


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
