"""Corpus preprocessing pipeline: language filtering, near-deduplication, decontamination, PII masking and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``benchmark``
tables. Every stage except the last returns the retained rows and preserves all input columns, regardless
of their names. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import bpe, decontamination, language, near_duplicates, pii
from shelfcast.llm.byte_level import Vocabulary
from shelfcast.llm.queries import held_out, table, token_digests
from shelfcast.scratch import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not in a known corpus language or that contain no letters.

    Null and empty texts are dropped too. The language model is fitted on rows that have an id and a
    ``lang``; if there are none, only texts without letters are dropped. Duplicate rows get the same result.
    """
    return language.filter_by_language(
        docs, language.fit_language_model(docs.filter(~held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles.

    Each group keeps one row, with the smallest id. Texts without words are never treated as duplicates.
    Rows with an unambiguous id take precedence over rows whose id is null or shared with a different text.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows are matched on text only; null texts are kept."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact addresses, card and phone numbers and access keys. All rows are kept, and null texts stay null."""
    return pii.redact(docs, pii.fit_tagger(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, token count, token digest and decoded-text digest.

    Produces one row per input row. Null text is treated as empty, and other columns are dropped.
    """
    return token_digests(
        bpe.encode(
            docs.select("doc_id", "text"),
            Vocabulary.load(),
            packed=True,
            read_back=True,
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
