"""Predefined queries that run the operators on a directory of Parquet tables and return easily compared results.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``conversations``, each as
``<name>.parquet``. Texts and token ids are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    bpe,
    chat,
    decontamination,
    language,
    near_duplicates,
    neighbours,
    pii,
    quality,
    token_files,
)
from shelfcast.llm.byte_level import Vocabulary
from shelfcast.llm.frames import text_bytes
from shelfcast.llm.resharding import ShardedFolder
from shelfcast.scratch import new_folder, stage

FOLDS = 5
MIN_QUALITY = 0.3
NEAR_DUPLICATE_RULE = near_duplicates.SimilarityRule(words=3, percent=85)
NEIGHBOURS, QUERY_EVERY = 20, 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are never trained on. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return the sizes and digests of its turns and loss text."""
    formatted = chat.format_conversations(turns)
    parsed = formatted.withColumns(
        {
            "turns": chat.parse_turns(F.col("formatted")),
            "loss": chat.loss_text(F.col("formatted"), F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII and return each document's pattern match counts and digest, plus all spans as ``kind:start:end``."""

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("matched", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    detections = pii.detect_pii(docs, pii.fit_tagger(docs))
    return detections.withColumn(
        "matched", F.filter("spans", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *map(count_matches, pii.PATTERN_KINDS),
        F.sha2(format_spans("matched"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on labels outside the holdout set and score every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(
        docs, table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on three-word shingles."""
    return near_duplicates.find_duplicate_groups(
        table(spark, data_dir, "documents"), NEAR_DUPLICATE_RULE
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    index = stage(neighbours.build_index(vectors))
    return neighbours.nearest_neighbours(
        index, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset, length and checksum."""
    token_dir = output_dir or new_folder(spark, "tokens")
    token_files.write_token_files(
        table(spark, data_dir, "documents"), token_dir, Vocabulary.load()
    )
    stored = token_files.read_token_files(spark, token_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def token_digests(encoded: DataFrame) -> DataFrame:
    """Add SHA-256 digests of the packed ``token_ids`` and the ``decoded`` text, and drop the text."""
    digests = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests).select(
        "doc_id", "n_tokens", *digests, "token_ids"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of the ids and decoded text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_digests(
        bpe.encode(docs, Vocabulary.load(), packed=True, read_back=True)
    ).drop("token_ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, allowing for some word substitutions."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(docs, benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on documents outside the holdout set and predict every document's language."""
    docs = table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~held_out()))
    predictions = language.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def resharded_documents(sharded_folder: ShardedFolder, n_shards: int) -> DataFrame:
    """Reshard a folder into ``n_shards`` shards of similar byte size and read back each row's shard and slot.

    ``grown_shard`` is null because a row's shard depends on the transfer plan, not on its key and the shard count.
    """
    sharded_folder.reshard(n_shards)
    return sharded_folder.read().select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
