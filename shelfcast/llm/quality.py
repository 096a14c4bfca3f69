"""Document quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels are per document, but a single passage can make a document low quality. The model therefore
encodes every passage, pools the encodings with gated attention, and scores the pooled vector. The
encoder and attention layers are trained jointly on the document labels.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.adam import Weights, minimise
from shelfcast.llm.batches import (
    with_computed_columns,
    distinct,
    sizes_to_offsets,
    concat_ranges,
)
from shelfcast.llm.frames import bounded_sample, text_bytes

PASSAGE_BYTES = 256
WORD_BUCKETS = 32
# ASCII byte classes, whitespace first. Two more classes cover the remaining ASCII bytes and all non-ASCII bytes.
BYTE_CLASSES = (
    " \t",
    "\n\r",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"-()",
)
N_BYTE_CLASSES = len(BYTE_CLASSES) + 2
N_FEATURES = N_BYTE_CLASSES**2 + WORD_BUCKETS + 4
BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, chars in enumerate(BYTE_CLASSES) if chr(byte) in chars),
        len(BYTE_CLASSES) + (byte > 127),
    )
    for byte in range(256)
)
BYTE_TO_HASH = np.random.default_rng(0).integers(1 << 32, size=256, dtype=np.uint32)
BYTE_TO_HASH[list(b" \t\n\r")] = 0


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters. ``max_documents`` and ``max_passages`` cap the training sample without truncating documents."""

    max_documents: int = 4_000
    max_passages: int = 150_000
    encoding_size: int = 24
    attention_size: int = 12
    steps: int = 600
    batch_documents: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 1e-3
    seed: int = 42


class ForwardOutput(NamedTuple):
    """Forward pass outputs for a batch: four per-passage arrays followed by two per-document arrays."""

    encodings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Network weights, plus the feature mean and scale used to standardise inputs."""

    weights: Weights
    mean: np.ndarray
    spread: np.ndarray

    def standardise(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.spread


def passage_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split UTF-8 texts into evenly sized passages. Return a feature row per passage and a passage count per text.

    The features are byte-class bigram frequencies, hashed word frequencies, word repetition rates,
    word density and passage length. An empty text yields one empty passage.
    """
    text_lengths = np.array([len(text) + 1 for text in texts])
    passage_counts = -(-text_lengths // PASSAGE_BYTES)
    passage_idx = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    doc_length = np.repeat(text_lengths, passage_counts)
    n_passages = np.repeat(passage_counts, passage_counts)
    passage_sizes = (
        passage_idx + 1
    ) * doc_length // n_passages - passage_idx * doc_length // n_passages

    def count_per_passage(bins: np.ndarray, n_bins: int = 1) -> np.ndarray:
        return np.bincount(bins, minlength=len(passage_sizes) * n_bins).reshape(
            -1, n_bins
        )

    joined = b"\n" + b"\n".join(texts) + b"\n"
    class_ids = np.frombuffer(joined.translate(BYTE_TO_CLASS), np.uint8)
    bigram_bins = np.repeat(
        np.arange(len(passage_sizes)) * N_BYTE_CLASSES**2, passage_sizes
    )
    bigram_bins += class_ids[:-1] * N_BYTE_CLASSES + class_ids[1:]

    in_word = class_ids > 1
    word_starts = np.flatnonzero(in_word[1:] > in_word[:-1])
    word_hashes = np.add.reduceat(
        BYTE_TO_HASH.take(np.frombuffer(joined, np.uint8)[1:]),
        word_starts,
        dtype=np.uint32,
    )
    word_passage_ids = bigram_bins[word_starts] // N_BYTE_CLASSES**2
    passage_word_keys = word_passage_ids << 32 | word_hashes
    n_words = np.maximum(count_per_passage(word_passage_ids), 1)
    n_bytes = passage_sizes[:, None]
    ratios = [
        count_per_passage(bigram_bins, N_BYTE_CLASSES**2) / n_bytes,
        count_per_passage(
            word_passage_ids * WORD_BUCKETS + word_hashes % WORD_BUCKETS, WORD_BUCKETS
        )
        / n_words,
        count_per_passage(
            word_passage_ids[1:][passage_word_keys[1:] == passage_word_keys[:-1]]
        )
        / n_words,
        count_per_passage(distinct(passage_word_keys) >> 32) / n_words,
        n_words / n_bytes,
        n_bytes / PASSAGE_BYTES,
    ]
    return np.sqrt(np.hstack(ratios)), passage_counts


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (np.tanh(values / 2) + 1) / 2


def forward(
    weights: Weights, inputs: np.ndarray, passage_counts: np.ndarray
) -> ForwardOutput:
    """Run the forward pass. Each document's passages must be consecutive rows of ``inputs``."""
    doc_offsets = sizes_to_offsets(passage_counts)[:-1]
    encodings = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    signals = np.tanh(encodings @ weights["signal"])
    gates = _sigmoid(encodings @ weights["gate"])
    logits = (signals * gates) @ weights["attention"]
    attention = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, doc_offsets), passage_counts)
    )
    attention /= np.repeat(np.add.reduceat(attention, doc_offsets), passage_counts)
    pooled = np.add.reduceat(attention[:, None] * encodings, doc_offsets)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return ForwardOutput(encodings, signals, gates, attention, pooled, scores)


def loss_gradients(
    weights: Weights, inputs: np.ndarray, passage_counts: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over documents."""
    encodings, signals, gates, attention, pooled, scores = forward(
        weights, inputs, passage_counts
    )
    errors = (scores - labels) / len(labels)
    d_pooled = np.repeat(errors, passage_counts)[:, None] * weights["output"]
    d_logits = attention * (
        d_pooled * (encodings - np.repeat(pooled, passage_counts, axis=0))
    ).sum(axis=1)
    d_gated = d_logits[:, None] * weights["attention"]
    d_signals = d_gated * gates * (1 - signals**2)
    d_gates = d_gated * signals * gates * (1 - gates)
    d_encodings = (
        attention[:, None] * d_pooled
        + d_signals @ weights["signal"].T
        + d_gates @ weights["gate"].T
    )
    d_encodings *= 1 - encodings**2
    return {
        "encoder": inputs.T @ d_encodings,
        "encoder_bias": d_encodings.sum(axis=0),
        "signal": encodings.T @ d_signals,
        "gate": encodings.T @ d_gates,
        "attention": (signals * gates).T @ d_logits,
        "output": pooled.T @ errors,
        "output_bias": errors.sum(keepdims=True),
    }


def initial_weights(settings: QualitySettings) -> Weights:
    """Initialise random weights with a zero output layer, so every document scores 0.5."""
    rng = np.random.default_rng(settings.seed)
    encoding_size = settings.encoding_size
    attention_size = settings.attention_size
    return {
        "encoder": rng.normal(0, 0.3 * N_FEATURES**-0.5, (N_FEATURES, encoding_size)),
        "encoder_bias": np.zeros(encoding_size),
        "signal": rng.normal(0, encoding_size**-0.5, (encoding_size, attention_size)),
        "gate": rng.normal(0, encoding_size**-0.5, (encoding_size, attention_size)),
        "attention": rng.normal(0, 0.1, attention_size),
        "output": np.zeros(encoding_size),
        "output_bias": np.zeros(1),
    }


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 is good, 0 is bad) on a bounded sample of ``docs``.

    Null labels and labels with no matching ``doc_id`` are ignored. Multiple labels for a document
    are averaged. With no labels, the model scores every text 0.5.
    """
    mean_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = F.broadcast(bounded_sample(mean_labels, settings.max_documents))
    sample = (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(sampled_labels, "doc_id")
        .distinct()
    )

    def extract_features(chunk: pa.Array) -> tuple[list[bytes], np.ndarray]:
        features, counts = passage_features(chunk.to_pylist())
        return [
            bag.tobytes()
            for bag in np.split(
                features.astype(np.float16), sizes_to_offsets(counts)[1:-1]
            )
        ], counts

    bags = with_computed_columns(
        sample, F.col("text"), "bag binary, passages long", lambda: extract_features
    ).drop("text")
    running_total = F.sum("passages").over(Window.orderBy("draw", "bag"))
    eligible_bags = bags.filter(F.col("passages") <= settings.max_passages).withColumn(
        "so_far", running_total
    )
    rows = eligible_bags.filter(F.col("so_far") <= settings.max_passages).collect()
    features = np.frombuffer(b"".join(row.bag for row in rows), np.float16).reshape(
        -1, N_FEATURES
    )
    return _train(
        features,
        np.array([row.passages for row in rows]),
        np.array([row.label for row in rows]),
        settings,
    )


def _train(
    features: np.ndarray,
    passage_counts: np.ndarray,
    labels: np.ndarray,
    settings: QualitySettings,
) -> QualityModel:
    weights = initial_weights(settings)
    if not len(labels):
        return QualityModel(weights, np.zeros(N_FEATURES), np.ones(N_FEATURES))
    # Add a constant to the standard deviation so that low-variance features cannot dominate at inference time.
    model = QualityModel(
        weights,
        features.mean(axis=0, dtype=float),
        features.std(axis=0, dtype=float) + 0.05,
    )
    rng = np.random.default_rng(settings.seed)
    doc_offsets = sizes_to_offsets(passage_counts)

    def compute_batch_gradients() -> Weights:
        batch_idx = rng.integers(len(labels), size=settings.batch_documents)
        inputs = model.standardise(
            features[concat_ranges(doc_offsets[batch_idx], passage_counts[batch_idx])]
        )
        gradients = loss_gradients(
            weights, inputs, passage_counts[batch_idx], labels[batch_idx]
        )
        return {
            name: gradients[name] + settings.weight_decay * values
            for name, values in weights.items()
        }

    minimise(
        weights,
        compute_batch_gradients,
        settings.steps,
        settings.learning_rate,
        max_norm=5.0,
    )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the columns ``score``, the probability that the full ``text`` is good quality, and ``attention``.

    ``attention`` lists the passage weights in order, showing which passages drove the score. Null
    text is scored as empty text. Existing columns with these names are overwritten and all others
    pass through. Duplicate rows are each scored, and empty input gives empty output.
    """

    def score_chunk(chunk: pa.Array) -> tuple[np.ndarray, pa.Array]:
        features, counts = passage_features(chunk.to_pylist())
        result = forward(model.weights, model.standardise(features), counts)
        return result.scores, pa.ListArray.from_arrays(
            sizes_to_offsets(counts), result.attention.astype(np.float32)
        )

    return with_computed_columns(
        docs, text_bytes(), "score double, attention array<float>", lambda: score_chunk
    )
