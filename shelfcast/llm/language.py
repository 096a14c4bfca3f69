"""Language identification using string kernels and kernel ridge regression.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share, and
is normalized so that self-similarity is 1. The full kernel matrix is approximated from a few hundred
landmark texts (the Nystroem method), and a one-vs-rest ridge regression with 0/1 targets is fitted
for each language.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import BatchFunction, with_computed_columns, distinct
from shelfcast.llm.frames import (
    bounded_sample,
    excerpt,
    unique_column_name,
    text_or_empty,
)
from shelfcast.scratch import stage

UNDETERMINED = "und"
MIN_SCORE = 0.3
HASH_BITS = 22
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
BATCH_CELLS = 1 << 21
EXCERPT_LENGTHS = (24, 64, 256, 1024)
# Weight of an implicit "unknown language" class when normalizing the regression outputs.
SCORE_SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. ``max_documents`` caps the sample size, which is split equally across languages."""

    max_documents: int = 3_000
    landmarks: int = 256
    longest_gram: int = 4
    ridge: float = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` has one row per landmark n-gram and one column per language.

    The weights are the product of the landmarks' presence matrix and the regression coefficients.
    Precomputing it gives the same outputs as evaluating the kernel, at a fraction of the cost per text.
    """

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray


def ngram_hashes(text: str, max_ngram_length: int) -> np.ndarray:
    """Return the distinct character n-gram hashes of a text, lowercased and padded with a space at each end."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = np.ones(len(code_points), np.uint32)
    hashes_by_length = []
    for offset in range(min(max_ngram_length, len(code_points))):
        hashes = (
            hashes[: len(code_points) - offset] + code_points[offset:]
        ) * HASH_MULTIPLIER
        hashes_by_length.append(hashes)
    return distinct(np.concatenate(hashes_by_length) >> (32 - HASH_BITS))


class NgramVectorizer:
    """Converts texts to L2-normalized n-gram presence vectors, then keeps only the landmark n-grams."""

    def __init__(self, ngrams: np.ndarray, max_ngram_length: int) -> None:
        self.longest_gram = max_ngram_length
        self.width = len(ngrams)
        self.columns = np.full(1 << HASH_BITS, self.width, np.int32)
        self.columns[ngrams] = np.arange(self.width)

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return one presence vector per text. Its dot product with a landmark's vector is their kernel value."""
        matrix = np.zeros((len(texts), self.width + 1), np.float32)
        for row, text in zip(matrix, texts):
            ngrams = ngram_hashes(text, self.longest_gram)
            row[self.columns.take(ngrams)] = len(ngrams) ** -0.5
        return matrix[:, :-1]

    def product(self, texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Compute ``presence(texts) @ matrix`` in batches to bound memory use."""
        batch_size = max(1, BATCH_CELLS // (self.width + 1))
        return np.concatenate(
            [
                self.presence(texts[i : i + batch_size]) @ matrix
                for i in range(0, len(texts), batch_size)
            ]
        )


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text`` on a sample of at most ``settings.max_documents`` rows.

    Each sampled text is used both in full and as an excerpt, so the model also handles short texts.
    Rows with a null language or no letters are ignored, and duplicate rows count once. If no rows
    remain, the returned model has no languages.
    """
    labelled_df = docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    excerpt_length = F.lit(list(EXCERPT_LENGTHS))[
        F.pmod(F.crc32("text"), F.lit(len(EXCERPT_LENGTHS)))
    ]
    sampled_df = stage(
        bounded_sample(labelled_df, settings.max_documents, "lang").withColumn(
            "excerpt", excerpt(excerpt_length)
        )
    )
    landmarks = [
        row.excerpt
        for row in sampled_df.orderBy("draw").select("excerpt").head(settings.landmarks)
    ]
    if not landmarks:
        return LanguageModel(
            (),
            settings.longest_gram,
            np.zeros(0, np.uint32),
            np.zeros((0, 0), np.float32),
        )
    ngrams = distinct(
        np.concatenate(
            [ngram_hashes(text, settings.longest_gram) for text in landmarks]
        )
    )

    def make_kernel_fn() -> BatchFunction:
        vectorizer = NgramVectorizer(ngrams, settings.longest_gram)
        basis = vectorizer.presence(landmarks).T
        return lambda texts: [
            [row.tobytes() for row in vectorizer.product(texts.to_pylist(), basis)]
        ]

    examples = sampled_df.select(
        "draw", "lang", F.posexplode(F.array("text", "excerpt")).alias("form", "text")
    )
    rows = (
        with_computed_columns(examples, F.col("text"), "kernel binary", make_kernel_fn)
        .select("draw", "form", "lang", "kernel")
        .collect()
    )
    rows.sort()
    languages = tuple(sorted({row.lang for row in rows}))
    kernel = np.stack([np.frombuffer(row.kernel, np.float32) for row in rows])
    targets = np.array(
        [[row.lang == language for language in languages] for row in rows], float
    )
    basis = NgramVectorizer(ngrams, settings.longest_gram).presence(landmarks)
    coefficients = ridge_coefficients(kernel, basis @ basis.T, targets, settings.ridge)
    return LanguageModel(
        languages,
        settings.longest_gram,
        ngrams,
        basis.T @ coefficients.astype(np.float32),
    )


def ridge_coefficients(
    kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit kernel ridge regression on Nystroem features, returning one coefficient per landmark and target column."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(float))
    nonzero_mask = eigenvalues > 1e-5
    whitening = eigenvectors[:, nonzero_mask] / np.sqrt(eigenvalues[nonzero_mask])
    features = kernel @ whitening
    regularized_gram = features.T @ features + l2_penalty * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(regularized_gram, features.T @ targets)


def identify_languages(
    docs: DataFrame, model: LanguageModel, prefix: str = ""
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1 to each row, based only on its full ``text``.

    The score is the top language's share of all positive outputs, and is low for mixed-language texts
    and unknown scripts. Rows get ``und`` and 0 if the text is null or has no letters, or if the model has
    no languages. Ties are broken alphabetically. Existing columns with the output names are overwritten;
    set ``prefix`` to avoid this. Duplicate rows are preserved, and empty input returns no rows.
    """

    def make_predict_fn() -> BatchFunction:
        vectorizer = NgramVectorizer(model.grams, model.longest_gram)

        def predict_batch(batch: pa.Array) -> tuple[list[str], np.ndarray]:
            texts = batch.to_pylist()
            if not model.languages:
                return [UNDETERMINED] * len(texts), np.zeros(len(texts))
            outputs = vectorizer.product(texts, model.weights).astype(float)
            positive_outputs = np.maximum(outputs, 0)
            has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
            predictions = np.where(
                has_letters,
                np.array(model.languages)[outputs.argmax(axis=1)],
                UNDETERMINED,
            )
            return predictions.tolist(), has_letters * positive_outputs.max(axis=1) / (
                positive_outputs.sum(axis=1) + SCORE_SMOOTHING
            )

        return predict_batch

    return with_computed_columns(
        docs,
        text_or_empty(),
        f"{prefix}lang_pred string, {prefix}score double",
        make_predict_fn,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted to be in a ``wanted`` language (default: any in the model) with at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    prefix = unique_column_name(docs)
    language_col = f"{prefix}lang_pred"
    score_col = f"{prefix}score"
    is_accepted = F.col(language_col).isin(
        list(model.languages if wanted is None else wanted)
    ) & (F.col(score_col) >= min_score)
    return (
        identify_languages(docs, model, prefix)
        .filter(is_accepted)
        .drop(language_col, score_col)
    )
