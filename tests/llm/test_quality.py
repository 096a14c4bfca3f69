"""Tests for the quality classifier. The low-quality texts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import quality
from shelfcast.llm.queries import quality_scores, table
from shelfcast.session import create_summary_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = quality.initial_weights(
        quality.QualitySettings(encoding_size=4, attention_size=3)
    )
    weights = {
        name: 0.3 * rng.normal(size=values.shape)
        for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(8, quality.N_FEATURES))
    counts = np.array([1, 4, 3])
    labels = np.array([1, 0, 0.5])

    def compute_loss():
        scores = quality.forward(weights, inputs, counts).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in quality.loss_gradients(
        weights, inputs, counts, labels
    ).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        base_loss = compute_loss()
        weights[name] += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_batch_features_match_per_text_features():
    texts = [
        generate_text(300, 1).encode(),
        b"",
        b"same same",
        b"same",
        b" \n",
        "é!".encode() * 400,
    ]
    batch_features, counts = quality.passage_features(texts)
    assert counts.tolist() == [len(text) // quality.PASSAGE_BYTES + 1 for text in texts]
    assert np.array_equal(
        batch_features,
        np.concatenate([quality.passage_features([text])[0] for text in texts]),
    )


def test_attention_peaks_on_low_quality_passage(spark):
    def make_text(n):
        spam = "BUY!! NOW!! " * 40 if n % 2 else ""
        return f"{generate_text(50 * (n % 9), n)} {spam}{generate_text(450 - 50 * (n % 9), -n)}"

    docs_df = documents(spark, [(n, make_text(n)) for n in range(200)])
    model = quality.fit_quality_model(
        docs_df,
        create_summary_df(spark, [(n, 1 - n % 2) for n in range(150)], LABELS_SCHEMA),
    )
    scored_df = quality.score_quality(docs_df.filter("doc_id >= 150"), model)
    for n, (score, attention) in collect_by_id(scored_df, "score", "attention").items():
        assert (score > 0.5) == (n % 2 == 0) and sum(attention) == pytest.approx(1)
        if n % 2:
            passage_length = len(make_text(n)) // len(attention)
            assert (
                "BUY"
                in make_text(n)[np.argmax(attention) * passage_length :][
                    :passage_length
                ]
            )


def test_scoring_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(60_000, 1)),
        (4, "x"),
        (4, "x"),
        (None, "y"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    labels_df = with_conflicting_columns(
        create_summary_df(
            spark, [(1, 0), (3, 1), (4, 0), (4, 1), (2, None), (None, 1)], LABELS_SCHEMA
        )
    )
    scored_df = quality.score_quality(
        docs_df,
        quality.fit_quality_model(docs_df, labels_df, quality.QualitySettings(steps=5)),
    )
    scores = collect_by_id(scored_df, "score")
    assert scored_df.count() == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == pytest.approx(scores[2])
    untrained_model = quality.fit_quality_model(docs_df, labels_df.limit(0))
    assert set(
        collect_by_id(quality.score_quality(docs_df, untrained_model), "score").values()
    ) == {0.5}
    assert quality.score_quality(docs_df.limit(0), untrained_model).isEmpty()


def test_held_out_recall_per_class_on_sample_corpus(spark, corpus_dir):
    holdout_df = (
        quality_scores(spark, corpus_dir)
        .filter("held_out")
        .join(table(spark, corpus_dir, "labels"), "doc_id")
    )
    recalls = (
        holdout_df.groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) >= 0.9
