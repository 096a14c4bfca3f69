"""Tests for language identification on synthetic languages and the sample corpus."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import language
from shelfcast.llm.frames import bounded_sample
from shelfcast.llm.queries import document_languages, table
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(60, i, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 40)
    ]
    edge_cases = [
        (500, None, "aa"),
        (501, "123", "zz"),
        (502, generate_text(9, 1), None),
        rows[0],
    ]
    return language.fit_language_model(
        with_conflicting_columns(documents(spark, rows + edge_cases))
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["Abab ka", "kalo ba", "жало"]
    ngram_sets = [
        {f" {t.lower()} "[i : i + n] for n in (1, 2, 3) for i in range(len(t) + 3 - n)}
        for t in texts
    ]
    vectorizer = language.NgramVectorizer(
        np.unique(
            np.concatenate([language.ngram_hashes(text, 3) for text in texts[:2]])
        ),
        3,
    )
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:2]]
        for a in ngram_sets
    ]
    assert vectorizer.product(texts, vectorizer.presence(texts[:2]).T) == pytest.approx(
        np.array(expected)
    )


def test_ridge_regression_is_exact_when_all_points_are_landmarks():
    points = np.random.default_rng(0).random((12, 30))
    kernel = points @ points.T
    targets = np.eye(12)[:, :3]
    expected = np.linalg.solve(kernel + 0.1 * np.eye(12), targets)
    assert language.ridge_coefficients(kernel, kernel, targets, 0.1) == pytest.approx(
        expected
    )


def test_identifies_and_filters_edge_case_rows(spark, model):
    long_text = generate_text(8, 1, "bb") + " " + generate_text(50_000, 2, "cc")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, long_text),
        (5, generate_text(4, 3).upper()),
        (None, generate_text(30, 4, "bb")),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*rows, rows[4], (6, "これは別の文字で書かれた長い文章です。" * 3)]
        )
    )
    predictions = collect_by_id(
        language.identify_languages(docs_df, model), "lang_pred", "score"
    )
    assert predictions[1] == predictions[2] == predictions[3] == ("und", 0)
    assert [predictions[doc_id][0] for doc_id in (4, 5, None)] == ["cc", "aa", "bb"]
    filtered_df = language.filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and sorted(
        str(row.doc_id) for row in filtered_df.collect()
    ) == ["4", "5", "5", "None"]
    assert set(
        collect_by_id(
            language.filter_by_language(docs_df, model, wanted=["cc"]), "lang"
        )
    ) == {4}


def test_untrained_model_predicts_undetermined_and_keeps_alphabetic_text(spark):
    docs_df = documents(spark, [(1, "kalo"), (2, "7")])
    untrained = language.fit_language_model(docs_df)
    assert set(
        collect_by_id(
            language.identify_languages(docs_df, untrained), "lang_pred", "score"
        ).values()
    ) == {("und", 0)}
    assert set(
        collect_by_id(language.filter_by_language(docs_df, untrained), "text")
    ) == {1}
    assert language.identify_languages(
        docs_df.limit(0), language.fit_language_model(docs_df.limit(0))
    ).isEmpty()


def test_training_sample_is_bounded_stratified_and_deterministic(spark):
    df = spark.range(20_000).withColumn(
        "lang", F.when(F.col("id") < 30, "rare").otherwise("common")
    )
    sampled_rows = bounded_sample(df, 400, "lang").collect()
    assert (
        150 < len(sampled_rows) <= 400
        and sum(row.lang == "rare" for row in sampled_rows) == 30
    )
    assert sampled_rows == bounded_sample(df.repartition(7), 400, "lang").collect()


def test_learns_language_from_mostly_duplicate_documents(spark):
    rows = [(i, generate_text(40, i), "aa") for i in range(30)] + [
        (i, generate_text(40, i % 3, "bb"), "bb") for i in range(30, 3_000)
    ]
    docs_df = documents(spark, rows)
    fitted_model = language.fit_language_model(
        docs_df, language.LanguageSettings(max_documents=20)
    )
    assert fitted_model.languages == ("aa", "bb") and language.filter_by_language(
        docs_df, fitted_model
    ).count() == len(rows)


def test_holdout_accuracy_on_sample_data(spark, corpus_dir):
    predictions_df = document_languages(spark, corpus_dir).join(
        table(spark, corpus_dir, "documents"), "doc_id"
    )
    rows = (
        predictions_df.filter("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert (
        np.mean(
            [
                row.lang == row.lang_pred and row.score >= language.MIN_SCORE
                for row in rows
            ]
        )
        >= 0.99
    )
