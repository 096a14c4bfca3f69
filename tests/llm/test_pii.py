"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import re
from itertools import product
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import crf, lstm, pii
from shelfcast.llm.pii_patterns import find_pattern_spans
from shelfcast.llm.pii_surrogates import generate_surrogate_examples
from shelfcast.llm.tagger import (
    CORE,
    Span,
    Tagger,
    TaggerSettings,
    split_into_windows,
    loss_gradients,
)
from shelfcast.session import create_summary_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_tagger(
        documents(
            spark,
            [(n, generate_text(120, n, "aa" if n % 3 else "bb")) for n in range(300)],
        )
    )


def find_reference_matches(text):
    def is_luhn_valid(digits):
        doubled = "".join(
            str(int(digit) * (1 + index % 2))
            for index, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: is_luhn_valid(re.sub(r"\D", "", value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(re.sub(r"\D", "", value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def compute_path_score(scores, transitions, path):
    return (
        scores[np.arange(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
    )


FRAGMENTS = [
    *"@.-+ (_aé01",
    "255",
    "256",
    "007",
    "1.2.3.4",
    "a@b.c",
    "4111111111111111",
    "+1 555",
    "0100 22",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_patterns_match_reference_implementation(text):
    assert find_pattern_spans(text) == find_reference_matches(text)


def test_patterns_take_linear_time_on_long_runs():
    assert find_pattern_spans("a" * 500_000 + " @ " + "7" * 500_000 + ".1.1.1") == []


def test_gradients_match_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in lstm.initial_weights(5, 2, 3, 3, rng).items()
    }
    model = Tagger(("kind",), {**weights, "transitions": rng.normal(size=(3, 3))})
    symbols = rng.integers(5, size=(4, 2))
    tags = np.array([[0, 1, 2, 0], [1, 1, 2, 2]]).T

    def compute_loss():
        total = 0
        for scores, true_tags in zip(
            np.moveaxis(lstm.forward(model.weights, symbols), 2, 0), tags.T
        ):
            path_scores = [
                compute_path_score(scores, model.transitions, np.array(path))
                for path in product(range(3), repeat=4)
            ]
            total += np.logaddexp.reduce(path_scores) - compute_path_score(
                scores, model.transitions, true_tags
            )
            total += (
                np.logaddexp.reduce(scores, axis=1) - scores[np.arange(4), true_tags]
            ).sum()
        return total / tags.size

    for name, gradient in loss_gradients(model, symbols, tags).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        base_loss = compute_loss()
        model.weights[name] += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize("seed", range(25))
def test_viterbi_finds_best_path_and_candidate_mask_covers_spans(seed):
    rng = np.random.default_rng(seed)
    transitions = np.where(
        crf.allowed_transitions(3), rng.normal(size=(3, 3)), crf.FORBIDDEN_SCORE
    )
    lengths = np.array([2, 6, 1])
    scores = 2 * rng.normal(size=(9, 3)) + [2, 0, 0]
    decoded_tags = crf.viterbi_decode(scores, lengths, transitions)
    for emissions, tags in zip(
        np.split(scores, [2, 8]), np.split(decoded_tags, [2, 8])
    ):
        padded = np.pad(emissions, [(1, 1), (0, 0)])
        paths = product(range(3), repeat=len(emissions))
        assert tuple(tags) == max(
            paths,
            key=lambda path: compute_path_score(
                padded, transitions, np.array([0, *path, 0])
            ),
        )
        assert crf.span_candidate_mask(
            crf.max_span_gains(emissions[:, :, None], transitions)[:, 0], transitions
        )[tags > 0].all()


def test_detects_held_out_spans_and_ignores_clean_text(tagger):
    examples = generate_surrogate_examples(
        [generate_text(80, 1000 + n) for n in range(50)], 600, seed=7
    )
    predicted_spans = tagger.tag([text for text, _ in examples])
    assert (
        np.mean(
            [
                spans == expected
                for spans, (_, expected) in zip(predicted_spans, examples)
            ]
        )
        > 0.95
    )
    clean_texts = [
        generate_text(400, 2000 + n, lang) + " Version 2.0, 1999."
        for n in range(20)
        for lang in ("aa", "bb", "cc")
    ]
    assert not any(pii.detect_pii_spans(clean_texts, tagger))


def test_span_crossing_window_boundary_is_not_split(tagger):
    email = "kim.lo [at] example [dot] org"
    filler_text = generate_text(200, 5)
    starts = range(CORE - len(email) - 2, CORE + 3)
    predicted_spans = tagger.tag(
        [f"{filler_text[: start - 2]}a {email} {filler_text}" for start in starts]
    )
    assert predicted_spans == [
        [Span("email", start, start + len(email))] for start in starts
    ]


def test_candidate_only_decoding_matches_full_decoding(tagger):
    text = " ".join(
        text
        for text, _ in generate_surrogate_examples([generate_text(80, 3)], 60, seed=3)
    )
    scores = np.concatenate(
        list(tagger.scores(split_into_windows([text])[0])), axis=2
    ).transpose(2, 0, 1)
    tags = crf.viterbi_decode(
        np.concatenate(scores)[: len(text)], np.array([len(text)]), tagger.transitions
    )
    span_positions = [
        position
        for span in tagger.tag(["", text])[1]
        for position in range(span.start, span.end)
    ]
    assert span_positions == np.flatnonzero(tags).tolist()


def test_partial_number_spans_are_expanded_before_validation():
    stub_tagger = SimpleNamespace(
        tag=lambda texts: [
            [Span("card", 0, 12), Span("phone", 12, 16), Span("phone", 21, 30)]
        ]
    )
    assert pii.detect_pii_spans(["5374040645122205 or 202-555-0143"], stub_tagger) == [
        [("phone", 20, 32, False)]
    ]


def test_redaction_handles_edge_case_rows(spark, tagger):
    long_text = generate_text(40_000, 9)
    secret = "3f9c2ab74e1d05c8b6a7f0e4d2c19b85a3e6f7d0"
    texts = {
        1: None,
        2: "",
        3: f"😀 {long_text} kim@example.org",
        4: f'kalo token = "{secret}" mitu call (202) 555-0143. nesa',
        None: "+1 202 555 0143 12 or 10.0.0.1",
    }
    docs_df = with_conflicting_columns(documents(spark, [*texts.items(), (2, "")]))
    redacted_df = pii.redact(docs_df, tagger)
    assert redacted_df.dtypes == docs_df.dtypes and redacted_df.count() == 6
    expected_texts = {
        **texts,
        3: f"😀 {long_text} [EMAIL]",
        4: 'kalo token = "[SECRET]" mitu call [PHONE]. nesa',
        None: "[PHONE] or [IP]",
    }
    expected_rows = {
        doc_id: (text, None if text is None else len(text))
        for doc_id, text in expected_texts.items()
    }
    assert collect_by_id(redacted_df, "text", "n_chars") == expected_rows
    spans = collect_by_id(
        pii.detect_pii(docs_df.withColumn("spans", docs_df.doc_id), tagger), "spans"
    )
    assert spans[1] == spans[2] == [] and spans[3] == [
        ("email", len(long_text) + 3, len(texts[3]), True)
    ]


def test_empty_corpus_falls_back_to_pattern_matching(spark):
    empty_df = documents(spark, [])
    untrained_tagger = pii.fit_tagger(empty_df)
    assert pii.redact(empty_df, untrained_tagger).isEmpty()
    assert pii.detect_pii_spans(["a@b.c 202-555-0143"], untrained_tagger) == [
        [("email", 0, 5, True)]
    ]


def test_learns_custom_entity_type_from_labelled_examples(spark):
    def make_example(n):
        prefix = generate_text(6, n)
        badge = f"ZX/{n * 7919 % 9000 + 1000}"
        return f"{prefix} {badge} {generate_text(6, -n)}", [
            ("badge", len(prefix) + 1, len(prefix) + 1 + len(badge))
        ]

    rows = [
        *map(make_example, range(200)),
        (None, None),
        ("short", [None, ("badge", 2, 99), (None, 0, 1)]),
    ]
    labelled_df = create_summary_df(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    trained_tagger = pii.fit_tagger(
        documents(spark, []), labelled_df, settings=TaggerSettings(steps=80)
    )
    text, spans = make_example(777)
    assert trained_tagger.tag([text]) == [spans]
