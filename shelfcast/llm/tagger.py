"""Span tagging with a character-level bidirectional LSTM-CRF (Lample et al., 2016).

Texts of any length are processed in overlapping windows. Each character is scored by the window
that has context on both sides of it. A single Viterbi path is then decoded over the whole text,
so spans that cross window boundaries are not split.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfcast.llm import crf, lstm
from shelfcast.llm.adam import Weights, minimise
from shelfcast.llm.batches import sizes_to_offsets, concat_ranges, run_starts

CORE, MARGIN = 288, 24
BATCH_WINDOWS = 384
PADDING = ord("\n")
NON_ASCII_SYMBOL = 128
# ASCII characters map to themselves, except that all digits share one symbol.
CODE_POINT_TO_SYMBOL = np.array(
    [ord("0") if chr(code).isdigit() else code for code in range(NON_ASCII_SYMBOL + 1)],
    np.uint8,
)


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class TaggerSettings:
    """Network dimensions and training hyperparameters."""

    embedding_size: int = 8
    hidden_size: int = 12
    window: int = 80
    batch_windows: int = 32
    steps: int = 1_200
    learning_rate: float = 0.02
    seed: int = 42


def text_to_symbols(text: str) -> np.ndarray:
    """Map each code point to the network's input symbol."""
    return CODE_POINT_TO_SYMBOL.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


@dataclass(frozen=True)
class Tagger:
    """A trained network and the span kinds it predicts."""

    kinds: tuple[str, ...]
    weights: Weights

    @property
    def transitions(self) -> np.ndarray:
        learned = self.weights["transitions"]
        return np.where(
            crf.allowed_transitions(len(learned)), learned, crf.FORBIDDEN_SCORE
        )

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans on each text's Viterbi path, in order. Texts are tagged independently."""
        spans: list[list[Span]] = [[] for _ in texts]
        if not self.kinds or not texts:
            return spans
        windows, offsets = split_into_windows(texts)
        transitions = self.transitions
        gains = np.concatenate(
            [
                crf.max_span_gains(scores, transitions).T.ravel()
                for scores in self.scores(windows)
            ]
        )
        text_starts = offsets[:-1]
        max_gains = np.maximum.reduceat(gains, offsets[:-1])
        gain_threshold = min(0, transitions[0, 0] - transitions[1:, 0].max())
        is_candidate = np.zeros(len(gains), bool)
        for text_idx in np.flatnonzero(max_gains >= gain_threshold):
            text_slice = slice(
                text_starts[text_idx], text_starts[text_idx] + len(texts[text_idx])
            )
            is_candidate[text_slice] = crf.span_candidate_mask(
                gains[text_slice], transitions
            )
        positions = np.flatnonzero(is_candidate)
        if not len(positions):
            return spans

        # Recompute scores for the few candidate windows; caching every score would use far more memory.
        window_ids, inverse_idx = np.unique(positions // CORE, return_inverse=True)
        scores = np.concatenate(list(self.scores(windows[window_ids])), axis=2)[
            positions % CORE, :, inverse_idx
        ]
        run_lengths = np.diff(
            run_starts(positions - np.arange(len(positions))), append=len(positions)
        )
        tags = crf.viterbi_decode(scores, run_lengths, transitions)
        boundaries = np.append(np.flatnonzero((tags == 0) | (tags % 2 == 1)), len(tags))
        span_starts = np.flatnonzero(tags % 2 == 1)
        span_lengths = (
            boundaries[np.searchsorted(boundaries, span_starts, side="right")]
            - span_starts
        )
        text_indices = (
            np.searchsorted(offsets, positions[span_starts], side="right") - 1
        )
        for text_idx, begin_idx, length in zip(
            text_indices.tolist(), span_starts.tolist(), span_lengths.tolist()
        ):
            start = int(positions[begin_idx] - text_starts[text_idx])
            spans[text_idx].append(
                Span(self.kinds[tags[begin_idx] // 2], start, start + length)
            )
        return spans

    def scores(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield emission scores for the window cores, one batch at a time, with shape (position, tag, window)."""
        for batch in np.array_split(windows, -(-len(windows) // BATCH_WINDOWS)):
            yield lstm.forward(self.weights, batch.T)[MARGIN:-MARGIN]


def split_into_windows(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of symbols per window, and each text's offset within the concatenated window cores.

    Each text starts a new core and is followed by padding, which also fills its outer margins.
    """
    window_counts = np.array([len(text) // CORE + 1 for text in texts])
    padded_offsets = sizes_to_offsets(window_counts * CORE + 2 * MARGIN)
    symbols = np.full(padded_offsets[-1], PADDING, np.uint8)
    for text, start in zip(texts, (padded_offsets + MARGIN).tolist()):
        symbols[start : start + len(text)] = text_to_symbols(text)
    starts = (
        np.repeat(padded_offsets[:-1], window_counts)
        + concat_ranges(np.zeros_like(window_counts), window_counts) * CORE
    )
    return np.lib.stride_tricks.sliding_window_view(symbols, CORE + 2 * MARGIN)[
        starts
    ], sizes_to_offsets(window_counts * CORE)


def loss_gradients(tagger: Tagger, symbols: np.ndarray, tags: np.ndarray) -> Weights:
    """Compute gradients of the CRF negative log-likelihood plus per-character cross-entropy, averaged over characters.

    The cross-entropy term makes the emission scores confident on their own, leaving few candidates to decode.
    """
    caches: list[lstm.StepCache] = []
    scores = lstm.forward(tagger.weights, symbols, caches)
    d_scores, d_transitions = crf.likelihood_gradients(scores, tagger.transitions, tags)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    d_scores += exp_scores / exp_scores.sum(axis=1, keepdims=True) - (
        tags[:, None] == np.arange(scores.shape[1])[:, None]
    )
    gradients = lstm.backward(tagger.weights, symbols, caches, d_scores / tags.size)
    return {**gradients, "transitions": d_transitions / tags.size}


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    settings: TaggerSettings = TaggerSettings(),
) -> Tagger:
    """Train a tagger on texts and their labelled spans, which must not overlap. With no spans, it predicts none."""
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    rng = np.random.default_rng(settings.seed)
    n_tags = 2 * len(kinds) + 1
    weights = lstm.initial_weights(
        len(CODE_POINT_TO_SYMBOL),
        settings.embedding_size,
        settings.hidden_size,
        n_tags,
        rng,
    )
    tagger = Tagger(
        kinds, {**weights, "transitions": np.zeros((n_tags, n_tags), np.float32)}
    )
    if not kinds:
        return tagger

    # Occasionally insert a long gap so the network sees end-of-text padding during training.
    gaps = np.where(rng.random(len(examples)) < 0.1, settings.window // 2, 1)
    text_starts = (
        sizes_to_offsets([len(text) for text, _ in examples] + gaps) + settings.window
    )
    symbols = np.full(text_starts[-1] + settings.window, PADDING, np.uint8)
    tags = np.zeros(len(symbols), np.uint8)
    for (text, spans), start in zip(examples, text_starts.tolist()):
        symbols[start : start + len(text)] = text_to_symbols(text)
        for span in spans:
            tags[start + span.start : start + span.end] = 2 * kinds.index(span.kind) + 2
            tags[start + span.start] -= 1

    def compute_batch_gradients() -> Weights:
        window_starts = rng.integers(
            len(symbols) - settings.window, size=settings.batch_windows
        )
        positions = np.arange(settings.window)[:, None] + window_starts
        return loss_gradients(
            tagger, symbols[positions], tags[positions].astype(np.int64)
        )

    minimise(
        tagger.weights,
        compute_batch_gradients,
        settings.steps,
        settings.learning_rate,
        max_norm=0.5,
    )
    return tagger
