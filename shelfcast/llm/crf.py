"""A linear-chain conditional random field (CRF) over BIO tags (Lafferty et al., 2001).

Tag 0 is "outside". Entity type ``k`` uses tag ``2k + 1`` for "begin" and ``2k + 2`` for "inside".
"""

from __future__ import annotations

import numpy as np

from shelfcast.llm.batches import sizes_to_offsets

FORBIDDEN_SCORE = -1e4


def allowed_transitions(n_tags: int) -> np.ndarray:
    """Return a mask of valid row-to-column tag transitions. An inside tag must follow a tag of the same entity type."""
    prev_tag, next_tag = np.indices((n_tags, n_tags))
    return (
        (next_tag == 0)
        | (next_tag % 2 == 1)
        | (prev_tag == next_tag)
        | (prev_tag == next_tag - 1)
    )


def likelihood_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the tags' negative log-likelihood with the forward-backward algorithm.

    ``scores`` is indexed by (position, tag, sequence) and ``tags`` by (position, sequence).
    """
    emissions = np.exp((scores - scores.max(axis=1, keepdims=True)).astype(float))
    exp_transitions = np.exp(transitions.astype(float))
    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    scale = np.empty(tags.shape)
    for t in range(len(tags)):
        unnormalized = (
            emissions[t] * (exp_transitions.T @ forward[t - 1]) if t else emissions[t]
        )
        scale[t] = unnormalized.sum(axis=0)
        forward[t] = unnormalized / scale[t]
    weighted_backward = emissions / scale[:, None]
    for t in range(len(tags) - 1, 0, -1):
        weighted_backward[t] *= backward[t]
        backward[t - 1] = exp_transitions @ weighted_backward[t]

    n_tags = len(transitions)
    expected_counts = exp_transitions * (
        forward[:-1] @ weighted_backward[1:].swapaxes(1, 2)
    ).sum(axis=0)
    observed_counts = np.bincount(
        (tags[:-1] * n_tags + tags[1:]).reshape(-1), minlength=n_tags**2
    ).reshape(n_tags, n_tags)
    return (
        forward * backward - (tags[:, None] == np.arange(n_tags)[:, None]),
        expected_counts - observed_counts,
    )


def max_span_gains(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the maximum gain of a span tag over "outside" at each position. ``scores`` is 3-D with tags on axis 1."""
    max_transition_gain = transitions.max(axis=0)[1:, None] - transitions[0, 0]
    return (scores[:, 1:] + max_transition_gain).max(axis=1) - scores[:, 0]


def span_candidate_mask(gains: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that could be inside a span on the sequence's Viterbi path.

    A run of spans must score at least as high as tagging it "outside". Positions not covered by any
    run with high enough ``max_span_gains`` are guaranteed to be outside and can skip decoding.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(gains, dtype=float)])
    max_run_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums[:-1])
    return max_run_gain >= transitions[0, 0] - transitions[1:, 0].max()


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the Viterbi tags for the sequences concatenated in ``scores``, which has one row per position.

    Each path has implicit "outside" start and end states. Sequences are decoded as one batch, longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = sizes_to_offsets(lengths)[order]
    lengths = lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = np.full((len(lengths), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.zeros(scores.shape, np.uint8)
    for t, n_active in enumerate(active_counts):
        path_scores = best_scores[:n_active, None, :] + transitions.T
        positions = starts[:n_active] + t
        backpointers[positions] = path_scores.argmax(axis=2)
        best_scores[:n_active] = path_scores.max(axis=2) + scores[positions]
    tags = np.zeros(len(scores), np.uint8)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for t, n_active in reversed(list(enumerate(active_counts))):
        positions = starts[:n_active] + t
        tags[positions] = current_tags[:n_active]
        current_tags[:n_active] = backpointers[positions, current_tags[:n_active]]
    return tags
