"""A small bidirectional LSTM that computes per-tag scores for each position of a symbol sequence.

Arrays use a batch-last layout with both directions stacked, so each time step takes a single matrix
multiplication and a few operations on contiguous memory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfcast.llm.adam import Weights


class StepCache(NamedTuple):
    """Activations of one time step, indexed by direction and cached for the backward pass.

    ``inputs`` holds the embedding, the previous hidden state and a constant 1 for the bias. ``memory`` is
    the new cell state, and ``states`` is the new hidden state followed by a constant 1.
    """

    inputs: np.ndarray
    gates: np.ndarray
    memory: np.ndarray
    states: np.ndarray


def initial_weights(
    n_symbols: int,
    embed_dim: int,
    hidden_dim: int,
    n_tags: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialise random weights. Cell rows are ordered: input gate, forget gate, output gate, candidate state."""
    cell = rng.normal(
        0,
        0.5 * (embed_dim + hidden_dim) ** -0.5,
        (2, 4 * hidden_dim, embed_dim + hidden_dim + 1),
    )
    cell[:, hidden_dim : 2 * hidden_dim, -1] = 0.75
    weights = {
        "embedding": rng.normal(0, 0.5, (embed_dim, n_symbols)),
        "cell": cell,
        "output": rng.normal(0, 0.1, (2, n_tags, hidden_dim + 1)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, symbols: np.ndarray, caches: list[StepCache] | None = None
) -> np.ndarray:
    """Compute scores of shape (steps, tags, batch) from ``symbols`` of shape (steps, batch).

    Buffers are reused across time steps. If ``caches`` is given, copies are appended to it for ``backward``.
    """
    embedding = weights["embedding"]
    cell = weights["cell"]
    output = weights["output"]
    (n_steps, batch_size), hidden_dim = symbols.shape, cell.shape[1] // 4
    inputs = np.zeros((cell.shape[2], 2, batch_size), cell.dtype)
    embedded, hidden_state, inputs[-1] = (
        inputs[: len(embedding)],
        inputs[len(embedding) : -1],
        1,
    )
    gates = np.empty((4, hidden_dim, 2, batch_size), cell.dtype)
    (input_gate, forget_gate, output_gate, candidate), sigmoid_gates = gates, gates[:3]
    cell_state = np.zeros_like(hidden_state)
    scratch = np.empty_like(hidden_state)
    cell_input = inputs.swapaxes(0, 1)
    cell_output = gates.reshape(-1, 2, batch_size).swapaxes(0, 1)
    scores = np.empty((n_steps, 2, output.shape[1], batch_size), cell.dtype)
    for step_symbols, step_scores in zip(
        np.stack([symbols, symbols[::-1]], axis=1).astype(np.intp), scores
    ):
        embedding.take(step_symbols, axis=1, out=embedded, mode="clip")
        step_input = None if caches is None else cell_input.copy()
        np.matmul(cell, cell_input, out=cell_output)
        np.tanh(gates, out=gates)
        # (tanh + 1) / 2 is a sigmoid, so one tanh call covers both the gates and the candidate state.
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        cell_state *= forget_gate
        cell_state += np.multiply(input_gate, candidate, out=scratch)
        np.multiply(output_gate, np.tanh(cell_state, out=scratch), out=hidden_state)
        np.matmul(output, cell_input[:, len(embedding) :], out=step_scores)
        if caches is not None:
            step_hidden = cell_input[:, len(embedding) :].copy()
            caches.append(
                StepCache(
                    step_input,
                    gates.transpose(2, 0, 1, 3).copy(),
                    cell_state.swapaxes(0, 1).copy(),
                    step_hidden,
                )
            )
    return scores[:, 0] + scores[::-1, 1]


def backward(
    weights: Weights,
    symbols: np.ndarray,
    caches: list[StepCache],
    grad_scores: np.ndarray,
) -> Weights:
    """Compute weight gradients from the score gradients using backpropagation through time."""
    cell, (embed_dim, n_symbols) = weights["cell"], weights["embedding"].shape
    (n_steps, batch_size), (inputs, gates, cell_states, hidden_states) = (
        symbols.shape,
        map(np.stack, zip(*caches)),
    )
    grad_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1).astype(cell.dtype)
    grad_hidden_states = weights["output"][:, :, :-1].swapaxes(1, 2) @ grad_scores

    input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    tanh_cell_states = np.tanh(cell_states)
    dh_dc = output_gate * (1 - tanh_cell_states**2)
    grad_gates = 2 * gates * (1 - gates)
    grad_gates[:, :, 0] *= candidate
    grad_gates[:, :, 1] *= np.concatenate(
        [np.zeros_like(cell_states[:1]), cell_states[:-1]]
    )
    grad_gates[:, :, 2] *= tanh_cell_states
    grad_gates[:, :, 3] = input_gate * (1 - candidate**2)

    grad_inputs = np.zeros((n_steps + 1, *inputs.shape[1:]), cell.dtype)
    grad_cell_state = np.zeros_like(cell_states[0])
    cell_transposed = np.ascontiguousarray(cell.swapaxes(1, 2))
    for step in reversed(range(n_steps)):
        grad_hidden = grad_hidden_states[step] + grad_inputs[step + 1, :, embed_dim:-1]
        grad_cell_state += grad_hidden * dh_dc[step]
        grad_gates[step, :, :2] *= grad_cell_state[:, None]
        grad_gates[step, :, 2] *= grad_hidden
        grad_gates[step, :, 3] *= grad_cell_state
        np.matmul(
            cell_transposed,
            grad_gates[step].reshape(2, -1, batch_size),
            out=grad_inputs[step],
        )
        grad_cell_state *= forget_gate[step]

    grad_embedded = grad_inputs[:-1, 0, :embed_dim] + grad_inputs[-2::-1, 1, :embed_dim]
    flat_symbols = symbols.reshape(-1)
    return {
        "embedding": np.stack(
            [
                np.bincount(flat_symbols, row.reshape(-1), n_symbols)
                for row in grad_embedded.swapaxes(0, 1)
            ]
        ),
        "cell": (
            grad_gates.reshape(n_steps, 2, -1, batch_size) @ inputs.swapaxes(2, 3)
        ).sum(axis=0),
        "output": (grad_scores @ hidden_states.swapaxes(2, 3)).sum(axis=0),
    }
