"""A small NumPy network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one tanh layer. The output is a two-level hierarchical
softmax: the vocabulary is arranged in a square grid, and the model predicts a token's row and then its column
within that row. This gives exact probabilities at the cost of two softmaxes over the grid's side length.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_MAX_LOGIT = 35


@dataclass(frozen=True)
class NetworkShape:
    """Model dimensions: ``side ** 2`` token ids, ``window`` context tokens per side, and the two layer widths."""

    side: int = 96
    window: int = 2
    embedding: int = 16
    hidden: int = 32

    @property
    def edge_id(self) -> int:
        """The padding id for context positions beyond either end of a text."""
        return self.side**2


class _Activations(NamedTuple):
    inputs: np.ndarray
    hidden: np.ndarray
    gates: np.ndarray
    of_rows: np.ndarray
    of_columns: np.ndarray


def init_weights(shape: NetworkShape, counts: np.ndarray, seed: int = 0) -> Weights:
    """Initialize the network to ignore context and predict the unigram distribution given by ``counts``."""
    rng = np.random.default_rng(seed)
    input_dim = 2 * shape.window * shape.embedding
    count_grid = counts.reshape(shape.side, shape.side) + 1e-3
    weights = {
        "embeddings": rng.normal(0, 0.5, (shape.edge_id + 1, shape.embedding)),
        "to_hidden": rng.normal(0, input_dim**-0.5, (input_dim, shape.hidden)),
        "to_rows": np.zeros((shape.hidden, shape.side)),
        "row_bias": np.log(count_grid.sum(axis=1) / count_grid.sum()),
        "gates": np.ones((shape.side, shape.hidden)),
        "to_columns": np.zeros((shape.hidden, shape.side)),
        "column_bias": np.log(count_grid / count_grid.sum(axis=1, keepdims=True)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def log_probabilities(
    weights: Weights, contexts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return ``log P(target | context)`` for each row of ``contexts``."""
    rows, columns = np.divmod(targets, len(weights["row_bias"]))
    hidden = _hidden_layer(weights, contexts)[1]
    gated = hidden * weights["gates"].take(rows, axis=0)
    column_bias = weights["column_bias"]
    row_scores = _log_softmax_at(
        hidden @ weights["to_rows"], np.exp(weights["row_bias"]), rows
    )
    column_scores = _log_softmax_at(
        gated @ weights["to_columns"], np.exp(column_bias).take(rows, axis=0), columns
    )
    return (
        row_scores
        + weights["row_bias"].take(rows)
        + column_scores
        + column_bias.take(targets)
    )


def compute_gradients(
    weights: Weights, contexts: np.ndarray, targets: np.ndarray
) -> Weights:
    """Return the gradients of the negative log-likelihood, i.e. the negated sum of :func:`log_probabilities`."""
    # Sort by target so that the examples for each grid row are contiguous.
    order = np.argsort(targets)
    example_indices = np.arange(len(targets))
    contexts, (rows, columns) = contexts[order], np.divmod(
        targets[order], len(weights["row_bias"])
    )
    activations, (unique_rows, row_starts) = _forward(
        weights, contexts, rows
    ), np.unique(rows, return_index=True)
    row_errors = activations.of_rows
    column_errors = activations.of_columns
    row_errors[example_indices, rows] -= 1
    column_errors[example_indices, columns] -= 1

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(weights["row_bias"]), values.shape[1]), values.dtype)
        sums[unique_rows] = np.add.reduceat(values, row_starts)
        return sums

    grad_gated = column_errors @ weights["to_columns"].T
    grad_hidden = (
        row_errors @ weights["to_rows"].T + grad_gated * activations.gates
    ) * (1 - activations.hidden**2)

    grad_embeddings = np.zeros_like(weights["embeddings"])
    embedding_dim = weights["embeddings"].shape[1]
    flat_indices = contexts.reshape(-1, 1) * embedding_dim + np.arange(embedding_dim)
    np.add.at(
        grad_embeddings.ravel(),
        flat_indices.ravel(),
        (grad_hidden @ weights["to_hidden"].T).ravel(),
    )
    return {
        "embeddings": grad_embeddings,
        "to_hidden": activations.inputs.T @ grad_hidden,
        "to_rows": activations.hidden.T @ row_errors,
        "row_bias": np.ones(len(example_indices), row_errors.dtype) @ row_errors,
        "gates": sum_by_row(grad_gated * activations.hidden),
        "to_columns": (activations.hidden * activations.gates).T @ column_errors,
        "column_bias": sum_by_row(column_errors),
    }


def _hidden_layer(
    weights: Weights, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    inputs = weights["embeddings"].take(contexts, axis=0).reshape(len(contexts), -1)
    return inputs, np.tanh(inputs @ weights["to_hidden"])


def _forward(weights: Weights, contexts: np.ndarray, rows: np.ndarray) -> _Activations:
    (inputs, hidden), gates = _hidden_layer(weights, contexts), weights["gates"].take(
        rows, axis=0
    )
    row_probs = _softmax(hidden @ weights["to_rows"], weights["row_bias"])
    column_probs = _softmax(
        (hidden * gates) @ weights["to_columns"],
        weights["column_bias"].take(rows, axis=0),
    )
    return _Activations(inputs, hidden, gates, row_probs, column_probs)


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    """Exponentiate in place, clipping to stay in float32 range. Checking first is cheaper than always clipping."""
    if logits.max() > _MAX_LOGIT or logits.min() < -_MAX_LOGIT:
        np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)


def _softmax(logits: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Compute the row-wise softmax of ``logits + bias`` in place."""
    logits += bias
    _clipped_exp(logits)
    logits *= 1 / (logits @ np.ones((logits.shape[1], 1), logits.dtype))
    return logits


def _log_softmax_at(
    logits: np.ndarray, priors: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return each row's log-softmax at ``indices``, minus the bias term.

    Passing the exponentiated biases as ``priors`` keeps this to two passes.
    """
    exp_logits = _clipped_exp(logits)
    normalizers = (
        exp_logits @ priors if priors.ndim == 1 else np.vecdot(exp_logits, priors)
    )
    return np.log(exp_logits[np.arange(len(indices)), indices] / normalizers)
