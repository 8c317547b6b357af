"""A bidirectional LSTM that labels each element of a sequence using the full sequence as context."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from idloom.llm.arrays import counts_to_offsets
from idloom.llm.learning import Weights, optimise_with_adam, init_weight_matrix, sigmoid

_HIDDEN_UNITS = 16
_DIRECTIONS = "forward", "backward"
_BATCH_SIZE = 24
# Training samples windows of up to this length; inference always uses the full sequence.
_TRAINING_SEQUENCE_LENGTH = 96


def fit_labeller(
    sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray], steps: int = 300
) -> Weights:
    """Train on feature matrices with one row per sequence element and a binary label per row."""
    rng = np.random.default_rng(0)
    weights = init_weights(rng, sequences[0].shape[1])

    def compute_batch_gradients() -> Weights:
        batch_indices = rng.integers(len(sequences), size=_BATCH_SIZE)
        starts = [
            rng.integers(max(1, len(labels[i]) - _TRAINING_SEQUENCE_LENGTH + 1))
            for i in batch_indices
        ]
        features = [
            sequences[i][start : start + _TRAINING_SEQUENCE_LENGTH]
            for i, start in zip(batch_indices, starts)
        ]
        targets = [
            labels[i][start : start + _TRAINING_SEQUENCE_LENGTH]
            for i, start in zip(batch_indices, starts)
        ]
        return compute_gradients(
            weights,
            np.concatenate(features),
            counts_to_offsets(list(map(len, targets))),
            np.concatenate(targets),
        )

    optimise_with_adam(weights, compute_batch_gradients, steps, rate=0.02)
    return weights


def predict_logits(
    weights: Weights, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the positive-class logit for each row. Sequence i spans rows `offsets[i]:offsets[i + 1]`."""
    states = [
        _forward_pass(
            weights, direction, features, _timestep_indices(offsets, direction)
        ).states
        for direction in _DIRECTIONS
    ]
    return np.hstack([*states, features]) @ weights["output"] + weights["output_bias"]


def init_weights(rng: np.random.Generator, n_features: int) -> Weights:
    weights = {
        "output": init_weight_matrix(rng, 2 * _HIDDEN_UNITS + n_features, 1).ravel(),
        "output_bias": np.zeros(1, np.float32),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = init_weight_matrix(
            rng, n_features, 4 * _HIDDEN_UNITS
        )
        weights[f"{direction}_state"] = init_weight_matrix(
            rng, _HIDDEN_UNITS, 4 * _HIDDEN_UNITS
        )
        # Gate order: input, forget, output, candidate. A forget bias of 1 initially favours retaining cell state.
        weights[f"{direction}_bias"] = np.repeat(
            np.float32([0, 1, 0, 0]), _HIDDEN_UNITS
        )
    return weights


def compute_gradients(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean logistic loss using backpropagation through time."""
    timesteps = {
        direction: _timestep_indices(offsets, direction) for direction in _DIRECTIONS
    }
    activations_by_direction = {
        direction: _forward_pass(weights, direction, features, timesteps[direction])
        for direction in _DIRECTIONS
    }
    classifier_inputs = np.hstack(
        [
            *(activations.states for activations in activations_by_direction.values()),
            features,
        ]
    )
    d_logits = (
        sigmoid(classifier_inputs @ weights["output"] + weights["output_bias"]) - labels
    ) / len(labels)
    gradients = {
        "output": classifier_inputs.T @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    for i, (direction, activations) in enumerate(activations_by_direction.items()):
        d_states = np.outer(
            d_logits, weights["output"][i * _HIDDEN_UNITS : (i + 1) * _HIDDEN_UNITS]
        )
        d_gates = _backward_pass(
            weights[f"{direction}_state"], activations, d_states, timesteps[direction]
        )
        gradients[f"{direction}_input"] = features.T @ d_gates
        gradients[f"{direction}_state"] = activations.states_before.T @ d_gates
        gradients[f"{direction}_bias"] = d_gates.sum(axis=0)
    return gradients


class _Activations(NamedTuple):
    """Per-row activations from the forward pass of one LSTM direction."""

    gates: np.ndarray
    states_before: np.ndarray
    cells_before: np.ndarray
    cells: np.ndarray
    states: np.ndarray


def _timestep_indices(offsets: np.ndarray, direction: str) -> list[np.ndarray]:
    """Return the row indices for each timestep, longest sequence first so active sequences form a prefix."""
    order = np.argsort(-np.diff(offsets))
    lengths = np.diff(offsets)[order]
    starts, stride = (
        (offsets[:-1][order], 1)
        if direction == "forward"
        else (offsets[1:][order] - 1, -1)
    )
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:n] + stride * timestep for timestep, n in enumerate(active_counts)]


def _forward_pass(
    weights: Weights, direction: str, features: np.ndarray, timesteps: list[np.ndarray]
) -> _Activations:
    gates = features @ weights[f"{direction}_input"] + weights[f"{direction}_bias"]
    activations = _Activations(
        gates, *np.zeros((4, len(features), _HIDDEN_UNITS), gates.dtype)
    )
    state = cell = np.zeros((len(features), _HIDDEN_UNITS), gates.dtype)
    for rows in timesteps:
        state = state[: len(rows)]
        cell = cell[: len(rows)]
        activations.states_before[rows], activations.cells_before[rows] = state, cell
        gate = gates[rows] + state @ weights[f"{direction}_state"]
        gate[:, :-_HIDDEN_UNITS], gate[:, -_HIDDEN_UNITS:] = sigmoid(
            gate[:, :-_HIDDEN_UNITS]
        ), np.tanh(gate[:, -_HIDDEN_UNITS:])
        input_gate, forget_gate, output_gate, candidate = gate.reshape(
            -1, 4, _HIDDEN_UNITS
        ).swapaxes(0, 1)
        cell = forget_gate * cell + input_gate * candidate
        state = output_gate * np.tanh(cell)
        gates[rows], activations.cells[rows], activations.states[rows] = (
            gate,
            cell,
            state,
        )
    return activations


def _backward_pass(
    recurrent_weights: np.ndarray,
    activations: _Activations,
    d_states: np.ndarray,
    timesteps: list[np.ndarray],
) -> np.ndarray:
    """Return the gradients with respect to each row's gate pre-activations."""
    input_gate, forget_gate, output_gate, candidate = np.hsplit(activations.gates, 4)
    tanh_cells = np.tanh(activations.cells)
    d_state_d_cell = output_gate * (1 - tanh_cells**2)
    d_gates = np.hstack(
        [
            candidate * input_gate * (1 - input_gate),
            activations.cells_before * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
    )
    d_state_next, d_cell_next = np.zeros(
        (2, len(timesteps[0]), _HIDDEN_UNITS), d_gates.dtype
    )
    for rows in reversed(timesteps):
        d_state = d_states[rows] + d_state_next[: len(rows)]
        d_cell = d_state * d_state_d_cell[rows] + d_cell_next[: len(rows)]
        d_gates[rows] = d_gate = d_gates[rows] * np.concatenate(
            [d_cell, d_cell, d_state, d_cell], axis=1
        )
        d_state_next[: len(rows)], d_cell_next[: len(rows)] = (
            d_gate @ recurrent_weights.T,
            d_cell * forget_gate[rows],
        )
    return d_gates
