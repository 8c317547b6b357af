"""A character-level CNN that classifies a string as secret or non-secret, given its surrounding context."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from idloom.llm.arrays import counts_to_offsets, offsets_to_segment_ids, concat_ranges
from idloom.llm.learning import (
    Weights,
    fit_platt_scaling,
    optimise_with_adam,
    init_weight_matrix,
    sigmoid,
)

CONTEXT_CHARS = 24
# Longer strings are split into chunks of at most this many characters.
MAX_CHUNK_CHARS = 128

_WIDTH = 5
_EMBEDDING = 10
_FILTERS = 24
_HIDDEN = 24
# All non-ASCII characters map to this ID.
_UNKNOWN_CHAR_ID = 127
_BATCH_SIZE = 48


class Finding(NamedTuple):
    """A candidate secret with its left and right context."""

    before: str
    value: str
    after: str


@dataclass(frozen=True)
class SecretClassifier:
    """A trained classifier: network weights, Platt scaling parameters and a probability threshold."""

    weights: Weights
    slope: float
    offset: float
    threshold: float

    @classmethod
    def fit(
        cls,
        findings: Sequence[Finding],
        is_secret: Sequence[bool],
        min_recall: float = 0.98,
        steps: int = 400,
    ) -> "SecretClassifier":
        """Train on 75% of the findings and calibrate on the remaining holdout set.

        Selects the highest threshold, capped at 0.5, that achieves `min_recall` on the holdout set.
        """
        rng = np.random.default_rng(0)
        labels = np.array(is_secret, bool)
        holdout_idx, train_idx = np.split(
            rng.permutation(len(findings)), [len(findings) // 4]
        )
        if len(set(labels[holdout_idx])) < 2:
            raise ValueError(
                "There are too few secrets or too few harmless findings to calibrate on"
            )
        weights = _init_weights(rng)

        def compute_batch_gradients() -> Weights:
            batch_idx = rng.choice(train_idx, _BATCH_SIZE)
            return compute_gradients(
                weights, [findings[i] for i in batch_idx], labels[batch_idx]
            )

        optimise_with_adam(weights, compute_batch_gradients, steps, rate=0.02)
        scores = _predict_scores(weights, [findings[i] for i in holdout_idx])
        slope, offset = fit_platt_scaling(scores, labels[holdout_idx])
        positive_probs = sigmoid(slope * scores[labels[holdout_idx]] + offset)
        return cls(
            weights,
            slope,
            offset,
            min(
                0.5, float(np.quantile(positive_probs, 1 - min_recall, method="lower"))
            ),
        )

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        return sigmoid(
            self.slope * _predict_scores(self.weights, findings) + self.offset
        )


class _Activations(NamedTuple):
    """Per-layer outputs of a forward pass."""

    windows: np.ndarray
    regions: np.ndarray
    embedded: np.ndarray
    filtered: np.ndarray
    peaks: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    scores: np.ndarray


def forward(weights: Weights, findings: Sequence[Finding]) -> _Activations:
    """Run a forward pass, mean- and max-pooling the convolution over the left context, value and right context."""
    texts = [
        before[-CONTEXT_CHARS:].rjust(CONTEXT_CHARS)
        + value
        + after[:CONTEXT_CHARS].ljust(CONTEXT_CHARS)
        for before, value, after in findings
    ]
    char_ids = np.minimum(
        np.frombuffer("".join(texts).encode("utf-32-le"), np.int32), _UNKNOWN_CHAR_ID
    )
    lengths = np.array(list(map(len, texts)))
    windows = char_ids[
        concat_ranges(counts_to_offsets(lengths)[:-1], lengths - _WIDTH + 1)[:, None]
        + np.arange(_WIDTH)
    ]
    context_sizes = np.full(len(texts), CONTEXT_CHARS - _WIDTH // 2)
    region_offsets = counts_to_offsets(
        np.column_stack(
            [context_sizes, lengths - 2 * CONTEXT_CHARS, context_sizes]
        ).ravel()
    )

    embedded = weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
    feature_maps = np.maximum(embedded @ weights["filters"] + weights["filter_bias"], 0)
    mean_pooled = (
        np.add.reduceat(feature_maps, region_offsets[:-1])
        / np.diff(region_offsets)[:, None]
    )
    max_pooled = np.maximum.reduceat(feature_maps, region_offsets[:-1])
    region_features = np.hstack([mean_pooled, max_pooled]).reshape(len(texts), -1)
    pooled = np.column_stack(
        [region_features, np.log(lengths - 2 * CONTEXT_CHARS) - 3]
    ).astype(feature_maps.dtype)
    hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
    scores = hidden @ weights["output"] + weights["output_bias"]
    return _Activations(
        windows,
        region_offsets,
        embedded,
        feature_maps,
        max_pooled,
        pooled,
        hidden,
        scores,
    )


def compute_gradients(
    weights: Weights, findings: Sequence[Finding], is_secret: np.ndarray
) -> Weights:
    """Compute the gradients of the mean logistic loss."""
    activations = forward(weights, findings)
    d_scores = (sigmoid(activations.scores) - is_secret) / len(findings)
    d_hidden = np.outer(d_scores, weights["output"]) * (1 - activations.hidden**2)
    d_mean_pooled, d_max_pooled = np.hsplit(
        (d_hidden @ weights["hidden"].T)[:, :-1].reshape(-1, 2 * _FILTERS), 2
    )
    region_ids = offsets_to_segment_ids(activations.regions)
    is_max = activations.filtered == activations.peaks[region_ids]
    d_mean_pooled /= np.diff(activations.regions)[:, None]
    d_max_pooled /= np.add.reduceat(is_max, activations.regions[:-1], dtype=np.int32)
    d_conv = (d_mean_pooled[region_ids] + d_max_pooled[region_ids] * is_max) * (
        activations.filtered > 0
    )
    embedding_idx = activations.windows[:, :, None] * _EMBEDDING + np.arange(_EMBEDDING)
    d_embedding = np.bincount(
        embedding_idx.ravel(),
        (d_conv @ weights["filters"].T).ravel(),
        weights["embedding"].size,
    )
    return {
        "embedding": d_embedding.reshape(-1, _EMBEDDING),
        "filters": activations.embedded.T @ d_conv,
        "filter_bias": d_conv.sum(axis=0),
        "hidden": activations.pooled.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": activations.hidden.T @ d_scores,
        "output_bias": d_scores.sum(keepdims=True),
    }


def _init_weights(rng: np.random.Generator) -> Weights:
    embedding = rng.normal(0, 0.3, (_UNKNOWN_CHAR_ID + 1, _EMBEDDING)).astype(
        np.float32
    )
    # Initialise characters of the same class with similar embeddings, which greatly speeds up training.
    embedding[:, :4] = [
        [c.isdigit(), c.isupper(), c.islower(), c.isspace()]
        for c in map(chr, range(_UNKNOWN_CHAR_ID + 1))
    ]
    return {
        "embedding": embedding,
        "filters": init_weight_matrix(rng, _WIDTH * _EMBEDDING, _FILTERS),
        "filter_bias": np.zeros(_FILTERS, np.float32),
        "hidden": init_weight_matrix(rng, 6 * _FILTERS + 1, _HIDDEN),
        "hidden_bias": np.zeros(_HIDDEN, np.float32),
        "output": init_weight_matrix(rng, _HIDDEN, 1).ravel(),
        "output_bias": np.zeros(1, np.float32),
    }


def _predict_scores(weights: Weights, findings: Sequence[Finding]) -> np.ndarray:
    return np.concatenate(
        [
            [],
            *(
                forward(weights, batch).scores
                for batch in batched(findings, 8 * _BATCH_SIZE)
            ),
        ]
    )
