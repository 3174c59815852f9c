"""A character-level CNN that classifies a string from its characters and surrounding context."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskframe.llm.training import Adam, sigmoid

LEFT, BODY, RIGHT = 28, 32, 8

_WIDTH = 5
_CHANNELS = 16
_FILTERS = 48
_HIDDEN = 32
_MARGIN = _WIDTH // 2
_REGIONS = (slice(0, LEFT), slice(LEFT, LEFT + BODY), slice(LEFT + BODY, None))
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.hexdigits,
    "aeiouAEIOU",
    " \t\n",
)
_WINDOW_BATCH_SIZE = 512


class Candidate(NamedTuple):
    left: str
    value: str
    right: str


@dataclass(frozen=True)
class CharCnn:
    """A convolutional layer, max-pooled over the left context, value and right context and mean-pooled over the value,
    followed by a hidden layer and an output layer. ``parameters`` holds the weights and biases of all three layers.
    """

    embedding: np.ndarray
    parameters: tuple[np.ndarray, ...]

    @classmethod
    def untrained(cls, seed: int = 0) -> CharCnn:
        """Initialise a model with fixed embeddings: character class indicators plus case-insensitive random vectors."""
        rng = np.random.default_rng(seed)
        characters = [chr(code_point) for code_point in range(128)]
        char_vectors = rng.normal(0, 0.7, (128, _CHANNELS - len(_CHAR_CLASSES)))[
            [ord(char.lower()) for char in characters]
        ]
        embedding = np.hstack(
            [
                [
                    [1.5 * (char in group) for group in _CHAR_CLASSES]
                    for char in characters
                ],
                char_vectors,
            ]
        )
        embedding[0] = 0
        parameters = []
        for fan_in, fan_out in (
            (_WIDTH * _CHANNELS, _FILTERS),
            (4 * _FILTERS, _HIDDEN),
            (_HIDDEN, 1),
        ):
            parameters += [
                rng.normal(0, fan_in**-0.5, (fan_in, fan_out)),
                np.zeros(fan_out),
            ]
        return cls(
            embedding.astype(np.float32),
            tuple(param.astype(np.float32) for param in parameters),
        )

    @classmethod
    def fit(
        cls,
        candidates: Sequence[Candidate],
        labels: np.ndarray,
        epochs: int,
        batch_size: int = 64,
        seed: int = 0,
    ) -> CharCnn:
        """Minimise the log loss with Adam. Each window of a long value inherits the value's label."""
        model = cls.untrained(seed)
        rng = np.random.default_rng(seed)
        candidate_ids, windows = zip(*_iter_windows(candidates), strict=True)
        char_ids = _encode_windows(windows)
        targets = labels[list(candidate_ids)]
        optimiser = Adam(model.parameters)
        for epoch in range(epochs):
            for batch in np.array_split(
                rng.permutation(len(char_ids)), -(-len(char_ids) // batch_size)
            ):
                optimiser.step(
                    model.gradients(char_ids[batch], targets[batch]),
                    0.006 * (1 - epoch / epochs),
                )
        return model

    def scores(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return each candidate's logit. Long values are scored in full by averaging the logits of their windows."""
        sums, counts = np.zeros((2, len(candidates)))
        windows = _iter_windows(candidates)
        while batch := list(islice(windows, _WINDOW_BATCH_SIZE)):
            candidate_ids, texts = map(list, zip(*batch, strict=True))
            np.add.at(sums, candidate_ids, self.forward(_encode_windows(texts))[-1])
            np.add.at(counts, candidate_ids, 1)
        return sums / counts

    def forward(self, char_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the per-position input patches and feature maps, pooled features, hidden activations and logits."""
        filters, filter_biases, weights, biases, output_weights, output_bias = (
            self.parameters
        )
        patches = (
            sliding_window_view(self.embedding[char_ids.T], _WIDTH, axis=0)
            .swapaxes(2, 3)
            .reshape(-1, len(filters))
        )
        conv_out = np.maximum(patches @ filters + filter_biases, 0).reshape(
            -1, len(char_ids), _FILTERS
        )
        pooled = np.hstack(
            [
                *(conv_out[region].max(axis=0) for region in _REGIONS),
                conv_out[_REGIONS[1]].mean(axis=0),
            ]
        )
        hidden = np.maximum(pooled @ weights + biases, 0)
        return (
            patches,
            conv_out,
            pooled,
            hidden,
            (hidden @ output_weights + output_bias)[:, 0],
        )

    def gradients(self, char_ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss by backpropagation."""
        patches, conv_out, pooled, hidden, logits = self.forward(char_ids)
        grad_output = ((sigmoid(logits) - labels) / len(char_ids)).astype(
            conv_out.dtype
        )[:, None]
        grad_hidden = grad_output @ self.parameters[4].T * (hidden > 0)
        *grad_max_pools, grad_mean = np.hsplit(grad_hidden @ self.parameters[2].T, 4)
        grad_conv = np.zeros_like(conv_out)
        for region, grad_max in zip(_REGIONS, grad_max_pools, strict=True):
            np.put_along_axis(
                grad_conv[region],
                conv_out[region].argmax(axis=0)[None],
                grad_max[None],
                axis=0,
            )
        grad_conv[_REGIONS[1]] += grad_mean / BODY
        grad_conv = (grad_conv * (conv_out > 0)).reshape(-1, _FILTERS)
        layers = ((patches, grad_conv), (pooled, grad_hidden), (hidden, grad_output))
        return [
            grad
            for inputs, delta in layers
            for grad in (inputs.T @ delta, delta.sum(axis=0))
        ]


def _iter_windows(candidates: Sequence[Candidate]) -> Iterator[tuple[int, str]]:
    """Yield ``(candidate_id, window)`` for fixed-length windows of each value plus context. The last two may overlap."""
    for candidate_id, (left, value, right) in enumerate(candidates):
        prefix = left[-LEFT:].rjust(LEFT + _MARGIN, "\0")
        suffix = right[:RIGHT].ljust(RIGHT + _MARGIN, "\0")
        last_start = max(len(value) - BODY, 0)
        for start in [*range(0, last_start, BODY), last_start]:
            yield candidate_id, prefix + value[start : start + BODY].ljust(
                BODY, "\0"
            ) + suffix


def _encode_windows(windows: Sequence[str]) -> np.ndarray:
    """Encode windows as ASCII codes, mapping non-ASCII characters to DEL (127)."""
    return (
        np.frombuffer("".join(windows).encode("utf-32-le"), "<u4")
        .clip(max=127)
        .reshape(len(windows), -1)
    )
