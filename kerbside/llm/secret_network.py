"""A character-level convolutional network that scores candidate secrets in context.

A shared filter bank is applied to three parts: the preceding text, the candidate and the following
text. The max-pooled activations of each part and the candidate's length feed a hidden layer that
produces a single logit. Candidates are never truncated.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from kerbside.llm.arrays import sizes_to_offsets, run_offsets
from kerbside.llm.calibration import sigmoid
from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

Finding = tuple[str, str, str]

_PARTS, _WIDTH, _FILTERS, _HIDDEN = 3, 5, 48, 32
# The vocabulary is ASCII, plus one symbol for non-ASCII characters and one for boundary padding.
_OTHER, _EDGE, _SYMBOLS = 128, 129, 130
_POSITIONS_PER_BATCH = 1 << 14
_BATCH, _LEARNING_RATE, _DECAY = 64, 0.01, 0.02


def _encode_findings(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded symbol sequence of all parts and the part index of each window."""
    parts = [part for finding in findings for part in finding]
    sizes = np.array([len(part) for part in parts], np.int64)
    code_points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
    symbols = np.minimum(code_points, _OTHER).astype(np.uint8)
    symbols = np.insert(symbols, np.repeat(sizes_to_offsets(sizes), _WIDTH - 1), _EDGE)
    return symbols, np.repeat(np.arange(len(parts)), sizes + _WIDTH - 1)


@dataclass(frozen=True)
class Network:
    """Network weights: ``filters`` indexed by offset and symbol, plus hidden and output layers."""

    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def train(
        cls, findings: Sequence[Finding], labels: np.ndarray, epochs: int, seed: int
    ) -> "Network":
        """Minimise the logistic loss using Adam with linear learning rate decay and weight decay."""
        rng = np.random.default_rng(seed)
        shapes = (
            (_WIDTH, _SYMBOLS, _FILTERS),
            (_PARTS * _FILTERS + 2, _HIDDEN),
            (_HIDDEN,),
        )
        weights = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
        network = cls(*weights)
        first_moments, second_moments = (
            [np.zeros_like(layer) for layer in weights] for _ in range(2)
        )
        order = np.concatenate([rng.permutation(len(findings)) for _ in range(epochs)])
        for step, start in enumerate(range(0, len(order), _BATCH), 1):
            batch = order[start : start + _BATCH]
            gradients = network.gradients(
                [findings[row] for row in batch], labels[batch]
            )
            learning_rate = _LEARNING_RATE * (1 - start / len(order))
            for layer, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                denominator = np.sqrt(v / (1 - 0.999**step)) + 1e-8
                layer -= learning_rate * (
                    m / (1 - 0.9**step) / denominator + _DECAY * layer
                )
        return network

    def _stretches(
        self, findings: Sequence[Finding]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield convolution windows, their part indices and activations in bounded-size chunks."""
        symbols, part_ids = _encode_findings(findings)
        for start in range(0, len(part_ids), _POSITIONS_PER_BATCH):
            positions = np.arange(
                start, min(start + _POSITIONS_PER_BATCH, len(part_ids))
            )
            windows = symbols[positions[:, None] + np.arange(_WIDTH)]
            activations = sum(
                self.filters[offset][windows[:, offset]] for offset in range(_WIDTH)
            )
            yield windows, part_ids[positions], activations

    def _forward(self, findings: Sequence[Finding], chunks) -> tuple[np.ndarray, ...]:
        """Return max-pooled activations per part, hidden layer inputs and outputs, and logits."""
        pooled = np.zeros((_PARTS * len(findings), _FILTERS), self.filters.dtype)
        for _, part_ids, activations in chunks:
            starts = run_offsets(part_ids)[:-1]
            chunk_max = np.maximum.reduceat(activations, starts)
            pooled[part_ids[starts]] = np.maximum(pooled[part_ids[starts]], chunk_max)
        scaled_length = np.tanh([len(candidate) / 32 for _, candidate, _ in findings])
        features = pooled.reshape(len(findings), _PARTS * _FILTERS)
        inputs = np.column_stack(
            [features, 4 * scaled_length - 2, np.ones(len(findings))]
        )
        hidden_outputs = np.maximum(inputs @ self.hidden, 0)
        return pooled, inputs, hidden_outputs, hidden_outputs @ self.output

    def scores(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the uncalibrated log odds that each finding is a secret."""
        return self._forward(findings, self._stretches(findings))[-1]

    def gradients(
        self, findings: Sequence[Finding], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradient of the mean logistic loss for each layer."""
        chunks = list(self._stretches(findings))
        pooled, inputs, hidden_outputs, logits = self._forward(findings, chunks)
        grad_logits = (sigmoid(logits) - labels) / len(findings)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden_outputs > 0)
        grad_pooled = (grad_hidden @ self.hidden[:-2].T).reshape(pooled.shape)
        grad_filters = np.zeros_like(self.filters)
        for windows, part_ids, activations in chunks:
            # Max pooling routes the gradient only to the first window that reaches the maximum.
            positions, filter_ids = np.nonzero(activations == pooled[part_ids])
            _, first = np.unique(
                part_ids[positions] * _FILTERS + filter_ids, return_index=True
            )
            positions = positions[first]
            filter_ids = filter_ids[first]
            grad_activations = grad_pooled[part_ids[positions], filter_ids]
            grad_pooled[part_ids[positions], filter_ids] = 0
            for offset in range(_WIDTH):
                flat_indices = (
                    windows[positions, offset].astype(np.int64) * _FILTERS + filter_ids
                )
                sums = np.bincount(flat_indices, grad_activations, _SYMBOLS * _FILTERS)
                grad_filters[offset] += sums.reshape(_SYMBOLS, _FILTERS)
        return [grad_filters, inputs.T @ grad_hidden, hidden_outputs.T @ grad_logits]
