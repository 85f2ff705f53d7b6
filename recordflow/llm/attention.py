"""A small causal self-attention language model in numpy, with backpropagation.

A single attention head attends over a window of embeddings. To keep a full corpus pass cheap, the
softmax is factored (Goodman, "Classes for fast maximum entropy training", 2001): the network
predicts the next token's frequency class, and corpus counts give its probability within the class.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from recordflow.llm import ragged
from recordflow.llm.powers import exp2_in_place

_MAX_EXPONENT = 50.0
_PSEUDO_COUNT = 0.1
_WINDOWS_PER_PASS = 128
# Matrix products with this many rows fit in the CPU cache, so BLAS doesn't need to repack them.
_ROWS_PER_PRODUCT = 128


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    A window has `context` tokens and predicts the next token at its last `stride` positions. The
    earlier positions overlap the previous window.
    """

    width: int = 16
    context: int = 24
    stride: int = 16
    classes: int = 64
    embeddings: int = 1024

    def __post_init__(self):
        if not 0 < self.stride <= self.context:
            raise ValueError("The stride must be from 1 to the length of the context")
        if self.width % 2:
            raise ValueError("The width must be even")

    @cached_property
    def causal_mask(self) -> np.ndarray:
        return np.tri(self.stride, self.context, self.context - self.stride, np.float32)

    @cached_property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.embeddings, self.width),
            "position": (self.context, self.width),
            "query_key": (self.width, self.width),
            "value": (self.width, self.width),
            "output": (self.width, self.classes),
        }

    def unflatten(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight vector into views keyed by parameter name."""
        params = {}
        for name, shape in self.shapes.items():
            size = math.prod(shape)
            params[name], flat = flat[:size].reshape(shape), flat[size:]
        return params


@dataclass(frozen=True)
class Vocabulary:
    """The embedding index, frequency class and within-class log probability of each token id.

    The last id is the end-of-text token, which also pads the start of a text.
    """

    embeddings: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_priors: np.ndarray

    @staticmethod
    def from_counts(counts: np.ndarray, arch: Architecture) -> "Vocabulary":
        """Give frequent tokens dedicated embeddings, and build classes of roughly equal mass."""
        mass = counts + _PSEUDO_COUNT
        order = np.argsort(-mass, kind="stable")
        ranks = np.argsort(order)
        cum_mass = np.append(0, np.cumsum(mass[order]))
        bounds = [0]
        for remaining in range(arch.classes, 1, -1):
            cutoff = (
                cum_mass[bounds[-1]] + (cum_mass[-1] - cum_mass[bounds[-1]]) / remaining
            )
            bounds.append(
                np.clip(
                    np.searchsorted(cum_mass, cutoff),
                    bounds[-1] + 1,
                    len(mass) - remaining + 1,
                )
            )
        classes = np.searchsorted(bounds, ranks, side="right") - 1
        class_mass = np.bincount(classes, mass)

        n_shared = max(arch.embeddings // 8, 1)
        n_dedicated = arch.embeddings - n_shared
        return Vocabulary(
            np.where(ranks < n_dedicated, ranks, n_dedicated + ranks % n_shared),
            classes,
            np.log(mass / class_mass[classes]),
            class_mass / mass.sum(),
        )


@dataclass(frozen=True)
class Windows:
    """Rows of `context + 1` token ids. The last `stride` are targets, masked by `is_token`."""

    ids: np.ndarray
    is_token: np.ndarray
    texts: np.ndarray

    @staticmethod
    def over(
        ids: np.ndarray, bounds: np.ndarray, pad_id: int, arch: Architecture
    ) -> "Windows":
        """Build sliding windows that predict each token once and never cross text boundaries."""
        lengths = np.diff(bounds)
        left_pad = arch.context - arch.stride + 1
        window_counts = -(-lengths // arch.stride)
        padded_bounds = ragged.lengths_to_bounds(left_pad + window_counts * arch.stride)
        padded = np.full(max(padded_bounds[-1], arch.context + 1), pad_id, ids.dtype)
        padded[ragged.concat_ranges(padded_bounds[:-1] + left_pad, lengths)] = ids
        text_indices = ragged.parent_indices(window_counts)
        offsets = (
            ragged.concat_ranges(np.zeros_like(window_counts), window_counts)
            * arch.stride
        )
        rows = sliding_window_view(padded, arch.context + 1)[
            padded_bounds[text_indices] + offsets
        ]
        return Windows(
            rows,
            np.arange(arch.stride) < (lengths[text_indices] - offsets)[:, None],
            text_indices,
        )

    def batches(
        self, size: int, order: np.ndarray | None = None
    ) -> Iterator["Windows"]:
        for start in range(0, len(self.ids), size):
            rows = (
                slice(start, start + size)
                if order is None
                else order[start : start + size]
            )
            yield Windows(self.ids[rows], self.is_token[rows], self.texts[rows])


@dataclass(frozen=True)
class AttentionModel:
    shape: Architecture
    vocabulary: Vocabulary
    weights: np.ndarray

    @staticmethod
    def initial(
        counts: np.ndarray, arch: Architecture, seed: int = 0
    ) -> "AttentionModel":
        """Create an untrained model that predicts the unigram distribution of `counts`."""
        size = sum(map(math.prod, arch.shapes.values()))
        weights = (
            np.random.default_rng(seed)
            .normal(0, arch.width**-0.5, size)
            .astype(np.float32)
        )
        vocabulary = Vocabulary.from_counts(counts, arch)
        params = arch.unflatten(weights)
        params["output"][0], params["output"][1:] = np.log2(vocabulary.class_priors), 0
        return AttentionModel(arch, vocabulary, weights)

    @cached_property
    def named_weights(self) -> dict[str, np.ndarray]:
        return self.shape.unflatten(self.weights)

    def windows(self, ids: np.ndarray, bounds: np.ndarray) -> Windows:
        return Windows.over(ids, bounds, len(self.vocabulary.classes) - 1, self.shape)

    def log_probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text."""
        windows = self.windows(ids, bounds)
        batches = windows.batches(_WINDOWS_PER_PASS)
        window_log_probs = [
            _ForwardPass(self, batch).class_log_probabilities() for batch in batches
        ]
        class_log_probs = np.bincount(
            windows.texts, np.concatenate([[], *window_log_probs]), len(bounds) - 1
        )
        return class_log_probs + ragged.segment_sums(
            self.vocabulary.log_shares[ids], bounds
        )

    def gradient(self, windows: Windows) -> np.ndarray:
        """Return the gradient of the windows' total negative log-likelihood w.r.t. the weights."""
        return _ForwardPass(self, windows).gradient()


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Modifies both weights and gradient in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._sum = np.zeros_like(weights)
        self._squares = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The offset keeps unused weights' moments from decaying into slow subnormal numbers.
        gradient += 1e-12
        self._sum *= 0.9
        self._sum += gradient
        self._squares *= 0.99
        self._squares += np.square(gradient, out=gradient)
        # Bias-correction divisors that turn the decayed sums into a mean and a root mean square.
        mean_divisor = 10 * (1 - 0.9**self._steps)
        rms_divisor = 10 * math.sqrt(1 - 0.99**self._steps)
        update = np.sqrt(self._squares, out=gradient)
        update += 1e-4 * rms_divisor
        np.divide(self._sum, update, out=update)
        update *= self._rate * rms_divisor / mean_divisor
        self._weights -= update


class _ForwardPass:
    """A forward pass over a batch of windows, with activations cached for a single backward pass.

    Logits are in base 2. The first hidden unit is fixed at 1 to provide the bias term.
    """

    def __init__(self, model: AttentionModel, windows: Windows):
        self._model = model
        self._is_token = windows.is_token
        arch, params = model.shape, model.named_weights
        self._rows = model.vocabulary.embeddings.take(windows.ids[:, :-1])
        self._targets = model.vocabulary.classes.take(
            windows.ids[:, -arch.stride :]
        ).ravel()
        self._inputs = params["embedding"].take(self._rows, axis=0)
        self._inputs += params["position"]
        self._keys = np.ascontiguousarray(self._inputs.swapaxes(1, 2))
        self._own = _flatten_batch(self._inputs[:, -arch.stride :])

        self._queries = self._stacked(self._own @ params["query_key"])
        self._attention = _exp2(self._queries @ self._keys)
        self._attention *= arch.causal_mask
        self._attention /= _broadcast_row_sums(self._attention, arch.context)
        self._read = _flatten_batch(self._attention @ self._inputs)
        self._hidden = hidden = self._read @ params["value"]
        np.tanh(np.add(hidden, self._own, out=hidden), out=hidden)
        hidden[:, 0] = 1

    def class_log_probabilities(self) -> np.ndarray:
        exp_logits, row_sums, target_indices = self._predict()
        log_probs = np.log(exp_logits.take(target_indices) / row_sums).reshape(
            self._is_token.shape
        )
        return (log_probs * self._is_token) @ np.ones(log_probs.shape[1])

    def gradient(self) -> np.ndarray:
        arch = self._model.shape
        params = self._model.named_weights
        gradient = np.zeros_like(self._model.weights)
        grads = arch.unflatten(gradient)
        grads["output"][:], d_residual = self._back_through_output()
        grads["value"][:] = self._read.T @ d_residual

        d_context = self._stacked(d_residual @ params["value"].T.copy())
        d_scores = d_context @ self._keys
        self._read *= _flatten_batch(d_context)
        d_scores -= _broadcast_row_sums(self._stacked(self._read), arch.context)
        d_scores *= self._attention
        d_scores *= math.log(2)
        d_queries = _flatten_batch(d_scores @ self._inputs)
        grads["query_key"][:] = self._own.T @ d_queries
        d_residual += d_queries @ params["query_key"].T.copy()

        d_inputs = np.matmul(
            self._attention.swapaxes(1, 2), d_context, out=self._inputs
        )
        d_inputs += d_scores.swapaxes(1, 2) @ self._queries
        d_inputs[:, -arch.stride :] += self._stacked(d_residual)
        grads["position"][:] = d_inputs.sum(axis=0)
        _scatter_add_rows(grads["embedding"], self._rows, d_inputs)
        return gradient

    def _predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return exponentiated class logits, their per-token sums and the targets' flat indices."""
        output_weights = self._model.named_weights["output"]
        exp_logits = _flatten_batch(
            _exp2(
                _chunk_rows(self._hidden) @ output_weights,
                np.abs(output_weights).sum(axis=0).max(),
            )
        )
        target_indices = (
            np.arange(0, exp_logits.size, exp_logits.shape[1]) + self._targets
        )
        return (
            exp_logits,
            exp_logits @ np.ones(exp_logits.shape[1], exp_logits.dtype),
            target_indices,
        )

    def _back_through_output(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the output weights and the hidden pre-activations.

        Softmax normalisation is applied to the narrow hidden-width arrays rather than per class.
        """
        d_logits, row_sums, target_indices = self._predict()
        d_logits.ravel()[target_indices] -= row_sums
        d_logits = _chunk_rows(d_logits)
        hidden = self._hidden
        scale = self._is_token.ravel() / row_sums * math.log(2)
        scale = np.repeat(scale, hidden.shape[1]).reshape(hidden.shape)
        scaled_hidden = hidden * scale
        d_output_weights = (_chunk_rows(scaled_hidden).swapaxes(1, 2) @ d_logits).sum(
            axis=0
        )
        scale -= np.multiply(scaled_hidden, hidden, out=scaled_hidden)
        scale *= _flatten_batch(d_logits @ self._model.named_weights["output"].T.copy())
        return d_output_weights, scale

    def _stacked(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(*self._is_token.shape, -1)


def _flatten_batch(batch: np.ndarray) -> np.ndarray:
    return batch.reshape(-1, batch.shape[-1])


def _chunk_rows(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, math.gcd(len(rows), _ROWS_PER_PRODUCT), rows.shape[-1])


def _exp2(values: np.ndarray, max_abs: float = math.inf) -> np.ndarray:
    """Compute exp2 in place, clipping to avoid overflow. A low `max_abs` skips the range check."""
    if max_abs > _MAX_EXPONENT and max(values.max(), -values.min()) > _MAX_EXPONENT:
        values.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=values)
    return exp2_in_place(values)


def _broadcast_row_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Repeat each row sum `width` times. On short rows, matmul is faster than sum and broadcast."""
    ones = np.ones((values.shape[-1], width), values.dtype)
    return (_chunk_rows(_flatten_batch(values)) @ ones).reshape(
        *values.shape[:-1], width
    )


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add `updates` to the given rows of `table` in place.

    `np.add.at` is only fast on flat arrays. A complex view lets it add two floats at a time.
    """
    pairs = table.view(np.result_type(table, np.complex64))
    flat_indices = np.arange(pairs.size).reshape(pairs.shape).take(row_indices, axis=0)
    np.add.at(pairs.ravel(), flat_indices.ravel(), updates.ravel().view(pairs.dtype))
