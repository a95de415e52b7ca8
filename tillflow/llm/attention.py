"""A small causal self-attention language model over subword ids, with backpropagation, in NumPy.

A single head attends over a window of embeddings and predicts the frequency class of the next
subword. Within a class, probabilities are proportional to corpus counts. This class-factored
softmax (Goodman, 2001) is normalized over the whole vocabulary, and cheap enough to train on every
token.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillflow.llm.arrays import lengths_to_offsets, ranges, row_sums

_WINDOWS_PER_BATCH = 256
_MAX_LOGIT = 30


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions.

    Only the last ``stride`` positions of a window are scored; earlier ones overlap the previous
    window and provide context. The most frequent subwords have dedicated embeddings, and the rest
    share the remaining ones.
    """

    window: int = 16
    stride: int = 12
    width: int = 16
    classes: int = 32
    embeddings: int = 2048

    def tensors(self) -> dict[str, tuple[int, int]]:
        """Return the shape of each weight matrix, in the order of the flat weight vector."""
        return {
            "embedding": (self.embeddings, self.width),
            "position": (self.window, self.width),
            "query": (self.width, self.width),
            "key": (self.width, self.width),
            "value": (self.width, self.width),
            "output": (self.width, self.classes),
            "bias": (1, self.classes),
        }

    def split(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector into one view per weight matrix."""
        views, start = {}, 0
        for name, (rows, columns) in self.tensors().items():
            views[name] = flat[start : start + rows * columns].reshape(rows, columns)
            start += rows * columns
        return views


class WindowBatch(NamedTuple):
    """A batch of windows: input ids, target ids, and a mask (``real``) of non-padding targets."""

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward-pass activations cached for the backward pass.

    ``rows`` holds the embedding indices, ``read`` the input embeddings, ``turned`` their transpose,
    ``asking`` the embeddings at the query positions, ``gathered`` the context vectors, and ``odds``
    the exponentiated logits.
    """

    rows: np.ndarray
    read: np.ndarray
    turned: np.ndarray
    asking: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    gathered: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


class AttentionModel:
    """Model weights and count-based lookup tables. The last id is both the BOS and EOS token."""

    def __init__(
        self, counts: np.ndarray, config: ModelConfig = ModelConfig(), seed: int = 0
    ) -> None:
        """Initialize the model to the add-one smoothed unigram distribution of ``counts``."""
        unigram_probs = (counts + 1) / (counts + 1).sum()
        by_count = np.argsort(-counts, kind="stable")
        ranks = np.argsort(by_count)
        n_dedicated = config.embeddings * 3 // 4
        self._rows = np.where(
            ranks < n_dedicated,
            ranks,
            n_dedicated + ranks % (config.embeddings - n_dedicated),
        )
        preceding_mass = np.cumsum(unigram_probs[by_count]) - unigram_probs[by_count]
        # Bucket subwords by equal probability mass. A very frequent subword yields fewer classes.
        buckets = (preceding_mass[ranks] * config.classes).astype(int)
        used_buckets, self._classes = np.unique(buckets, return_inverse=True)
        config = replace(config, classes=len(used_buckets))
        self.shape, self.end = config, len(counts) - 1
        class_probs = np.bincount(self._classes, unigram_probs, config.classes)
        self._within_class = np.log10(unigram_probs / class_probs[self._classes])
        self._ones = np.ones(config.classes, np.float32)
        # With the usual 1/sqrt(width), a head this small saturates on one position too early.
        self._scale = 1 / config.width
        self._causal = np.tri(config.window, dtype=np.float32)[-config.stride :]

        n_weights = sum(rows * columns for rows, columns in config.tensors().values())
        self.weights = (
            np.random.default_rng(seed).normal(0, 0.2, n_weights).astype(np.float32)
        )
        tensors = config.split(self.weights)
        tensors["output"][:] = 0
        tensors["bias"][:] = np.log(class_probs)

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray, mixed: bool = False
    ) -> Iterator[WindowBatch]:
        """Yield batches of overlapping windows, shuffled if ``mixed`` is set.

        Every token of every text, including its EOS token, is a target exactly once.
        """
        window = self.shape.window
        stride = self.shape.stride
        lengths = np.diff(offsets)
        left_pad = window - stride + 1
        window_counts = lengths // stride + 1
        padded_offsets = lengths_to_offsets(left_pad + window_counts * stride)
        padded = np.full(padded_offsets[-1], self.end, np.int32)
        padded[ranges(padded_offsets[:-1] + left_pad, lengths)] = ids
        positions = ranges(0, window_counts) * stride
        starts = np.repeat(padded_offsets[:-1], window_counts) + positions
        remaining = np.repeat(lengths + 1, window_counts) - positions
        order = (
            np.random.default_rng(0).permutation(len(positions))
            if mixed
            else np.arange(len(positions))
        )
        all_windows = sliding_window_view(padded, window + 1)
        for indices in np.array_split(order, -(-len(order) // _WINDOWS_PER_BATCH)):
            tokens = all_windows[starts[indices]].astype(np.intp)
            yield WindowBatch(
                tokens[:, :-1],
                tokens[:, left_pad:],
                np.arange(stride) < remaining[indices, None],
            )

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its EOS token."""
        sums = [
            self.token_scores(batch).sum(axis=1) for batch in self.windows(ids, offsets)
        ]
        return row_sums(
            np.concatenate(sums),
            lengths_to_offsets(np.diff(offsets) // self.shape.stride + 1),
        )

    def token_scores(self, batch: WindowBatch) -> np.ndarray:
        """Return the log10 probability of each target, or 0 for padding."""
        exp_logits = self._forward(batch.inputs).odds
        class_probs = exp_logits.ravel()[self._target_cells(batch)] / (
            exp_logits @ self._ones
        )
        scores = (
            np.log10(class_probs).reshape(batch.real.shape)
            + self._within_class[batch.targets]
        )
        return scores * batch.real

    def gradient(self, batch: WindowBatch) -> np.ndarray:
        """Return the gradient of the batch's mean cross-entropy loss as a flat vector."""
        cache = self._forward(batch.inputs)
        w = self.shape.split(self.weights)
        loss_weights = (batch.real.ravel() / batch.real.sum()).astype(
            self.weights.dtype
        )
        d_logits = cache.odds * (loss_weights / (cache.odds @ self._ones))[:, None]
        d_logits.ravel()[self._target_cells(batch)] -= loss_weights
        d_hidden = (d_logits @ w["output"].T).reshape(cache.hidden.shape)
        d_context = _matmul(d_hidden, w["value"].T)
        d_scores = d_context @ cache.turned
        d_scores -= _broadcast_row_sums(d_scores * cache.attention)
        d_scores *= cache.attention
        d_queries = d_scores @ cache.read
        d_embedded = cache.attention.mT @ d_context
        d_embedded += d_scores.mT @ cache.queries
        d_embedded[:, -self.shape.stride :] += (
            _matmul(d_queries, self._affinity(w).T) + d_hidden
        )
        d_affinity = (
            _flatten_leading_dims(cache.asking).T
            @ _flatten_leading_dims(d_queries)
            * self._scale
        )

        flat_grad = np.empty_like(self.weights)
        grads = self.shape.split(flat_grad)
        for column, d_column in enumerate(_flatten_leading_dims(d_embedded).T):
            grads["embedding"][:, column] = np.bincount(
                cache.rows, d_column, self.shape.embeddings
            )
        grads["position"][:] = d_embedded.sum(axis=0)
        grads["query"][:], grads["key"][:] = (
            d_affinity @ w["key"],
            d_affinity.T @ w["query"],
        )
        grads["value"][:] = _flatten_leading_dims(
            cache.gathered
        ).T @ _flatten_leading_dims(d_hidden)
        grads["output"][:] = _flatten_leading_dims(cache.hidden).T @ d_logits
        grads["bias"][:] = np.ones_like(loss_weights) @ d_logits
        return flat_grad

    def _forward(self, inputs: np.ndarray) -> _ForwardCache:
        """Run masked attention, folding the key projection into the queries and projecting values last."""
        w = self.shape.split(self.weights)
        indices = self._rows[inputs]
        embedded = w["embedding"].take(indices, axis=0)
        embedded += w["position"]
        embedded_t = embedded.mT.copy()
        query_inputs = embedded[:, -self.shape.stride :].copy()
        queries = _matmul(query_inputs, self._affinity(w))
        attention = _clipped_exp(queries @ embedded_t)
        attention *= self._causal
        attention /= _broadcast_row_sums(attention)
        context = attention @ embedded
        hidden = _matmul(context, w["value"])
        hidden += query_inputs
        logits = _flatten_leading_dims(hidden) @ w["output"]
        logits += w["bias"]
        exp_logits = _clipped_exp(logits)
        return _ForwardCache(
            indices.ravel(),
            embedded,
            embedded_t,
            query_inputs,
            queries,
            attention,
            context,
            hidden,
            exp_logits,
        )

    def _affinity(self, w: dict[str, np.ndarray]) -> np.ndarray:
        return w["query"] @ w["key"].T * self._scale

    def _target_cells(self, batch: WindowBatch) -> np.ndarray:
        classes = self._classes[batch.targets].ravel()
        return np.arange(len(classes)) * self.shape.classes + classes


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimization step."""
        self._steps += 1
        # The epsilon keeps the moment estimates of unused weights out of the slow subnormal range.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)


def _flatten_leading_dims(tensor: np.ndarray) -> np.ndarray:
    return tensor.reshape(-1, tensor.shape[-1])


def _matmul(tensor: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_flatten_leading_dims(tensor) @ np.ascontiguousarray(matrix)).reshape(
        *tensor.shape[:-1], -1
    )


def _broadcast_row_sums(tensor: np.ndarray) -> np.ndarray:
    """Broadcast each row's sum across that row. A matrix product is fastest for short rows."""
    return _matmul(tensor, np.ones((tensor.shape[-1],) * 2, tensor.dtype))


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
