"""A small causal self-attention language model over subword IDs (Vaswani et al., NeurIPS 2017), in numpy.

One attention layer with a learned relative position bias feeds a ReLU hidden layer. With a single head, the key and
value projections can be absorbed by the query projection and the hidden layer, so they are not stored.

The output is factored (Goodman, ICASSP 2001): the network predicts a subword's class, and from the same hidden state
the subword within that class (see `subword_trees`). Classes are equal-probability ranges of the alphabetically sorted
vocabulary, so they group subwords by prefix. The result is a normalised distribution over all subwords.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vetferry.llm.batches import lengths_to_offsets
from vetferry.llm.subword_trees import SubwordTrees

WINDOWS_PER_STEP = 250
WINDOWS_PER_TRAVERSAL = 40 * WINDOWS_PER_STEP
_BLOCKS_PER_STEP = 5
_MAX_SAFE_LOGIT = 40
_SETTLING_STEPS = 100


@dataclass(frozen=True)
class Architecture:
    """Layer sizes and sliding-window settings for the model.

    Each window scores `stride` tokens and uses the last `overlap` tokens of the previous window as context only.
    The defaults keep each step cheap enough to train on a whole corpus.
    """

    width: int = 8
    hidden: int = 16
    classes: int = 48
    embeddings: int = 2048
    stride: int = 20
    overlap: int = 8


class Windows(NamedTuple):
    """Each window's input IDs, target IDs (padded with -1) and source text index."""

    inputs: np.ndarray
    targets: np.ndarray
    owners: np.ndarray


def make_sliding_windows(
    ids: np.ndarray, offsets: np.ndarray, start_id: int, shape: Architecture
) -> Windows:
    """Build overlapping windows in which every token is a target exactly once. Windows never cross text boundaries."""
    lengths = np.diff(offsets)
    prefix_len = shape.overlap + 1
    window_counts = -(-lengths // shape.stride)
    padded_offsets = lengths_to_offsets(prefix_len + window_counts * shape.stride)
    padded = np.full(padded_offsets[-1] + prefix_len + shape.stride, -1, np.int32)
    for padded_start, start, end in zip(
        padded_offsets.tolist(), offsets.tolist(), offsets[1:].tolist()
    ):
        padded[padded_start : padded_start + prefix_len] = start_id
        padded[padded_start + prefix_len : padded_start + prefix_len + end - start] = (
            ids[start:end]
        )
    text_idx = np.repeat(np.arange(len(lengths)), window_counts)
    windows = sliding_window_view(padded, prefix_len + shape.stride)[
        np.arange(len(text_idx)) * shape.stride + text_idx * prefix_len
    ]
    return Windows(windows[:, :-1], windows[:, prefix_len:], text_idx)


class _Activations(NamedTuple):
    """Forward-pass activations. `keys` is (windows, span, width); all others have one column per predicted token.

    `attention` and `odds` are left unnormalised, since it is cheaper to divide narrower arrays by their totals.
    """

    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attention_total: np.ndarray
    features: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    odds_total: np.ndarray


def _softmax_terms(
    make_logits: Callable[[], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the numerators and denominators of a softmax along the first axis, where numpy reduces fastest.

    Subtracting the maximum for stability takes two extra passes, so it is done only if a denominator is out of range.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        logits = make_logits()
        totals = np.ones(len(logits), logits.dtype) @ np.exp(logits, out=logits)
    if (
        not math.exp(-_MAX_SAFE_LOGIT)
        < totals.min()
        <= totals.max()
        < math.exp(_MAX_SAFE_LOGIT)
    ):
        logits = make_logits()
        totals = np.exp(logits - logits.max(axis=0), out=logits).sum(axis=0)
    return logits, totals


def _reshape_by_window(activations: np.ndarray, num_windows: int) -> np.ndarray:
    """View (features, tokens) as (windows, features, stride)."""
    return activations.reshape(len(activations), num_windows, -1).swapaxes(0, 1)


def _matmul_per_window(matrices: np.ndarray, activations: np.ndarray) -> np.ndarray:
    """Multiply each window's columns of (features, tokens) by that window's own matrix."""
    num_windows, num_rows, _ = matrices.shape
    product = np.empty((num_rows, activations.shape[1]), activations.dtype)
    np.matmul(
        matrices,
        _reshape_by_window(activations, num_windows),
        out=_reshape_by_window(product, num_windows),
    )
    return product


def _blocked_matmul(matrix: np.ndarray, activations: np.ndarray) -> np.ndarray:
    """Compute `matrix @ activations` in token blocks small enough for BLAS to multiply without copying."""
    num_blocks = math.gcd(activations.shape[1], _BLOCKS_PER_STEP)
    return _matmul_per_window(matrix[None].repeat(num_blocks, axis=0), activations)


def _blocked_outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left @ right.T` using the same blocks as `_blocked_matmul`."""
    num_blocks = math.gcd(left.shape[1], _BLOCKS_PER_STEP)
    return (
        _reshape_by_window(left, num_blocks)
        @ _reshape_by_window(right, num_blocks).swapaxes(1, 2)
    ).sum(axis=0)


def _view_as_complex(values: np.ndarray) -> np.ndarray:
    """View even-length rows as complex numbers, so that a scatter-add processes two columns at once."""
    return (
        values
        if values.shape[-1] % 2
        else values.view(np.result_type(values.dtype, np.complex64))
    )


class AttentionModel:
    """Vocabulary lookup tables and a flat `weights` vector, initialised to predict the corpus unigram frequencies."""

    def __init__(
        self,
        counts: np.ndarray,
        alphabetical_ids: np.ndarray,
        start_id: int,
        shape: Architecture,
        seed: int = 0,
    ):
        self.shape, self.start_id = shape, start_id
        unigram_probs = (counts + 0.1) / (counts + 0.1).sum()
        ordered_probs = unigram_probs[alphabetical_ids]
        class_bins = (
            (ordered_probs.cumsum() - ordered_probs / 2) * shape.classes
        ).astype(int)
        self._class_of = np.empty(len(counts), np.intp)
        self._class_of[alphabetical_ids] = np.unique(class_bins, return_inverse=True)[1]
        class_probs = np.bincount(self._class_of, unigram_probs)
        self._trees = SubwordTrees(unigram_probs, self._class_of)

        # The most frequent subwords get their own embeddings; all others share the last quarter of the table.
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        num_frequent = shape.embeddings * 3 // 4
        self._row_of = np.where(
            rank < num_frequent,
            rank,
            num_frequent + rank % (shape.embeddings - num_frequent),
        )

        span = shape.overlap + shape.stride
        distance = shape.overlap + np.arange(shape.stride) - np.arange(span)[:, None]
        self._distance = np.maximum(distance, 0)
        self._is_future = distance < 0

        normal = np.random.default_rng(seed).normal
        initial = {
            "embedding": normal(0, 0.3, (shape.embeddings, shape.width)),
            "query": normal(0, 1 / shape.width, (shape.width, shape.width)),
            "position": -0.5 * np.abs(np.arange(span) - 1.0),
            "hidden": normal(0, shape.width**-0.5, (shape.hidden, 2 * shape.width + 1)),
            "output": np.column_stack(
                [np.zeros((len(class_probs), shape.hidden)), np.log(class_probs)]
            ),
            "forks": np.zeros((self._trees.forks, shape.hidden + 1)),
        }
        starts = lengths_to_offsets(
            [values.size for values in initial.values()]
        ).tolist()
        self._layout = {
            name: (slice(start, start + values.size), values.shape)
            for (name, values), start in zip(initial.items(), starts)
        }
        self._embedding_cells = np.arange(
            _view_as_complex(initial["embedding"]).size
        ).reshape(shape.embeddings, -1)
        self.weights = np.concatenate(
            [values.ravel() for values in initial.values()]
        ).astype(np.float32)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text."""
        inputs, targets, text_idx = make_sliding_windows(
            ids, offsets, self.start_id, self.shape
        )
        layers = self._named(self.weights)
        window_scores = np.zeros(len(text_idx))
        for start in range(0, len(text_idx), WINDOWS_PER_TRAVERSAL):
            batch = slice(start, start + WINDOWS_PER_TRAVERSAL)
            window_scores[batch] = self._window_scores(
                layers, inputs[batch], targets[batch]
            )
        return np.bincount(text_idx, window_scores, len(offsets) - 1)

    def trained_on(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        lr: float,
        epochs: int = 1,
    ) -> np.ndarray:
        """Train on batches of `ids, offsets` with RMSProp, in shuffled mini-batches, and return the new weights.

        Each step visits few internal tree nodes (`forks`), so those use AdaGrad, which leaves unvisited ones unchanged.
        """
        weights = self.weights.copy()
        dense_weights = weights[: self._layout["forks"][0].start]
        node_weights = self._named(weights)["forks"]
        sq_avg = np.zeros_like(dense_weights)
        node_sq_sums = np.full(len(node_weights), _SETTLING_STEPS, weights.dtype)
        rng, step = np.random.default_rng(0), 0
        for ids, offsets in batches:
            inputs, targets, _ = make_sliding_windows(
                ids, offsets, self.start_id, self.shape
            )
            order = np.concatenate(
                [rng.permutation(len(inputs)) for _ in range(epochs)]
            )
            for start in range(0, len(order), WINDOWS_PER_STEP):
                minibatch = order[start : start + WINDOWS_PER_STEP]
                step = step + 1
                gradient, node_ids, d_nodes = self._sparse_gradient(
                    weights, inputs[minibatch], targets[minibatch]
                )
                sq_avg += max(0.01, 1 / step) * (gradient * gradient + 1e-2 - sq_avg)
                dense_weights -= (
                    lr
                    / math.sqrt(1 + step / _SETTLING_STEPS)
                    * gradient
                    / np.sqrt(sq_avg)
                )
                node_sq_sums[node_ids] = sq_sums = node_sq_sums.take(
                    node_ids
                ) + np.einsum("pf,pf->p", d_nodes, d_nodes)
                updates = np.einsum(
                    "pf,p->pf", d_nodes, lr / np.sqrt(sq_sums / _SETTLING_STEPS)
                )
                node_weights[node_ids] = node_weights.take(node_ids, axis=0) - updates
        return weights

    def gradient(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood of the targets."""
        dense_gradient, node_ids, d_nodes = self._sparse_gradient(
            weights, inputs, targets
        )
        gradient = np.pad(dense_gradient, (0, len(weights) - len(dense_gradient)))
        self._named(gradient)["forks"][node_ids] = d_nodes
        return gradient

    def _sparse_gradient(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradient of all layers before `forks`, the IDs of the visited tree nodes, and their gradients."""
        num_windows, width = len(inputs), self.shape.width
        gradient = np.zeros(self._layout["forks"][0].start, weights.dtype)
        layers = self._named(weights)
        grads = self._named(gradient)
        rows = self._row_of.take(inputs)
        target_ids = targets.ravel()
        (
            keys,
            queries,
            attention,
            attention_total,
            features,
            hidden,
            d_logits,
            exp_total,
        ) = self._forward(layers, rows)

        node_ids, d_nodes, d_tree_hidden = self._trees.gradient(
            layers["forks"], hidden, target_ids
        )
        d_logits.reshape(-1)[self._class_cells(target_ids)] -= exp_total
        scale = (target_ids >= 0) / exp_total
        hidden *= scale
        grads["output"][:] = _blocked_outer_sum(d_logits, hidden)
        d_hidden = _blocked_matmul(layers["output"][:, :-1].T, d_logits)
        d_hidden *= scale
        d_hidden += d_tree_hidden[:-1]
        d_hidden *= hidden[:-1] > 0
        grads["hidden"][:] = _blocked_outer_sum(d_hidden, features)
        d_embeddings, d_attended = _blocked_matmul(
            layers["hidden"][:, :-1].T, d_hidden
        ).reshape(2, width, -1)

        d_attended /= attention_total
        d_scores = _matmul_per_window(keys, d_attended)
        d_scores -= np.einsum("ft,ft->t", d_attended, features[width:-1])
        d_scores *= attention
        d_bias = np.einsum("wks->ks", _reshape_by_window(d_scores, num_windows))
        grads["position"][:] = np.bincount(self._distance.ravel(), d_bias.ravel())
        d_queries = _matmul_per_window(keys.swapaxes(1, 2), d_scores)
        grads["query"][:] = d_queries @ features[:width].T
        d_embeddings += layers["query"].T @ d_queries

        def to_token_major(activations: np.ndarray) -> np.ndarray:
            return np.ascontiguousarray(activations.T).reshape(num_windows, -1, width)

        d_keys = _reshape_by_window(attention, num_windows) @ to_token_major(d_attended)
        d_keys += _reshape_by_window(d_scores, num_windows) @ to_token_major(queries)
        d_keys[:, self.shape.overlap :] += to_token_major(d_embeddings)
        flat_idx = self._embedding_cells.take(rows, axis=0)
        np.add.at(
            _view_as_complex(grads["embedding"]).reshape(-1),
            flat_idx.ravel(),
            _view_as_complex(d_keys).ravel(),
        )
        return gradient, node_ids, d_nodes

    def _window_scores(
        self, layers: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each window's log probability, using cache-sized forward passes and a single tree traversal."""
        target_ids = targets.astype(np.intp).ravel()
        stride = self.shape.stride
        states = np.empty(
            (len(target_ids), self.shape.hidden + 1), layers["output"].dtype
        )
        class_probs = np.empty(len(target_ids), states.dtype)
        for i in range(0, len(inputs), WINDOWS_PER_STEP):
            tokens = slice(i * stride, (i + WINDOWS_PER_STEP) * stride)
            states[tokens], class_probs[tokens] = self._classify(
                layers, inputs[i : i + WINDOWS_PER_STEP], target_ids[tokens]
            )
        tree_log_probs = self._trees.log_probabilities(
            layers["forks"], states.T, target_ids
        )
        token_log_probs = np.where(
            target_ids >= 0, np.log(np.maximum(class_probs, 1e-30)) + tree_log_probs, 0
        )
        return token_log_probs.reshape(targets.shape) @ np.ones(stride)

    def _classify(
        self, layers: dict, inputs: np.ndarray, target_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's hidden state and the probability of its target class."""
        activations = self._forward(layers, self._row_of.take(inputs))
        return (
            activations.hidden.T,
            activations.odds.take(self._class_cells(target_ids))
            / activations.odds_total,
        )

    def _named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Return views into a flat vector, keyed by layer name. The vector may omit the trailing `forks` layer."""
        layout = self._layout.items()
        return {
            name: flat[part].reshape(shape)
            for name, (part, shape) in layout
            if part.stop <= len(flat)
        }

    def _class_cells(self, target_ids: np.ndarray) -> np.ndarray:
        """Return the index of each target's class in a flattened (classes, tokens) array."""
        return self._class_of.take(target_ids) * len(target_ids) + np.arange(
            len(target_ids)
        )

    def _forward(self, layers: dict[str, np.ndarray], rows: np.ndarray) -> _Activations:
        """Run the forward pass. `features` and `hidden` end in a row of ones for the next layer's bias term."""
        num_windows, width = len(rows), self.shape.width
        keys = layers["embedding"].take(rows, axis=0)
        features = np.empty(
            (2 * width + 1, num_windows * self.shape.stride), keys.dtype
        )
        _reshape_by_window(features[:width], num_windows)[:] = keys[
            :, self.shape.overlap :
        ].swapaxes(1, 2)
        queries = layers["query"] @ features[:width]

        def compute_masked_scores() -> np.ndarray:
            # Add the bias to several windows at once, as numpy is slow on short rows.
            bias = np.where(
                self._is_future, -np.inf, layers["position"][self._distance]
            )
            bias = np.tile(bias, math.gcd(num_windows, 50))
            scores = _matmul_per_window(keys, queries).reshape(
                len(bias), -1, bias.shape[1]
            )
            scores += bias[:, None]
            return scores.reshape(len(bias), -1)

        attention, attention_total = _softmax_terms(compute_masked_scores)
        np.divide(
            _matmul_per_window(keys.swapaxes(1, 2), attention),
            attention_total,
            out=features[width:-1],
        )
        hidden = np.empty((self.shape.hidden + 1, features.shape[1]), keys.dtype)
        features[-1] = hidden[-1] = 1
        np.matmul(layers["hidden"], features, out=hidden[:-1])
        np.maximum(hidden, np.zeros_like(hidden[0]), out=hidden)
        class_softmax_terms = _softmax_terms(
            lambda: _blocked_matmul(layers["output"], hidden)
        )
        return _Activations(
            keys,
            queries,
            attention,
            attention_total,
            features,
            hidden,
            *class_softmax_terms,
        )
