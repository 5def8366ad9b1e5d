"""Hierarchical softmax over the subwords of each class (Morin and Bengio, AISTATS 2005).

Each class is a Huffman tree. The logit at an internal node (fork) is the log odds from the corpus counts plus the dot
product of the node's weights and the hidden state. The context can therefore favour any subword over any other, while
only a few nodes are evaluated per token.
"""

from __future__ import annotations

import heapq
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from vetferry.llm.batches import lengths_to_offsets


class _PathDecisions(NamedTuple):
    """One row per internal node on each token's path. `sides` are 1 or -1, and `logits` are for the branch taken.

    `order` sorts tokens by descending depth, and decisions are grouped by `levels`: every token's first decision,
    then every second, and so on. Each level therefore maps to a prefix of `states`, which avoids a gather.
    """

    order: np.ndarray
    states: np.ndarray
    levels: list[tuple[slice, int]]
    forks: np.ndarray
    sides: np.ndarray
    weights: np.ndarray
    logits: np.ndarray


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    indices = (starts + lengths - lengths.cumsum()).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def _sum_node_gradients(
    decisions: _PathDecisions,
    errors: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
) -> np.ndarray:
    """Sum state times error over each node's decisions, returning an array of shape (num_nodes, features).

    Scatter-adds dominate the cost, so features are packed in pairs as complex numbers.
    """
    num_tokens, num_features = decisions.states.shape
    real_dtype = errors.dtype
    complex_dtype = np.result_type(errors.dtype, np.complex64)
    padded_states = np.zeros((num_tokens, num_features + num_features % 2), real_dtype)
    padded_states[:, :num_features] = decisions.states
    states = np.ascontiguousarray(padded_states.view(complex_dtype).T).view(real_dtype)
    factors = errors * complex_dtype.type(1 + 1j)
    terms = np.empty((len(states), len(errors)), complex_dtype)
    sums = np.zeros((len(states), num_nodes), complex_dtype)
    for level, count in decisions.levels:
        np.multiply(
            states[:, : 2 * count],
            factors[level].view(real_dtype),
            out=terms[:, level].view(real_dtype),
        )
    for total, term in zip(sums, terms):
        np.add.at(total, node_indices, term)
    return np.ascontiguousarray(sums.T).view(real_dtype)[:, :num_features]


class SubwordTrees:
    """Huffman paths for all subwords. Methods take `weights` as (nodes, features) and `hidden` as (features, tokens)."""

    def __init__(self, frequencies: np.ndarray, class_ids: np.ndarray):
        vocab_size, odds = len(frequencies), []
        # Leaves (subwords) precede internal nodes. An edge is encoded as 2 * parent, plus 1 for the less frequent child.
        parent_edges = np.full(2 * vocab_size, -1, np.int32)
        for class_id in np.unique(class_ids):
            members = np.flatnonzero(class_ids == class_id)
            heap = sorted(zip(frequencies[members].tolist(), members.tolist()))
            while len(heap) > 1:
                (low_freq, low_node), (high_freq, high_node) = heapq.heappop(
                    heap
                ), heapq.heappop(heap)
                parent_edges[high_node], parent_edges[low_node] = (
                    2 * len(odds),
                    2 * len(odds) + 1,
                )
                heapq.heappush(heap, (low_freq + high_freq, vocab_size + len(odds)))
                odds.append(high_freq / low_freq)
        self.forks = len(odds)
        self._log_odds = np.log(odds).astype(np.float32)

        levels = [parent_edges[:vocab_size]]
        while levels[-1].max() >= 0:
            levels.append(
                np.where(
                    levels[-1] >= 0, parent_edges[vocab_size + levels[-1] // 2], -1
                )
            )
        paths = np.column_stack(levels)
        self._turns = paths[paths >= 0]
        self._depths = (paths >= 0).sum(axis=1).astype(np.int16)
        self._starts = lengths_to_offsets(self._depths)[:-1]

    def log_probabilities(
        self, weights: np.ndarray, hidden: np.ndarray, target_ids: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target subword within its class, or 0 where the ID is -1.

        All tokens of the same subword are evaluated in one matrix product, so large batches are more efficient.
        """
        sort_keys = (target_ids + 1).astype(np.min_scalar_type(len(self._depths)))
        order, counts = sort_keys.argsort(kind="stable"), np.bincount(sort_keys)
        subwords = np.flatnonzero(counts) - 1
        counts, depths = counts.take(subwords + 1), self._depths.take(subwords) * (
            subwords >= 0
        )
        edges = self._turns.take(_concat_ranges(self._starts.take(subwords), depths))
        lengths = counts.repeat(depths)
        nodes = edges >> 1
        signs = (1 - 2 * (edges & 1)).astype(hidden.dtype)
        path_weights = weights.take(nodes, axis=0) * signs[:, None]
        states = np.ascontiguousarray(hidden.T)
        logits = np.empty(lengths.sum(), path_weights.dtype)
        slices = (
            starmap(slice, pairwise(lengths_to_offsets(sizes).tolist()))
            for sizes in (depths, counts, depths * counts)
        )
        for path_slice, token_slice, logit_slice, count in zip(
            *slices, counts.tolist()
        ):
            path_weights[path_slice].dot(
                states.take(order[token_slice], 0).T,
                logits[logit_slice].reshape(-1, count),
            )
        logits += (self._log_odds.take(nodes) * signs).repeat(lengths)
        edge_log_probs = np.minimum(logits, 0) - np.log(1 + np.exp(-np.abs(logits)))
        log_probs = np.empty(len(target_ids))
        log_probs[order] = np.bincount(
            _concat_ranges(lengths_to_offsets(counts)[:-1].repeat(depths), lengths),
            edge_log_probs,
            len(target_ids),
        )
        return log_probs

    def gradient(
        self, weights: np.ndarray, hidden: np.ndarray, target_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the visited nodes and the negative log-likelihood gradients for their weights and for `hidden`."""
        decisions = self._walk(weights, hidden, target_ids)
        errors = decisions.sides * (np.tanh(decisions.logits / 2) - 1) / 2
        is_visited = np.zeros(self.forks, bool)
        node_indices = np.empty(self.forks, np.intp)
        is_visited[decisions.forks] = True
        visited_nodes = np.flatnonzero(is_visited)
        node_indices[visited_nodes] = np.arange(len(visited_nodes))
        d_weights = _sum_node_gradients(
            decisions, errors, node_indices.take(decisions.forks), len(visited_nodes)
        )

        d_states = np.zeros_like(decisions.states)
        inverse_order = np.empty_like(decisions.order)
        for level, count in decisions.levels:
            terms = errors[level].repeat(len(hidden)).reshape(count, len(hidden))
            terms *= decisions.weights[level]
            d_states[:count] += terms
        inverse_order[decisions.order] = np.arange(len(inverse_order))
        return visited_nodes, d_weights, d_states.take(inverse_order, axis=0).T

    def _walk(
        self, weights: np.ndarray, hidden: np.ndarray, target_ids: np.ndarray
    ) -> _PathDecisions:
        depths = self._depths.take(target_ids) * (target_ids >= 0)
        order = np.argsort(-depths, kind="stable")
        counts = len(target_ids) - np.bincount(depths, minlength=2).cumsum()[:-1]
        levels = [
            (slice(start, end), end - start)
            for start, end in pairwise(lengths_to_offsets(counts).tolist())
        ]
        path_starts = self._starts.take(target_ids.take(order))
        edges = self._turns.take(
            np.concatenate(
                [path_starts[:count] + depth for depth, (_, count) in enumerate(levels)]
            )
        )
        nodes = (edges >> 1).astype(np.intp)
        signs = (1 - 2 * (edges & 1)).astype(hidden.dtype)
        path_weights = weights.take(nodes, axis=0)
        states = np.ascontiguousarray(hidden.T).take(order, axis=0)
        logits = np.concatenate(
            [
                np.einsum("tf,tf->t", path_weights[level], states[:count])
                for level, count in levels
            ]
        )
        logits += self._log_odds.take(nodes)
        logits *= signs
        return _PathDecisions(order, states, levels, nodes, signs, path_weights, logits)
