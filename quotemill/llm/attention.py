"""A small causal self-attention network in NumPy, with manual backpropagation.

Symbols are embedded, attend to preceding symbols with a learned relative position bias, and pass through a
feed-forward layer with a residual connection. The next symbol is predicted by a hierarchical softmax over a Huffman
tree, which gives an exact distribution at a small fraction of the cost of a full softmax.

A window holds ``WINDOW`` symbols plus the next one. Only its last ``STRIDE`` predictions are used, and windows
advance by ``STRIDE``, so each symbol is predicted once, with at least ``WINDOW - STRIDE`` symbols of context.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quotemill.llm.texts import concat_ranges

WINDOW, STRIDE = 16, 8
WIDTH, HIDDEN = 16, 32
# Pads a window before the start and after the end of a text. It indexes the last embedding.
PAD = -1
TRAINING_WINDOWS = 128
# Scoring computes states in blocks that fit a core's cache, and then groups 16 MB of them by target symbol.
BLOCK_WINDOWS, GROUPED_WINDOWS = 224, 1 << 15
# Path traversal and weight updates are also cache-blocked. Summation order is preserved, so results are unaffected.
BLOCK_STATES, BLOCK_WEIGHTS = 3200, 36_000
ROUTED_BATCHES = 32

_DISTANCES = np.arange(WINDOW - STRIDE, WINDOW)[:, None] - np.arange(WINDOW)
_CAUSAL_MASK = (_DISTANCES >= 0).astype(np.float32)
_MAX_EXPONENT = np.float32(30)
_HALF = np.array(0.5, np.float32)


def build_windows(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded sliding windows of concatenated texts, and the index of each text's first window."""
    counts = -(-lengths // STRIDE)
    left_pad = WINDOW + 1 - STRIDE
    padded_lengths = left_pad + counts * STRIDE
    text_offsets = np.cumsum(padded_lengths) - padded_lengths
    window_offsets = np.cumsum(counts) - counts
    padded = np.full(padded_lengths.sum(), PAD, np.int16)
    padded[concat_ranges(text_offsets + left_pad, lengths)] = symbols
    window_starts = (
        np.repeat(text_offsets - window_offsets * STRIDE, counts)
        + np.arange(counts.sum()) * STRIDE
    )
    return sliding_window_view(padded, WINDOW + 1)[window_starts], window_offsets


class HuffmanPaths(NamedTuple):
    """Huffman paths for a batch of symbols. Padding has no path.

    ``order`` sorts the symbols by depth, ``ranks`` is its inverse permutation, and ``ended`` counts the paths that end
    before each level. The remaining paths' internal nodes and directions are concatenated by level, from the leaves up.
    """

    order: np.ndarray
    ranks: np.ndarray
    ended: list[int]
    forks: np.ndarray
    turns_left: np.ndarray


@dataclass(frozen=True)
class HuffmanTree:
    """Stores a column of branch IDs and a depth per symbol. Internal node n has branches 2n and 2n + 1."""

    paths: np.ndarray
    depths: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> HuffmanTree:
        paths: list[list[int]] = [[] for _ in counts]
        subtrees = sorted(
            (count, [symbol]) for symbol, count in enumerate(counts.tolist())
        )
        log_odds = []
        while len(subtrees) > 1:
            (left_count, left), (right_count, right) = heapq.heappop(
                subtrees
            ), heapq.heappop(subtrees)
            for side, symbols in enumerate((left, right)):
                for symbol in symbols:
                    paths[symbol].append(2 * len(log_odds) + side)
            log_odds.append(math.log(left_count / right_count))
            heapq.heappush(subtrees, (left_count + right_count, left + right))
        depths = [len(path) for path in paths]
        table = np.array([path + [0] * (max(depths) - len(path)) for path in paths])
        return cls(table.T.copy(), np.array([*depths, 0], np.uint8), np.array(log_odds))

    @property
    def symbols(self) -> int:
        return self.paths.shape[1]

    @cached_property
    def _levels(self) -> list[np.ndarray]:
        return list(self.paths.astype(np.uint16))

    def routes_to(self, symbols: np.ndarray) -> HuffmanPaths:
        depths = self.depths.take(symbols)
        order = depths.argsort(kind="stable")
        ended = np.bincount(depths, minlength=2).cumsum()[:-1].tolist()
        sorted_symbols = symbols.take(order).astype(np.intp)
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        branches = np.concatenate(
            [
                level.take(sorted_symbols[count:])
                for level, count in zip(self._levels, ended)
            ]
        )
        return HuffmanPaths(order, ranks, ended, branches >> 1, branches & 1 == 0)


class Layers(NamedTuple):
    """Named views into a flat vector of weights or gradients."""

    embeddings: np.ndarray
    query: np.ndarray
    distance_bias: np.ndarray
    from_symbol: np.ndarray
    from_context: np.ndarray
    hidden_bias: np.ndarray
    to_state: np.ndarray
    forks: np.ndarray
    fork_bias: np.ndarray

    @staticmethod
    def shapes(symbols: int) -> list[tuple[int, ...]]:
        attention = [(symbols + 1, WIDTH), (WIDTH, WIDTH), (WINDOW,)]
        feed_forward = [(WIDTH, HIDDEN), (WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, WIDTH)]
        return [*attention, *feed_forward, (symbols - 1, WIDTH), (symbols - 1,)]

    @classmethod
    def of(cls, flat: np.ndarray, symbols: int) -> Layers:
        shapes = cls.shapes(symbols)
        parts = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes[:-1]]))
        return cls(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


class _Activations(NamedTuple):
    embedded: np.ndarray
    keys: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    states: np.ndarray


def _forward(layers: Layers, windows: np.ndarray) -> _Activations:
    """Run the forward pass. With one head, the key and value projections fold into ``query`` and ``from_context``."""
    embedded = layers.embeddings.take(windows[:, :WINDOW], axis=0)
    keys = _transposed_copy(embedded)
    current = embedded[:, -STRIDE:].reshape(-1, WIDTH)
    queries = (current @ layers.query).reshape(-1, STRIDE, WIDTH)
    attention = _clipped_exp(queries @ keys)
    context = _attend(attention, _distance_weights(layers), embedded)
    hidden = _compute_hidden_layer(
        layers, context, _project_embeddings(layers, current)
    )
    states = hidden @ layers.to_state
    states += current
    return _Activations(
        embedded, keys, current, queries, attention, context, hidden, states
    )


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=logits), out=logits)


def _distance_weights(layers: Layers) -> np.ndarray:
    return _CAUSAL_MASK * np.exp(layers.distance_bias[_DISTANCES])


def _attend(
    attention: np.ndarray, distance_weights: np.ndarray, embedded: np.ndarray
) -> np.ndarray:
    """Weight ``attention`` by distance and normalize it in place, then return each prediction's context vector."""
    attention *= distance_weights
    totals = attention.reshape(-1, WINDOW) @ np.ones(WINDOW, attention.dtype)
    attention /= _expand_to_width(totals.reshape(-1, STRIDE), WINDOW)
    return (attention @ embedded).reshape(-1, WIDTH)


def _project_embeddings(layers: Layers, current: np.ndarray) -> np.ndarray:
    """Compute the hidden layer's context-independent input. The embedding count must be a multiple of ``STRIDE``."""
    projected = (current @ layers.from_symbol).reshape(-1, STRIDE, HIDDEN)
    projected += layers.hidden_bias[None].repeat(STRIDE, axis=0)
    return projected.reshape(-1, HIDDEN)


def _compute_hidden_layer(
    layers: Layers, context: np.ndarray, projected: np.ndarray
) -> np.ndarray:
    hidden = context @ layers.from_context
    hidden += projected
    return hidden.clip(0, np.inf, out=hidden)


def _compute_states(layers: Layers, windows: np.ndarray) -> np.ndarray:
    """Compute the same states as ``_forward`` for many windows, precomputing the per-symbol projections."""
    # Pad with copies of the padding embedding, so that it is still the last row.
    table = np.pad(
        layers.embeddings, ((0, -len(layers.embeddings) % STRIDE), (0, 0)), mode="edge"
    )
    queries = table @ layers.query
    projected = _project_embeddings(layers, table)
    distance_weights = _distance_weights(layers)
    states = _allocate_aligned_rows(len(windows) * STRIDE, table.dtype)
    for start in range(0, len(windows), BLOCK_WINDOWS):
        input_ids = windows[start : start + BLOCK_WINDOWS, :WINDOW].astype(np.intp)
        embedded = table.take(input_ids, axis=0)
        query_ids = input_ids[:, -STRIDE:].copy()
        context = _attend(
            _clipped_exp(queries.take(query_ids, axis=0) @ _transposed_copy(embedded)),
            distance_weights,
            embedded,
        )
        block = states[start * STRIDE :][: len(context)]
        np.matmul(
            _compute_hidden_layer(
                layers, context, projected.take(query_ids.ravel(), axis=0)
            ),
            layers.to_state,
            out=block,
        )
        block = block.reshape(-1, STRIDE, WIDTH)
        block += embedded[:, -STRIDE:]
    return states


def _allocate_aligned_rows(count: int, dtype: np.dtype) -> np.ndarray:
    """Allocate rows aligned to cache lines, so that reading one does not also load its neighbours."""
    flat = np.empty((count + 1) * WIDTH, dtype)
    return flat[-flat.ctypes.data // flat.itemsize % WIDTH :][: count * WIDTH].reshape(
        count, WIDTH
    )


def _iter_blocks(sizes: list[int]) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``BLOCK_STATES``. An oversized item gets its own slice."""
    start = total = 0
    for index, size in enumerate(sizes):
        if total and total + size > BLOCK_STATES:
            yield slice(start, index)
            start, total = index, 0
        total += size
    yield slice(start, len(sizes))


def _path_log_probabilities(
    tree: HuffmanTree, layers: Layers, states: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return each symbol's log probability given its state. Node weights are gathered once per distinct symbol."""
    by_depth = tree.depths.argsort(kind="stable")
    ranks = by_depth.argsort().astype(np.uint16).take(symbols)
    order, counts = ranks.argsort(kind="stable"), np.bincount(
        ranks, minlength=len(by_depth)
    )
    present = np.flatnonzero(counts * tree.depths[by_depth])
    distinct, ends, counts = (
        by_depth[present],
        counts.cumsum()[present],
        counts[present],
    )
    result = np.zeros(len(symbols), states.dtype)
    depths = tree.depths[distinct]
    starts = ends - counts
    sibling_weights = np.stack([-layers.forks, layers.forks], axis=1).reshape(-1, WIDTH)
    sibling_bias = np.stack([-layers.fork_bias, layers.fork_bias], axis=1).ravel()
    depth_groups = (np.flatnonzero(depths == depth) for depth in np.unique(depths))
    for chunk in (
        group[block]
        for group in depth_groups
        for block in _iter_blocks(counts[group].tolist())
    ):
        indices = order[starts[chunk[0]] : ends[chunk[-1]]]
        branches = tree.paths[: depths[chunk[0]], distinct[chunk]]
        chunk_states = states.take(indices, axis=0)
        log_odds = np.empty((len(branches), len(indices)), states.dtype)
        for vectors, (start, end) in zip(
            sibling_weights[branches.T], pairwise([0, *counts[chunk].cumsum().tolist()])
        ):
            np.einsum(
                "bw,pw->bp",
                vectors,
                chunk_states[start:end],
                out=log_odds[:, start:end],
            )
        log_odds += sibling_bias.take(branches).repeat(counts[chunk], axis=1)
        odds = np.exp(log_odds.clip(-np.inf, _MAX_EXPONENT, out=log_odds), out=log_odds)
        odds += 1
        result[indices] = -np.log(odds.prod(axis=0, dtype=np.float64))
    return result


def _backprop_paths(
    paths: HuffmanPaths, layers: Layers, grads: Layers, states: np.ndarray
) -> np.ndarray:
    """Accumulate the node gradients of ``_path_log_probabilities`` into ``grads``, and return the state gradients.

    ``states`` is overwritten.
    """
    nodes = paths.forks.astype(np.intp)
    sorted_states = states.take(paths.order, axis=0)
    grad_states = states
    biases = layers.fork_bias.take(nodes)
    errors = paths.turns_left.astype(states.dtype)
    rows = slice(0, 0)
    grad_states.fill(0)
    for levels in _iter_blocks([len(states) - count for count in paths.ended]):
        node_inputs = np.concatenate(
            [sorted_states[count:] for count in paths.ended[levels]]
        )
        rows = slice(rows.stop, rows.stop + len(node_inputs))
        vectors = layers.forks.take(nodes[rows], axis=0)
        error = errors[rows]
        start = 0
        error -= _HALF + _HALF * np.tanh(
            _HALF * (np.einsum("bw,bw->b", vectors, node_inputs) + biases[rows])
        )
        error = _expand_to_width(error, WIDTH)
        vectors *= error
        for count in paths.ended[levels]:
            active_grads = grad_states[count:]
            active_grads += vectors[start : start + len(active_grads)]
            start += len(active_grads)
        node_inputs *= error
        del vectors, error
        _scatter_add_rows(grads.forks, nodes[rows], node_inputs)
        del node_inputs
    np.add.at(grads.fork_bias, nodes, errors)
    return grad_states.take(paths.ranks, axis=0, out=sorted_states, mode="clip")


def _backward(
    paths: HuffmanPaths, layers: Layers, grads: Layers, windows: np.ndarray
) -> None:
    """Write the gradient of the windows' log probability to ``grads``, which must be zero-initialized.

    Gradients overwrite activations that are no longer needed, so that a step fits in a core's cache.
    """
    embedded, keys, current, queries, attention, context, hidden, states = _forward(
        layers, windows
    )
    grad_states = _backprop_paths(paths, layers, grads, states)

    grads.to_state[:], relu_mask = hidden.T @ grad_states, hidden > 0
    grad_hidden = np.matmul(grad_states, _transposed_copy(layers.to_state), out=hidden)
    grad_hidden *= relu_mask
    grads.hidden_bias[:] = np.einsum("ph->h", grad_hidden)
    grads.from_symbol[:], grads.from_context[:] = (
        current.T @ grad_hidden,
        context.T @ grad_hidden,
    )
    grad_current = np.matmul(
        grad_hidden, _transposed_copy(layers.from_symbol), out=states
    )
    grad_current += grad_states

    grad_context = np.matmul(
        grad_hidden, _transposed_copy(layers.from_context), out=context
    ).reshape(queries.shape)
    grad_logits = grad_context @ keys
    grad_logits *= attention
    weighted_mean = _expand_to_width(grad_logits.sum(axis=2), WINDOW)
    grad_logits -= np.multiply(attention, weighted_mean, out=weighted_mean)
    del weighted_mean
    grad_queries = np.matmul(
        grad_logits, embedded, out=grad_states.reshape(queries.shape)
    ).reshape(-1, WIDTH)
    grads.query[:] = current.T @ grad_queries
    np.add.at(grads.distance_bias, _DISTANCES.ravel(), grad_logits.sum(axis=0).ravel())
    grad_current += np.matmul(grad_queries, _transposed_copy(layers.query), out=current)

    grad_embedded = np.matmul(attention.mT, grad_context, out=embedded)
    grad_embedded += np.matmul(
        grad_logits.mT, queries, out=keys.reshape(embedded.shape)
    )
    grad_embedded[:, -STRIDE:] += grad_current.reshape(queries.shape)
    _scatter_add_rows(grads.embeddings, windows[:, :WINDOW], grad_embedded)


def _transposed_copy(matrices: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose, which is much faster than a transposed view in small matrix products."""
    return matrices.mT.copy()


def _expand_to_width(values: np.ndarray, width: int) -> np.ndarray:
    """Repeat each value ``width`` times along a new last axis, because broadcasting along short rows is slow."""
    return values.repeat(width).reshape(*values.shape, width)


@lru_cache(maxsize=2)
def _pair_indices(rows: int) -> np.ndarray:
    return np.arange(rows * WIDTH // 2).reshape(rows, -1)


def _scatter_add_rows(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``target[rows] += values``, accumulating duplicate indices. Float pairs are added as complex numbers."""
    pair_dtype = np.result_type(target, np.complex64)
    indices = _pair_indices(len(target)).take(rows, axis=0)
    np.add.at(
        target.view(pair_dtype).ravel(),
        indices.ravel(),
        values.view(pair_dtype).ravel(),
    )


@dataclass(frozen=True)
class Network:
    """A model consisting of the vocabulary's Huffman tree and a flat weight vector."""

    tree: HuffmanTree
    weights: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, seed: int = 0) -> Network:
        """Initialize a network that predicts the unigram distribution of ``counts``, which must all be positive."""
        tree = HuffmanTree.of(counts)
        size = sum(map(math.prod, Layers.shapes(len(counts))))
        network = cls(
            tree,
            np.random.default_rng(seed).normal(0, WIDTH**-0.5, size).astype(np.float32),
        )
        layers = network.layers()
        layers.distance_bias[:] = -0.5 * np.log1p(np.arange(WINDOW))
        layers.forks[:], layers.fork_bias[:] = 0, tree.log_odds
        return network

    def layers(self) -> Layers:
        return Layers.of(self.weights, self.tree.symbols)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probabilities of each window's last ``STRIDE`` symbols, with 0 for padding."""
        layers = self.layers()
        result = np.zeros((len(windows), STRIDE), self.weights.dtype)
        for start in range(0, len(windows), GROUPED_WINDOWS):
            group = windows[start : start + GROUPED_WINDOWS]
            scores = _path_log_probabilities(
                self.tree,
                layers,
                _compute_states(layers, group),
                group[:, -STRIDE:].ravel(),
            )
            result[start : start + GROUPED_WINDOWS] = scores.reshape(-1, STRIDE)
        return result

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the sum of ``log_probabilities`` with respect to ``weights``."""
        grad = np.zeros_like(self.weights)
        paths = self.tree.routes_to(windows[:, -STRIDE:].ravel())
        _backward(paths, self.layers(), Layers.of(grad, self.tree.symbols), windows)
        return grad

    def trained(
        self, windows: np.ndarray, epochs: int, learning_rate: float, seed: int
    ) -> Network:
        """Return a copy trained with Adam on shuffled windows, with learning rate warmup and linear decay to 0."""
        rng = np.random.default_rng(seed)
        order = np.concatenate([rng.permutation(len(windows)) for _ in range(epochs)])
        batches = np.array_split(order, -(-len(order) // TRAINING_WINDOWS))
        # An unpickled array has its own dtype instance, which makes ``np.add.at`` many times slower.
        network = replace(self, weights=self.weights.view(np.float32).copy())
        grad, exp_avg, exp_avg_sq = np.zeros((3, len(network.weights)), np.float32)
        layers = network.layers()
        grads = Layers.of(grad, self.tree.symbols)
        offsets = range(BLOCK_WEIGHTS, len(grad), BLOCK_WEIGHTS)
        blocks = list(
            zip(
                *(
                    np.split(values, offsets)
                    for values in (network.weights, grad, exp_avg, exp_avg_sq)
                )
            )
        )
        for step, (batch, paths) in enumerate(
            _iter_batches_with_paths(self.tree, windows, batches), 1
        ):
            _backward(paths, layers, grads, batch)
            lr = learning_rate * min(step / 20, 1 - step / (len(batches) + 1))
            for block in blocks:
                _adam_step(*block, lr * math.sqrt(1 - 0.99**step) / (1 - 0.9**step))
        return network


def _iter_batches_with_paths(
    tree: HuffmanTree, windows: np.ndarray, batches: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, HuffmanPaths]]:
    """Yield each batch's windows and paths, prepared in chunks because a training step evicts the tree from cache."""
    for chunk in batched(batches, ROUTED_BATCHES):
        prefetched = [windows.take(indices, axis=0) for indices in chunk]
        yield from [
            (batch, tree.routes_to(batch[:, -STRIDE:].ravel())) for batch in prefetched
        ]


def _adam_step(
    weights: np.ndarray,
    grad: np.ndarray,
    exp_avg: np.ndarray,
    exp_avg_sq: np.ndarray,
    lr: float,
) -> None:
    """Update the weights and moment estimates in place, then zero ``grad``."""
    update = np.square(grad)
    _update_moving_average(exp_avg_sq, update, 0.01)
    _update_moving_average(exp_avg, grad, 0.1)
    np.multiply(exp_avg, lr, out=update)
    update /= np.add(np.sqrt(exp_avg_sq, out=grad), 1e-3, out=grad)
    weights += update
    grad.fill(0)


def _update_moving_average(
    average: np.ndarray, value: np.ndarray, share: float
) -> None:
    """Update an exponential moving average in place with smoothing factor ``share``. ``value`` is overwritten."""
    value -= average
    value *= share
    average += value
