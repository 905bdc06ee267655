"""Forward and backward passes of the attention network.

The matrices are so small that memory traffic and NumPy call overhead outweigh the multiplications. All batches therefore
reuse a few preallocated buffers, each overwritten as soon as it is no longer needed, and indices are precomputed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import TYPE_CHECKING

import numpy as np

from tallyworks.llm.arrays import aligned_arrays, lengths_to_offsets

if TYPE_CHECKING:
    from tallyworks.llm.attention import AttentionNetwork, TokenWindows
    from tallyworks.llm.code_tree import BranchDecisions

# BLAS multiplies matrices with this many rows without repacking them.
_TOKENS_PER_BLOCK = 512
_PLANNING_CHUNK_WINDOWS = 4_096
# A row's logits are clipped to this limit if its softmax denominator falls outside the range below. This is cheaper
# than subtracting each row's maximum, and just as numerically stable in float32.
_LOGIT_LIMIT = 30.0
_LEAST_TOTAL = 1e-5
_MOST_TOTAL = math.exp(_LOGIT_LIMIT)


@dataclass(frozen=True)
class BatchPlan:
    """Precomputed inputs and indices for one batch.

    ``inputs`` holds the input symbols, ``firsts`` the indices of windows that start a text, and ``real`` a mask of
    non-padding tokens with one extra padding slot at the end.
    """

    inputs: np.ndarray
    firsts: np.ndarray
    real: np.ndarray
    choices: BranchDecisions


class Layers:
    """Runs batches of up to ``max_windows`` windows through a network, reflecting in-place updates to its parameters."""

    def __init__(self, network: AttentionNetwork, max_windows: int):
        arch = network.architecture
        self.dtype = network.parameters.dtype
        self.shape = arch
        self.tree = network.tree
        self.weights = network.weights
        windows_per_block = max(_TOKENS_PER_BLOCK // arch.stride, 1)
        n_blocks = -(-max_windows // windows_per_block)
        window_size = 2 * arch.stride
        query_dim = arch.heads * arch.width
        self.windows = np.arange(n_blocks * windows_per_block).reshape(
            n_blocks, windows_per_block
        )
        window_dims = self.windows.shape
        token_dims = (n_blocks, windows_per_block * arch.stride)
        max_size = math.prod(token_dims) * max(
            2 * arch.width,
            query_dim,
            arch.heads * window_size,
            arch.hidden,
            arch.branches,
        )
        (
            embeddings,
            keys,
            token_embeddings,
            query,
            attention,
            context,
            hidden,
            *self.spare,
        ) = aligned_arrays(12, 2 * max_size, self.dtype)

        def make_views(
            shape: tuple[int, ...], *buffers: np.ndarray
        ) -> list[np.ndarray]:
            return [buffer[: math.prod(shape)].reshape(shape) for buffer in buffers]

        scratch_a, scratch_b = self.spare[:2]
        self.seen, self.d_seen, self.more_seen = make_views(
            (*window_dims, window_size, arch.width), embeddings, keys, scratch_a
        )
        (self.keys,) = make_views((*window_dims, arch.width, window_size), keys)
        self.own, self.more_own = make_views(
            (*token_dims, arch.width), token_embeddings, scratch_a
        )
        self.query, self.context = make_views((*token_dims, query_dim), query, context)
        self.hidden, self.more_hidden = make_views(
            (*token_dims, arch.hidden), hidden, scratch_a
        )
        self.logits, self.odds = make_views(
            (*token_dims, arch.branches), scratch_a, scratch_b
        )
        scores_shape = (*window_dims, arch.stride * arch.heads, window_size)
        self.attention, self.scores, self.d_scores = make_views(
            scores_shape, attention, scratch_a, scratch_b
        )
        self.own_by_window, self.query_by_window, self.context_by_window = (
            values.reshape(*window_dims, -1, arch.width)
            for values in (self.own, self.query, self.context)
        )
        self.bias_cells, is_visible = arch.distances()
        self.mask, self.bias = np.where(is_visible, 0, -np.inf).astype(
            self.dtype
        ), np.empty_like(self.scores[0])
        self.zeros, self.identity = np.zeros_like(self.hidden[0]), np.eye(
            window_size, dtype=self.dtype
        )
        self.over_inputs, self.over_branches = _Softmax(
            window_size, self.dtype
        ), _Softmax(arch.branches, self.dtype)
        self.over_windows = np.ones(self.windows.size, self.dtype)
        (self.up_to_root,) = aligned_arrays(1, arch.size(1), self.dtype)
        self.d_weights = arch.unpack(self.up_to_root, 1)
        self.by_block = {
            name: np.empty((n_blocks, *self.d_weights[name].shape[-2:]), self.dtype)
            for name in ("query", "own", "context", "output")
        }
        self.embedding_cells = _scatter_indices(
            self.weights["embedding"], np.arange(arch.symbols)
        )

    def steps(self, batches: Iterable[TokenWindows]) -> Iterator[BatchPlan]:
        """Yield batch plans, built several at a time. A short batch is padded with masked copies of its last window."""
        batches = iter(batches)
        while chunk := list(
            islice(batches, -(-_PLANNING_CHUNK_WINDOWS // self.windows.size))
        ):
            offsets = lengths_to_offsets([len(batch.first) for batch in chunk])[
                :, None, None
            ]
            window_indices = np.minimum(offsets[:-1] + self.windows, offsets[1:] - 1)
            inputs = (
                np.concatenate([batch.inputs for batch in chunk])
                .take(window_indices, axis=0)
                .astype(np.intp)
            )
            targets = np.concatenate([batch.targets for batch in chunk]).take(
                window_indices, axis=0
            )
            for batch, symbols, decisions in zip(
                chunk, inputs, self.tree.choices(targets.reshape(len(chunk), -1))
            ):
                valid_mask = np.zeros(targets[0].size + 1, bool)
                valid_mask[: batch.real.size] = batch.real.ravel()
                yield BatchPlan(
                    symbols, batch.first.nonzero()[0], valid_mask, decisions
                )

    def room(self, index: int, shape: tuple[int, ...]) -> np.ndarray:
        """Return a view of one of the five scratch buffers, growing it if needed.

        After a pass, the last two buffers hold the tree nodes' weights and gradients.
        """
        size = math.prod(shape)
        if size > len(self.spare[index]):
            (self.spare[index],) = aligned_arrays(1, 2 * size, self.dtype)
        return self.spare[index][:size].reshape(shape)

    def log_probabilities(self, plan: BatchPlan) -> np.ndarray:
        """Return the natural log probability of each non-padding target."""
        decisions = plan.choices
        with np.errstate(over="ignore", invalid="ignore"):
            self._forward(plan)
            logits = np.matmul(self.hidden, self.weights["output"][0], out=self.logits)
            root_log_probs = self.over_branches.log_chances(
                logits, decisions.at_root, self.odds
            )
            logits = self._below_root(decisions)[1]
            node_log_probs = self.over_branches.log_chances(
                logits, decisions.right, self.room(2, logits.shape)
            )
        return (root_log_probs + np.bincount(decisions.token, node_log_probs)[:-1])[
            plan.real[:-1]
        ]

    def gradient(
        self, plan: BatchPlan, normalizer: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the cross-entropy gradient over non-padding targets, divided by ``normalizer``.

        Returns the gradient for all parameters up to and including the root's, the gradient for the batch's non-root
        nodes, and a copy of those nodes' weights. The next pass overwrites these buffers.
        """
        decisions = plan.choices
        root_weights = self.weights["output"][0]
        hidden = self.hidden
        loss_weights = plan.real / self.dtype.type(normalizer)
        with np.errstate(over="ignore", invalid="ignore"):
            self._forward(plan)
            d_hidden_non_root, d_node_weights, node_weights = self._back_to_root(
                decisions, loss_weights
            )
            d_logits = np.matmul(hidden, root_weights, out=self.logits)
            self.over_branches.to_errors(
                d_logits, decisions.at_root, loss_weights[:-1], self.odds
            )
        np.matmul(hidden.mT, d_logits, out=self.by_block["output"])
        is_active = hidden > 0
        d_hidden = np.matmul(d_logits, root_weights.T.copy(), out=hidden)
        d_hidden += d_hidden_non_root.take(
            decisions.second.reshape(hidden.shape[:2]), 0, self.more_hidden, "clip"
        )
        d_hidden *= is_active
        d_hidden[..., -1] = 0
        self._backward(plan, d_hidden)
        return self.up_to_root, d_node_weights, node_weights

    def _forward(self, plan: BatchPlan) -> None:
        """Compute activations up to the hidden layer, whose last unit is fixed at 1 to provide the output bias."""
        weights = self.weights
        hidden = self.hidden
        stride = self.shape.stride
        weights["embedding"].take(plan.inputs, 0, self.seen, "clip")
        np.matmul(self.seen.mT, self.identity, out=self.keys)
        self.own_by_window[:] = self.seen[:, :, stride:]
        np.matmul(self.own, weights["query"], out=self.query)
        scores = np.matmul(self.query_by_window, self.keys, out=self.attention)
        self.bias[:] = weights["position_bias"].take(self.bias_cells) + self.mask
        scores += self.bias
        scores.reshape(-1, *self.mask.shape)[plan.firsts, :, :stride] = -np.inf
        self.over_inputs.to_probabilities(scores, 1, self.scores)
        np.matmul(self.attention, self.seen, out=self.context_by_window)
        np.matmul(self.context, weights["context"], out=hidden)
        hidden += np.matmul(self.own, weights["own"], out=self.more_hidden)
        np.maximum(hidden, self.zeros, out=hidden)
        hidden[..., -1] = 1

    def _backward(self, plan: BatchPlan, d_hidden: np.ndarray) -> None:
        """Backpropagate through the layers before the output layer, overwriting the activations."""
        weights = self.weights
        grads = self.d_weights
        block_grads = self.by_block
        d_scores = self.d_scores
        np.matmul(self.own.mT, d_hidden, out=block_grads["own"])
        np.matmul(self.context.mT, d_hidden, out=block_grads["context"])
        np.matmul(d_hidden, weights["context"].T.copy(), out=self.context)
        d_context = self.context_by_window
        np.matmul(d_context, self.keys, out=d_scores)
        d_embeddings = np.matmul(self.attention.mT, d_context, out=self.d_seen)
        d_scores -= self.over_inputs.filled_with_sums(
            np.multiply(d_scores, self.attention, out=self.scores)
        )
        d_scores *= self.attention
        d_bias = self.over_windows.dot(d_scores.reshape(self.windows.size, -1))
        grads["position_bias"].flat = np.bincount(self.bias_cells.ravel(), d_bias)

        d_embeddings += np.matmul(d_scores.mT, self.query_by_window, out=self.more_seen)
        d_query = np.matmul(d_scores, self.seen, out=self.query_by_window).reshape(
            self.query.shape
        )
        np.matmul(self.own.mT, d_query, out=block_grads["query"])
        d_token_embeddings = self.own
        d_embeddings_slice = d_embeddings[:, :, self.shape.stride :]
        self.own_by_window[:] = d_embeddings_slice
        d_token_embeddings += np.matmul(
            d_query, weights["query"].T.copy(), out=self.more_own
        )
        d_token_embeddings += np.matmul(
            d_hidden, weights["own"].T.copy(), out=self.more_own
        )
        d_embeddings_slice[:] = self.own_by_window
        grads["embedding"].fill(0)
        _scatter_add(
            grads["embedding"],
            self.embedding_cells.take(plan.inputs, axis=0),
            d_embeddings,
        )
        for name, partial_grads in block_grads.items():
            self.over_windows[: len(partial_grads)].dot(
                partial_grads.reshape(len(partial_grads), -1), grads[name].ravel()
            )

    def _below_root(
        self, decisions: BranchDecisions
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple]]:
        """Return each non-root decision's hidden state and logits, the node weights, and per-group views of all three."""
        hidden_dim, n_branches, node_weights = (
            self.shape.hidden,
            self.shape.branches,
            self.weights["output"],
        )
        hidden_states = self.room(2, (len(decisions.token), hidden_dim))
        logits = self.room(0, (len(decisions.token), n_branches))
        self.hidden.reshape(-1, hidden_dim).take(
            decisions.token, 0, hidden_states, "clip"
        )
        node_weights = node_weights.take(
            decisions.nodes,
            0,
            self.room(3, (len(decisions.nodes), hidden_dim, n_branches)),
            "clip",
        )
        groups = [
            (
                hidden_states[rows].reshape(-1, rows_per_node, hidden_dim),
                logits[rows].reshape(-1, rows_per_node, n_branches),
                node_weights[nodes],
            )
            for nodes, rows, rows_per_node in decisions.groups
        ]
        for group_hidden, group_logits, group_weights in groups:
            np.matmul(group_hidden, group_weights, group_logits)
        return hidden_states, logits, node_weights, groups

    def _back_to_root(
        self, decisions: BranchDecisions, loss_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate through the non-root decisions.

        Returns the hidden-layer gradient (indexed by ``decisions.second``), the node gradients and the node weights.
        """
        hidden_buffer, logits, node_weights, groups = self._below_root(decisions)
        self.over_branches.to_errors(
            logits,
            decisions.right,
            loss_weights[decisions.token],
            self.room(1, logits.shape),
        )
        d_node_weights = self.room(4, node_weights.shape)
        for (nodes, *_), (group_hidden, d_logits, group_weights) in zip(
            decisions.groups, groups
        ):
            np.matmul(group_hidden.mT, d_logits, d_node_weights[nodes])
            np.matmul(d_logits, group_weights.mT, group_hidden)
        hidden_buffer[-1] = 0
        _scatter_add(
            hidden_buffer,
            _scatter_indices(hidden_buffer, decisions.second_of_later),
            hidden_buffer.take(decisions.later, axis=0),
        )
        return hidden_buffer, d_node_weights, node_weights


class _Softmax:
    """Softmax over short rows. Sums and broadcasts use matrix products, which are much faster than NumPy's loops here."""

    def __init__(self, length: int, dtype: np.dtype):
        self.ones = np.ones(length, dtype)
        self.rows = (-1, length)

    def log_chances(
        self, logits: np.ndarray, target_indices: np.ndarray, scratch: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each row's target. ``target_indices`` index the flattened logits."""
        row_sums = self._odds(logits.reshape(self.rows), scratch.reshape(self.rows))
        return np.log(
            np.maximum(scratch.ravel()[target_indices], math.exp(-_LOGIT_LIMIT))
            / row_sums
        )

    def to_probabilities(
        self, logits: np.ndarray, row_weights: np.ndarray | float, scratch: np.ndarray
    ) -> None:
        """Convert logits in place to probabilities scaled by ``row_weights``."""
        logits = logits.reshape(self.rows)
        exp_logits = scratch.reshape(self.rows)
        (row_weights / self._odds(logits, exp_logits))[:, None].dot(
            self.ones[None], out=logits
        )
        logits *= exp_logits

    def to_errors(
        self,
        logits: np.ndarray,
        target_indices: np.ndarray,
        row_weights: np.ndarray,
        scratch: np.ndarray,
    ) -> None:
        """Convert logits in place to the gradient of the weighted cross-entropy loss."""
        self.to_probabilities(logits, row_weights, scratch)
        logits.ravel()[target_indices] -= row_weights

    def filled_with_sums(self, values: np.ndarray) -> np.ndarray:
        rows = values.reshape(self.rows)
        rows.dot(self.ones)[:, None].dot(self.ones[None], out=rows)
        return values

    def _odds(self, logits: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Write unnormalized probabilities to ``out`` and return the row sums. A logit of ``-inf`` maps to 0."""
        row_sums = np.exp(logits, out=out).dot(self.ones)
        if (
            not _LEAST_TOTAL
            <= row_sums[row_sums.argmin()]
            <= row_sums[row_sums.argmax()]
            <= _MOST_TOTAL
        ):
            rows_to_clip = np.flatnonzero(
                row_sums != row_sums.clip(_LEAST_TOTAL, _MOST_TOTAL)
            )
            out[rows_to_clip] = np.exp(
                logits[rows_to_clip].clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)
            ) * (logits[rows_to_clip] > -np.inf)
            row_sums[rows_to_clip] = out[rows_to_clip].dot(self.ones)
        return row_sums


def _scatter_indices(table: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the flat indices that :func:`_scatter_add` uses to address the given rows."""
    n_columns = _view_as_complex(table).shape[1]
    return row_indices[:, None] * n_columns + np.arange(n_columns)


def _scatter_add(
    table: np.ndarray, flat_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add rows of ``values`` to ``table`` in place, accumulating over duplicate indices."""
    np.add.at(
        _view_as_complex(table).ravel(),
        flat_indices.ravel(),
        _view_as_complex(values).ravel(),
    )


def _view_as_complex(values: np.ndarray) -> np.ndarray:
    """View adjacent float32 column pairs as complex numbers where possible, halving the scatter-add operations."""
    return (
        values
        if values.shape[-1] % 2 or values.dtype != np.float32
        else values.view(np.complex64)
    )
