"""A small causal self-attention network implemented in NumPy, including backpropagation.

Each text is split into chunks of ``stride`` tokens. A chunk is predicted in a window that also contains the previous
chunk, so windows overlap by half and every token is predicted exactly once. The output is a hierarchical softmax (Morin
and Bengio 2005): every decision on a subword's path is conditioned on the context, and subword probabilities sum to 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np

from tallyworks.llm.arrays import (
    RaggedArray,
    aligned_arrays,
    lengths_to_offsets,
    ranges,
)
from tallyworks.llm.code_tree import CodeTree
from tallyworks.llm.layers import Layers

TOKENS_PER_BATCH = 2_048
# Scores are independent of batching, and larger batches amortise each node's matrix product over more tokens.
_SCORING_BATCH_TOKENS = 8_192
# A weight's updates stay below the learning rate until its accumulated squared gradients reach about this value.
_INITIAL_ACCUMULATOR = 1e-7


@dataclass(frozen=True)
class TokenWindows:
    """Per-window input symbols, target subword ids, non-padding mask (``real``) and start-of-text flag (``first``)."""

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray
    first: np.ndarray

    @classmethod
    def over(
        cls, symbols: RaggedArray, token_ids: np.ndarray, start_symbol: int, stride: int
    ) -> TokenWindows:
        """Build windows from texts of at least one token. The input at each position is the previous token."""
        chunk_offsets = lengths_to_offsets(-(-symbols.lengths // stride))
        mask = np.ones(chunk_offsets[-1] * stride, bool)
        mask[
            ranges(
                chunk_offsets[:-1] * stride + symbols.lengths, -symbols.lengths % stride
            )
        ] = False
        previous = np.roll(symbols.values, 1)
        previous[symbols.offsets[:-1]] = start_symbol
        inputs, targets = np.zeros(len(mask), previous.dtype), np.zeros(
            len(mask), token_ids.dtype
        )
        inputs[mask], targets[mask] = previous, token_ids
        is_first = np.zeros(chunk_offsets[-1], bool)
        is_first[chunk_offsets[:-1]] = True
        inputs, targets, mask = (
            values.reshape(-1, stride) for values in (inputs, targets, mask)
        )
        return cls(
            np.hstack([np.roll(inputs, 1, axis=0), inputs]), targets, mask, is_first
        )

    def batches(
        self, interleaved: bool = False, tokens: int = TOKENS_PER_BATCH
    ) -> Iterator[TokenWindows]:
        """Yield contiguous batches or, for training, interleaved batches that each sample across all texts."""
        batch_size = tokens // self.targets.shape[1]
        n_batches = -(-len(self.first) // batch_size)
        for i in range(n_batches):
            rows = (
                slice(i, None, n_batches)
                if interleaved
                else slice(i * batch_size, (i + 1) * batch_size)
            )
            yield TokenWindows(
                self.inputs[rows], self.targets[rows], self.real[rows], self.first[rows]
            )


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters: input vocabulary size, layer sizes, stride (half a window) and tree branching factor."""

    symbols: int = 2048
    width: int = 16
    heads: int = 2
    hidden: int = 32
    stride: int = 8
    branches: int = 32

    def shapes(self, n_nodes: int) -> dict[str, tuple[int, ...]]:
        """Return the weight shapes. Key projections are folded into ``query``, value projections into ``context``."""
        return {
            "embedding": (self.symbols, self.width),
            "query": (self.width, self.heads * self.width),
            "position_bias": (self.heads, 2 * self.stride),
            "own": (self.width, self.hidden),
            "context": (self.heads * self.width, self.hidden),
            "output": (n_nodes, self.hidden, self.branches),
        }

    def unpack(self, flat: np.ndarray, n_nodes: int) -> dict[str, np.ndarray]:
        """Split a flat vector into per-layer weight views, with ``n_nodes`` tree nodes in the output layer."""
        views, start = {}, 0
        for name, shape in self.shapes(n_nodes).items():
            views[name] = flat[start : start + math.prod(shape)].reshape(shape)
            start += math.prod(shape)
        return views

    def size(self, n_nodes: int) -> int:
        return sum(map(math.prod, self.shapes(n_nodes).values()))

    def distances(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat ``position_bias`` index and causal mask for each (target position, head) and input."""
        window_size = 2 * self.stride
        distance = np.repeat(np.arange(self.stride, window_size), self.heads)[
            :, None
        ] - np.arange(window_size)
        return (
            np.tile(np.arange(self.heads), self.stride)[:, None] * window_size
            + np.maximum(distance, 0),
            distance >= 0,
        )


@dataclass(frozen=True)
class AttentionNetwork:
    """A masked attention layer, a feed-forward layer and a hierarchical softmax, with all parameters in a flat vector.

    ``squares`` is the Adagrad accumulator: each parameter's sum of squared gradients, which scales down its updates.
    """

    architecture: Architecture
    tree: CodeTree
    parameters: np.ndarray
    squares: np.ndarray

    @classmethod
    def initial(
        cls, architecture: Architecture, counts: np.ndarray
    ) -> AttentionNetwork:
        """Initialise to the unigram distribution. The first head attends to nearby tokens, the others further back."""
        tree = CodeTree.over(counts, architecture.branches)
        rng = np.random.default_rng(0)
        network = cls(
            architecture,
            tree,
            *np.zeros((2, architecture.size(len(tree.shares))), np.float32),
        )
        weights = network.weights
        for name, std in {
            "embedding": 0.2,
            "query": 0.02,
            "own": 0.2,
            "context": 0.2,
        }.items():
            weights[name][:] = rng.normal(0, std, weights[name].shape)
        slopes = 3 / 16 ** np.arange(architecture.heads)
        weights["position_bias"][:] = -np.outer(
            slopes, np.abs(np.arange(2 * architecture.stride) - 1)
        )
        weights["output"][:, -1] = np.log(np.maximum(tree.shares, 1e-10))
        return network

    @property
    def weights(self) -> dict[str, np.ndarray]:
        return self.architecture.unpack(self.parameters, len(self.tree.shares))

    def log_probabilities(self, windows: TokenWindows) -> np.ndarray:
        """Return the natural log probability of each non-padding target, in order."""
        layers = Layers(self, _SCORING_BATCH_TOKENS // self.architecture.stride)
        steps = layers.steps(windows.batches(tokens=_SCORING_BATCH_TOKENS))
        return np.concatenate([layers.log_probabilities(step) for step in steps])

    def gradient(self, batch: TokenWindows) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean cross-entropy over non-padding targets, and the tree nodes it covers.

        The gradient is 0 for all other nodes.
        """
        layers = Layers(self, len(batch.first))
        (step,) = layers.steps([batch])
        (dense_grad, node_grads, _), nodes = (
            layers.gradient(step, int(batch.real.sum())),
            step.choices.nodes,
        )
        return np.append(dense_grad, node_grads[nodes.argsort()]), np.append(
            0, np.sort(nodes)
        )

    def trained(
        self, batches: Iterable[TokenWindows], learning_rate: float
    ) -> tuple[AttentionNetwork, int]:
        """Return a copy trained with one Adagrad step (Duchi et al. 2011) per batch, and the number of tokens seen.

        A step updates only the nodes on its targets' paths, so its cost does not scale with the vocabulary size.
        A batch must contain at most ``TOKENS_PER_BATCH`` tokens.
        """
        parameters, accumulators = aligned_arrays(
            2, len(self.parameters), self.parameters.dtype
        )
        parameters[:], accumulators[:] = self.parameters, self.squares
        network = replace(self, parameters=parameters, squares=accumulators)
        n_tokens = 0
        layers = Layers(network, TOKENS_PER_BATCH // self.architecture.stride)
        dense = slice(self.architecture.size(1))
        output = network.weights["output"]
        output_accumulators = replace(self, parameters=accumulators).weights["output"]
        for step in layers.steps(batches):
            # Normalise by the full batch size so that a partial batch is weighted by its token count.
            (dense_grad, node_grads, node_weights), nodes = (
                layers.gradient(step, TOKENS_PER_BATCH),
                step.choices.nodes,
            )
            _adagrad_update(
                parameters[dense],
                accumulators[dense],
                dense_grad,
                learning_rate,
                layers.room(0, dense_grad.shape),
            )
            node_accumulators = output_accumulators.take(
                nodes, 0, layers.room(1, node_grads.shape), "clip"
            )
            _adagrad_update(
                node_weights,
                node_accumulators,
                node_grads,
                learning_rate,
                layers.room(0, node_grads.shape),
            )
            output[nodes], output_accumulators[nodes] = node_weights, node_accumulators
            n_tokens += int(np.count_nonzero(step.real))
        return network, n_tokens


def _adagrad_update(
    weights: np.ndarray,
    accumulators: np.ndarray,
    grad: np.ndarray,
    learning_rate: float,
    buffer: np.ndarray,
) -> None:
    accumulators += np.multiply(grad, grad, out=buffer)
    grad /= np.sqrt(np.add(accumulators, _INITIAL_ACCUMULATOR, out=buffer), out=buffer)
    grad *= learning_rate
    weights -= grad
