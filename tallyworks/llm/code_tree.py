"""A Huffman tree over the vocabulary for hierarchical softmax, encoding each subword as a few branch decisions."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyworks.llm.arrays import RaggedArray, lengths_to_offsets, ranges, run_offsets

# A node's padded size, indexed by its number of decisions. Nodes with larger counts are not padded.
_PADDED_GROUP_SIZES = np.repeat([4, 12, 32, 0], [5, 8, 20, 1])


@dataclass(frozen=True)
class BranchDecisions:
    """The branch decisions that encode a batch of tokens. Non-root decisions are stored contiguously by node.

    Nodes of equal size form a group, which takes one batched matrix product. To reduce the number of groups, rare
    nodes are padded with entries whose ``token`` is one past the last index. One more padding entry ends the list.

    For each token, ``at_root`` is its target at the root, and ``second`` is the position of its second decision, or of
    the final padding entry if it has none. For each non-root decision, ``token`` is its token index and ``right`` its
    target. Targets are flat indices into a (decisions, branches) matrix. ``later`` lists the positions of all third and
    subsequent decisions, and ``second_of_later`` their tokens' ``second``. Each group is a tuple of a slice of the
    distinct ``nodes``, the slice of their decisions, and the number of decisions per node.
    """

    at_root: np.ndarray
    second: np.ndarray
    token: np.ndarray
    right: np.ndarray
    later: np.ndarray
    second_of_later: np.ndarray
    nodes: np.ndarray
    groups: list[tuple[slice, slice, int]]


@dataclass(frozen=True)
class CodeTree:
    """Subword paths from the root (node 0), encoded as ``node * branches + branch``, and branch probabilities."""

    paths: RaggedArray
    shares: np.ndarray

    @classmethod
    def over(cls, counts: np.ndarray, branches: int) -> CodeTree:
        """Build a Huffman tree from two or more positive counts. Ties are broken by subword id."""
        vocab_size = len(counts)
        n_nodes = -(-(len(counts) - 1) // (branches - 1))
        n_unused = n_nodes * (branches - 1) + 1 - vocab_size
        heap = sorted(zip(counts.tolist(), range(vocab_size)))
        # The incoming edge of each subword, followed by that of each internal node.
        parent_edges = [0] * (vocab_size + n_nodes)
        weights = np.zeros((n_nodes, branches))
        for node in reversed(range(n_nodes)):
            for branch in range(branches - (n_unused if node == n_nodes - 1 else 0)):
                weights[node, branch], child = heapq.heappop(heap)
                parent_edges[child] = node * branches + branch
            heapq.heappush(heap, (float(weights[node].sum()), vocab_size + node))
        node_paths: list[list[int]] = [[]]
        for edge in parent_edges[vocab_size + 1 :]:
            node_paths.append([*node_paths[edge // branches], edge])
        paths = [
            [*node_paths[edge // branches], edge] for edge in parent_edges[:vocab_size]
        ]
        edges = np.array([edge for path in paths for edge in path], np.int32)
        return cls(
            RaggedArray.of_lengths(edges, np.array(list(map(len, paths)))),
            weights / weights.sum(axis=1, keepdims=True),
        )

    def choices(self, token_ids: np.ndarray) -> Iterator[BranchDecisions]:
        """Yield the branch decisions for each batch, given as a row of ``token_ids``."""
        (n_batches, batch_size), (n_nodes, branches) = (
            token_ids.shape,
            self.shares.shape,
        )
        token_ids = token_ids.ravel().astype(np.intp)
        starts = self.paths.offsets[token_ids]
        depths = self.paths.offsets[1:][token_ids] - starts
        with_second = np.flatnonzero(depths > 1)
        with_later = np.flatnonzero(depths > 2)
        later_tokens = with_later.repeat(depths[with_later] - 2)
        edges = self.paths.values[
            np.concatenate(
                [
                    starts[with_second] + 1,
                    ranges(starts[with_later] + 2, depths[with_later] - 2),
                ]
            )
        ]
        edge_tokens = np.concatenate([with_second, later_tokens], dtype=np.int32)
        node = edges // branches
        batch = edge_tokens // batch_size

        # A visit is a distinct (node, batch) pair. Visits are sorted by batch and then by padded size.
        counts = np.bincount(node * n_batches + batch)
        visits = np.flatnonzero(counts > 0)
        counts, (visit_node, visit_batch) = counts[visits], np.divmod(visits, n_batches)
        padded_sizes = np.maximum(counts, _PADDED_GROUP_SIZES.take(counts, mode="clip"))
        order = np.lexsort((padded_sizes, visit_batch))
        visit_node = visit_node[order]
        visit_batch = visit_batch[order]
        padded_sizes = padded_sizes[order]
        visit_bounds = np.searchsorted(visit_batch, np.arange(n_batches + 1))
        offsets = lengths_to_offsets(padded_sizes)
        bounds = offsets[visit_bounds] + np.arange(n_batches + 1)
        start_positions = offsets[:-1] + visit_batch
        position = np.empty(len(node), np.intp)
        node_order = node.astype(np.min_scalar_type(n_nodes)).argsort(kind="stable")
        position[node_order] = ranges(start_positions[order.argsort()], counts)

        token = np.full(bounds[-1], batch_size, np.int32)
        branch = np.zeros(bounds[-1], edges.dtype)
        token[position], branch[position] = (
            edge_tokens - batch * batch_size,
            edges - node * branches,
        )
        second = (bounds[1:] - 1).repeat(batch_size)
        second[with_second] = position[: len(with_second)]
        row_offsets = branches * np.arange(max(batch_size, np.diff(bounds).max()))
        root_targets = (
            self.paths.values[starts].reshape(n_batches, batch_size)
            + row_offsets[:batch_size]
        )
        later = (
            np.stack([position[len(with_second) :], second[later_tokens]])
            - bounds[later_tokens // batch_size]
        )
        later_bounds = np.searchsorted(
            later_tokens, batch_size * np.arange(n_batches + 1)
        )
        second = second.reshape(n_batches, batch_size) - bounds[:-1, None]
        token = token.astype(np.intp)

        groups: list[list] = [[] for _ in range(n_batches)]
        runs = run_offsets(visit_batch, padded_sizes)
        layout = np.stack(
            [
                visit_batch,
                np.arange(len(padded_sizes)) - visit_bounds[visit_batch],
                start_positions - bounds[visit_batch],
                padded_sizes,
            ]
        )
        for batch_idx, first_node, start, node_size, count in zip(
            *layout[:, runs[:-1]].tolist(), np.diff(runs).tolist()
        ):
            groups[batch_idx].append(
                (
                    slice(first_node, first_node + count),
                    slice(start, start + count * node_size),
                    node_size,
                )
            )
        for i, (batch_slice, later_slice, node_slice) in enumerate(
            zip(
                _bounds_to_slices(bounds),
                _bounds_to_slices(later_bounds),
                _bounds_to_slices(visit_bounds),
            )
        ):
            targets = (
                row_offsets[: batch_slice.stop - batch_slice.start]
                + branch[batch_slice]
            )
            yield BranchDecisions(
                root_targets[i],
                second[i],
                token[batch_slice],
                targets,
                *later[:, later_slice],
                visit_node[node_slice],
                groups[i],
            )


def _bounds_to_slices(bounds: np.ndarray) -> Iterator[slice]:
    return map(slice, bounds.tolist(), bounds[1:].tolist())
