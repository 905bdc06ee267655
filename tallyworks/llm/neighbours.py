"""Exact cosine nearest-neighbour search over sparse unit vectors, using a block-max inverted index."""

from __future__ import annotations

import numpy as np

from tallyworks.llm.arrays import RaggedArray, lengths_to_offsets, chunk_slices, ranges

# Scoring a block looks up every query term, and smaller blocks would not amortise that cost.
EXAMPLES_PER_BLOCK = 1_024
# Posting lists covering more than this fraction of a block's examples are stored densely for matrix multiplication.
_DENSITY_THRESHOLD = 1 / 12
# Sized so that a batch's working arrays fit in the CPU cache.
_POSTINGS_PER_BATCH = 2**14
# Round similarities so that ties do not depend on floating-point summation order.
_DECIMAL_PLACES = 10


class CosineIndex:
    """Inverted index that partitions examples into blocks and stores each term's maximum weight per block.

    Vectors are rows of term ids, each with a positive weight. Examples are sorted by the term that contributes most
    to their cosine similarity with the others, which puts similar examples in the same block and tightens the bounds.
    """

    def __init__(self, terms: RaggedArray, weights: np.ndarray, n_terms: int):
        contributions = terms.with_values(
            weights * np.bincount(terms.values, weights, n_terms)[terms.values]
        )
        dominant_terms = terms.keep(
            contributions.values == contributions.reduce(np.maximum)[terms.rows()]
        ).reduce(np.maximum)
        block_members = np.array_split(
            np.argsort(dominant_terms, kind="stable"),
            len(terms) // EXAMPLES_PER_BLOCK + 1,
        )
        self._blocks = [
            _Block(ids, *_take_rows(terms, weights, ids), n_terms)
            for ids in block_members
            if len(ids)
        ]

    def nearest(
        self, terms: RaggedArray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosines of each query's ``k`` nearest examples, breaking ties by lowest index.

        Examples that share no term with the query are excluded, and rows are padded with index -1 and cosine 0. Each
        query scores the block with the highest upper bound first, then skips blocks whose bound is below its current
        ``k``-th cosine.
        """
        examples = np.full((len(terms), k), -1)
        cosines = np.zeros((len(terms), k))
        bounds = [
            terms.with_values(weights * block.largest[terms.values]).reduce()
            for block in self._blocks
        ]
        best_block = np.argmax(bounds, axis=0) if bounds else None
        for is_first_pass in (True, False):
            for block_index, (block, bound) in enumerate(zip(self._blocks, bounds)):
                may_improve = (bound > 0) & (
                    bound + 10.0**-_DECIMAL_PLACES >= cosines[:, -1]
                )
                if len(
                    queries := np.flatnonzero(
                        may_improve & ((best_block == block_index) == is_first_pass)
                    )
                ):
                    scores = block.cosines(*_take_rows(terms, weights, queries)).round(
                        _DECIMAL_PLACES
                    )
                    candidates = np.hstack(
                        [
                            examples[queries],
                            np.broadcast_to(block.examples, scores.shape),
                        ]
                    )
                    examples[queries], cosines[queries] = _top_k(
                        candidates, np.hstack([cosines[queries], scores]), k
                    )
        return examples, cosines


class _Block:
    def __init__(
        self,
        examples: np.ndarray,
        terms: RaggedArray,
        weights: np.ndarray,
        n_terms: int,
    ):
        self.examples = examples
        self.largest = np.zeros(n_terms)
        np.maximum.at(self.largest, terms.values, weights)
        doc_freqs = np.bincount(terms.values, minlength=n_terms)
        row_indices = terms.rows()
        is_dense = doc_freqs > max(_DENSITY_THRESHOLD * len(examples), 4)
        self._dense_row = np.where(is_dense, is_dense.cumsum() - 1, -1).astype(np.int32)
        self._dense = np.zeros((is_dense.sum(), len(examples)))
        in_dense = is_dense[terms.values]
        self._dense[self._dense_row[terms.values[in_dense]], row_indices[in_dense]] = (
            weights[in_dense]
        )
        sparse_indices = np.flatnonzero(~in_dense)[np.argsort(terms.values[~in_dense])]
        self._lengths = (doc_freqs * ~is_dense).astype(np.int32)
        self._starts = lengths_to_offsets(self._lengths).astype(np.int32)
        self._seats = row_indices[sparse_indices]
        self._weights = weights[sparse_indices]

    def cosines(self, terms: RaggedArray, weights: np.ndarray) -> np.ndarray:
        query = terms.rows()
        row = self._dense_row.take(terms.values)
        lengths = self._lengths.take(terms.values)
        dense_queries = np.zeros((len(terms), len(self._dense)))
        dense_indices = np.flatnonzero(row >= 0)
        dense_queries.ravel()[
            query[dense_indices] * len(self._dense) + row[dense_indices]
        ] = weights[dense_indices]
        scores = dense_queries @ self._dense
        sparse_indices = np.flatnonzero(lengths)
        row_offsets = query[sparse_indices] * len(self.examples)
        starts = self._starts.take(terms.values[sparse_indices])
        lengths = lengths[sparse_indices]
        weights = weights[sparse_indices]
        for chunk in chunk_slices(lengths, _POSTINGS_PER_BATCH):
            postings = ranges(starts[chunk], lengths[chunk])
            flat_indices = self._seats.take(postings)
            products = self._weights.take(postings)
            flat_indices += np.repeat(row_offsets[chunk], lengths[chunk])
            products *= np.repeat(weights[chunk], lengths[chunk])
            np.add.at(scores.ravel(), flat_indices, products)
        return scores


def _take_rows(
    terms: RaggedArray, weights: np.ndarray, rows: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    indices = ranges(terms.offsets[rows], terms.lengths[rows])
    return (
        RaggedArray.of_lengths(terms.values[indices], terms.lengths[rows]),
        weights[indices],
    )


def _top_k(
    examples: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` examples and cosines, sorting only entries at or above its ``k``-th cosine."""
    row, column = np.nonzero(
        (cosines >= np.partition(cosines, -k, axis=1)[:, [-k]]) & (cosines > 0)
    )
    column = column[np.lexsort((examples[row, column], -cosines[row, column], row))]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    row = row[rank < k]
    column = column[rank < k]
    rank = rank[rank < k]
    top_examples = np.full((len(cosines), k), -1)
    top_cosines = np.zeros((len(cosines), k))
    top_examples[row, rank], top_cosines[row, rank] = (
        examples[row, column],
        cosines[row, column],
    )
    return top_examples, top_cosines
