"""A BM25 inverted index with batched block-max WAND search (Ding and Suel 2011)."""

from __future__ import annotations

import numpy as np

from tallyworks.llm.arrays import HashLookup, RaggedArray, ranges, run_offsets

_K1, _B = 1.2, 0.75
_POSTINGS_PER_BLOCK = 16
# Tolerance for upper-bound comparisons, so that rounding never prunes an entry that reaches the threshold.
_SCORE_TOLERANCE = 1e-7


class Bm25Index:
    """An inverted index over entries given as rows of term hashes.

    Each entry's BM25 weights are normalised by their sum, so a score is the fraction of the entry that a query matches
    and one threshold works for all entry lengths. If any window of ``window_size`` consecutive terms would then score
    below ``min_window_score``, the entry's normaliser is reduced so that the window reaches it.
    """

    def __init__(
        self, entries: RaggedArray, window_size: int = 0, min_window_score: float = 0.0
    ):
        self._end = len(entries)
        distinct, term_freq = entries.distinct()
        hashes, term, doc_freq = np.unique(
            distinct.values, return_inverse=True, return_counts=True
        )
        entry = distinct.rows()
        idf = np.log1p((self._end - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = entries.lengths * self._end / max(len(entries.values), 1)
        weight = (
            idf[term]
            * term_freq
            * (_K1 + 1)
            / (term_freq + _K1 * (1 - _B + _B * relative_length[entry]))
        )
        norms = np.bincount(entry, weight, self._end)
        if window_size:
            term_ids = np.searchsorted(hashes, entries.values)
            posting_ids = np.searchsorted(
                entry * len(hashes) + term, entries.rows() * len(hashes) + term_ids
            )
            min_sums = _min_window_sums(
                entries.with_values((weight / term_freq)[posting_ids]), window_size
            )
            norms = np.minimum(norms, min_sums / (min_window_score + _SCORE_TOLERANCE))
        weight /= norms[entry]

        # Terminate each posting list with a sentinel entry, where exhausted cursors stop.
        keys = np.concatenate(
            [self._key(term, entry), self._key(np.arange(len(hashes)), self._end)]
        )
        order = np.argsort(keys)
        self.terms = HashLookup(hashes)
        self._keys = keys[order]
        self._weights = np.append(weight, np.zeros(len(hashes)))[order]
        self._term_max = RaggedArray.of_lengths(self._weights, doc_freq + 1).reduce(
            np.maximum
        )
        block_offsets = np.append(
            np.flatnonzero(ranges(0, doc_freq + 1) % _POSTINGS_PER_BLOCK == 0),
            len(keys),
        )
        self._block_max = RaggedArray(self._weights, block_offsets).reduce(np.maximum)
        self._block_last_key = self._keys[block_offsets[1:] - 1]

    def search(
        self, query: np.ndarray, term: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, entry) pairs that score at least ``threshold``, which must be positive.

        The input lists each query's distinct term ids. Each (query, term) pair has a cursor into a posting list, and
        every iteration advances all unfinished queries by one WAND step.
        """
        hits = [np.zeros((2, 0), np.int64)]
        current, _ = self._seek(term, 0)
        while len(query):
            order = np.argsort(self._key(query, current))
            query = query[order]
            term = term[order]
            current = current[order]
            # The pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
            cursors = RaggedArray(self._term_max[term], run_offsets(query))
            cumulative = cursors.values.cumsum()
            upper_bound = (
                cumulative
                - (cumulative - cursors.values)[cursors.offsets[:-1]][cursors.rows()]
            )
            pivots = cursors.with_values(
                np.where(
                    upper_bound >= threshold - _SCORE_TOLERANCE, current, self._end
                )
            )
            pivot = pivots.reduce(np.minimum)[cursors.rows()]
            active = np.maximum(pivot, current) < self._end
            query = query[active]
            term = term[active]
            current = current[active]
            pivot = pivot[active]

            cursors = RaggedArray(current, run_offsets(query))
            query_idx = cursors.rows()
            up_to_pivot = current <= pivot
            block = np.searchsorted(self._block_last_key, self._key(term, pivot))
            is_candidate = (
                np.bincount(query_idx, self._block_max[block] * up_to_pivot)
                >= threshold - _SCORE_TOLERANCE
            )[query_idx]
            to_score = is_candidate & up_to_pivot
            entry, weight = self._seek(term[to_score], pivot[to_score])
            scores = np.bincount(
                query_idx[to_score], weight * (entry == pivot[to_score]), len(cursors)
            )
            hit = cursors.offsets[:-1][scores >= threshold]
            hits.append(np.array([query[hit], pivot[hit]]))

            # If the block-max bound is below the threshold, skip to the next block boundary or the next cursor's entry.
            boundaries = np.where(
                up_to_pivot,
                self._block_last_key[block] - self._key(term, 0) + 1,
                current,
            )
            target = np.where(
                is_candidate,
                pivot + 1,
                cursors.with_values(boundaries).reduce(np.minimum)[query_idx],
            )
            current[up_to_pivot], _ = self._seek(
                term[up_to_pivot], np.minimum(target[up_to_pivot], self._end)
            )
        queries, entries = np.concatenate(hits, axis=1)
        return queries, entries

    def _key(self, prefix: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return prefix * (self._end + 1) + entry

    def _seek(
        self, term: np.ndarray, entry: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry and weight of each term's first posting at or after ``entry``."""
        posting = np.searchsorted(self._keys, self._key(term, entry))
        return self._keys[posting] - self._key(term, 0), self._weights[posting]


def _min_window_sums(weights: RaggedArray, window_size: int) -> np.ndarray:
    """Return each row's minimum sliding-window sum, or infinity for rows shorter than ``window_size``."""
    n_windows = (weights.lengths - window_size + 1).clip(0)
    prefix_sums = np.append(0, weights.values.cumsum())
    starts = ranges(weights.offsets[:-1], n_windows)
    min_sums = RaggedArray.of_lengths(
        prefix_sums[starts + window_size] - prefix_sums[starts], n_windows
    ).reduce(np.minimum)
    return np.where(n_windows > 0, min_sums, np.inf)
