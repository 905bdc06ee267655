"""Near-duplicate criteria and the pairwise comparisons that a task runs within groups of bounded size."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.arrays import RaggedArray, chunk_slices, ranges, run_offsets
from tallyworks.llm.setsketch import REGISTER_TYPE, JointLikelihood, band_keys, sketch
from tallyworks.llm.tasks import to_struct_array
from tallyworks.llm.words import Words, ngrams

_PAIRS_PER_BATCH = 2**12
_MATRIX_CELLS = 2**21
_PARITY_BITS = 2**11


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``percent`` percent.

    With the default LSH bands, the false negative rate is about five in a million at the threshold, and far lower
    for more similar pairs. Lower thresholds need more or narrower bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_width: int = 5

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return each text's set of 64-bit shingle hashes after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words forms a single shingle.
        """
        word_hashes = Words.between_spaces(pc.ascii_lower(texts)).hashes()
        return ngrams(
            word_hashes, self.shingle_words, whole_if_shorter=True
        ).distinct()[0]

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit fingerprint (null if empty) and sketch registers of each text's shingle set."""
        sets = self.shingles(texts)
        digests = [
            hashlib.blake2b(sets[row], digest_size=16).hexdigest()
            for row in range(len(sets))
        ]
        registers = _matrix_to_ragged(
            sketch(sets, self.bands * self.band_width)
        ).to_bytes()
        fingerprints = pa.array(digests, mask=sets.lengths == 0)
        return to_struct_array(
            n_shingles=sets.lengths, fingerprint=fingerprints, registers=registers
        )

    def buckets(self, registers: pa.Array) -> pa.Array:
        return _matrix_to_ragged(
            band_keys(self.unpack(registers), self.band_width)
        ).to_arrow()

    def parities(self, texts: pa.Array) -> pa.Array:
        """Build a bitmap per text in which each distinct shingle flips one bit (Sandes, Teodoro and Melo 2020)."""
        sets = self.shingles(texts)
        bit_indices = sets.rows() * _PARITY_BITS + (sets.values % _PARITY_BITS).astype(
            np.int64
        )
        bitmaps = np.zeros((len(sets), _PARITY_BITS // 8), np.uint8)
        np.bitwise_xor.at(
            bitmaps.ravel(), bit_indices // 8, (1 << bit_indices % 8).astype(np.uint8)
        )
        return _matrix_to_ragged(bitmaps).to_bytes()

    def unpack(self, registers: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return RaggedArray.from_bytes(registers, REGISTER_TYPE).values.reshape(
            -1, self.bands * self.band_width
        )

    def plausible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair passes the size and sketch filters.

        The set sizes must allow a match, and the joint estimate may be at most five standard errors below the threshold.
        """
        threshold = self.percent / 100
        margin = (
            5 * math.sqrt(threshold * (1 - threshold) / left.shape[1])
            + 1 / left.shape[1]
        )
        likelihood = JointLikelihood(left, right, n_left, n_right)
        return (likelihood.highest_possible >= threshold) & likelihood.peaks_above(
            max(threshold - margin, 0)
        )

    def possible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair's :meth:`parities` bitmaps allow a match. This filter has no false negatives.

        Shared shingles cancel out, so the Hamming distance is a lower bound on the size of the symmetric difference.
        The bound is nearly tight for texts of a few hundred words, but prunes nothing for texts of many thousands.
        """
        hamming_distance = np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
        return (100 + self.percent) * hamming_distance <= (100 - self.percent) * (
            n_left + n_right
        )

    def plausible_pairs(
        self, table: pa.Table, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare each row ``i`` with the ``counts[i]`` rows from ``starts[i]``, by sketch and then by ``parities``.

        Pairs with the same ``block`` or ``label`` are skipped. Returns row indices and block ids rather than pairs:
        each row appears once for every other block in which it has a candidate match.
        """
        block_ids, block_indices = np.unique(
            table["block"].to_numpy(), return_inverse=True
        )
        labels = table["label"].to_numpy()
        sizes = table["n_shingles"].to_numpy()
        registers = self.unpack(table["registers"])
        row_block_keys = set()
        parities = RaggedArray.from_bytes(table["parities"], np.uint64).values.reshape(
            -1, _PARITY_BITS // 64
        )
        for chunk in chunk_slices(counts, _PAIRS_PER_BATCH):
            i = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
            j = ranges(starts[chunk], counts[chunk])
            needs_comparison = (block_indices[i] != block_indices[j]) & (
                labels[i] != labels[j]
            )
            i, j = i[needs_comparison], j[needs_comparison]
            is_candidate = self.plausible(
                registers[i], registers[j], sizes[i], sizes[j]
            )
            i, j = i[is_candidate], j[is_candidate]
            is_candidate = self.possible(parities[i], parities[j], sizes[i], sizes[j])
            for src, dst in (
                (i[is_candidate], j[is_candidate]),
                (j[is_candidate], i[is_candidate]),
            ):
                row_block_keys.update(
                    (src * len(block_ids) + block_indices[dst]).tolist()
                )
        row_indices, dst_block_indices = np.divmod(
            np.fromiter(row_block_keys, np.int64, len(row_block_keys)), len(block_ids)
        )
        return row_indices, block_ids[dst_block_indices]

    def first_linked(self, sets: RaggedArray) -> np.ndarray:
        """Return the lowest index in each set's connected component, using exact Jaccard similarity.

        All pairs are compared, so the number of sets must be bounded.
        """
        intersections = _intersection_sizes(sets)
        sizes = sets.lengths
        adjacency = 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )
        roots = np.arange(len(sets))
        while True:
            min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
            if np.array_equal(min_roots, roots):
                return roots
            roots = min_roots[min_roots]


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix, using only elements found in two or more sets."""
    order = np.argsort(sets.values)
    inverted_index = RaggedArray(sets.rows()[order], run_offsets(sets.values[order]))
    shared_elements = np.flatnonzero(inverted_index.lengths > 1)
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(shared_elements), chunk_size):
        postings = inverted_index.take(shared_elements[start : start + chunk_size])
        incidence = np.zeros((len(postings), len(sets)), np.float32)
        incidence[postings.rows(), postings.values] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    return intersections


def _matrix_to_ragged(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray.of_lengths(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
