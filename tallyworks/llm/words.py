"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.arrays import RaggedArray, mix64, lengths_to_offsets, ranges

# 2**64 divided by the golden ratio: an odd multiplier whose multiples are evenly distributed.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as byte ranges. Text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``."""

    texts: RaggedArray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace, without normalization."""
        utf8 = _space_terminated_bytes(texts)
        return cls._of_mask(utf8, _is_non_whitespace(utf8.values))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercased runs of Unicode letters and digits."""
        utf8 = _space_terminated_bytes(
            pc.utf8_lower(
                pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")
            )
        )
        data = utf8.values
        return cls._of_mask(
            utf8, _between(data, "a", "z") | _between(data, "0", "9") | (data > 127)
        )

    @classmethod
    def _of_mask(cls, texts: RaggedArray, is_word_byte: np.ndarray) -> Words:
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            texts,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, texts.offsets),
        )

    def per_text(self, values: np.ndarray) -> RaggedArray:
        """Group per-word values by text."""
        return RaggedArray(values, self.offsets)

    def only(self, indices: np.ndarray) -> Words:
        """Select the words at ``indices``, which must be in ascending order."""
        return Words(
            self.texts,
            self.starts[indices],
            self.lengths[indices],
            np.searchsorted(indices, self.offsets),
        )

    def without_repeats(self) -> Words:
        """Deduplicate the words within each text."""
        hashes = self.hashes()
        return self.only(
            np.sort(
                np.unique(
                    hashes.values + hashes.rows().view(np.uint64), return_index=True
                )[1]
            )
        )

    def with_stops_apart(self) -> Words:
        """Split a trailing period or comma into its own token if it follows a lowercase ASCII letter."""
        last_pos = self.starts + self.lengths - 1
        last_byte = self.texts.values[last_pos]
        previous_byte = self.texts.values[last_pos - 1]
        split_mask = ((last_byte == ord(".")) | (last_byte == ord(","))) & _between(
            previous_byte, "a", "z"
        )
        insert_at = np.flatnonzero(split_mask) + 1
        starts = np.insert(self.starts, insert_at, last_pos[split_mask])
        lengths = np.insert(self.lengths - split_mask, insert_at, 1)
        return Words(
            self.texts, starts, lengths, np.searchsorted(starts, self.texts.offsets)
        )

    def strings(self) -> pa.Array:
        utf8 = RaggedArray.of_lengths(
            self.texts.values[ranges(self.starts, self.lengths)], self.lengths
        )
        return utf8.to_bytes().view(pa.string())

    def hashes(self, max_bytes: int | None = None, seed: int = 0) -> RaggedArray:
        """Compute a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        padded = np.concatenate([self.texts.values, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        hashes = mix64(
            (uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
            ^ seed
        )
        hashes += lengths.view(np.uint64) * _GOLDEN_RATIO_64

        long_words = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_blocks)
        offsets = 8 * ranges(1, n_blocks)
        blocks = (
            uint64_view[self.starts[word_idx] + offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(blocks ^ seed) + offsets.view(np.uint64)),
            lengths_to_offsets(n_blocks)[:-1],
        )
        return self.per_text(hashes)


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Return each text's :meth:`Words.between_spaces` tokens as strings.

    Deleting the whitespace bytes is faster than gathering the words.
    """
    words = Words.between_spaces(texts)
    utf8 = np.frombuffer(
        words.texts.values.tobytes().translate(None, b" \t\n\v\f\r"), np.uint8
    )
    return pa.ListArray.from_arrays(
        words.offsets,
        RaggedArray.of_lengths(utf8, words.lengths).to_bytes().view(pa.string()),
    )


def ngrams(words: RaggedArray, n: int, whole_if_shorter: bool = False) -> RaggedArray:
    """Hash every n-gram in each row of word hashes.

    A non-empty row with fewer than ``n`` words yields nothing or, with ``whole_if_shorter``, one hash of the whole row.
    """
    lengths = words.lengths
    hashes = words.values.copy()
    for shift in range(1, n):
        hashes *= _GOLDEN_RATIO_64
        hashes[:-shift] += words.values[shift:]
    is_valid = np.ones(len(hashes), bool)
    n_incomplete = np.minimum(lengths, n - 1)
    is_valid[ranges(words.offsets[1:] - n_incomplete, n_incomplete)] = False
    if whole_if_shorter:
        short_rows = np.flatnonzero((lengths > 0) & (lengths < n))
        hashes[words.offsets[short_rows]] = sequence_hashes(words.take(short_rows))
        is_valid[words.offsets[short_rows]] = True
    return words.with_values(mix64(hashes)).keep(is_valid)


def sequence_hashes(words: RaggedArray) -> np.ndarray:
    """Combine each row's word hashes into one order-sensitive hash."""
    return words.with_values(
        mix64(words.values + ranges(1, words.lengths).view(np.uint64))
    ).reduce()


def _space_terminated_bytes(texts: pa.Array) -> RaggedArray:
    """Return each text's UTF-8 bytes with a trailing space, so that words never cross text boundaries."""
    return RaggedArray.from_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " "),
        np.uint8,
    )


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ~_between(data, "\t", "\r")


def _between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
