"""Subword tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyworks.llm.arrays import RaggedArray, lengths_to_offsets, ranges
from tallyworks.llm.words import Words

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# The number of slots in each worker's word cache, and the number of cached token ids above which it is reset.
_SLOTS, _REMEMBERED_IDS = 2**22, 2**24
_SLOT_SEED = 2**64 - 1
_WORDS_PER_CALL = 500
_END_OF_LATIN = 0x250
_PROBE_TEXT = " It's  TWO\twords,\n\nor 12 3 ' s . . We'll. end.\r\n"


class SubwordEncoder:
    """Encodes batches of texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the vocabulary ignores case and whitespace, words and punctuation can be encoded separately and cached per
    worker. Only cache misses, about one word in twenty, then reach the tokenizer. With other vocabularies, texts are
    encoded whole. The vocabulary file is read on the driver, from ``$TOKENIZER_DIR`` by default.
    """

    def __init__(self, path: str | None = None):
        vocabulary_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._tokenizer = Tokenizer.from_file(str(vocabulary_path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._special_tokens = [
            token.content.lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_words = (
            _pieces(pc.ascii_lower(pa.array([_PROBE_TEXT]))).strings().to_pylist()
        )
        self._by_word = self._ids(_PROBE_TEXT) == [
            token_id for word in probe_words for token_id in self._ids(word)
        ]
        self._spelling = _normalized_letter_map(self._tokenizer)
        self._memory: _WordCache | None = None

    def encode(self, texts: pa.Array, eos_id: int) -> RaggedArray:
        """Return the 32-bit token ids of each text, followed by ``eos_id``."""
        ids = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], eos_id), ids.lengths + 1
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        ids = [np.array(self._ids(text or ""), np.int32) for text in texts.to_pylist()]
        return RaggedArray.of_lengths(
            np.concatenate(ids), np.array([len(row) for row in ids])
        )

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        if self._memory is None or self._memory.used > _REMEMBERED_IDS:
            self._memory = _WordCache()
        # The tokenizer matches special tokens before lowercasing, so preserve case if the batch may contain one.
        lowercased = pc.ascii_lower(texts)
        utf8 = RaggedArray.from_bytes(lowercased, np.uint8).values.tobytes()
        has_special = any(token.encode() in utf8 for token in self._special_tokens)
        words = _pieces(texts if has_special else lowercased)
        cache = self._memory
        # One hash selects the slot and an independent one verifies the word, for 86 bits in total.
        slots = (words.hashes(seed=_SLOT_SEED).values & (_SLOTS - 1)).view(np.int64)
        fingerprints = words.hashes().values
        entries = cache.table.take(slots)
        misses = np.flatnonzero(entries["check"] != fingerprints)
        uncached_words = words.only(misses).strings().dictionary_encode()
        offset_chunks = [np.array([cache.used])]
        letters = "".join(map(chr, self._spelling))
        is_plain = (
            pc.binary_length(
                pc.utf8_ltrim(uncached_words.dictionary, letters)
            ).to_numpy()
            == 0
        )
        for encode, mask in [
            (self._encode_words, ~is_plain),
            (self._encode_plain_words, is_plain),
        ]:
            new_words = uncached_words.dictionary.filter(mask)
            for start in range(0, len(new_words), _WORDS_PER_CALL):
                offset_chunks.append(
                    cache.append(encode(new_words[start : start + _WORDS_PER_CALL]))
                )
        offsets = np.concatenate(offset_chunks)
        word_indices = is_plain.argsort(kind="stable").argsort()[
            uncached_words.indices.to_numpy()
        ]
        new_entries = np.rec.fromarrays(
            [
                fingerprints[misses],
                offsets[word_indices],
                np.diff(offsets)[word_indices],
            ],
            dtype=entries.dtype,
        )
        cache.table[slots[misses]] = entries[misses] = new_entries
        ids = cache.ids[ranges(entries["start"], entries["length"])]
        return RaggedArray(ids, lengths_to_offsets(entries["length"])[words.offsets])

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words in a single tokenizer call, then assign tokens to words by their start offsets."""
        encoding = self._tokenizer.encode(
            " ".join(words.to_numpy(zero_copy_only=False)), add_special_tokens=False
        )
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        return RaggedArray(
            np.array(encoding.ids, np.int32), np.searchsorted(token_starts, word_starts)
        )

    def _encode_plain_words(self, words: pa.Array) -> RaggedArray:
        """Encode words of only Latin letters directly with the tokenizer's model, which takes half the time."""
        normalized_words = (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self._spelling)
            .split(" ")
        )
        tokens = list(map(self._tokenizer.model.tokenize, normalized_words))
        ids = np.array(
            [token.id for word_tokens in tokens for token in word_tokens], np.int32
        )
        return RaggedArray.of_lengths(ids, np.fromiter(map(len, tokens), np.int64))


def _normalized_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the code point of each Latin letter to its normalized form, omitting letters that would split a word."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    letter_map = {}
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        normalizer is None
        or pre_tokenizer is None
        or any(token.content.isalpha() for token in added_tokens)
    ):
        return letter_map
    for letter in filter(str.isalpha, map(chr, range(_END_OF_LATIN))):
        word = normalizer.normalize_str(f"a{letter}a")
        pieces = [piece for piece, _ in pre_tokenizer.pre_tokenize_str(word)]
        if word.isalpha() and len(pieces) == 1 and pieces[0][0] == pieces[0][-1] == "a":
            letter_map[ord(letter)] = pieces[0][1:-1]
    return letter_map


def _pieces(texts: pa.Array) -> Words:
    return Words.between_spaces(texts).with_stops_apart()


class _WordCache:
    """A direct-mapped word cache whose entries point into a token id buffer. A collision evicts the old entry."""

    def __init__(self) -> None:
        self.table = np.zeros(
            _SLOTS, [("check", np.uint64), ("start", np.int32), ("length", np.int32)]
        )
        self.ids, self.used = np.zeros(0, np.int32), 0

    def append(self, words: RaggedArray) -> np.ndarray:
        """Append the words' token ids to the buffer and return each word's end offset."""
        start, self.used = self.used, self.used + len(words.values)
        if self.used > len(self.ids):
            self.ids = np.pad(self.ids, (0, self.used + 2**20 - len(self.ids)))
        self.ids[start : self.used] = words.values
        return start + words.offsets[1:]
