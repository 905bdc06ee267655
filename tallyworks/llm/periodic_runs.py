"""Detect and collapse periodic repetition in text, such as looping model output and spam.

A *run* is a maximal span in which words ``period`` positions apart are equal, and which has no smaller period. The
suffixes starting at its first word and one period later share a prefix that extends to the end of the run.

Suffixes are merged as in Kruskal's algorithm, in descending order of longest common prefix (LCP) between neighbours in
the suffix array. Each component keeps its positions sorted. When a merge makes two positions adjacent and their
distance is at most the LCP, that distance is the period of a run. This finds runs of all periods in a single pass.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyworks.llm.arrays import RaggedArray, run_offsets
from tallyworks.llm.tasks import map_texts, to_struct_array

_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
# Insert up to this many positions individually. Merge larger lists in bulk.
_MAX_INSORT_POSITIONS = 32


@dataclass(frozen=True)
class RunRule:
    """Thresholds for reporting a run: at least ``min_words`` words and ``min_repeats`` periods long."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run repeats at least twice")

    @property
    def least_overlap(self) -> int:
        """The minimum number of words in a run after its first period."""
        return max(
            self.min_repeats - 1, self.min_words - self.min_words // self.min_repeats
        )


def find_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` (sorted by start and period) and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs may overlap and nest. The collapsed
    text drops every word in a run after that run's first period, and joins the remaining words with single spaces.

    Null and blank texts have no words or runs, and collapse to an empty string. Texts are searched in full for any
    period, using about 200 bytes of memory per word. Rows are processed independently with no shuffle, so null ids and
    duplicate rows pass through. Other columns are ignored regardless of name. Empty input produces empty output.
    """
    findings = map_texts(lambda texts: _detect_runs(texts, rule), _RESULT_SCHEMA)
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id", "findings.*"
    )


def _detect_runs(texts: pa.Array, rule: RunRule) -> pa.Array:
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    word_text_ids = tokens.value_parent_indices().filter(is_word).to_numpy()
    offsets = np.searchsorted(word_text_ids, np.arange(len(texts) + 1))

    # Search all texts as one sequence. Their symbol ranges are disjoint, and each text ends with a unique sentinel.
    symbols = word_text_ids * len(words) + words.dictionary_encode().indices.to_numpy()
    symbols = np.insert(symbols, offsets[1:], -1 - np.arange(len(texts)))
    start, length, period = (
        np.array(sorted(_runs(symbols, rule)), np.int64).reshape(-1, 3).T
    )
    run_text_ids = symbols[start] // max(len(words), 1)
    first_word = start - run_text_ids
    runs = to_struct_array(
        start=first_word - offsets[run_text_ids],
        length=length.copy(),
        period=period.copy(),
    )

    start_counts, end_counts = (
        np.bincount(first_word + shift, minlength=len(words) + 1)
        for shift in (period, length)
    )
    retained_indices = RaggedArray(np.arange(len(words)), offsets).keep(
        (start_counts - end_counts).cumsum()[:-1] == 0
    )
    return to_struct_array(
        n_words=np.diff(offsets),
        runs=_to_list_array(
            np.searchsorted(run_text_ids, np.arange(len(texts) + 1)), runs
        ),
        collapsed=pc.binary_join(
            _to_list_array(
                retained_indices.offsets, words.take(retained_indices.values)
            ),
            " ",
        ),
    )


def _runs(symbols: np.ndarray, rule: RunRule) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and period of each run exactly once.

    A component is a sorted list of positions shared by all its members. Smaller components merge into larger ones.
    A run contains many adjacent pairs, but only the first cannot be extended to the left.
    """
    components: dict[int, list[int]] = {}
    for left, right, lcp in _lcp_neighbours(symbols, rule.least_overlap):
        small = components.setdefault(left, [left])
        large = components.setdefault(right, [right])
        if len(small) > len(large):
            small, large = large, small
        for start, repeat_start in _newly_adjacent(small, large):
            period = repeat_start - start
            length = period + lcp
            if length >= rule.min_repeats * period and length >= rule.min_words:
                if symbols[start - 1] != symbols[repeat_start - 1]:
                    yield start, length, period
        for position in small:
            components[position] = large
        _merge_into(large, small)


def _newly_adjacent(small: list[int], large: list[int]) -> Iterator[tuple[int, int]]:
    """Yield the position pairs, one from each sorted list, that become adjacent when the lists are merged."""
    insertion_points = [bisect(large, position) for position in small]
    for position, prev_index, index, next_index in zip(
        small,
        [0, *insertion_points],
        insertion_points,
        [*insertion_points[1:], len(large)],
    ):
        if prev_index < index:
            yield large[index - 1], position
        if index < next_index:
            yield position, large[index]


def _merge_into(large: list[int], small: list[int]) -> None:
    if len(small) > _MAX_INSORT_POSITIONS:
        large.extend(small)
        large.sort()
    else:
        for position in small:
            insort(large, position)


def _lcp_neighbours(
    symbols: np.ndarray, min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Return ``(left, right, lcp)`` for suffix array neighbours with an LCP of at least ``min_lcp``, longest first."""
    ranks = _prefix_ranks(symbols)
    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[ranks[-1]] = np.arange(len(symbols))
    prefix_ranks = ranks[min(min_lcp.bit_length(), len(ranks)) - 1][suffix_array]
    candidates = np.flatnonzero(prefix_ranks[1:] == prefix_ranks[:-1])
    left = suffix_array[candidates]
    right = suffix_array[candidates + 1]
    lcp = np.zeros(len(candidates), np.int64)
    for level in reversed(range(len(ranks))):
        lcp += (ranks[level][left + lcp] == ranks[level][right + lcp]) * 2**level
    order = np.argsort(-lcp)[: np.count_nonzero(lcp >= min_lcp)]
    return zip(left[order].tolist(), right[order].tolist(), lcp[order].tolist())


def _prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank suffixes by their first 1, 2, 4, ... symbols (prefix doubling) until no ties remain.

    Only tied suffixes are re-sorted (Larsson and Sadakane 2007). In prose, few ties remain after four words.
    """
    levels = []
    rank = np.zeros(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    slots = np.arange(len(symbols))
    keys = symbols
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        group_offsets = run_offsets(keys[order])
        sizes = np.diff(group_offsets)
        rank[tied] = np.repeat(slots[group_offsets[:-1]], sizes)
        still_tied = np.repeat(sizes > 1, sizes)
        tied, slots = tied[still_tied], slots[still_tied]
        keys = rank[tied] * len(symbols) + rank[tied + 2 ** len(levels)]
        levels.append(rank.astype(np.int32))
    return levels


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
