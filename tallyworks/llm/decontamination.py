"""Detect training documents that are contaminated with benchmark items.

The items are indexed with BM25. Each passage of each document is a query that retrieves all items above a threshold,
and each candidate is verified by the document's overlap with its question and answer. The index terms are word
bigrams, because unigrams leave almost nothing for WAND to skip. Case and punctuation are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    ranges,
    run_offsets,
)
from tallyworks.llm.bm25 import Bm25Index
from tallyworks.llm.corpus import stored
from tallyworks.llm.tasks import map_texts, to_struct_array
from tallyworks.llm.words import Words, ngrams
from tallyworks.operators.joins import lookup_join
from tallyworks.session import broadcast_with_code

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, question_overlap: double, answer_overlap: double>>"
)
# Longer items are indexed in overlapping chunks of at most this many terms. Passages are twice as long and overlap by
# half, so a quoted chunk is always fully contained in one passage.
_TERMS_PER_CHUNK = 64
# A Python worker keeps this many indexes in memory at once, each about ten times the size of its items.
INDEXES_PER_SCAN = 16


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage retrieves an item if it matches ``min_score`` of its BM25 weight. A word of the item is covered if it is
    in an n-gram of ``run_words`` words that also occurs in the document, so shorter items never match. The item has
    leaked if ``min_overlap`` of all its words are covered, or ``min_question_overlap`` of a question of at least
    ``2 * run_words`` words, or if the document contains every n-gram in a span of ``quoted_words`` words.
    """

    min_score: float = 0.15
    run_words: int = 4
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    quoted_words: int = 13


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    answer: str | None = None,
    index_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``leaks`` (item id, question overlap, answer overlap) for each row.

    ``benchmark`` has an integer ``item_id`` and a ``text``. If ``answer`` names a column, ``text`` is the question;
    otherwise the last quarter of its words is treated as the answer. The documents are not shuffled: one index is
    broadcast per ``index_bytes`` of items, and each scan queries up to ``INDEXES_PER_SCAN`` of them. Any remaining
    indexes take additional scans, which materialise only their hits to be joined back.

    Null and empty texts on either side never match. Rows are evaluated independently and without truncation, so null
    and duplicate ids pass through; duplicate items are reported once. Other columns are ignored, regardless of name.
    Empty input gives an empty result.
    """
    df = _with_leaks(
        docs.select("doc_id", "text"), benchmark, rule, answer, index_bytes
    )
    leaks = F.sort_array("leaks").alias("leaks")
    return df.select(
        "document.doc_id", (F.size("leaks") > 0).alias("contaminated"), leaks
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    answer: str | None = None,
    index_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, leaving the rest unchanged."""
    return (
        _with_leaks(docs, benchmark, rule, answer, index_bytes)
        .filter("size(leaks) = 0")
        .select("document.*")
    )


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule,
    answer: str | None,
    limit: int,
) -> DataFrame:
    answers = (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer")
    items = benchmark.select(F.col("item_id").cast("long"), "text", answers).distinct()
    total_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")) + 8)
        ).first()[0]
        or 0
    )
    n_shards = total_bytes // limit + 1
    shard_id = F.pmod(F.xxhash64(*items.columns), F.lit(n_shards))

    def build_leaks_column(first_shard: int) -> Column:
        shards = (
            items.filter(shard_id == i).toArrow()
            for i in range(n_shards)[first_shard:][:INDEXES_PER_SCAN]
        )
        indexes = [
            broadcast_with_code(docs.sparkSession, _BenchmarkIndex(shard, rule))
            for shard in shards
        ]
        return map_texts(
            lambda texts: _search_leaks([index.value for index in indexes], texts),
            _LEAKS_SCHEMA,
            "document.text",
        )

    df = docs.select(F.struct("*").alias("document"))
    if n_shards <= INDEXES_PER_SCAN:
        return df.withColumn("leaks", build_leaks_column(0))
    df = df.withColumn("digest", F.sha2(F.coalesce("document.text", F.lit("")), 256))
    extra_scan_starts = range(INDEXES_PER_SCAN, n_shards, INDEXES_PER_SCAN)
    extra_scans = (
        df.select("digest", build_leaks_column(first_shard).alias("more"))
        for first_shard in extra_scan_starts
    )
    hits = reduce(
        lambda a, b: a.union(b),
        (stored(scan.filter("size(more) > 0").distinct()) for scan in extra_scans),
    )
    hits = hits.groupBy("digest").agg(F.flatten(F.collect_list("more")).alias("more"))
    joined = lookup_join(df, hits, "digest", ["document.doc_id"]).withColumn(
        "leaks", build_leaks_column(0)
    )
    return joined.select(
        "document", F.concat("leaks", F.coalesce("more", F.array())).alias("leaks")
    )


def _search_leaks(indexes: list[_BenchmarkIndex], texts: pa.Array) -> pa.Array:
    words = Words.alphanumeric(texts).hashes()
    text_idx, leaks = zip(*(index.leaks(words) for index in indexes))
    text_idx = np.concatenate(text_idx)
    offsets = pa.array(
        lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(leaks).take(np.argsort(text_idx, kind="stable"))
    )


class _BenchmarkIndex:
    def __init__(self, items: pa.Table, rule: LeakRule):
        question, answer = (
            items[name].combine_chunks().fill_null("") for name in ("text", "answer")
        )
        words = Words.alphanumeric(
            pc.binary_join_element_wise(question, answer, " ")
        ).hashes()
        text_lengths = np.diff(Words.alphanumeric(question).offsets)
        self._rule = rule
        self._item_ids = items["item_id"].combine_chunks()
        self._runs = ngrams(words, rule.run_words)
        self._question_words = np.where(
            items["answer"].is_valid().to_numpy(),
            text_lengths,
            text_lengths - text_lengths // 4,
        )

        # A question under two thirds of its item is also indexed separately, so it can be retrieved without its answer.
        terms = ngrams(words, 2)
        full_items = np.flatnonzero(self._runs.lengths > 0)
        question_items = np.flatnonzero(
            (text_lengths >= 2 * rule.run_words)
            & (3 * text_lengths < 2 * words.lengths)
        )
        item = np.concatenate([full_items, question_items])
        length = np.concatenate(
            [terms.lengths[full_items], text_lengths[question_items] - 1]
        )
        # Every window that counts as a quote fits within one chunk and scores high enough to retrieve it.
        window_size = min(rule.quoted_words - 1, _TERMS_PER_CHUNK // 2)
        stride = _TERMS_PER_CHUNK - window_size + 1
        n_chunks = 1 - (-(length - _TERMS_PER_CHUNK).clip(0) // stride)
        self._item_of_entry = np.repeat(item, n_chunks)
        chunk_offsets = ranges(0, n_chunks) * stride
        sizes = np.minimum(np.repeat(length, n_chunks), _TERMS_PER_CHUNK)
        starts = terms.offsets[self._item_of_entry] + np.minimum(
            chunk_offsets, np.repeat(length, n_chunks) - sizes
        )
        self._index = Bm25Index(
            RaggedArray.of_lengths(terms.values[ranges(starts, sizes)], sizes),
            window_size,
            rule.min_score,
        )

    def leaks(self, words: RaggedArray) -> tuple[np.ndarray, pa.StructArray]:
        """Find leaks in a batch of texts, returning the text index and the record of each leak."""
        rule = self._rule
        text_idx, item_idx = self._retrieve(ngrams(words, 2))
        item_overlap, question_overlap, answer_overlap, longest_span = self._overlaps(
            words, text_idx, item_idx
        )
        question_leaked = (question_overlap >= rule.min_question_overlap) & (
            self._question_words[item_idx] >= 2 * rule.run_words
        )
        leaked = (
            (item_overlap >= rule.min_overlap)
            | question_leaked
            | (longest_span >= rule.quoted_words)
        )
        overlaps = {
            "question_overlap": question_overlap[leaked],
            "answer_overlap": answer_overlap[leaked],
        }
        return text_idx[leaked], to_struct_array(
            item_id=self._item_ids.take(item_idx[leaked]), **overlaps
        )

    def _retrieve(self, terms: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, item) candidate pairs retrieved by any passage, ordered by text."""
        term_ids = self._index.terms.positions(terms.values)
        n_terms = max(len(self._index.terms.hashes), 1)
        positions = np.flatnonzero(term_ids >= 0)
        text_idx = np.searchsorted(terms.offsets, positions, "right") - 1
        passage_offsets = lengths_to_offsets(terms.lengths // _TERMS_PER_CHUNK + 1)
        chunk_idx = (positions - terms.offsets[text_idx]) // _TERMS_PER_CHUNK
        passages = passage_offsets[text_idx] + np.array(
            [chunk_idx, np.maximum(chunk_idx - 1, 0)]
        )
        query_keys = np.sort((passages * n_terms + term_ids[positions]).ravel())
        passage, term = np.divmod(query_keys[run_offsets(query_keys)[:-1]], n_terms)
        passage, entry = self._index.search(passage, term, self._rule.min_score)
        pairs = np.array(
            [
                np.searchsorted(passage_offsets, passage, "right") - 1,
                self._item_of_entry[entry],
            ]
        )
        texts, items = np.unique(pairs, axis=1)
        return texts, items

    def _overlaps(
        self, words: RaggedArray, text_idx: np.ndarray, item_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each hit's item, question and answer overlap ratios, and its longest matching span in words."""
        ngram_size = self._rule.run_words
        candidate_texts, candidate_idx = np.unique(text_idx, return_inverse=True)
        text_ngrams = ngrams(words.take(candidate_texts), ngram_size)
        item_ngrams = self._runs.take(item_idx)
        text_keys = np.sort(
            text_ngrams.values ^ mix64(text_ngrams.rows().view(np.uint64))
        )
        item_keys = item_ngrams.values ^ mix64(
            candidate_idx[item_ngrams.rows()].view(np.uint64)
        )
        matches = np.flatnonzero(
            np.searchsorted(text_keys, item_keys, "right")
            > np.searchsorted(text_keys, item_keys)
        )

        n_words = item_ngrams.lengths + ngram_size - 1
        hit = item_ngrams.rows()[matches]
        covered = RaggedArray.of_lengths(np.zeros(n_words.sum(), np.int64), n_words)
        first_word = matches + hit * (ngram_size - 1)
        covered.values[first_word[:, None] + np.arange(ngram_size)] = 1
        n_question_words = self._question_words[item_idx]
        total_covered = covered.reduce()
        question_covered = covered.keep(
            ranges(0, n_words) < n_question_words[covered.rows()]
        ).reduce()
        span_offsets = run_offsets(matches - np.arange(len(matches)), hit)
        longest_span = np.zeros(len(item_idx), np.int64)
        np.maximum.at(
            longest_span, hit[span_offsets[:-1]], np.diff(span_offsets) + ngram_size - 1
        )
        return (
            total_covered / n_words,
            question_covered / n_question_words.clip(1),
            (total_covered - question_covered) / (n_words - n_question_words).clip(1),
            longest_span,
        )
