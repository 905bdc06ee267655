"""A word-level unigram model with add-one smoothing, used as a baseline for language model scores."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import RaggedArray
from tallyworks.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    balanced_join,
    document_key,
    stored,
)
from tallyworks.llm.tasks import map_texts, to_struct_array, iter_text_chunks
from tallyworks.llm.words import split_on_whitespace
from tallyworks.session import broadcast_with_code

# Large chunks mean fewer partial counts to shuffle and fewer rebuilds of the frequent-word index.
_CHUNK_BYTES = 8 * 2**20
_LOOKUP_SCHEMA = "n_words long, n_frequent long, log_counts double, rare array<string>"


def unigram_scores(
    docs: DataFrame, training_docs: DataFrame, max_frequent_words: int = 250_000
) -> DataFrame:
    """Score ``docs`` using exact word counts from all of ``training_docs``.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended; a null text has only the
    end token. Up to ``max_frequent_words`` words are broadcast, which removes hot keys from the join for the rest.

    Returns one row per document key: ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and
    ``base_score``, the sum of log10((count + 1) / (train_tokens + distinct tokens + 1)).
    """
    partial_counts = training_docs.select("text").mapInArrow(
        _count_words, "word string, n long"
    )
    counts = stored(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    # Safe to collect: the distinct counts sum to at most the token total, so there are fewer than sqrt(2 * total).
    histogram = counts.groupBy("n").agg(
        F.count("*").alias("words"), F.expr("any(word = '')").alias("has_end")
    )
    freqs, n_words, has_end = (
        column.to_numpy()
        for column in histogram.toArrow().sort_by([("n", "descending")]).columns
    )
    total_tokens = int(freqs @ n_words)
    vocab_size = int(n_words.sum())
    n_end_tokens = int(freqs[has_end].sum())
    max_rare_count = int(freqs[n_words.cumsum() > max_frequent_words].max(initial=0))
    frequent = broadcast_with_code(
        docs.sparkSession,
        counts.filter(F.col("n") > max_rare_count).toArrow().combine_chunks(),
    )

    word_stats = map_texts(
        lambda texts: _look_up_frequent_words(texts, frequent.value),
        _LOOKUP_SCHEMA,
        limit=_CHUNK_BYTES,
    )
    doc_stats = docs.select(*document_key(), word_stats.alias("words"))
    doc_stats = stored(
        doc_stats.select(
            *DOCUMENT_KEY_COLUMNS,
            "words.*",
            F.monotonically_increasing_id().alias("row"),
        )
    )
    rare = _with_counts(
        doc_stats.select("row", F.explode("rare").alias("word")), counts
    )
    rare = rare.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")
    )
    n_tokens = F.col("n_words") + 1
    log_counts = (
        F.col("log_counts")
        + F.coalesce("log_rare", F.lit(0.0))
        + math.log10(n_end_tokens + 1)
    )
    scores = doc_stats.join(rare, "row", "left").select(
        *DOCUMENT_KEY_COLUMNS,
        n_tokens.alias("n_tokens"),
        (
            F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(n_end_tokens > 0)
        ).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(total_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )
    return stored(scores.dropDuplicates(DOCUMENT_KEY_COLUMNS))


def _with_counts(words: DataFrame, counts: DataFrame) -> DataFrame:
    """Inner-join words to their counts ``n``. Join on a hash, which sorts faster, then filter out collisions."""
    word_hash = F.xxhash64("word").alias("hash")
    hashed_counts = counts.select(word_hash, F.col("word").alias("counted"), "n")
    joined = balanced_join(words.select("*", word_hash), hashed_counts, "hash", ["row"])
    # Use BETWEEN because Spark would add a plain equality to the join key and sort by the string anyway.
    return joined.filter("word BETWEEN counted AND counted")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, using the empty string for the end token."""
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            yield pa.record_batch(
                _split_words(texts).flatten().value_counts().flatten(), ["word", "n"]
            )
            yield pa.record_batch({"word": [""], "n": [len(texts)]})


def _look_up_frequent_words(texts: pa.Array, frequent: pa.Table) -> pa.Array:
    words = _split_words(texts)
    flat_words = words.flatten()
    offsets = words.offsets.to_numpy().astype(np.int64)
    indices = (
        pc.index_in(flat_words, frequent["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    log_counts = RaggedArray(
        np.append(np.log10(frequent["n"].to_numpy() + 1), 0)[indices], offsets
    )
    rare = log_counts.keep(indices < 0)
    return to_struct_array(
        n_words=log_counts.lengths,
        n_frequent=log_counts.lengths - rare.lengths,
        log_counts=log_counts.reduce(),
        rare=pa.ListArray.from_arrays(
            pa.array(rare.offsets, pa.int32()), flat_words.filter(indices < 0)
        ),
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    return pa.concat_arrays(
        [
            split_on_whitespace(pc.ascii_lower(chunk))
            for chunk in iter_text_chunks(texts)
        ]
    )
