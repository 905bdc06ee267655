"""Score texts with a causal self-attention language model trained on the corpus itself.

A full softmax over the vocabulary would cost on the order of a hundred times more than the rest of the network, so the
model uses hierarchical softmax over a Huffman tree, with about two branch decisions per subword. Model size scales
with the vocabulary, not the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import RaggedArray
from tallyworks.llm.attention import Architecture, AttentionNetwork, TokenWindows
from tallyworks.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key, stored
from tallyworks.llm.subwords import SubwordEncoder
from tallyworks.llm.tasks import (
    map_texts,
    to_struct_array,
    iter_text_chunks,
    rebatch_by_group,
)
from tallyworks.session import broadcast_with_code

# Tasks send their parameter deltas in chunks of this many values. Unchanged chunks are skipped.
_PARAMETER_CHUNK_SIZE = 1_024


@dataclass(frozen=True)
class EncodedCorpus:
    """Materialized ``rows`` of ``doc_id``, the document key and packed subword ``ids`` terminated by ``end_id`` (EOS)."""

    rows: DataFrame
    end_id: int

    @classmethod
    def of(cls, docs_df: DataFrame, encoder: SubwordEncoder) -> EncodedCorpus:
        """Encode each text once for reuse in training and scoring. A null or empty text encodes to just EOS."""
        broadcast_encoder = broadcast_with_code(docs_df.sparkSession, encoder)
        end_id = encoder.vocabulary_size

        def encode_texts(texts: pa.Array) -> pa.Array:
            ids = broadcast_encoder.value.encode(texts, end_id)
            return ids.with_values(
                ids.values.astype(np.min_scalar_type(end_id))
            ).to_bytes()

        ids = map_texts(encode_texts, "binary").alias("ids")
        return cls(stored(docs_df.select("doc_id", *document_key(), ids)), end_id)

    def where(self, condition: Column) -> EncodedCorpus:
        return replace(self, rows=self.rows.filter(condition))


@dataclass(frozen=True)
class LanguageModel:
    """An attention network and its mapping from subword ids to input symbols."""

    network: AttentionNetwork
    symbol: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, architecture: Architecture) -> LanguageModel:
        """Create a model that predicts add-one smoothed frequencies. Rare subwords share a quarter of the symbols."""
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        n_shared = architecture.symbols // 4
        symbol = np.where(
            rank < architecture.symbols - n_shared,
            rank,
            architecture.symbols - 1 - rank % n_shared,
        )
        return cls(
            AttentionNetwork.initial(architecture, counts + 1),
            symbol.astype(np.min_scalar_type(architecture.symbols)),
        )

    def unpack(self, packed_ids: pa.Array) -> RaggedArray:
        return RaggedArray.from_bytes(
            packed_ids, np.min_scalar_type(len(self.symbol) - 1)
        )

    def windows(self, ids: RaggedArray) -> TokenWindows:
        """Split texts into token windows, reusing EOS as the beginning-of-sequence token."""
        symbols = ids.with_values(self.symbol.take(ids.values))
        stride = self.network.architecture.stride
        return TokenWindows.over(symbols, ids.values, self.symbol[-1], stride)

    def log10_probabilities(self, ids: RaggedArray) -> np.ndarray:
        return ids.with_values(
            self.network.log_probabilities(self.windows(ids))
        ).reduce(dtype=np.float64) / np.log(10)


def fit_language_model(
    corpus: EncodedCorpus,
    architecture: Architecture = Architecture(),
    tokens_per_shard: int = 4_000_000,
    learning_rate: float = 0.15,
    max_tasks: int = 8_192,
) -> LanguageModel:
    """Count subword frequencies, then train for one epoch using local SGD with parameter averaging.

    Documents are hash-partitioned into shards. A single task trains on the first shard, because averaging needs a
    common warm start. Up to ``max_tasks`` tasks then train on the remaining shards, and their results are averaged.
    These two phases cover a corpus of any size, and the result is independent of input partitioning. Texts are never
    truncated, and duplicate rows count once per occurrence. An empty corpus yields a uniform subword distribution.
    """
    counts = _subword_counts(corpus)
    model = LanguageModel.untrained(counts, architecture)
    n_shards = -(-int(counts.sum()) // tokens_per_shard)
    in_first_shard = F.pmod(F.col(DOCUMENT_KEY_COLUMNS[1]), F.lit(n_shards)) == 0
    for shard_filter, n_tasks in [
        (in_first_shard, 1),
        (~in_first_shard, min(n_shards - 1, max_tasks)),
    ][:n_shards]:
        train_df = corpus.rows.filter(shard_filter).select(*DOCUMENT_KEY_COLUMNS, "ids")
        model = _train_phase(
            model,
            train_df.repartition(n_tasks, *DOCUMENT_KEY_COLUMNS).sortWithinPartitions(
                DOCUMENT_KEY_COLUMNS[::-1]
            ),
            learning_rate,
        )
    return model


def score_texts(corpus: EncodedCorpus, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, document key, ``n_subwords`` (including EOS) and log10 probability ``score``.

    Scores depend only on the text, so null and duplicate ids pass through. An empty text is scored on its EOS token,
    and long texts are never truncated. Other input columns are ignored regardless of name. Empty input returns no rows.
    """
    broadcast_model = broadcast_with_code(corpus.rows.sparkSession, model)

    def score_batch(packed_ids: pa.Array) -> pa.Array:
        ids = broadcast_model.value.unpack(packed_ids)
        return to_struct_array(
            n_subwords=ids.lengths, score=broadcast_model.value.log10_probabilities(ids)
        )

    scored_df = corpus.rows.withColumn(
        "scored", map_texts(score_batch, "n_subwords long, score double", "ids")
    )
    return scored_df.select("doc_id", *DOCUMENT_KEY_COLUMNS, "scored.*")


def _subword_counts(corpus: EncodedCorpus) -> np.ndarray:
    vocab_size = corpus.end_id + 1
    id_dtype = np.min_scalar_type(corpus.end_id)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for packed_ids in _iter_id_chunks(batches):
            counts += np.bincount(
                RaggedArray.from_bytes(packed_ids, id_dtype).values,
                minlength=vocab_size,
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        corpus.rows.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), vocab_size)


def _train_phase(
    model: LanguageModel, shards_df: DataFrame, learning_rate: float
) -> LanguageModel:
    """Train a model replica per partition and average the deltas across the cluster, weighted by token count."""
    broadcast_model = broadcast_with_code(shards_df.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_model = broadcast_model.value
        windows = (
            initial_model.windows(initial_model.unpack(packed_ids))
            for packed_ids in _iter_id_chunks(batches)
        )
        minibatches = (
            batch for chunk in windows for batch in chunk.batches(interleaved=True)
        )
        network, tokens = initial_model.network.trained(minibatches, learning_rate)
        deltas = _to_parameter_chunks(network)
        deltas -= _to_parameter_chunks(initial_model.network)
        changed_chunks = np.flatnonzero(deltas.any(axis=1))
        yield _encode_deltas(
            changed_chunks,
            np.full(len(changed_chunks), tokens),
            tokens * deltas[changed_chunks],
        )

    def sum_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in rebatch_by_group(batches, ["piece"]):
            group_starts = offsets[:-1]
            tokens = np.add.reduceat(rows["tokens"].to_numpy(), group_starts)
            deltas = np.add.reduceat(
                _decode_deltas(rows), group_starts, dtype=np.float64
            )
            yield _encode_deltas(rows["piece"].to_numpy()[group_starts], tokens, deltas)

    schema = "piece long, tokens long, change binary"
    deltas_df = (
        shards_df.mapInArrow(train_partition, schema)
        .repartition("piece")
        .sortWithinPartitions("piece", "tokens")
    )
    totals = deltas_df.mapInArrow(sum_deltas, schema).toArrow()
    broadcast_model.destroy()
    if not len(totals):
        return model
    chunks = _to_parameter_chunks(model.network)
    n_parameters = len(model.network.parameters)
    # Every task updates the tree's root, so the maximum token count per chunk is the total across all tasks.
    chunks[totals["piece"].to_numpy()] += (
        _decode_deltas(totals) / totals["tokens"].to_numpy().max()
    )
    parameters, squared_grads = chunks.ravel()[: 2 * n_parameters].reshape(
        2, n_parameters
    )
    return replace(
        model,
        network=replace(model.network, parameters=parameters, squares=squared_grads),
    )


def _to_parameter_chunks(network: AttentionNetwork) -> np.ndarray:
    padding = np.zeros(-2 * len(network.parameters) % _PARAMETER_CHUNK_SIZE, np.float32)
    return np.concatenate([network.parameters, network.squares, padding]).reshape(
        -1, _PARAMETER_CHUNK_SIZE
    )


def _encode_deltas(
    chunk_ids: np.ndarray, tokens: np.ndarray, deltas: np.ndarray
) -> pa.RecordBatch:
    packed_deltas = RaggedArray.of_lengths(
        deltas.astype(np.float32).ravel(),
        np.full(len(chunk_ids), _PARAMETER_CHUNK_SIZE),
    ).to_bytes()
    return pa.record_batch(
        {"piece": chunk_ids, "tokens": tokens, "change": packed_deltas}
    )


def _decode_deltas(rows: pa.Table) -> np.ndarray:
    return RaggedArray.from_bytes(rows["change"], np.float32).values.reshape(
        -1, _PARAMETER_CHUNK_SIZE
    )


def _iter_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from iter_text_chunks(batch["ids"])
