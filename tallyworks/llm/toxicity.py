"""Score toxicity from the k nearest labelled examples by TF-IDF cosine similarity.

Each example is indexed by all of its terms: words, plus short byte prefixes that approximate stems. A few words can
make a long text toxic, so plain TF-IDF would match on topic instead of toxicity. Each term's IDF is therefore
multiplied by a weight of at least 1, which increases with the evidence that the term is associated with the label.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.arrays import HashLookup, RaggedArray
from tallyworks.llm.calibration import log_loss, platt_scaling, sigmoid
from tallyworks.llm.corpus import sample_labelled_documents, stored
from tallyworks.llm.neighbours import CosineIndex
from tallyworks.llm.tasks import (
    BATCH_BYTES,
    map_texts,
    to_struct_array,
    iter_text_chunks,
)
from tallyworks.llm.words import Words, ngrams
from tallyworks.session import broadcast_with_code

STEM_BYTES = (4, 5, 6)
_FOLDS = 5
# Candidate factors by which an informative term multiplies the odds of toxicity. Selected by cross-validation.
_ODDS_RATIOS = (16, 64)
# Weight of a term that is informative with probability 1. Lets one such word outweigh the rest of a very long text.
_INFORMATIVE_TERM_WEIGHT = 1_000
# Weight of a non-toxic pseudo-neighbour, so that a few distant examples produce only a weak vote.
_VOTE_SMOOTHING = 1.0
_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, similarity: double, label: int>>"
)


@dataclass(frozen=True)
class Examples:
    """Labelled documents sorted by id, stored as vocabulary indices (``terms``) and term frequencies (``counts``)."""

    doc_ids: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    terms: RaggedArray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> Examples:
        rows = np.flatnonzero(mask)
        counts = self.terms.with_values(self.counts).take(rows).values
        return Examples(
            self.doc_ids[rows],
            self.labels[rows],
            self.folds[rows],
            self.terms.take(rows),
            counts,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier holding the examples, their vocabulary, corpus IDF and calibration coefficients (``line``).

    The index is several times larger than the examples, so each process builds it lazily.
    """

    vocabulary: HashLookup
    idf: np.ndarray
    examples: Examples
    neighbours: int
    odds_ratio: float = _ODDS_RATIOS[0]
    line: tuple[float, ...] = (0.0, 0.0, -np.inf)

    @cached_property
    def term_weights(self) -> np.ndarray:
        return self.idf * _INFORMATIVE_TERM_WEIGHT ** _informative_term_posteriors(
            self.examples, len(self.idf), self.odds_ratio
        )

    @cached_property
    def index(self) -> CosineIndex:
        weights, _ = _normalized_tfidf(
            self.examples.terms, self.examples.counts, self.term_weights
        )
        return CosineIndex(self.examples.terms, weights, len(self.idf))

    def poll(
        self, terms: RaggedArray, counts: np.ndarray
    ) -> tuple[np.ndarray, RaggedArray, np.ndarray]:
        """Return each text's vote features, nearest neighbours and their cosine similarities.

        The features are the toxic fraction of the neighbours, weighted by squared cosine, and that fraction times
        log1p of the squared vector norm, measured in informative terms. The second is needed because cosine
        similarity cannot distinguish one isolated toxic term from many.
        """
        weights, norms = _normalized_tfidf(terms, counts, self.term_weights)
        indices, cosines = self.index.nearest(terms, weights, self.neighbours)
        found = indices >= 0
        neighbours = RaggedArray.of_lengths(indices[found], found.sum(axis=1))
        cosines = cosines[found]
        toxic_share = neighbours.with_values(
            cosines**2 * self.examples.labels[neighbours.values]
        ).reduce()
        toxic_share /= neighbours.with_values(cosines**2).reduce() + _VOTE_SMOOTHING
        return (
            np.column_stack(
                [
                    toxic_share,
                    toxic_share * np.log1p((norms / _INFORMATIVE_TERM_WEIGHT) ** 2),
                ]
            ),
            neighbours,
            cosines,
        )

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        return votes @ self.line[:-1] + self.line[-1]

    def verdicts(self, texts: pa.Array) -> pa.Array:
        votes, neighbours, cosines = self.poll(
            *_count_known_terms(texts, self.vocabulary)
        )
        doc_ids = self.examples.doc_ids[neighbours.values]
        labels = self.examples.labels[neighbours.values]
        evidence = to_struct_array(doc_id=doc_ids, similarity=cosines, label=labels)
        evidence_lists = pa.ListArray.from_arrays(
            pa.array(neighbours.offsets, pa.int32()), evidence
        )
        return to_struct_array(
            score=sigmoid(self.log_odds(votes)), evidence=evidence_lists
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 4_000,
    max_example_bytes: int = 32 * 2**20,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit the model on up to ``max_examples`` untruncated labelled documents, totalling at most ``max_example_bytes``.

    Document frequencies are computed over all of ``docs``. Votes are calibrated by cross-validation, with term
    weights recomputed for each fold. Exact duplicates and most near-duplicates with the same label are deduplicated,
    so that their incidental words don't appear informative. Rows with the same id and label are also deduplicated.
    If there are no toxic examples, every text scores 0.
    """
    vocabulary, examples = _build_examples(
        sample_labelled_documents(docs, labels, label, max_examples), max_example_bytes
    )
    model = ToxicityModel(
        vocabulary,
        _inverse_document_frequencies(docs, vocabulary),
        examples,
        neighbours,
    )
    if not examples.labels.any():
        return model
    candidates = [
        (
            replace(
                model,
                odds_ratio=ratio,
                line=tuple(platt_scaling(votes, examples.labels)),
            ),
            votes,
        )
        for ratio, votes in _held_out_votes(docs.sparkSession, model).items()
    ]
    return min(
        candidates,
        key=lambda candidate: log_loss(
            candidate[0].log_odds(candidate[1]), examples.labels
        ),
    )[0]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the toxicity probability (``score``) and the nearest examples (``evidence``) for each row.

    The score depends only on the text, which is never truncated, so null and duplicate ids pass through and other
    columns are ignored. A text that shares no term with any example, such as a null or empty one, has no evidence and
    scores as if all its neighbours were non-toxic. Similarity ties go to the example with the smaller id. Empty input
    returns no rows. The model is broadcast, and the documents are not shuffled.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    prediction = map_texts(
        lambda texts: broadcast_model.value.verdicts(texts),
        _PREDICTION_SCHEMA,
        limit=BATCH_BYTES,
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _build_examples(sample: DataFrame, max_bytes: int) -> tuple[HashLookup, Examples]:
    def vectorize(texts: pa.Array) -> pa.Array:
        terms, counts = _count_terms(texts)
        return to_struct_array(
            hashes=terms.to_bytes(),
            counts=terms.with_values(counts.astype(np.int32)).to_bytes(),
        )

    sample = sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    clusters = sample.withColumn("family", map_texts(_similarity_hash, "long")).groupBy(
        "family", "label"
    )
    deduped = stored(
        clusters.agg(F.min(F.struct("doc_id", "text")).alias("first")).select(
            "first.*", "label", "family"
        )
    )
    sizes = sorted(
        deduped.selectExpr(
            "xxhash64(doc_id)", "coalesce(octet_length(text), 0)"
        ).collect()
    )
    n_within_budget = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_bytes, "right"
    )
    if n_within_budget < len(sizes):
        deduped = deduped.filter(F.xxhash64("doc_id") < sizes[n_within_budget][0])
    vectors = deduped.withColumn(
        "vector", map_texts(vectorize, "hashes binary, counts binary")
    )
    table = (
        vectors.selectExpr("doc_id", "label", f"pmod(family, {_FOLDS})", "vector.*")
        .toArrow()
        .sort_by("doc_id")
    )
    terms = RaggedArray.from_bytes(table["hashes"], np.uint64)
    vocabulary = HashLookup(np.unique(terms.values))
    term_ids = terms.with_values(
        np.searchsorted(vocabulary.hashes, terms.values).astype(np.int32)
    )
    counts = RaggedArray.from_bytes(table["counts"], np.int32).values
    return vocabulary, Examples(
        *(table[i].to_numpy() for i in range(3)), term_ids, counts
    )


def _held_out_votes(
    spark: SparkSession, model: ToxicityModel
) -> dict[float, np.ndarray]:
    """Compute every example's out-of-fold votes for each odds ratio, using one task per ratio and fold."""
    broadcast_model = broadcast_with_code(spark, model)
    trials = list(itertools.product(_ODDS_RATIOS, range(_FOLDS)))

    def run_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trial in (trial for batch in batches for trial in batch["id"].to_pylist()):
            (ratio, fold), examples = trials[trial], broadcast_model.value.examples
            test = examples.where(examples.folds == fold)
            train = examples.where(examples.folds != fold)
            votes, _, _ = replace(
                broadcast_model.value, examples=train, odds_ratio=ratio
            ).poll(test.terms, test.counts)
            yield pa.record_batch({"trial": [trial], "votes": [votes.tobytes()]})

    votes_by_ratio = {
        ratio: np.zeros((len(model.examples.folds), 2)) for ratio in _ODDS_RATIOS
    }
    results = spark.range(len(trials), numPartitions=len(trials)).mapInArrow(
        run_trials, "trial long, votes binary"
    )
    for trial, vote_bytes in results.collect():
        ratio, fold = trials[trial]
        votes_by_ratio[ratio][model.examples.folds == fold] = np.frombuffer(
            vote_bytes
        ).reshape(-1, 2)
    broadcast_model.destroy()
    return votes_by_ratio


def _informative_term_posteriors(
    examples: Examples, n_terms: int, odds_ratio: float
) -> np.ndarray:
    """Return each term's posterior probability of being informative rather than independent of the label.

    The prior is also estimated from the examples, by expectation maximisation (Efron 2008).
    """
    is_toxic = examples.labels[examples.terms.rows()]
    toxic_freqs, doc_freqs = (
        np.bincount(examples.terms.values, weights, n_terms)
        for weights in (is_toxic, None)
    )
    base_rate = toxic_freqs.sum() / max(doc_freqs.sum(), 1)
    log_likelihood_ratios = toxic_freqs * np.log(odds_ratio) - doc_freqs * np.log1p(
        base_rate * (odds_ratio - 1)
    )
    unique_log_ratios, terms_per_ratio = np.unique(
        log_likelihood_ratios, return_counts=True
    )
    prior_log_odds = -np.log1p(n_terms)
    previous_log_odds = np.inf
    while abs(prior_log_odds - previous_log_odds) > 1e-3:
        n_informative = sigmoid(prior_log_odds + unique_log_ratios) @ terms_per_ratio
        prior_log_odds, previous_log_odds = (
            np.log((n_informative + 1) / (n_terms - n_informative + 1)),
            prior_log_odds,
        )
    return sigmoid(prior_log_odds + log_likelihood_ratios)


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: HashLookup
) -> np.ndarray:
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)
    n_terms = len(vocabulary.hashes)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for texts in iter_text_chunks(batch["text"]):
                doc_freqs[:-1] += np.bincount(
                    _count_known_terms(texts, broadcast_vocab.value)[0].values,
                    minlength=n_terms,
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    counts = (
        docs.select("text")
        .mapInArrow(count_doc_freqs, "term long, holders long")
        .groupBy("term")
        .sum("holders")
        .toArrow()
    )
    broadcast_vocab.destroy()
    doc_freqs = np.bincount(counts[0].to_numpy(), counts[1].to_numpy(), n_terms + 1)
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _count_terms(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct word and stem hashes with their counts. A stem must be shorter than its word."""
    words = Words.alphanumeric(texts)
    hashes = np.column_stack(
        [words.hashes(length).values for length in (None, *STEM_BYTES)]
    )
    term_mask = words.lengths[:, None] > np.array([0, *STEM_BYTES])
    return (
        RaggedArray(hashes.ravel(), hashes.shape[1] * words.offsets)
        .keep(term_mask.ravel())
        .distinct()
    )


def _count_known_terms(
    texts: pa.Array, vocabulary: HashLookup
) -> tuple[RaggedArray, np.ndarray]:
    terms, counts = _count_terms(texts)
    term_ids = vocabulary.positions(terms.values)
    return terms.with_values(term_ids).keep(term_ids >= 0), counts[term_ids >= 0]


def _normalized_tfidf(
    terms: RaggedArray, counts: np.ndarray, term_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF weights with sublinear term frequency, and the norms before normalization."""
    weights = (1 + np.log(counts)) * term_weights[terms.values]
    norms = np.sqrt(terms.with_values(weights**2).reduce())
    return weights / norms[terms.rows()], norms


def _similarity_hash(texts: pa.Array) -> pa.Array:
    """Compute a MinHash-style signature from each text's minimum and maximum trigram hashes.

    Two texts collide with a probability of roughly their Jaccard similarity squared.
    """
    trigrams = ngrams(Words.alphanumeric(texts).hashes(), 3, whole_if_shorter=True)
    return pa.array(
        (trigrams.reduce(np.minimum) + trigrams.reduce(np.maximum)).view(np.int64)
    )
