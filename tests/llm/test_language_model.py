import math
import random
import sys
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import language_model, unigram
from tallyworks.llm.arrays import RaggedArray
from tallyworks.llm.attention import Architecture
from tallyworks.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key
from tallyworks.llm.language_model import (
    EncodedCorpus,
    LanguageModel,
    fit_language_model,
    score_texts,
)
from tallyworks.llm.queries import language_model_scores
from tallyworks.llm.unigram import unigram_scores
from tallyworks.operators.sizing import count_partitions
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_DOCUMENTS
from tests.support.compare import assert_rows


@pytest.fixture
def random_model():
    """Return a double-precision model over 31 subwords, with weights large enough for context to matter."""
    rng = np.random.default_rng(0)
    architecture = Architecture(symbols=20, width=4, hidden=8, branches=4)
    model = LanguageModel.untrained(rng.integers(0, 100, 31), architecture)
    return replace(
        model,
        network=replace(
            model.network, parameters=rng.normal(0, 0.7, len(model.network.parameters))
        ),
    )


def to_ragged_ids(*texts):
    return RaggedArray.of_lengths(np.concatenate(texts), [len(text) for text in texts])


def test_gradient_matches_finite_differences(random_model):
    network = random_model.network
    rng = np.random.default_rng(1)
    windows = random_model.windows(
        to_ragged_ids(rng.integers(0, 30, 45), [3], rng.integers(0, 30, 16))
    )

    def loss(delta):
        return (
            -replace(network, parameters=network.parameters + delta)
            .log_probabilities(windows)
            .mean()
        )

    expected = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.parameters))
    ]
    gradient, nodes = network.gradient(windows)
    assert nodes.tolist() == list(range(len(network.tree.shares)))
    assert gradient == pytest.approx(expected, abs=1e-7)


def test_batched_scores_match_per_token_reference(random_model):
    texts = [
        np.random.default_rng(length).integers(0, 31, length)
        for length in (1, 8, 9, 16, 2_500, 43)
    ]
    expected = [plain.attention_score(random_model, text) for text in texts]
    assert random_model.log10_probabilities(to_ragged_ids(*texts)) == pytest.approx(
        expected, rel=1e-4
    )


def test_context_changes_odds_between_any_two_subwords(random_model):
    contexts = ([1, 2, 3], [4, 5, 3])
    first, second = (
        random_model.log10_probabilities(
            to_ragged_ids(*([*context, i] for i in range(31)))
        )
        for context in contexts
    )
    assert np.diff(np.sort(first - second)).min() > 1e-6


def test_untrained_model_predicts_smoothed_frequencies():
    counts = np.append(10**9 // np.arange(1, 900) ** 3, np.zeros(4_000, int))
    scores = LanguageModel.untrained(counts, Architecture()).log10_probabilities(
        to_ragged_ids(*np.c_[: len(counts)])
    )
    assert scores == pytest.approx(
        np.log10((counts + 1) / (counts + 1).sum()), abs=1e-4
    )


def test_attention_is_causal_and_limited_to_window_and_document(random_model):
    def score_tokens(*texts):
        return random_model.network.log_probabilities(
            random_model.windows(to_ragged_ids(*texts))
        )

    stride = random_model.network.architecture.stride
    text = np.random.default_rng(1).integers(0, 15, 5 * stride + 3)
    changed, pos = text.copy(), stride + 4
    changed[pos] = np.flatnonzero(
        random_model.symbol != random_model.symbol[text[pos]]
    )[0]

    assert np.flatnonzero(score_tokens(text) != score_tokens(changed))[
        [0, -1]
    ].tolist() == [pos, 3 * stride - 1]
    assert score_tokens(changed, text)[len(text) :] == pytest.approx(score_tokens(text))


def test_next_token_probabilities_sum_to_one(random_model):
    prefix = list(range(20))
    scores = random_model.log10_probabilities(
        to_ragged_ids(prefix, *([*prefix, token] for token in range(31)))
    )
    assert (10 ** (scores[1:] - scores[0])).sum() == pytest.approx(1)


def test_probabilities_sum_to_one_with_large_weights(random_model):
    network = replace(
        random_model.network,
        parameters=(20 * random_model.network.parameters).astype(np.float32),
    )
    log_probs = network.log_probabilities(
        random_model.windows(
            to_ragged_ids(*([*range(20), token] for token in range(31)))
        )
    )
    assert np.isfinite(log_probs).all()
    assert np.exp(log_probs[20::21]).sum() == pytest.approx(1, rel=1e-4)


@pytest.mark.parametrize("subwords", [3, 400])
def test_odd_layer_sizes_match_per_token_reference(subwords):
    rng = np.random.default_rng(0)
    architecture = Architecture(20, width=3, heads=3, hidden=5, stride=7, branches=3)
    model = LanguageModel.untrained(rng.integers(0, 100, subwords), architecture)
    model = replace(
        model,
        network=replace(
            model.network, parameters=rng.normal(0, 0.7, len(model.network.parameters))
        ),
    )
    texts = [rng.integers(0, subwords, length) for length in (1, 200, 14)]
    expected = [plain.attention_score(model, text) for text in texts]
    assert model.log10_probabilities(to_ragged_ids(*texts * 200)) == pytest.approx(
        expected * 200
    )


def test_python_lines_executed_per_step_do_not_scale_with_rare_subwords():
    model = LanguageModel.untrained(np.zeros(30_000, int), Architecture())

    def count_executed_lines(text):
        windows = model.windows(to_ragged_ids(text))
        events = []
        previous_trace = sys.gettrace()

        def record_event(frame, event, _):
            events.append(event)
            return record_event

        sys.settrace(record_event)
        try:
            model.network.trained(windows.batches(), 0.1)[0].log_probabilities(windows)
        finally:
            sys.settrace(previous_trace)
        return events.count("line")

    count_executed_lines([7])
    assert count_executed_lines(np.arange(2_048) * 14) < 2 * count_executed_lines(
        [7] * 2_048
    )


def test_training_learns_word_order_regardless_of_partitioning(documents, encoder):
    rng = random.Random(0)
    # The word after "and" can only be predicted from the word before "and", which requires attention.
    phrases = [
        "salt and pepper",
        "black and white",
        "cats and dogs",
        "bread and butter",
    ]
    docs_df = documents(
        (doc_id, " ".join(rng.choices(phrases, k=300))) for doc_id in range(400)
    )
    eval_df = documents(
        [
            (1, "salt and pepper cats and dogs " * 20),
            (2, "salt and dogs cats and pepper " * 20),
        ]
    )

    corpora = (
        EncodedCorpus.of(df, encoder) for df in (docs_df, docs_df.repartition(3))
    )
    model, repartitioned_model = (
        fit_language_model(corpus, tokens_per_shard=150_000) for corpus in corpora
    )
    original, swapped = sorted(
        score_texts(EncodedCorpus.of(eval_df, encoder), model).collect()
    )

    assert original.score > swapped.score + 30
    assert model.network.parameters == pytest.approx(
        repartitioned_model.network.parameters, abs=1e-5
    )


def test_many_shards_train_in_two_phases_within_max_tasks_and_cover_all_documents(
    documents, encoder, monkeypatch
):
    corpus = EncodedCorpus.of(
        documents((i, "some words " * 5) for i in range(600)), encoder
    )
    phases = []
    monkeypatch.setattr(
        language_model,
        "_train_phase",
        lambda model, shards_df, _: phases.append(shards_df) or model,
    )
    fit_language_model(corpus, tokens_per_shard=100, max_tasks=5)

    assert [count_partitions(shards_df) for shards_df in phases] == [1, 5]
    assert sorted(
        row.key_id for shards_df in phases for row in shards_df.collect()
    ) == list(range(600))


def test_train_phase_averages_replicas_weighted_by_token_count(spark):
    initial_model = LanguageModel.untrained(np.arange(200), Architecture())
    shards_df = spark.range(3, numPartitions=3).selectExpr(
        "binary(repeat(char(40 * id + 1), 100 * int(id + 1))) AS ids"
    )
    texts = [[40 * task + 1] * 100 * (task + 1) for task in range(3)]
    replicas = [
        initial_model.network.trained(
            initial_model.windows(to_ragged_ids(text)).batches(), 0.1
        )[0]
        for text in texts
    ]

    averaged = language_model._train_phase(initial_model, shards_df, 0.1).network
    for name in ("parameters", "squares"):
        expected = np.average(
            [getattr(replica, name) for replica in replicas], axis=0, weights=[1, 2, 3]
        )
        np.testing.assert_allclose(getattr(averaged, name), expected, atol=1e-5)


def test_trains_on_and_scores_edge_case_rows_without_truncation(odd_documents, encoder):
    corpus = EncodedCorpus.of(odd_documents, encoder)
    scores = score_texts(
        corpus, fit_language_model(corpus, tokens_per_shard=200_000)
    ).collect()
    lengths = encoder.encode(
        pa.array([text or "" for _, text in EDGE_CASE_DOCUMENTS]), corpus.end_id
    ).lengths

    assert sorted(row.n_subwords for row in scores) == sorted(lengths)
    assert all(-math.inf < row.score < 0 for row in scores)


@pytest.mark.parametrize("frequent_words", [0, 50, 10**6])
def test_unigram_scores_of_edge_case_rows_are_independent_of_broadcast_size(
    odd_documents, frequent_words
):
    scores_df = unigram_scores(
        odd_documents, odd_documents.filter("doc_id BETWEEN 0 AND 8"), frequent_words
    )
    train_texts = [text for doc_id, text in EDGE_CASE_DOCUMENTS if doc_id in range(9)]
    expected = plain.unigram_scores(
        [text for _, text in EDGE_CASE_DOCUMENTS], train_texts
    )
    assert_rows(
        odd_documents.select(*document_key())
        .join(scores_df, DOCUMENT_KEY_COLUMNS)
        .drop(*DOCUMENT_KEY_COLUMNS),
        expected,
    )


def test_hash_collisions_do_not_merge_rare_word_counts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda col, *_: F.length(col).cast("long"))
    words_df = spark.sql("VALUES (1L, 'cat'), (2L, 'dog'), (3L, 'owl')").toDF(
        "row", "word"
    )
    counts_df = spark.sql("VALUES ('cat', 4L), ('dog', 5L)").toDF("word", "n")
    assert_rows(
        unigram._with_counts(words_df, counts_df).select("row", "n"), [(1, 4), (2, 5)]
    )


def test_empty_training_set_gives_near_uniform_distribution(
    odd_documents, no_documents, encoder
):
    empty_corpus = EncodedCorpus.of(no_documents, encoder)
    model = fit_language_model(empty_corpus)
    scores = score_texts(EncodedCorpus.of(odd_documents, encoder), model).collect()

    uniform = [-math.log10(encoder.vocabulary_size + 1)] * len(EDGE_CASE_DOCUMENTS)
    assert [row.score / row.n_subwords for row in scores] == pytest.approx(
        uniform, abs=0.05
    )
    assert score_texts(empty_corpus, model).isEmpty()
    assert {
        row[3:] for row in unigram_scores(odd_documents, no_documents).collect()
    } == {(0, 0, 0.0)}


def test_sample_corpus_matches_unigram_reference_and_beats_bigram_baseline(
    spark, sample, sample_documents, encoder
):
    scores = sorted(language_model_scores(spark, sample).collect())
    train_texts = [
        text for doc_id, text in sample_documents if not plain.in_fold(doc_id, 7, 2)
    ]
    expected = plain.unigram_scores([text for _, text in sample_documents], train_texts)

    assert [row[:2] for row in scores] == [
        (i, plain.in_fold(i, 7, 2)) for i, _ in sample_documents
    ]
    assert np.array([row[2:6] for row in scores]) == pytest.approx(
        np.array(expected), rel=1e-9
    )
    assert np.median([row.perplexity for row in scores if row.held_out]) < 200

    ids = encoder.encode(
        pa.array([text or "" for _, text in sample_documents]), encoder.vocabulary_size
    )
    train_ids, eval_ids = (
        [ids[i].tolist() for i, row in enumerate(scores) if row.held_out == held_out]
        for held_out in (False, True)
    )
    assert sum(row.score for row in scores if row.held_out) > plain.bigram_score(
        eval_ids, train_ids, encoder.vocabulary_size
    )
