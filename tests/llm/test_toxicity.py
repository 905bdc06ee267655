import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import neighbours
from tallyworks.llm.arrays import RaggedArray
from tallyworks.llm.neighbours import CosineIndex
from tallyworks.llm.queries import toxicity_scores
from tallyworks.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyworks.llm.words import Words
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_DOCUMENTS, VERY_LONG_TEXT, generate_text

# Synthetic placeholders for abusive terms.
TOXIC_WORDS = ["grzxw", "hjqqy", "wzzgh"]


def sparse_unit_vectors(rng, n):
    vectors = rng.integers(1, 4, (n, 40)) * (
        rng.random((n, 40)) < 0.6 / np.arange(1, 41)
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def to_sparse_format(vectors):
    return (
        RaggedArray.of_lengths(vectors.nonzero()[1], (vectors > 0).sum(axis=1)),
        vectors[vectors > 0],
    )


@pytest.mark.parametrize("k", [1, 15])
def test_cosine_index_matches_exact_knn_including_ties(k, monkeypatch):
    monkeypatch.setattr(neighbours, "EXAMPLES_PER_BLOCK", 128)
    rng = np.random.default_rng(0)
    examples = sparse_unit_vectors(rng, 1_500)
    queries = sparse_unit_vectors(rng, 300)
    cosines = (queries @ examples.T).round(10)
    nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
    expected = np.take_along_axis(cosines, nearest, axis=1)

    indices, similarities = CosineIndex(*to_sparse_format(examples), 40).nearest(
        *to_sparse_format(queries), k
    )

    assert similarities == pytest.approx(expected)
    assert np.array_equal(indices, np.where(expected > 0, nearest, -1))


@pytest.fixture
def labelled(documents, frame):
    texts = [
        (
            f"{generate_text(i, 40)} {TOXIC_WORDS[i % 3]}, {TOXIC_WORDS[i % 2]}"
            if i % 4 == 0
            else generate_text(i, 40)
        )
        for i in range(160)
    ]
    labels = [(100 + i, int(i % 4 == 0)) for i in range(160)] + [
        (None, 1),
        (100, None),
        (101, 0),
    ]
    return documents(enumerate(texts, 100)), frame("doc_id long, toxic int", labels)


def test_detects_toxic_words_at_end_of_long_text_with_evidence(labelled, documents):
    docs = documents(
        [
            (1, f"{VERY_LONG_TEXT} {TOXIC_WORDS[0].upper()}!! {TOXIC_WORDS[1]}"),
            (2, generate_text("kind", 50)),
        ]
    )
    toxic_row, benign_row = sorted(
        score_toxicity(docs, fit_toxicity_model(*labelled)).collect()
    )
    assert benign_row.score < 0.1 < 0.5 < toxic_row.score
    assert {
        (example.doc_id % 4, example.label) for example in toxic_row.evidence[:5]
    } == {(0, 1)}


def test_scores_and_evidence_match_dense_tfidf_reference(
    spark, sample, sample_documents
):
    def count_terms(text):
        words = [word.encode() for word in re.findall(r"[^\W_]+", text.lower())]
        return Counter(
            [*words, *(word[:n] for word in words for n in (4, 5, 6) if len(word) > n)]
        )

    docs, labels = (
        spark.read.parquet(f"{sample}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_toxicity_model(docs, labels)
    term_counts = {doc_id: count_terms(text) for doc_id, text in sample_documents}
    example_ids = model.examples.doc_ids.tolist()
    terms = sorted({term for doc_id in example_ids for term in term_counts[doc_id]})
    term_ids = model.vocabulary.positions(
        Words.between_spaces(pa.array(terms).view(pa.string())).hashes().values
    )
    boosts = (model.term_weights / model.idf)[term_ids]
    doc_freqs = Counter(t for counts in term_counts.values() for t in counts)
    weights = boosts * [
        1 + math.log((1 + len(term_counts)) / (1 + doc_freqs[term])) for term in terms
    ]
    assert sorted(term_ids) == list(range(len(model.idf))) and boosts.min() >= 1

    def vectorize(doc_id):
        term_freqs = np.array([term_counts[doc_id].get(term, 0) for term in terms])
        return weights * (term_freqs > 0) * (1 + np.log(term_freqs.clip(1)))

    examples = np.array(
        [
            vector / (np.linalg.norm(vector) or 1)
            for vector in map(vectorize, example_ids)
        ]
    )
    for doc_id, score, evidence in score_toxicity(docs, model).collect()[::8]:
        norm = np.linalg.norm(vectorize(doc_id)) or 1
        cosines = (examples @ vectorize(doc_id) / norm).round(10)
        nearest = [
            i for i in np.argsort(-cosines, kind="stable")[:15] if cosines[i] > 0
        ]
        toxic_vote_share = (
            cosines[nearest] ** 2
            @ model.examples.labels[nearest]
            / (1 + (cosines[nearest] ** 2).sum())
        )
        log_odds = np.dot(
            model.line,
            [toxic_vote_share, toxic_vote_share * math.log1p(norm**2 / 1e6), 1],
        )
        assert [example.doc_id for example in evidence] == [
            example_ids[i] for i in nearest
        ]
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    flipped_label = (
        "IF(crc32(binary(string(doc_id))) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    labels = spark.read.parquet(f"{sample}/labels.parquet")
    labels.selectExpr("doc_id", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        toxicity_scores(spark, sample).collect()
    )


def test_handles_edge_case_rows_and_empty_input(labelled, odd_documents, no_documents):
    docs, labels = labelled
    model = fit_toxicity_model(
        odd_documents.unionByName(docs, allowMissingColumns=True), labels
    )
    scores = score_toxicity(odd_documents, model).collect()
    assert [row.doc_id for row in scores] == [
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    ]
    assert all(0 < row.score < 0.3 for row in scores)
    assert score_toxicity(no_documents, model).isEmpty()


def test_untrained_model_scores_all_documents_zero(labelled, no_documents):
    docs, labels = labelled
    assert {
        row.score
        for row in score_toxicity(
            docs, fit_toxicity_model(no_documents, labels)
        ).collect()
    } == {0}


def test_held_out_f1_score_and_calibration(spark, data_dir):
    source = str(data_dir / "sf0.1")
    scores = toxicity_scores(spark, source).collect()
    assert all(row.held_out == plain.in_fold(row.doc_id, 4, 2) for row in scores)
    assert plain.held_out_f1(scores, source, "toxic") > 0.9
    assert np.mean([row.evidence != "" for row in scores]) > 0.99
    assert np.mean([row.score for row in scores]) == pytest.approx(
        np.mean([row.predicted for row in scores]), abs=0.02
    )
