import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworks.llm.boosting import fit_boosted_trees
from tallyworks.llm.calibration import best_threshold, platt_scaling, sigmoid
from tallyworks.llm.corpus import in_fold, sample_labelled_documents, read_corpus_table
from tallyworks.llm.quality import (
    document_statistics,
    drop_low_quality,
    fit_quality_model,
    quality_score,
)
from tallyworks.llm.queries import quality_scores
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_DOCUMENTS, generate_text
from tests.support.compare import assert_rows


def test_boosted_trees_learn_feature_interaction_and_match_sql_scores(frame):
    features = np.random.default_rng(0).normal(size=(2_500, 3))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > -0.5)
    model = fit_boosted_trees(features[500:], labels[500:].astype(int))
    log_odds = model.log_odds(features[:500])
    sql_scores = frame(
        "a double, b double, c double", map(tuple, features[:500])
    ).selectExpr(model.log_odds_sql("abc"))

    assert np.mean((log_odds > 0) == labels[:500]) > 0.97
    assert [value for (value,) in sql_scores.collect()] == pytest.approx(log_odds)


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    assert platt_scaling(
        scores, rng.random(20_000) < sigmoid(3 * scores - 1)
    ) == pytest.approx((3, -1), abs=0.1)


def test_threshold_decreases_as_false_negative_cost_increases():
    probabilities = np.array([0.1, 0.2, 0.3, 0.4, 0.8, 0.9])
    labels = np.array([0, 1, 0, 0, 1, 1])
    assert [
        best_threshold(probabilities, labels, weight) for weight in (1, 3)
    ] == pytest.approx([0.6, 0.15])


def test_held_out_f1_score(spark, sample, sample_documents):
    scores = quality_scores(spark, sample).collect()
    assert sorted(row[:2] for row in scores) == [
        (i, plain.in_fold(i, 5, 0)) for i, _ in sample_documents
    ]
    assert plain.held_out_f1(scores, sample, "quality") > 0.98


def test_document_statistics_match_reference():
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS] + [
        "BUY NOW!! " * 9,
        "a, b; c:\n\n12.5% (x)\tsupercalifragilistic",
    ]
    statistics = document_statistics(pa.array(texts))
    for row, text in enumerate(texts):
        assert {
            name: values[row] for name, values in statistics.items()
        } == plain.document_statistics(text)


def test_scores_match_reference_tree_traversal_and_ignore_held_out_labels(
    spark, sample, sample_documents, tmp_path
):
    docs = read_corpus_table(spark, sample)
    labels = read_corpus_table(spark, sample, "labels")
    model = fit_quality_model(docs, labels.filter(~in_fold(5, 0)))
    flipped_label = F.when(in_fold(5, 0), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    doc_features = [
        (i, list(plain.document_statistics(text).values()))
        for i, text in sample_documents
    ]
    expected = [
        (i, float(sigmoid(plain.tree_log_odds(model, features))))
        for i, features in doc_features
    ]
    assert_rows(
        quality_scores(spark, str(tmp_path)).select("doc_id", "score"), expected
    )


def test_drops_low_quality_rows_and_preserves_columns(documents, frame):
    docs = documents(
        (i, generate_text(i, 80) if i % 3 else "BUY NOW!! " * (20 + i))
        for i in range(90)
    )
    docs = docs.withColumn("score", F.lit("mine"))
    model = fit_quality_model(
        docs,
        frame("doc_id long, quality int", [(i, int(i % 3 > 0)) for i in range(45)]),
    )
    assert_rows(drop_low_quality(docs, model), docs.filter("doc_id % 3 > 0").collect())


def test_edge_case_rows_and_labels_produce_valid_probabilities(odd_documents, frame):
    labels = frame(
        "doc_id long, quality int",
        [(0, 0), (1, 0), (6, 1), (6, 0), (7, 1), (8, None), (None, 1), (99, 0)],
    )
    rows = odd_documents.select(
        "text", quality_score(fit_quality_model(odd_documents, labels))
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 < score < 1 for _, score in rows)
    assert len({score for text, score in rows if not text}) == 1


def test_untrained_model_keeps_all_rows(odd_documents, no_documents, frame):
    model = fit_quality_model(no_documents, frame("doc_id long, quality int", [(1, 0)]))
    assert_rows(drop_low_quality(odd_documents, model), odd_documents.collect())
    assert drop_low_quality(no_documents, model).isEmpty()


def test_labelled_sample_is_capped_and_drawn_from_existing_documents(spark, documents):
    labels = spark.range(1_000).selectExpr("id AS doc_id", "1 AS quality")
    assert (
        sample_labelled_documents(
            documents((i, "x") for i in range(20)), labels, "quality", 15
        ).count()
        == 15
    )
