import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import mixing
from tallyworks.llm.mixing import mix_sources, poisson_table
from tallyworks.llm.queries import source_mixture
from tests.support.plans import largest_partition_share


@pytest.fixture
def docs(spark):
    source_expr = "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' WHEN id < 19998 THEN NULL ELSE 'rare' END"
    return spark.range(20_000).selectExpr(
        "id AS doc_id",
        "IF(id < 16000, 'x', 'xxxx') AS text",
        f"{source_expr} AS source",
    )


def sum_by_source(mixed_df, value_expr="1"):
    return dict(
        mixed_df.groupBy("document.source").agg(F.expr(f"sum({value_expr})")).collect()
    )


@pytest.mark.parametrize("rate", [1e-9, 0.4, 7.0, 5_000.0])
def test_poisson_table_matches_analytic_cdf(rate):
    min_count, cdf = poisson_table(rate)
    pmf = [
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        for k in range(min_count + len(cdf))
    ]
    assert cdf == pytest.approx(np.cumsum(pmf)[min_count:], abs=1e-9)


def test_samples_sources_by_weight_and_drops_unlisted_sources(docs):
    mixed_df = mix_sources(
        docs, {"web": 1, None: 2, "rare": 1, "absent": 5}, total=40_000
    )
    assert sum_by_source(mixed_df) == pytest.approx(
        {"web": 10_000, None: 20_000, "rare": 10_000}, rel=0.04
    )
    rare_rows = mixed_df.filter("document.doc_id = 19999").collect()
    assert sorted(row.copy for row in rare_rows) == list(range(rare_rows[0].n_copies))


def test_weights_can_apply_to_character_counts(docs):
    mixed_df = mix_sources(docs, {"web": 1, "books": 1}, size=F.length("text"))
    assert sum_by_source(mixed_df, "length(document.text)") == pytest.approx(
        {"web": 16_000, "books": 16_000}, rel=0.05
    )


def test_copies_are_poisson_distributed_and_evenly_shuffled(docs, as_if_large):
    mixed_df = mix_sources(docs, {"web": 1}, total=32_000)
    doc_ids = [doc_id for (doc_id,) in mixed_df.select("document.doc_id").collect()]
    empirical_pmf = np.bincount(np.bincount(doc_ids, minlength=16_000))[:6] / 16_000
    assert empirical_pmf == pytest.approx(
        [math.exp(-2) * 2**k / math.factorial(k) for k in range(6)], abs=0.012
    )
    assert abs(np.corrcoef(doc_ids, np.arange(len(doc_ids)))[0, 1]) < 0.03
    assert largest_partition_share(mixed_df) < 0.35


def test_mixture_depends_on_seed_but_not_partitioning_or_join_strategy(
    docs, monkeypatch
):
    baseline = mix_sources(docs).collect()
    assert baseline != mix_sources(docs, seed=1).collect()
    monkeypatch.setattr(mixing, "_BROADCAST_SOURCES", 0)
    assert [row[:3] for row in baseline] == [
        row[:3] for row in mix_sources(docs.repartition(7)).collect()
    ]


def test_edge_case_rows_are_unchanged_and_duplicate_rows_count_twice(
    odd_documents, no_documents
):
    mixed_rows = mix_sources(odd_documents, exponent=1, total=200).collect()
    input_counts = Counter(odd_documents.collect())
    assert Counter(row.document for row in mixed_rows) == {
        row.document: row.n_copies * input_counts[row.document] for row in mixed_rows
    }
    assert {row.document for row in mixed_rows} == set(input_counts)
    assert mix_sources(no_documents).isEmpty()
    assert mix_sources(odd_documents, {}).isEmpty()


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"web": -1})


def test_preserves_sample_corpus_size_and_texts(spark, sample, sample_documents):
    mixed_rows = source_mixture(spark, sample).collect()
    assert len(mixed_rows) == pytest.approx(len(sample_documents), rel=0.1)
    assert {(row.doc_id, row.text) for row in mixed_rows} <= set(sample_documents)


def test_sample_copy_counts_match_poisson_quantile_of_document_hash(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet").selectExpr(
        "doc_id", "source", "xxhash64(0, doc_id, text)"
    )
    docs, expected = docs.collect(), Counter()
    n_docs = Counter(source for _, source, _ in docs)
    for doc_id, source, doc_hash in docs:
        rate = (
            len(docs) / math.sqrt(n_docs[source]) / sum(map(math.sqrt, n_docs.values()))
        )
        cdf = np.cumsum(
            [math.exp(-rate) * rate**k / math.factorial(k) for k in range(60)]
        )
        expected[doc_id] = int((cdf <= doc_hash % 2**64 / 2**64).sum())

    mixed_rows = source_mixture(spark, sample).select("doc_id", "shuffle_key").collect()

    assert (
        Counter(row.doc_id for row in mixed_rows) == expected
        and max(expected.values()) > 2
    )
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
