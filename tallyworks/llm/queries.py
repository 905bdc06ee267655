"""Queries that apply each operator to the full ``documents`` or ``pages`` table of a source directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.archive_reader import page_manifest, read_index, read_records
from tallyworks.llm.archive_writer import write_archives
from tallyworks.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    in_fold,
    read_corpus_stream,
    read_corpus_table,
)
from tallyworks.llm.decontamination import find_leaks
from tallyworks.llm.exact_duplicates import DigestIndex
from tallyworks.llm.filter_audit import audit_filters
from tallyworks.llm.language_model import EncodedCorpus, fit_language_model, score_texts
from tallyworks.llm.line_templates import drop_template_lines
from tallyworks.llm.mixing import mix_sources
from tallyworks.llm.near_duplicates import find_near_duplicates
from tallyworks.llm.pii import find_pii, fit_pii_model
from tallyworks.llm.pii_examples import generate_synthetic_examples
from tallyworks.llm.quality import MIN_QUALITY, fit_quality_model, quality_score
from tallyworks.llm.similarity import Similarity
from tallyworks.llm.subwords import SubwordEncoder
from tallyworks.llm.token_shards import token_manifest, write_token_shards
from tallyworks.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyworks.llm.unigram import unigram_scores
from tallyworks.workspace import resolve_output_location

END_OF_DOCUMENT = 2
MIN_TOXICITY = 0.3


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Count and hash each document's rule-confirmed PII spans, and list all its spans as ``kind:start:end``."""
    pii_df = find_pii(
        read_corpus_table(spark, source),
        fit_pii_model(generate_synthetic_examples(spark)),
    )
    pii_df = pii_df.select(
        "doc_id", "spans", F.filter("spans", lambda span: span.certain).alias("certain")
    )
    count_columns = [
        F.expr(
            f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    ]
    digest = F.sha2(_format_spans("certain"), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *count_columns, digest, _format_spans("spans").alias("spans")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality. One fifth of the ids are held out of training for evaluation."""
    docs = read_corpus_table(spark, source)
    is_held_out = in_fold(5, 0)
    model = fit_quality_model(
        docs, read_corpus_table(spark, source, "labels").filter(~is_held_out)
    )
    scores_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scores_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of at least 80% on four-word shingles, keeping the smallest id."""
    return find_near_duplicates(
        read_corpus_table(spark, source), Similarity(shingle_words=4)
    )


def texts_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the lines whose template occurs in five or more documents."""
    return drop_template_lines(read_corpus_table(spark, source))


def token_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write all documents as token ids to ORC files, then read back a manifest of their positions and checksums."""
    location = resolve_output_location(spark, output)
    write_token_shards(
        read_corpus_table(spark, source),
        location,
        SubwordEncoder(vocabulary),
        END_OF_DOCUMENT,
    )
    return token_manifest(spark, location)


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Report benchmark contamination per document: a flag, the leaked items and their maximum overlap."""
    leaks_df = find_leaks(
        read_corpus_table(spark, source), read_corpus_table(spark, source, "benchmark")
    )
    return leaks_df.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(cast(leaks.item_id AS array<string>), ',') AS items",
        "coalesce(array_max(leaks.question_overlap), 0D) AS question_overlap",
        "coalesce(array_max(leaks.answer_overlap), 0D) AS answer_overlap",
    )


def language_model_scores(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Score each document with the attention model and a unigram baseline. One seventh of the ids are held out."""
    docs = read_corpus_table(spark, source)
    is_held_out = in_fold(7, 2)
    baseline_df = unigram_scores(docs, docs.filter(~is_held_out))
    corpus = EncodedCorpus.of(docs, SubwordEncoder(vocabulary))
    scores_df = score_texts(
        corpus, fit_language_model(corpus.where(~is_held_out))
    ).join(baseline_df, DOCUMENT_KEY_COLUMNS)
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_subwords")).alias("perplexity")
    baseline_columns = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        *baseline_columns,
        "score",
        "n_subwords",
        perplexity,
    )


def source_mixture(
    spark: SparkSession, source: str, weights: Mapping[str | None, float] | None = None
) -> DataFrame:
    """Return the shuffled source mixture, with one row per document copy.

    By default, each source is weighted by the square root of its size.
    """
    mixture_df = mix_sources(
        read_corpus_table(spark, source).select("doc_id", "source", "text"), weights
    )
    return mixture_df.select("document.*", *mixture_df.columns[1:])


def exact_duplicate_groups(
    spark: SparkSession, source: str, index: str | None = None, batches: int = 2
) -> DataFrame:
    """Add the documents to the digest index at ``index`` (a new one by default) and flag those deduplication keeps.

    They are processed in ``batches`` id ranges, each committed before the next is checked against the index.
    """
    return DigestIndex(spark, resolve_output_location(spark, index)).deduplicate(
        read_corpus_table(spark, source), batches
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity and list its three nearest examples. One quarter of the ids are held out."""
    docs = read_corpus_table(spark, source)
    is_held_out = in_fold(4, 2)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, source, "labels").filter(~is_held_out)
    )
    evidence_sql = "transform(slice(evidence, 1, 3), e -> format_string('%d:%d:%.3f', e.doc_id, e.label, e.similarity))"
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_TOXICITY).cast("int").alias("predicted"),
        F.array_join(F.expr(evidence_sql), ",").alias("evidence"),
    )


def filter_interactions(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Count, per source, what each of the five filters removes under each of their 120 orderings.

    Files are streamed in about ``batches`` micro-batches. A later run with the same ``output`` reads only new files.
    """
    return audit_filters(
        read_corpus_stream(spark, source, batches),
        read_corpus_table(spark, source, "labels"),
        output,
    )


def web_archive_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WACZ archives, with revisit records for duplicate payloads, then read back a manifest."""
    archives = write_archives(
        read_corpus_table(spark, source, "pages"),
        resolve_output_location(spark, output),
    )
    return page_manifest(read_records(read_index(archives)))


def _format_spans(spans_col: str) -> Column:
    return F.array_join(
        F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
