"""Rule-based entity annotation and BIO tagging of cleaned documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions import unicode
from tallyworks.functions.numbers import null_as_zero
from tallyworks.operators.columns import with_column_evaluated_once
from tallyworks.operators.joins import find_hot_keys, lookup_join, salted_join
from tallyworks.operators.sizing import fits_broadcast, freeze
from tallyworks.session import limit_python_batches, get_shuffle_partitions
from tallyworks.workspace import materialize

# Maps each label to one regex per token. A regex starts with a space if the token must be preceded by one.
Patterns = Mapping[str, Sequence[str]]

# Exclusive end token index of the previous entity, for use inside a ``transform`` over entities with index ``i``.
_PREVIOUS_ENTITY_END = (
    "coalesce(get(entities, i - 1).first_token + get(entities, i - 1).n_tokens, 0)"
)


@dataclass(frozen=True)
class Gazetteer:
    """Lookup table of known phrases, normalized to lowercase tokens joined by spaces."""

    phrases: DataFrame

    @classmethod
    def of(cls, terms_df: DataFrame, phrase_col: str, label_col: str) -> Gazetteer:
        """Build a gazetteer, skipping rows with no label or no tokens and keeping the smallest label per phrase."""
        phrases_df = normalize_phrases(terms_df, phrase_col, label_col)
        return cls(
            freeze(
                phrases_df.groupBy("phrase", "n_tokens").agg(
                    F.min("phrase_label").alias("phrase_label")
                )
            )
        )


def normalize_phrases(
    terms_df: DataFrame, phrase_col: str, label_col: str
) -> DataFrame:
    """Return ``(phrase, n_tokens, phrase_label)``, normalized for matching, for each term with a label and tokens."""
    tokens = unicode.tokens(
        unicode.collapse_whitespace(unicode.normalize_nfc(phrase_col))
    )
    return (
        with_column_evaluated_once(terms_df.dropna(subset=[label_col]), "words", tokens)
        .filter("size(words) > 0")
        .select(_tokens_to_phrase("words"), F.size("words"), label_col)
        .toDF("phrase", "n_tokens", "phrase_label")
    )


def find_entities(
    docs_df: DataFrame, key: str, patterns: Patterns, gazetteer: Gazetteer
) -> DataFrame:
    """Replace ``clean_text`` with its ``spaced`` tokens and ``entities``: sorted, non-overlapping labeled spans.

    Overlaps are resolved by earliest start, then longest span, then smallest label. Documents are partitioned by key
    and tokenized once. Each document is attached to its first token's row to avoid joining it back to its matches.
    """
    limit_python_batches(docs_df.sparkSession)
    docs_df = docs_df.repartition(get_shuffle_partitions(docs_df.sparkSession), key)
    # A gazetteer too large to broadcast needs a salted join, which takes an extra pass to count the tokens.
    docs_df = docs_df if fits_broadcast(gazetteer.phrases) else materialize(docs_df)
    docs_df = with_column_evaluated_once(
        docs_df, "spaced", unicode.spaced_tokens("clean_text")
    ).drop("clean_text")
    match_expr = (
        "IF(label IS NULL, NULL, struct(first_token, -n_tokens AS shortness, label))"
    )
    aggs = F.any_value("document", True).alias("document"), F.expr(
        f"sort_array(collect_list({match_expr})) AS matches"
    )
    entities_expr = """transform(chosen, i -> named_struct(
        'first_token', matches[i].first_token, 'n_tokens', -matches[i].shortness, 'label', matches[i].label))"""
    return (
        _find_matches(docs_df, key, patterns, gazetteer)
        .groupBy(key)
        .agg(*aggs)
        .withColumn(
            "chosen",
            F.arrow_udf(_select_non_overlapping, "array<int>")(
                "matches.first_token", "matches.shortness"
            ),
        )
        .select(key, "document.*", F.expr(entities_expr).alias("entities"))
    )


def extract_entity_spans(annotated_df: DataFrame, key: str) -> DataFrame:
    """Return one row per entity from :func:`find_entities`, with its text and code point offsets.

    Token lengths are summed within each document's row, which avoids shuffling or sorting the spans.
    """
    token_lengths = F.expr(
        "array_prepend(transform(spaced, token -> length(token)), 0)"
    )
    spans_expr = """
        inline(transform(entities, entity -> named_struct(
            'end_offset', get(offsets, least(entity.first_token + entity.n_tokens, size(spaced))),
            'entity_label', entity.label,
            'entity_text', ltrim(array_join(slice(spaced, entity.first_token + 1, entity.n_tokens), '')))))"""
    return (
        annotated_df.withColumn(
            "offsets", F.arrow_udf(_cumulative_sums, "array<int>")(token_lengths)
        )
        .select(key, F.expr(spans_expr))
        .withColumn("start_offset", F.expr("end_offset - length(entity_text)"))
        .select(key, "start_offset", "end_offset", "entity_label", "entity_text")
    )


def build_entity_index(
    spans_df: DataFrame, key: str, phrases_df: DataFrame
) -> DataFrame:
    """Count mentions and documents per distinct entity from :func:`extract_entity_spans` or :func:`normalize_phrases`.

    Variants that differ only in case or spacing are one entity. ``usual_text`` is the most frequent variant, with ties
    broken by the smallest value. Documents are counted within the spans' existing partitions, so only per-variant
    aggregates are shuffled.
    """
    entity_cols = ["entity_label", "entity_key"]
    count_aggs = [
        null_as_zero(F.sum(column)).alias(column)
        for column in ("n_mentions", "n_documents")
    ]
    is_first_in_doc = (
        F.row_number().over(
            Window.partitionBy(key, *entity_cols).orderBy("entity_text")
        )
        == 1
    )
    variants_df = (
        spans_df.groupBy(key, "entity_label", "entity_text")
        .agg(F.count("*").alias("n_mentions"))
        .withColumn("entity_key", _tokens_to_phrase(unicode.tokens("entity_text")))
        .withColumn("n_documents", is_first_in_doc.cast("int"))
        .groupBy(*entity_cols, "entity_text")
        .agg(*count_aggs)
        .withColumn("rank", F.expr("struct(-n_mentions AS rarity, entity_text)"))
    )
    gazetteer_entities_df = phrases_df.selectExpr(
        "phrase_label AS entity_label", "phrase AS entity_key"
    )
    return (
        variants_df.unionByName(gazetteer_entities_df, allowMissingColumns=True)
        .groupBy(*entity_cols)
        .agg(
            F.expr("bool_or(rank IS NULL) AS in_gazetteer"),
            *count_aggs,
            F.min("rank").entity_text.alias("usual_text"),
        )
    )


def add_bio_tags(annotated_df: DataFrame) -> DataFrame:
    """Replace the columns added by :func:`find_entities` with ``tokens``, their BIO ``tags`` and ``n_entities``."""
    tags_through_last_entity = f"""
        flatten(transform(entities, (entity, i) -> concat(
            array_repeat('O', entity.first_token - {_PREVIOUS_ENTITY_END}),
            array('B-' || entity.label),
            array_repeat('I-' || entity.label, entity.n_tokens - 1))))"""
    return (
        annotated_df.withColumn(
            "tokens", F.expr("transform(spaced, token -> ltrim(token))")
        )
        .withColumn("tags", F.expr(tags_through_last_entity))
        .withColumn(
            "tags", F.expr("concat(tags, array_repeat('O', size(tokens) - size(tags)))")
        )
        .withColumn("n_entities", F.size("entities"))
        .drop("spaced", "entities")
    )


def find_malformed_bio_records(tagged_df: DataFrame) -> DataFrame:
    """Return records with mismatched token and tag counts, orphaned ``I-`` tags or an incorrect ``n_entities``."""
    return tagged_df.filter(
        """
        size(tokens) <> size(tags)
        OR n_entities <> size(filter(tags, tag -> startswith(tag, 'B-')))
        OR size(filter(tags, (tag, i) ->
            startswith(tag, 'I-') AND substring(get(tags, i - 1), 2) IS DISTINCT FROM substring(tag, 2))) > 0"""
    )


def _find_matches(
    docs_df: DataFrame, key: str, patterns: Patterns, gazetteer: Gazetteer
) -> DataFrame:
    """Return every token span matching a pattern or phrase, including overlaps, with its smallest label.

    Each document also gets one unlabeled, zero-length span that holds the ``document`` struct.
    """
    span_expr = "slice(spaced, first_token + 1, n_tokens)"
    span_text = F.expr(f"ltrim(array_join({span_expr}, ''))")
    phrase_expr = f"lower(replace(ltrim(array_join({span_expr}, ' ')), '  ', ' '))"
    pattern_labels = (
        F.when(
            (F.col("n_tokens") == len(regexes)) & _is_full_match(span_text, *regexes),
            label,
        )
        for label, regexes in patterns.items()
    )
    candidates_df = _find_candidate_spans(docs_df, key, patterns, gazetteer).select(
        key,
        "first_token",
        "n_tokens",
        F.expr("IF(n_tokens = 0, document, NULL) AS document"),
        F.when(F.col("opens_pattern"), F.array_min(F.array(*pattern_labels))).alias(
            "pattern_label"
        ),
        _digest(F.expr(phrase_expr)),
    )
    phrases_df = gazetteer.phrases.select(_digest(F.col("phrase")), "phrase_label")
    labeled_df = lookup_join(candidates_df, phrases_df, "digest", [key, "first_token"])
    smallest_label = F.least("phrase_label", "pattern_label")
    return with_column_evaluated_once(labeled_df, "label", smallest_label).filter(
        "label IS NOT NULL OR n_tokens = 0"
    )


def _find_candidate_spans(
    docs_df: DataFrame, key: str, patterns: Patterns, gazetteer: Gazetteer
) -> DataFrame:
    """Return spans that may match a pattern (by length and first token) or a phrase (by length, first and last token).

    The gazetteer is aggregated by first-token hash into its distinct phrase lengths, each with a 64-bit Bloom filter
    of last tokens. As a result, neither a token's join payload nor the cost of rejecting it depends on how long the
    phrases are.
    """
    is_doc_start = F.col("first_token") == 0
    doc_struct = F.struct(*docs_df.drop(key).columns)
    is_pattern_start = _is_full_match(
        F.ltrim("token"), "|".join(regexes[0] for regexes in patterns.values())
    )
    tokens_df = (
        docs_df.select("*", F.posexplode_outer("spaced").alias("_place", "token"))
        .withColumn("first_token", F.coalesce("_place", F.lit(0)))
        .select(
            key,
            "spaced",
            "first_token",
            "token",
            F.when(is_doc_start, doc_struct).alias("document"),
        )
        .withColumns(
            {
                "opener": F.xxhash64(F.lower(F.ltrim("token"))),
                "opens_pattern": is_pattern_start,
            }
        )
        .drop("token")
    )
    first_token, last_token = (
        F.substring_index("phrase", " ", count) for count in (1, -1)
    )
    shapes_df = gazetteer.phrases.groupBy(
        F.xxhash64(first_token).alias("opener"), "n_tokens"
    )
    shapes_df = shapes_df.agg(F.bit_or(_token_bitmask(last_token)).alias("endings"))
    index_df = shapes_df.groupBy("opener").agg(
        F.collect_list(F.struct("n_tokens", "endings")).alias("shapes")
    )
    is_candidate_start = F.isnotnull("shapes") | F.col("opens_pattern") | is_doc_start
    if fits_broadcast(gazetteer.phrases):
        starts_df = tokens_df.join(F.broadcast(index_df), "opener", "left").filter(
            is_candidate_start
        )
    else:
        # Drop the document's token array before the shuffle, then restore it for the few candidate start tokens.
        narrow_df = tokens_df.drop("spaced")
        starts_df = salted_join(
            narrow_df,
            index_df,
            "opener",
            [key, "first_token"],
            find_hot_keys(narrow_df, "opener"),
            "left",
        )
        starts_agg = F.collect_list(
            F.struct("first_token", "opens_pattern", "shapes")
        ).alias("starts")
        document_agg = F.any_value("document", True).alias("document")
        starts_df = (
            starts_df.filter(is_candidate_start)
            .groupBy(key)
            .agg(document_agg, starts_agg)
        )
        starts_df = starts_df.select(
            key, "document", "document.spaced", F.inline("starts")
        )

    def build_wildcard_shapes(lengths: Sequence[int], condition: Column) -> Column:
        shapes = F.array(
            *(
                F.expr(f"struct({length} AS n_tokens, -1L AS endings)")
                for length in lengths
            )
        )
        return F.when(condition, shapes).otherwise(F.array())

    pattern_shapes = build_wildcard_shapes(
        sorted({len(regexes) for regexes in patterns.values()}), F.col("opens_pattern")
    )
    all_shapes = F.concat(
        F.coalesce("shapes", F.array()),
        pattern_shapes,
        build_wildcard_shapes([0], is_doc_start),
    )
    end_token = F.expr("get(spaced, first_token + n_tokens - 1)")
    is_candidate_end = end_token.isNotNull() & (
        F.col("endings").bitwiseAND(_token_bitmask(F.lower(F.ltrim(end_token)))) != 0
    )
    return starts_df.select("*", F.inline(all_shapes)).filter(
        (F.col("n_tokens") == 0) | is_candidate_end
    )


def _token_bitmask(token: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(token), F.lit(64))
    )


def _digest(phrase: Column) -> Column:
    return F.unhex(F.sha2(phrase, 256)).alias("digest")


def _tokens_to_phrase(tokens: Column | str) -> Column:
    return F.lower(F.array_join(tokens, " "))


def _is_full_match(text: Column, *regexes: str) -> Column:
    return text.rlike(r"\A" + "".join(f"(?:{regex})" for regex in regexes) + r"\z")


def _select_non_overlapping(first_tokens: pa.Array, shortness: pa.Array) -> pa.Array:
    """Greedily select non-overlapping matches and return their indices in each document's sorted match list.

    Each selection depends on all previous ones, which no Spark built-in handles in linear time. Matches that
    overlap no earlier match are always kept, so the loop only visits the rest.
    """
    doc_indices = first_tokens.value_parent_indices().to_numpy()
    starts = (doc_indices << 32) + first_tokens.flatten().to_numpy()
    ends = starts - shortness.flatten().to_numpy()
    keep_mask = np.ones(len(starts), bool)
    last_kept_end = 0
    for i in np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1:
        last_kept_end = ends[i - 1] if keep_mask[i - 1] else last_kept_end
        keep_mask[i] = starts[i] >= last_kept_end
    match_indices = np.flatnonzero(keep_mask) - np.searchsorted(
        doc_indices, doc_indices[keep_mask]
    )
    offsets = np.searchsorted(doc_indices[keep_mask], np.arange(len(first_tokens) + 1))
    return pa.ListArray.from_arrays(offsets, match_indices.astype(np.int32))


def _cumulative_sums(lists: pa.Array) -> pa.Array:
    """Return the inclusive prefix sums of each list. Spark's ``aggregate`` would copy the list at every step."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    offsets = np.r_[0, lengths.cumsum()]
    sums = np.r_[0, lists.flatten().to_numpy().cumsum()]
    return pa.ListArray.from_arrays(
        offsets, (sums[1:] - sums[offsets[:-1]].repeat(lengths)).astype(np.int32)
    )
