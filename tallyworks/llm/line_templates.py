"""Remove boilerplate lines using a fixed-depth template tree, based on the Drain log parser (He et al. 2017).

The tree routes each line to a leaf by its token count and leading tokens. Drain then merges a leaf's lines
sequentially, which requires the whole leaf in one task and depends on line order. This implementation detects variable
fields by token frequency instead, so aggregations and salted joins can handle a leaf of any size:

* Tokens containing a digit are masked first, unless the unmasked fraction of the line would fall below ``similarity``.
* A token's *support* is the number of lines in the leaf with that token at the same position, counting each distinct
  line once per document. Throughout this module, exact duplicates of a text count as one document.
* A line's *level* is the support reached by a ``similarity`` fraction of its non-leading tokens. A line whose level is
  below ``min_documents`` is too rare to belong to a recurring template.
* A token is constant if its support is at least ``min_documents`` and more than half the level. Any other token is a
  variable field, rendered as the most frequent token at that position if that qualifies as constant, or else ``<*>``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    balanced_join,
    document_key,
    stored,
    text_or_empty,
)
from tallyworks.operators.key_filter import KeyBloomFilter

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTree:
    """Template mining settings: tree depth, minimum fraction of constant tokens and minimum document frequency."""

    leading_tokens: int = 3
    similarity: float = 0.5
    min_documents: int = 5

    def masked(self, line: Column) -> Column:
        """Normalize whitespace and mask tokens containing digits, provided enough tokens remain unmasked."""
        normalized = F.trim(F.regexp_replace(line, r"\s+", " "))
        digit_token_pattern = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
        should_mask = F.regexp_count(normalized, F.lit(digit_token_pattern)) <= (
            1 - self.similarity
        ) * _n_tokens(normalized)
        masked_line = F.when(
            should_mask, F.regexp_replace(normalized, digit_token_pattern, WILDCARD)
        ).otherwise(normalized)
        return F.when(
            line.rlike(r"[0-9\t-\r]") | line.contains("  "), masked_line
        ).otherwise(F.trim(line))

    def leading(self, masked_line: Column) -> Column:
        return F.substring_index(masked_line, " ", self.leading_tokens)

    def leaf(self, masked_line: Column) -> Column:
        return F.xxhash64(_n_tokens(masked_line), self.leading(masked_line))


def drop_template_lines(
    docs_df: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove lines matching recurring templates. Returns ``doc_id``, ``text``, ``n_lines`` and ``n_dropped`` per row.

    Rows with identical text count as one document regardless of id, so exact duplicates keep their content.
    Near-duplicates count separately, so remove them first. All other lines, including blank ones, are preserved
    verbatim regardless of text length. A null text counts as one blank line and is returned as an empty string. Other
    input columns are ignored regardless of name. Empty input returns no rows. Documents that the Bloom filter
    identifies as unaffected skip the shuffle.
    """
    dropped_df = stored(
        _recurring_lines(docs_df, tree)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    df = docs_df.select("doc_id", *document_key(), "text")
    bloom_filter = KeyBloomFilter(dropped_df.select(*DOCUMENT_KEY_COLUMNS))
    # Force a sort-merge join: this table grows with the corpus but compresses so well that Spark would broadcast it.
    affected_df = bloom_filter.passing(df).join(
        dropped_df.hint("merge"), DOCUMENT_KEY_COLUMNS, "left"
    )
    df = affected_df.unionByName(bloom_filter.rejected(df), allowMissingColumns=True)
    df = df.select(
        "doc_id",
        _split_lines().alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    count_exprs = [
        "bigint(size(lines)) AS n_lines",
        "bigint(size(dropped)) AS n_dropped",
    ]
    return df.selectExpr(
        "doc_id", rf"array_join({kept_lines_expr}, '\n') AS text", *count_exprs
    )


def recurring_templates(
    docs_df: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each ``template`` that :func:`drop_template_lines` removes, with its ``n_documents``, for review."""
    occurrences_df, templates_df = _parse_lines(docs_df, tree)
    lookup_df = templates_df.select("template_id", "template").distinct()
    return (
        _filter_recurring(occurrences_df, tree)
        .join(lookup_df, "template_id")
        .select("template", "n_documents")
    )


def _recurring_lines(docs_df: DataFrame, tree: TemplateTree) -> DataFrame:
    occurrences_df, _ = _parse_lines(docs_df, tree)
    return balanced_join(
        occurrences_df,
        _filter_recurring(occurrences_df, tree),
        "template_id",
        DOCUMENT_KEY_COLUMNS,
    )


def _filter_recurring(occurrences_df: DataFrame, tree: TemplateTree) -> DataFrame:
    counts_df = occurrences_df.groupBy("template_id").agg(
        F.count_distinct("text_id").alias("n_documents")
    )
    return counts_df.filter(F.col("n_documents") >= tree.min_documents)


def _parse_lines(docs_df: DataFrame, tree: TemplateTree) -> tuple[DataFrame, DataFrame]:
    """Return the occurrences of lines that match a template, and the template of each distinct line.

    Lines are shuffled as hashes. Text is fetched once per distinct line, and only for leaves with at least
    ``min_documents`` lines.
    """
    lines_df = docs_df.select(
        *document_key(), F.xxhash64("text").alias("text_id"), "text"
    )
    lines_df = lines_df.select(
        *DOCUMENT_KEY_COLUMNS,
        "text_id",
        F.posexplode_outer(_split_lines()).alias("line_no", "line"),
    )
    masked_line = F.col("masked")
    lines_df = lines_df.withColumn("masked", tree.masked(F.col("line")))
    hash_cols = [
        tree.leaf(masked_line).alias("leaf"),
        F.when(masked_line != "", F.xxhash64(masked_line)).alias("line_id"),
    ]
    lines_df = stored(
        lines_df.select(*DOCUMENT_KEY_COLUMNS, "text_id", "line_no", *hash_cols)
    ).filter("line_id IS NOT NULL")
    frequent_leaves_df = (
        lines_df.groupBy("leaf")
        .count()
        .filter(F.col("count") >= tree.min_documents)
        .select("leaf")
    )
    lines_df = stored(
        balanced_join(lines_df, frequent_leaves_df, "leaf", DOCUMENT_KEY_COLUMNS).drop(
            "leaf"
        )
    )

    doc_lines_df = lines_df.groupBy("line_id", "text_id").agg(
        F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "line_no")).alias("place")
    )
    first_occurrence = F.min("place").alias("place")
    doc_count = F.count("*").alias("weight")
    distinct_df = (
        doc_lines_df.groupBy("line_id")
        .agg(first_occurrence, doc_count)
        .select("line_id", "weight", "place.*")
    )
    lookup_df = stored(distinct_df)
    join_keys = [*DOCUMENT_KEY_COLUMNS, "line_no"]
    raw_lines_df = docs_df.select(*document_key(), "text").select(
        *DOCUMENT_KEY_COLUMNS,
        F.posexplode_outer(_split_lines()).alias("line_no", "line"),
    )
    matched_df = (
        KeyBloomFilter(lookup_df.select(join_keys))
        .passing(raw_lines_df)
        .dropDuplicates(join_keys)
        .join(lookup_df, join_keys)
    )
    distinct_df = stored(
        matched_df.select(
            "line_id", "weight", tree.masked(F.col("line")).alias("masked")
        )
    )
    templates_df = stored(
        _mine_templates(distinct_df, tree).withColumn(
            "template_id", F.xxhash64("template")
        )
    )
    return (
        stored(
            balanced_join(
                lines_df, templates_df.drop("template"), "line_id", DOCUMENT_KEY_COLUMNS
            )
        ),
        templates_df,
    )


def _mine_templates(lines_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Derive the ``template`` of each distinct line with enough support. ``weight`` is the line's document frequency."""
    masked_line = F.col("masked")
    trailing_tokens = F.slice(
        F.split(masked_line, " "), tree.leading_tokens + 1, _n_tokens(masked_line)
    )
    tokens_df = lines_df.withColumn("leaf", tree.leaf(masked_line)).select(
        "*", F.posexplode(trailing_tokens).alias("place", "token")
    )
    key_cols = {
        "field": F.xxhash64("leaf", "place"),
        "value": F.xxhash64("leaf", "place", "token"),
    }
    tokens_df = tokens_df.withColumns(key_cols).drop("masked", "leaf")
    support_df = tokens_df.groupBy("field", "value", "token").agg(
        F.sum("weight").alias("support")
    )
    frequent_df = stored(support_df.filter(F.col("support") >= tree.min_documents))
    frequent_df = frequent_df.select(
        "field", "value", F.struct("support", "token").alias("own")
    )
    top_tokens_df = frequent_df.groupBy("field").agg(F.max("own").alias("commonest"))

    positions_df = tokens_df.select("line_id", "place", "field", "value")
    enriched_df = balanced_join(
        positions_df, frequent_df.drop("field"), "value", ["line_id"], "left"
    )
    enriched_df = balanced_join(
        enriched_df,
        top_tokens_df,
        "field",
        ["line_id"],
        "left",
        key_source=positions_df,
    )
    token_stats = F.struct(
        "place",
        F.coalesce("own.support", F.lit(0)).alias("support"),
        "own.token",
        "commonest",
    )
    by_line_df = enriched_df.groupBy("line_id").agg(
        F.sort_array(F.collect_list(token_stats)).alias("tokens")
    )
    rank = F.greatest(F.ceil(F.size("tokens") * tree.similarity), F.lit(1)).cast("int")
    support_level = F.coalesce(
        F.element_at(F.sort_array("tokens.support", asc=False), rank), "weight"
    )
    line_support_df = lines_df.join(by_line_df, "line_id", "left").withColumn(
        "level", support_level
    )

    def render_token(token: Column) -> Column:
        candidates = [
            F.when(2 * candidate.support > F.col("level"), candidate.token)
            for candidate in (token, token.commonest)
        ]
        return F.coalesce(*candidates, F.lit(WILDCARD))

    template = F.concat_ws(
        " ", tree.leading(masked_line), F.transform("tokens", render_token)
    )
    return line_support_df.filter(F.col("level") >= tree.min_documents).select(
        "line_id", template.alias("template")
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _n_tokens(normalized_line: Column) -> Column:
    return (
        F.octet_length(normalized_line)
        - F.octet_length(F.replace(normalized_line, F.lit(" "), F.lit("")))
        + 1
    )
