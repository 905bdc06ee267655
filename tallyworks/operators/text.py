"""HTML text extraction, normalization and tokenization. Documents are always processed in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions import html as markup
from tallyworks.functions import unicode
from tallyworks.operators.columns import with_column_evaluated_once
from tallyworks.session import limit_python_batches, get_shuffle_partitions


def html_to_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the HTML column with the extracted ``title`` and ``body_text``."""
    return pages.withColumns(
        {"title": markup.title(html_col), "body_text": markup.body_text(html_col)}
    ).drop(html_col)


def normalize_text(
    docs: DataFrame, text_col: str, nfc: bool = True, keep_empty: bool = False
) -> DataFrame:
    """Replace the text column with a normalized ``clean_text`` column.

    Removes invisible characters, applies NFC normalization if ``nfc`` is set, and collapses whitespace. Case and
    accents are preserved. Documents that end up empty are dropped unless ``keep_empty`` is set.
    """
    if nfc:
        limit_python_batches(docs.sparkSession)
    visible_text = unicode.drop_invisible(text_col)
    clean = unicode.collapse_whitespace(
        unicode.normalize_nfc(visible_text) if nfc else visible_text
    )
    cleaned = (
        with_column_evaluated_once(docs, "_clean", clean)
        .drop(text_col)
        .withColumnRenamed("_clean", "clean_text")
    )
    return cleaned if keep_empty else cleaned.filter("clean_text <> ''")


def tokenize(docs: DataFrame, key: str) -> DataFrame:
    """Return one row per token of ``clean_text``, with its index and code point offsets (end exclusive).

    Documents are repartitioned by key before exploding, so the running sum of token lengths does not shuffle tokens.
    """
    window = (
        Window.partitionBy(key)
        .orderBy("token_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        docs.select(key, "clean_text")
        .repartition(get_shuffle_partitions(docs.sparkSession), key)
        .select(
            key,
            F.posexplode(unicode.spaced_tokens("clean_text")).alias(
                "token_no", "spaced"
            ),
        )
        .withColumns(
            {
                "token": F.ltrim("spaced"),
                "end_offset": F.sum(F.length("spaced")).over(window).cast("int"),
            }
        )
        .select(
            key,
            "token_no",
            "token",
            F.expr("end_offset - length(token) AS start_offset"),
            "end_offset",
        )
    )
