"""Version history for repeatedly fetched documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import unicode
from tallyworks.operators.ordering import add_previous_non_null, add_running_total
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize


def build_revision_history(
    fetches: DataFrame, key: str, doc_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Compare each fetch's ``clean_text`` (null on failure) with the document's previous successful fetch.

    Returns ``key``, ``doc_col``, ``previous_<key>``, ``outcome`` (failed, new, unchanged or amended), ``version_no``,
    and the multiset difference counts ``tokens_added`` and ``tokens_removed``. Ordering is done in slices and carries
    digests instead of text, so a document can have any number of fetches. Only changed texts are tokenised.
    """
    fetches = materialize(fetches)
    prev_key = f"previous_{key}"
    fingerprint = F.when(
        F.isnotnull("clean_text"),
        F.struct(key, F.unhex(F.sha2("clean_text", 256)).alias("digest")),
    )
    digests = fetches.withColumn("_good", fingerprint).drop("clean_text")
    lagged = add_previous_non_null(digests, "_good", order_by, [doc_col], "_last")
    outcome = """CASE WHEN _good IS NULL THEN 'failed' WHEN _last IS NULL THEN 'new'
                      WHEN _good.digest = _last.digest THEN 'unchanged' ELSE 'amended' END"""
    classified = lagged.withColumns(
        {prev_key: F.col("_last")[key], "outcome": F.expr(outcome)}
    ).drop("_good", "_last")
    classified = classified.withColumn(
        "_is_version", F.expr("int(outcome IN ('new', 'amended'))")
    )
    history = add_running_total(
        classified, "_is_version", order_by, [doc_col], "version_no"
    )

    signed_keys = history.filter("_is_version = 1").selectExpr(
        key, f"stack(2, {key}, 1, {prev_key}, -1) AS (_text, _sign)"
    )
    texts = fetches.selectExpr(f"{key} AS _text", "clean_text")
    token_diffs = (
        signed_keys.join(texts, "_text")
        .repartition(get_shuffle_partitions(fetches.sparkSession), key)
        .select(key, "_sign", F.explode(unicode.tokens("clean_text")).alias("token"))
        .groupBy(key, "token")
        .agg(F.sum("_sign").alias("gain"))
        .groupBy(key)
        .agg(
            F.expr("sum(greatest(gain, 0)) AS added"),
            F.expr("sum(greatest(-gain, 0)) AS removed"),
        )
    )
    counts = (
        f"IF(outcome = 'failed', NULL, coalesce({change}, 0)) AS tokens_{change}"
        for change in ("added", "removed")
    )
    return history.join(token_diffs, key, "left").selectExpr(
        key, doc_col, prev_key, "outcome", "version_no", *counts
    )
