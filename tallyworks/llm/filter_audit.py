"""Audit the overlap between document filters: what each removes, per source, under every filter ordering.

A document's *mask* has one bit set for each filter it fails. A single count by ``part`` and ``mask`` is enough to
evaluate all orderings. The duplicate filter is stateful, however: a document that passes now fails once the same text
arrives with a smaller id. The audit therefore processes the corpus as a stream. For each text, the state tracks the
canonical document (the smallest id so far) and the counters it contributed to. When a smaller id arrives, the previous
canonical document's mask is retracted from the counters.

The state is a table keyed by text digest and published together with the counters. Unlike with Spark's built-in state
store, each batch is pre-aggregated, so a text with millions of duplicates costs only one row per task.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import text_or_empty
from tallyworks.operators.batches import BatchKeys
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.sizing import create_local_df
from tallyworks.sources.store import Release
from tallyworks.streaming.runner import run_stream
from tallyworks.workspace import materialize

_COUNTER_KEYS = ["part", "mask", "good", "toxic"]
_COUNTERS_SCHEMA = "part string, mask int, good boolean, toxic boolean, n long"
# The report grows factorially: seven filters already produce 35,280 rows per part.
_MAX_FILTERS = 7


def standard_filters() -> dict[str, Column]:
    """Return the default failure conditions: too short, too repetitive, too much uppercase, or code/spam symbols."""
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    n_words = F.size(words).cast("long")
    return {
        "A": n_words < 50,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 65 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 5 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(
    stream_df: DataFrame,
    labels_df: DataFrame,
    location: str | None = None,
    filters: Mapping[str, Column] | None = None,
    copies: str = "E",
) -> DataFrame:
    """Update the audit at ``location`` from a stream of documents and return its :func:`filter_order_report`.

    ``filters`` maps single-letter codes to failure conditions; a null condition counts as a pass. ``copies`` is the
    code of the duplicate filter, which fails a row if a smaller ``doc_id`` has the same text. ``part`` holds the value
    of ``source``. A document is good or toxic if any of its rows in ``labels_df`` marks it so at arrival time. The
    result is independent of arrival order, batch boundaries and restarts.

    Null texts and sources are treated as empty, and texts are never truncated. Every row is counted, including
    duplicates. All rows tied for the smallest id pass the duplicate filter, and null ids are excluded from the
    comparison. Other input columns are ignored regardless of name. Empty input returns no rows.
    """
    filters = standard_filters() if filters is None else filters
    filter_codes = "".join([*filters, copies])
    if (
        not len(set(filter_codes))
        == len(filter_codes)
        == len(filters) + 1
        <= _MAX_FILTERS
    ):
        raise ValueError(
            f"Name at most {_MAX_FILTERS} filters, each by a letter of its own"
        )
    failure_bits = (
        F.when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(filters.values())
    )
    flagged_df = stream_df.select(
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        sum(failure_bits, F.lit(0)).alias("mask"),
    )

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        _require_same_letters(release, filter_codes)
        _count_batch(
            _with_labels(materialize(batch_df), labels_df),
            release,
            copy_bit=1 << len(filters),
        )

    release = run_stream(flagged_df, location, process_batch)
    _require_same_letters(release, filter_codes)
    counters_df = (
        release.read("counters")
        if release.tables
        else create_local_df(release.spark, [], _COUNTERS_SCHEMA)
    )
    return filter_order_report(counters_df, filter_codes)


def filter_order_report(counters_df: DataFrame, filter_codes: str) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with these document counts:

    * ``kept``: remaining after the step
    * ``removed``: removed by the step, of which ``good_lost`` are labeled good and ``toxic_lost`` toxic
    * ``redundant``: fail the step's filter but were already removed by an earlier one
    * ``unique_fails``: fail only the step's filter
    * ``shapley``: removed by the filter, summed over all orderings (its Shapley value times the number of orderings)
    """
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "bit": bits[i],
            "earlier": sum(bits[:i]),
        }
        for order in itertools.permutations(filter_codes)
        for bits in [[1 << filter_codes.index(code) for code in order]]
        for i in range(len(order))
    ]
    steps_col = F.from_json(
        F.lit(json.dumps(steps)),
        "array<struct<filter_order string, step int, bit int, earlier int>>",
    )

    def build_sum_expr(alias: str, condition: str, value_expr: str = "cell.n") -> str:
        return f"aggregate(cells, 0L, (so_far, cell) -> so_far + IF({condition}, {value_expr}, 0L)) AS {alias}"

    fails_filter = "cell.mask & bit > 0"
    is_removed = "cell.mask & (earlier | bit) = bit"
    # Among the filters a document fails, each runs first in an equal fraction of the orderings.
    shapley_expr = (
        f"cell.n * ({math.factorial(len(filter_codes))} div bit_count(cell.mask))"
    )
    by_part_df = counters_df.groupBy("part").agg(
        F.collect_list(F.struct("mask", "good", "toxic", "n")).alias("cells")
    )
    return by_part_df.select("*", F.inline(steps_col)).selectExpr(
        "part",
        "filter_order",
        "step",
        build_sum_expr("kept", "cell.mask & (earlier | bit) = 0"),
        build_sum_expr("removed", is_removed),
        build_sum_expr("redundant", f"{fails_filter} AND cell.mask & earlier > 0"),
        build_sum_expr("unique_fails", "cell.mask = bit"),
        build_sum_expr("good_lost", f"{is_removed} AND cell.good"),
        build_sum_expr("toxic_lost", f"{is_removed} AND cell.toxic"),
        build_sum_expr("shapley", fails_filter, shapley_expr),
    )


def _require_same_letters(release: Release, filter_codes: str) -> None:
    if release.state.setdefault("letters", filter_codes) != filter_codes:
        raise ValueError(
            f"The audit at {release.location} is one of the filters {release.state['letters']}"
        )


def _with_labels(batch_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    pruned_labels_df = BatchKeys(batch_df.select("doc_id")).near(
        labels_df.select(F.col("doc_id").cast("long"), "quality", "toxic")
    )
    flags_df = pruned_labels_df.groupBy("doc_id").agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    counts_df = batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("n"))
    return lookup_join(
        counts_df, flags_df, "doc_id", ["digest", "part"], key_source=batch_df
    ).fillna(False, ["good", "toxic"])


def _count_batch(batch_df: DataFrame, release: Release, copy_bit: int) -> None:
    """Update the counters from a batch and upsert the canonical document of each text.

    Incoming rows with an id and their texts' previous canonical documents are first counted as duplicates. The rows
    with the smallest id per text are then reclassified as canonical.
    """

    def to_deltas(counts_df: DataFrame, is_duplicate: bool, sign: int) -> DataFrame:
        return counts_df.selectExpr(
            "part",
            f"mask | {copy_bit * is_duplicate} AS mask",
            "good",
            "toxic",
            f"{sign} * n AS n",
        )

    def explode_counts(state_df: DataFrame) -> DataFrame:
        return state_df.select("digest", "doc_id", F.inline("cells"))

    batch_df = materialize(batch_df)
    candidates_df = batch_df.filter("doc_id IS NOT NULL")
    deltas = [
        to_deltas(candidates_df, True, +1),
        to_deltas(batch_df.filter("doc_id IS NULL"), False, +1),
    ]
    if release.tables:
        digests_df = candidates_df.select("digest").distinct()
        previous_df = explode_counts(
            materialize(release.read("holders").join(digests_df, "digest", "left_semi"))
        )
        deltas += [
            release.read("counters"),
            to_deltas(previous_df, False, -1),
            to_deltas(previous_df, True, +1),
        ]
        candidates_df = candidates_df.unionByName(previous_df)
    by_doc_df = candidates_df.groupBy("digest", "doc_id").agg(
        F.collect_list(F.struct(*_COUNTER_KEYS, "n")).alias("cells")
    )
    min_id_aggs = F.min("doc_id").alias("doc_id"), F.min_by("cells", "doc_id").alias(
        "cells"
    )
    canonical_df = materialize(by_doc_df.groupBy("digest").agg(*min_id_aggs))
    deltas += [
        to_deltas(explode_counts(canonical_df), True, -1),
        to_deltas(explode_counts(canonical_df), False, +1),
    ]
    release.upsert("holders", canonical_df, ["digest"])
    counters_df = (
        reduce(lambda acc, df: acc.unionByName(df), deltas)
        .groupBy(*_COUNTER_KEYS)
        .agg(F.sum("n").alias("n"))
    )
    release.write("counters", counters_df.filter("n <> 0"))
