"""Resample sources to target weights using Poisson sampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import balanced_join, stored
from tallyworks.llm.tasks import to_struct_array
from tallyworks.session import get_shuffle_partitions

# Above this many sources, use a salted shuffle join instead of a broadcast join.
_BROADCAST_SOURCES = 10_000
# At rates above this, a document's copies are split across tasks in batches of this size.
_COPIES_PER_RUN = 256


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    total: float | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` matches its target share in expectation.

    Shares are proportional to ``weights`` (unlisted sources get 0) or, if omitted, to each source's size raised to
    ``exponent``. They are normalised over the sources present, with null treated as its own source. Size is the row
    count, or the sum of the ``size`` expression (e.g. a token count, with nulls counted as 0). ``total`` is the
    expected output size and defaults to the input size.

    Each row's copy count comes from the inverse Poisson CDF at its source's rate, applied to a hash of the seed, id
    and text. The result is therefore deterministic across partitionings and retries, and duplicate rows get the same
    count. Null ids and texts are hashed like any other value, and long texts are not truncated. All input columns
    are preserved regardless of name. Empty input produces empty output.

    Returns one row per copy, ordered by ``shuffle_key``: the input row as the struct ``document``, the zero-based
    ``copy`` index, ``n_copies``, and the source's ``target_weight`` and ``rate``.
    """
    rates = source_rates(docs, weights, exponent, total, size)
    n_sources, max_rate = rates.agg(F.count("*"), F.max("rate")).first()
    cdf_tables = rates.withColumn(
        "poisson",
        F.arrow_udf(_poisson_cdf_tables, "least long, cdf array<double>")("rate"),
    )
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.select(
        F.struct("*").alias("document"), _source_key(), sample_hash.alias("draw")
    )
    if n_sources <= _BROADCAST_SOURCES:
        rows = rows.join(F.broadcast(cdf_tables), "source_key")
    else:
        rows = balanced_join(rows, cdf_tables, "source_key", ["draw"])

    uniform = F.shiftrightunsigned("draw", 11) / 2.0**53
    n_copies = F.col("poisson.least") + F.size(
        F.filter("poisson.cdf", lambda cdf_value: cdf_value <= uniform)
    )
    sampled = (
        rows.withColumn("n_copies", n_copies).drop("poisson").filter("n_copies > 0")
    )
    last_copy = F.col("n_copies") - 1
    batches = sampled.withColumn(
        "run", F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_RUN)))
    )
    if (max_rate or 0) > _COPIES_PER_RUN:
        batches = stored(
            batches.repartition(
                get_shuffle_partitions(docs.sparkSession), "draw", "run"
            )
        )
    copies = batches.withColumn(
        "copy",
        F.explode(
            F.sequence("run", F.least(last_copy, F.col("run") + _COPIES_PER_RUN - 1))
        ),
    )
    # Duplicate rows share shuffle keys, so also sort by input partition id to spread them across tasks.
    sort_keys = {
        "shuffle_key": F.xxhash64("draw", "copy"),
        "origin": F.spark_partition_id(),
    }
    shuffled = copies.withColumns(sort_keys).orderBy(*sort_keys)
    return shuffled.select(
        "document", "copy", "n_copies", "target_weight", "rate", "shuffle_key"
    )


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    total: float | None,
    size: Column | None,
) -> DataFrame:
    """Return each source's ``target_weight`` and the sampling ``rate`` (mean copies per document) that achieves it."""
    if any(
        not 0 <= value < math.inf for value in [*(weights or {}).values(), total or 0]
    ):
        raise ValueError("Weights and the total must be finite and not negative")
    source_size = F.sum(F.lit(1) if size is None else size).cast("double").alias("size")
    sizes = docs.groupBy(_source_key(), "source").agg(source_size).filter("size > 0")
    if weights is None:
        weight = F.pow("size", exponent)
    else:
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    sizes = stored(sizes.withColumn("weight", weight))
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = F.col("weight") / F.lit(total_weight or 1.0)
    rate = (
        target_weight
        * F.lit(total_size if total is None else total).cast("double")
        / F.col("size")
    )
    return sizes.select(
        "source_key", target_weight.alias("target_weight"), rate.alias("rate")
    ).filter("rate > 0")


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """Return the smallest non-negligible count and the truncated Poisson CDF starting at that count.

    The truncated tails have probability below 2**-53, the resolution of a uniform sample. Probabilities are
    computed in log space to avoid underflow at large rates.
    """
    half_width = 9 * math.sqrt(rate) + 12
    min_count = max(0, math.floor(rate - half_width))
    log_mass = np.append(
        0.0, np.log(rate / np.arange(min_count + 1, rate + half_width)).cumsum()
    )
    cumulative = np.exp(log_mass - log_mass.max()).cumsum()
    return min_count, cumulative / cumulative[-1]


def _poisson_cdf_tables(rates: pa.Array) -> pa.Array:
    min_counts, cdfs = zip(*map(poisson_table, rates.to_pylist()))
    return to_struct_array(least=pa.array(min_counts, pa.int64()), cdf=pa.array(cdfs))


def _source_key() -> Column:
    """Build a non-null string join key from ``source`` so that an equi-join also matches null sources."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")
