"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.sizing import fits_broadcast
from tallyworks.session import get_shuffle_partitions

_SKETCHES_PER_MERGE = 256
# Caps the sketch size. Less frequent keys are left to Spark's own skew join handling.
_MAX_HOT_KEYS = 8_192


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def estimate_frequent_keys(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the row count as ``rows`` and the ``k`` most frequent key hashes with estimated counts as ``top``.

    The count error is below ``rows / k``, and an empty input gives an empty result. Each task summarises all of
    its rows in a frequent-items sketch, and only the sketches are shuffled.
    """
    n_counters = 8 * k
    sketch = F.expr(f"approx_top_k_accumulate(_hash, {n_counters})").alias("sketch")
    merge_group = F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    hashes = df.select(F.xxhash64(key).alias("_hash"), merge_group.alias("_merge"))
    sketches = hashes.groupBy("_merge").agg(sketch, F.count("*").alias("rows"))
    top_keys = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {k})"
    ).alias("top")
    # Group by an always-true key. A global aggregate would fail on empty partitions, which have no sketch to combine.
    return (
        sketches.groupBy(F.col("_merge") >= 0)
        .agg(F.sum("rows").alias("rows"), top_keys)
        .select("rows", "top")
    )


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return each hot key's ``_key_hash`` and salt bucket count (``_pieces``), or None if there are no hot keys.

    A key is hot if it has more than a quarter of the rows of an average shuffle partition. The number of hot keys
    is therefore below four times the partition count, regardless of the size of ``df``.
    """
    max_keys = min(4 * get_shuffle_partitions(df.sparkSession), _MAX_HOT_KEYS)
    sql_rows = [
        f"({key_hash}L, {-(-count * max_keys // n_rows)}L)"
        for n_rows, top_keys in estimate_frequent_keys(df, key, max_keys).collect()
        for key_hash, count in top_keys
        if count > max(n_rows / max_keys, 1)
    ]
    return (
        df.sparkSession.sql(f"VALUES {', '.join(sql_rows)}").toDF(
            "_key_hash", "_pieces"
        )
        if sql_rows
        else None
    )


def repartition_unless_skewed(df: DataFrame, key: str, tasks: int) -> DataFrame:
    """Repartition by key into ``tasks`` partitions. If any key is hot, leave ``df`` as is for map-side aggregation."""
    return df.repartition(tasks, key) if find_hot_keys(df, key) is None else df


def with_salt_buckets(
    df: DataFrame, key: Column | str, hot_keys: DataFrame
) -> DataFrame:
    """Add ``_pieces``, the key's salt bucket count from :func:`find_hot_keys`, or null if the key is not hot."""
    return df.join(
        F.broadcast(hot_keys), F.xxhash64(key) == F.col("_key_hash"), "left"
    ).drop("_key_hash")


def salted_join(
    fact: DataFrame,
    dimension: DataFrame,
    join_key: str,
    row_key: Sequence[str],
    hot_keys: DataFrame | None,
    how: str,
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting the keys from :func:`find_hot_keys` to spread them across tasks.

    Only the dimension rows of hot keys are replicated. The salt is a hash of the fact's ``row_key``, so
    partitioning is deterministic across task retries. If ``tasks`` is omitted, Spark chooses the partition count.
    """
    if hot_keys is None:
        return _repartition_and_join(fact, dimension, [join_key], how, tasks)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        cast_key = F.col(join_key).try_cast(fact_key_type)
        return (
            with_salt_buckets(df, cast_key, hot_keys)
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    fact_key_type = fact.schema[join_key].dataType
    n_buckets = F.coalesce("_pieces", F.lit(1))
    fact = with_salt(fact, F.pmod(F.xxhash64(*row_key), n_buckets))
    dimension = with_salt(dimension, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return _repartition_and_join(fact, dimension, [join_key, "_salt"], how, tasks).drop(
        "_salt"
    )


def lookup_join(
    fact: DataFrame,
    dimension: DataFrame,
    join_key: str,
    row_key: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a dimension with one row per key, using a broadcast join if it fits and a salted join otherwise.

    ``row_key`` lists the fact columns that distinguish rows with the same join key. ``key_source`` is a DataFrame
    with roughly the same key distribution as the fact that is cheaper to scan, such as its raw source table.
    ``tasks`` is the minimum number of tasks for a salted join.
    """
    if fits_broadcast(dimension):
        return fact.join(F.broadcast(dimension), join_key, how)
    hot_keys = find_hot_keys(fact if key_source is None else key_source, join_key)
    return salted_join(fact, dimension, join_key, row_key, hot_keys, how, tasks)


def star_join(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame | None],
    row_key: Sequence[str],
    key_source: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Left-join each dimension on its join key, skipping any that are None. Unmatched fact rows get nulls."""
    key_source = fact if key_source is None else key_source
    for join_key, dimension in dimensions.items():
        if dimension is not None:
            fact = lookup_join(
                fact, dimension, join_key, row_key, key_source=key_source, tasks=tasks
            )
    return fact


def _repartition_and_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str, tasks: int | None
) -> DataFrame:
    if tasks:
        left = left.repartition(tasks, *on)
        right = right.repartition(tasks, *on)
    return left.join(right, on, how)
