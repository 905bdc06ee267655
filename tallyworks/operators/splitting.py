"""Train/validation/test splits and cross-validation folds.

Rows are assigned by a hash of their key, so results are deterministic across runs and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ordering import add_row_numbers

# Relative sizes of the train, validation and test splits.
DEFAULT_WEIGHTS = (70, 15, 15)
DEFAULT_SEED = 42

IS_TRAIN = "split = 'train'"


def hash_bucket(key: str, seed: int | str, n_buckets: int) -> Column:
    """Return the first 32 bits of the MD5 of ``<seed>:<key>``, modulo ``n_buckets``. Reproducible in any engine."""
    return (
        F.conv(F.substring(_digest(key, seed), 1, 8), 16, 10).cast("long") % n_buckets
    ).cast("int")


def split_dataset(
    df: DataFrame,
    key: str,
    weights: Sequence[int] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    exact: bool = False,
) -> DataFrame:
    """Add a ``split`` column. Sizes approximate ``weights`` without a shuffle; ``exact`` matches them using a sort."""
    if exact:
        return assign_exact_split_and_folds(df, key, weights, seed).drop("fold")
    labels = (
        F.array_repeat(F.lit(name), weight)
        for name, weight in zip(("train", "valid", "test"), weights)
    )
    return df.withColumn(
        "split", F.get(F.concat(*labels), hash_bucket(key, seed, sum(weights)))
    )


def assign_folds(
    df: DataFrame, key: str, k: int = 5, seed: int | str = "fold"
) -> DataFrame:
    """Add a ``fold`` column from 0 to ``k - 1``. The seed must differ from the split seed to avoid correlation."""
    return df.withColumn("fold", hash_bucket(key, seed, k))


def assign_exact_split_and_folds(
    df: DataFrame,
    key: str,
    weights: Sequence[int] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    k: int = 5,
) -> DataFrame:
    """Sort rows by key hash, assign exactly sized splits, and divide the training set into ``k`` balanced folds.

    The holdout size is rounded up, as is the validation size within it. Remainder rows are assigned to the
    first folds.
    """
    _, valid, test = weights
    total = sum(weights)
    return (
        add_row_numbers(
            df.withColumn("_digest", _digest(key, seed)), ["_digest", key], name="_no"
        )
        .withColumn(
            "_held", F.expr(f"(n_rows * {valid + test} + {total - 1}) div {total}")
        )
        .withColumn("_train", F.expr("n_rows - _held"))
        .withColumn(
            "_valid",
            F.expr(f"(_held * {valid} + {valid + test - 1}) div {valid + test}"),
        )
        .withColumn(
            "split",
            F.expr(
                "IF(_no <= _train, 'train', IF(_no <= _train + _valid, 'valid', 'test'))"
            ),
        )
        .withColumns(
            {"_size": F.expr(f"_train div {k}"), "_spare": F.expr(f"_train % {k}")}
        )
        .withColumn(
            "fold",
            F.expr("""
                int(CASE WHEN _no <= _spare * (_size + 1) THEN (_no - 1) div (_size + 1)
                         WHEN _no <= _train THEN (_no - 1 - _spare) div _size END)"""),
        )
        .select(*df.columns, "split", "fold")
    )


def _digest(key: str, seed: int | str) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
