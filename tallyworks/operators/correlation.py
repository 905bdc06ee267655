"""Pearson correlations over pairwise-complete rows. The result is null if either variable is constant."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import safe_divide, variance
from tallyworks.operators.sizing import create_local_df


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one correlation per ordered column pair, with heatmap labels and values for the lower triangle."""
    pairs = list(combinations_with_replacement(columns, 2))
    cells = [(pair_id, a, b, False) for pair_id, (a, b) in enumerate(pairs)]
    cells += [(pair_id, b, a, True) for pair_id, (a, b) in enumerate(pairs) if a != b]
    layout_df = create_local_df(
        df.sparkSession,
        cells,
        "pair int, column_a string, column_b string, is_lower boolean",
    )

    def keep_lower_triangle(value: Column) -> Column:
        return F.when(F.col("is_lower"), value)

    correlations_df = _correlate(df, [(f"`{a}`", f"`{b}`") for a, b in pairs])
    return (
        layout_df.join(F.broadcast(correlations_df), "pair", "left")
        .fillna({"n_pairs": 0})
        .select(
            "column_a",
            "column_b",
            "n_pairs",
            "r",
            keep_lower_triangle(F.upper("column_a")).alias("heatmap_row"),
            keep_lower_triangle(F.upper("column_b")).alias("heatmap_column"),
            keep_lower_triangle(F.bround("r", 2).cast("decimal(3,2)")).alias(
                "heatmap_r"
            ),
        )
    )


def corr_lower_triangle(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return only the heatmap cells, with one row per unordered pair of distinct columns."""
    cells_df = corr_matrix(df, columns).filter("heatmap_row IS NOT NULL")
    return cells_df.select("heatmap_row", "heatmap_column", "heatmap_r")


def target_correlation(
    df: DataFrame, features: Mapping[str, str], target_expr: str
) -> DataFrame:
    """Rank features by signed correlation with the target. ``features`` maps names to SQL expressions."""
    names_df = create_local_df(
        df.sparkSession, enumerate(features), "pair int, feature string"
    )
    correlations_df = _correlate(
        df, [(feature_expr, target_expr) for feature_expr in features.values()]
    )
    # Round so that correlations differing only by floating-point noise are treated as ties.
    rank_window = Window.orderBy(F.round("r", 12).desc_nulls_last(), "feature")
    return names_df.join(F.broadcast(correlations_df), "pair", "left").select(
        "feature", "r", F.row_number().over(rank_window).alias("rank_no")
    )


def _correlate(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``(pair, n_pairs, r)`` for pairs of SQL expressions, indexed from 0.

    Each row is unpivoted into one narrow row per pair and immediately aggregated. Unlike a single wide
    aggregation, this stays within Spark's codegen limits for any number of pairs.
    """
    stack_args = ", ".join(
        f"{pair_id}, double({x}), double({y})" for pair_id, (x, y) in enumerate(pairs)
    )
    return (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
        .filter("x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x + y)")
        .groupBy("pair")
        .agg(
            F.count("*").alias("n_pairs"),
            safe_divide(
                F.covar_pop("x", "y"), F.sqrt(variance("x") * variance("y"))
            ).alias("r"),
        )
        .withColumn("r", F.expr("IF(abs(r) > 1, sign(r), r)"))
    )
