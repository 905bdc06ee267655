"""Market basket analysis: find items that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.workspace import materialize

# Larger baskets are split into chunks of about this size, and the chunk pairs are distributed across tasks.
ITEMS_PER_PART = 256


def item_pairs(
    items: DataFrame, basket_col: str, item_col: str, partner_col: str
) -> DataFrame:
    """Compute pairwise association rules from one row per basket and item.

    Each ordered pair that co-occurs in a basket gets ``n_together``, ``support``, ``confidence``, ``lift``, and a
    1-based ``partner_rank``, ordered by count descending and then by partner ascending.
    """
    n_chunks = F.ceil(
        F.count("*").over(Window.partitionBy(basket_col)) / ITEMS_PER_PART
    )
    chunks = items.withColumn("_parts", n_chunks).withColumn(
        "_part", F.pmod(F.xxhash64(item_col), F.col("_parts"))
    )
    chunks = materialize(
        chunks.groupBy(basket_col, "_parts", "_part").agg(
            F.collect_list(item_col).alias("_items")
        )
    )
    large_baskets = chunks.filter("_parts > 1")
    left = large_baskets.select(
        basket_col,
        F.expr("explode(sequence(0L, _parts - 1)) AS _other"),
        "_part",
        "_items",
    )
    right = left.toDF(basket_col, "_part", "_other", "_partners")
    chunk_pairs = left.join(right, [basket_col, "_part", "_other"]).select(
        "_items", "_partners"
    )
    chunk_pairs = chunk_pairs.union(
        chunks.filter("_parts = 1").select("_items", "_items")
    )
    pairs = chunk_pairs.withColumn(item_col, F.explode("_items")).select(
        item_col, F.explode("_partners").alias(partner_col)
    )
    # An item's self-pair count is the number of baskets that contain it.
    counts = materialize(
        pairs.groupBy(item_col, partner_col).agg(F.count("*").alias("n_together"))
    )
    is_self_pair = F.col(item_col) == F.col(partner_col)
    n_baskets = chunks.select(basket_col).distinct().count()

    rules = counts.filter(~is_self_pair)
    item_counts = counts.filter(is_self_pair).drop(partner_col)
    rules = lookup_join(
        rules, item_counts.toDF(partner_col, "_with_partner"), partner_col, [item_col]
    )
    rules = lookup_join(
        rules,
        item_counts.toDF(item_col, "_with_item"),
        item_col,
        [partner_col],
        key_source=counts,
    )
    confidence = F.col("n_together") / F.col("_with_item")
    return rules.select(
        item_col,
        partner_col,
        "n_together",
        (F.col("n_together") / n_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence * n_baskets / F.col("_with_partner")).alias("lift"),
        F.row_number()
        .over(Window.partitionBy(item_col).orderBy(F.desc("n_together"), partner_col))
        .alias("partner_rank"),
    )
