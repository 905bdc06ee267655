"""Market basket analysis and order feature encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.baskets import item_pairs
from tallyworks.operators.measures import Filters
from tallyworks.operators.sparse_encoding import SparseOneHot
from tallyworks.plans.cafe.inputs import read_conformed, read_sales_fact
from tallyworks.sources.encoders import save_encoder
from tallyworks.sources.store import publish

ORDER_ATTRIBUTES = ("customer_id", "store_id", "channel", "payment_method")


def products_bought_together(
    spark: SparkSession,
    source: str,
    filters: Filters | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Compute support, confidence and lift for co-purchased product pairs, to inform bundles and add-on offers.

    A product counts once per order, and only if its quantity net of refunds is positive in that order. ``filters``
    and ``fact`` behave as in the sales reports.
    """
    lines = read_sales_fact(spark, source, filters=filters, fact=fact).dropna(
        subset=["product_id"]
    )
    purchases = (
        lines.groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("quantity"))
        .filter("quantity > 0")
    )
    return item_pairs(purchases, "order_id", "product_id", "partner_id")


def order_indicator_vectors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    columns: Sequence[str] = ORDER_ATTRIBUTES,
) -> DataFrame:
    """One-hot encode each order's customer, store, channel and payment method; write the sparse vectors and encoder.

    Every customer except the first has an indicator. The result lists the positions and names of active indicators.
    """
    orders = read_conformed(spark, source, "orders").select("order_id", *columns)
    with publish(spark, output) as release:
        encoder = save_encoder(release, SparseOneHot.fit(orders, columns))
        encoded = encoder.transform(orders, ["order_id"]).drop(*columns).distinct()
        return release.write(
            "order_vectors", encoded.withColumn("indicators", encoder.vector())
        ).drop("indicators")
