"""Jobs that load the raw cafe tables into curated, query-ready tables."""

from __future__ import annotations

import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.labels import clean_label
from tallyworks.functions.numbers import as_money
from tallyworks.operators.batches import BatchKeys
from tallyworks.operators.checks import require_unique
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.measures import (
    ORDERS,
    QUANTITY,
    SALES,
    Measure,
    aggregate_measures,
)
from tallyworks.operators.sales import (
    conform_labels,
    aggregate_order_totals,
    sales_fact,
)
from tallyworks.plans.cafe.inputs import read_tables
from tallyworks.session import run_concurrently
from tallyworks.sources.catalog import read_table
from tallyworks.sources.store import Release, latest_release, publish
from tallyworks.workspace import materialize, resolve_output_location

PRIMARY_KEYS = {
    "cafe_orders": "order_id",
    "cafe_order_details": "detail_id",
    "cafe_customers": "customer_id",
    "cafe_products": "product_id",
    "cafe_stores": "store_id",
}
# Tables referenced by each table's foreign keys. Rows with an unmatched key are reported but still loaded.
REFERENCED_TABLES = {
    "cafe_orders": ("cafe_customers", "cafe_stores"),
    "cafe_order_details": ("cafe_products",),
}

FACT_ATTRIBUTES = (
    "detail_id order_id order_date customer_id tier gender store_id store_name channel payment_method "
    "product_id product_name category quantity"
).split()

LAST_LOADED = Measure("last_loaded_at", "max(loaded_at)")


def retail_tables_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the five cafe tables, clean their labels, write them, and return one audit row per table.

    Order lines with no quantity, price or matching order go to ``rejected_lines`` with a reject reason. Each output
    row records its occurrence count in the source (``n_copies``) and whether its labels changed (``was_cleaned``).
    The job fails if rows share a primary key but are not exact duplicates.
    """
    read_tasks = (partial(read_table, spark, source, table) for table in PRIMARY_KEYS)
    raw = dict(zip(PRIMARY_KEYS, run_concurrently(spark, *read_tasks)))
    with publish(spark, output) as release:
        run_concurrently(
            spark,
            *(partial(_load_table, release, table, raw) for table in PRIMARY_KEYS),
        )
        return release.write("load_audit", _build_load_audit(release))


def sales_fact_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write one row per order line with order, customer, store and product attributes, plus sales, cost and profit.

    The written table also includes the store's ``city`` and is partitioned by month. The sales reports can read it
    instead of the raw tables. The job fails on duplicate dimension keys, which would fan out the join.
    """
    orders, details = read_tables(spark, source, "orders", "order_details").values()
    dimensions = read_tables(spark, source, "customers", "products", "stores")
    run_concurrently(
        spark,
        *(
            partial(require_unique, df, [PRIMARY_KEYS[f"cafe_{name}"]], name)
            for name, df in dimensions.items()
        ),
    )
    fact = sales_fact(orders, details, **dimensions).select(
        *FACT_ATTRIBUTES,
        *(
            as_money(amount_col).alias(amount_col)
            for amount_col in ("sales", "cost", "profit")
        ),
        "city",
        F.trunc("order_date", "month").alias("order_month"),
    )
    with publish(spark, output) as release:
        return release.write("sales_fact", fact, partition_by=["order_month"]).drop(
            "city", "order_month"
        )


def sales_incremental_refresh(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the orders loaded since the last run into the table of daily sales per store.

    The backlog is split into ``batches`` equal load-time intervals. Each batch is published with its watermark,
    so an interrupted run resumes from there. A late-arriving order updates the totals for its order date.
    """
    output = resolve_output_location(spark, output)
    orders = read_table(spark, source, "cafe_orders")
    details = read_table(spark, source, "cafe_order_details")
    backlog = _filter_unmerged_orders(orders, latest_release(spark, output))
    start, end = backlog.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    batch_cutoffs = (
        {end - (end - start) * i / batches for i in range(batches)} if end else set()
    )
    for loaded_until in sorted(batch_cutoffs):
        with publish(spark, output) as release:
            _merge_orders(release, orders, details, loaded_until)
    release = latest_release(spark, output)
    return (
        release.read("daily_sales")
        if "daily_sales" in release.tables
        else _aggregate_daily_sales(backlog, details)
    )


def _load_table(release: Release, table: str, raw: dict[str, DataFrame]) -> None:
    df = _deduplicate_and_conform(raw[table])
    if table == "cafe_order_details":
        df = materialize(_with_reject_reason(df, raw))
        release.write("rejected_lines", df.filter("reject_reason IS NOT NULL"))
        df = df.filter("reject_reason IS NULL").drop("reject_reason")
    require_unique(release.write(table, df), [PRIMARY_KEYS[table]], table)


def _deduplicate_and_conform(raw: DataFrame) -> DataFrame:
    deduplicated = raw.groupBy(*raw.columns).agg(F.count("*").alias("n_copies"))
    label_cols = [name for name, dtype in raw.dtypes if dtype == "string"]
    was_cleaned = F.array(*label_cols) != F.array(*map(clean_label, label_cols))
    return conform_labels(deduplicated.withColumn("was_cleaned", was_cleaned))


def _with_reject_reason(lines: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    order_ids = (
        raw["cafe_orders"]
        .select("order_id")
        .distinct()
        .withColumn("has_order", F.lit(True))
    )
    reason = (
        F.when(F.isnull("quantity"), "no_quantity")
        .when(F.isnull("unit_price"), "no_price")
        .when(F.isnull("has_order"), "unknown_order")
    )
    joined = lookup_join(
        lines,
        order_ids,
        "order_id",
        ["detail_id"],
        key_source=raw["cafe_order_details"],
    )
    return joined.select(*lines.columns, reason.alias("reject_reason"))


def _build_load_audit(release: Release) -> DataFrame:
    """Compute audit counts from the written tables, so they reflect what downstream readers will see."""
    table_names = release.spark.range(1).select(
        F.explode(F.lit(list(PRIMARY_KEYS))).alias("table_name")
    )
    rejected = release.read("rejected_lines").selectExpr(
        "'cafe_order_details' AS table_name", "n_copies AS read", "1 AS rejected"
    )
    audit_inputs = [
        table_names,
        rejected,
        *(_count_loaded_by_foreign_keys(release, table) for table in PRIMARY_KEYS),
    ]
    metrics = ("read", "rejected", "loaded", "cleaned", "unmatched")
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), audit_inputs
        )
        .groupBy("table_name")
        .agg(
            *(
                F.expr(f"coalesce(sum({metric}), 0) AS rows_{metric}")
                for metric in metrics
            )
        )
        .selectExpr(
            "table_name",
            "rows_read",
            "rows_read - rows_rejected - rows_loaded AS rows_repeated",
            *(f"rows_{metric}" for metric in metrics[1:]),
        )
    )


def _count_loaded_by_foreign_keys(release: Release, table: str) -> DataFrame:
    """Count rows per foreign key combination, aggregating before the joins to avoid repeated lookups of hot keys."""
    ref_tables = REFERENCED_TABLES.get(table, ())
    keys = [PRIMARY_KEYS[ref_table] for ref_table in ref_tables]
    counts = (
        release.read(table)
        .groupBy(*keys)
        .agg(
            F.sum("n_copies").alias("read"),
            F.count("*").alias("loaded"),
            F.count_if("was_cleaned").alias("cleaned"),
        )
    )
    unmatched_conditions = ["false"]
    for ref_table, key in zip(ref_tables, keys):
        counts = lookup_join(
            counts,
            release.read(ref_table).selectExpr(key, f"true AS in_{ref_table}"),
            key,
            keys,
        )
        unmatched_conditions.append(f"({key} IS NOT NULL AND in_{ref_table} IS NULL)")
    unmatched_expr = f"IF({' OR '.join(unmatched_conditions)}, loaded, 0) AS unmatched"
    return counts.selectExpr(
        f"'{table}' AS table_name", "read", "loaded", "cleaned", unmatched_expr
    )


def _filter_unmerged_orders(orders: DataFrame, release: Release) -> DataFrame:
    """Return the orders that have not been merged yet.

    Orders can arrive after a run with a load time equal to its watermark, so those are checked by order ID.
    """
    if "loaded_until" not in release.state:
        return orders
    watermark = F.lit(release.state["loaded_until"]).cast("timestamp_ntz")
    after_watermark = orders.filter(F.col("loaded_at") > watermark)
    if "last_merged_orders" not in release.tables:
        return after_watermark
    at_watermark = orders.filter(F.col("loaded_at") == watermark).distinct()
    return after_watermark.union(
        at_watermark.join(release.read("last_merged_orders"), "order_id", "left_anti")
    )


def _aggregate_daily_sales(orders: DataFrame, details: DataFrame) -> DataFrame:
    totals = aggregate_order_totals(
        orders, BatchKeys(orders.select("order_id")).near(details)
    )
    return aggregate_measures(
        totals, ["order_date", "store_id"], [ORDERS, QUANTITY, SALES, LAST_LOADED]
    )


def _merge_orders(
    release: Release,
    orders: DataFrame,
    details: DataFrame,
    loaded_until: datetime.datetime,
) -> None:
    cutoff = F.lit(loaded_until.isoformat()).cast("timestamp_ntz")
    batch = _filter_unmerged_orders(orders, release).filter(
        F.col("loaded_at") <= cutoff
    )
    last_merged = (
        orders.filter(F.col("loaded_at") == cutoff).select("order_id").distinct()
    )
    agg_exprs = [
        F.sum(column).alias(column) for column in ("n_orders", "quantity", "sales")
    ]
    agg_exprs.append(F.max("last_loaded_at").alias("last_loaded_at"))
    run_concurrently(
        release.spark,
        lambda: release.accumulate(
            "daily_sales",
            _aggregate_daily_sales(batch, details),
            ["order_date", "store_id"],
            agg_exprs,
        ),
        lambda: release.write("last_merged_orders", last_merged),
    )
    release.state["loaded_until"] = loaded_until.isoformat()
