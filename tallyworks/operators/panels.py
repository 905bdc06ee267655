"""Sales KPIs for all dashboard panels, computed in a single pass over the order lines.

Distinct counts of stores and orders would expand each line into three rows per panel. However, a panel can only
split an order by line-level columns. Flagging one row per order and group makes order counts additive, so every
panel can be rolled up from one aggregate whose size depends only on the cardinality of the dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import null_as_zero, percent
from tallyworks.operators.measures import PROFIT, QUANTITY, SALES
from tallyworks.workspace import materialize

# Sales fact columns that can vary between lines of the same order.
_LINE_COLUMNS = ("category", "product_name", "product_id")


def kpi_panels(fact_df: DataFrame, panels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return store and order counts, quantity, sales, profit and share of total sales for each panel's groups.

    ``panels`` maps each panel name to its grouping columns, and no two panels may use the same set. Nulls form
    their own group, and columns that a panel doesn't group by are also null. A ``total`` panel row is always
    included, even for empty input.
    """
    panels = {"total": (), **panels}
    dimensions = list(dict.fromkeys(column for by in panels.values() for column in by))
    keys = list(dict.fromkeys(["store_id", *dimensions]))
    aggs = [measure.column for measure in (QUANTITY, SALES, PROFIT)]

    def select_by_panel(exprs: Mapping[str, Column]) -> Column:
        grouping_bits = {
            name: [key not in ("store_id", *by) for key in reversed(keys)]
            for name, by in panels.items()
        }
        grouping_ids = {
            name: sum(bit << i for i, bit in enumerate(bits))
            for name, bits in grouping_bits.items()
        }
        return F.coalesce(
            *(
                F.when(F.grouping_id() == grouping_ids[name], expr)
                for name, expr in exprs.items()
            )
        )

    order_groups_df = fact_df.groupBy("order_id", *keys).agg(*aggs)
    flags = {
        _order_count_column_name(by): _is_first_order_line(by, keys)
        for by in panels.values()
    }
    base_df = (
        order_groups_df.withColumns(flags)
        .groupBy(*keys)
        .agg(*(F.count_if(c).alias(c) for c in flags), *aggs)
    )
    per_store_df = base_df.groupingSets(
        [list(dict.fromkeys(["store_id", *by])) for by in panels.values()], *keys
    ).agg(
        select_by_panel({name: F.lit(name) for name in panels}).alias("panel"),
        select_by_panel(
            {name: F.sum(_order_count_column_name(by)) for name, by in panels.items()}
        ).alias("n_orders"),
        *aggs,
    )
    kpi_df = materialize(
        per_store_df.unionByName(
            fact_df.sparkSession.sql("SELECT 'total' AS panel"),
            allowMissingColumns=True,
        )
        .groupBy(
            "panel",
            *(_mask_label_by_panel(dimension, panels) for dimension in dimensions),
        )
        .agg(
            F.count("store_id").alias("n_stores"),
            null_as_zero(F.sum("n_orders")).alias("n_orders"),
            *aggs,
        )
    )
    return kpi_df.withColumn(
        "sales_pct",
        percent("sales", kpi_df.filter("panel = 'total'").select("sales").scalar()),
    )


def _order_count_column_name(by: Sequence[str]) -> str:
    return "_".join(["_orders", *(column for column in _LINE_COLUMNS if column in by)])


def _is_first_order_line(by: Sequence[str], keys: Sequence[str]) -> Column:
    window = Window.partitionBy(
        "order_id", *(column for column in _LINE_COLUMNS if column in by)
    )
    sort_columns = [
        column for column in _LINE_COLUMNS if column in keys and column not in by
    ]
    return F.row_number().over(window.orderBy(*sort_columns or ["order_id"])) == 1


def _mask_label_by_panel(label: str, panels: Mapping[str, Sequence[str]]) -> Column:
    return F.when(
        F.col("panel").isin([name for name, by in panels.items() if label in by]),
        F.col(label),
    ).alias(label)
