"""Helpers for inspecting a DataFrame's physical plan, partition skew and shuffle size."""

import contextlib
import io
from collections import Counter

from pyspark.sql import functions as F


def physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def shuffled_bytes(df):
    """Execute ``df`` and return its total shuffle data size. It must be planned with adaptive query execution off."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total_bytes = 0
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        total_bytes += (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
    return total_bytes
