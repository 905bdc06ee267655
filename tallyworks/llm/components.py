"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge (``a``, ``b``) to another node with a representative of its ``component``.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. This removes a constant
    fraction of the nodes for any graph shape, so even a long chain takes a logarithmic number of iterations. Edges are
    pre-aggregated, and all joins are between materialised tables, so Spark can split a hub node's skewed partition.
    """
    mappings: list[DataFrame] = []
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        priority = F.xxhash64(F.lit(len(mappings)), "neighbour")
        mapping = stored(
            neighbours.groupBy("node").agg(
                F.min_by("neighbour", priority).alias("component")
            )
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges = _canonicalize_edges(edges)

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return stored(components) if mappings else components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return stored(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
