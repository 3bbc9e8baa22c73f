"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from stopwise.llm.storage import MaterializedTable, drop_materialized, store
from stopwise.operators.lookup import join_lookup


def connected_components(
    edge_list: DataFrame, like: DataFrame | None = None
) -> MaterializedTable:
    """Map each `node` in a two-column edge list to `parent`, the smallest id in its component.

    Roots (the smallest ids) have no row. Every edge is directed toward its smaller endpoint. Each
    iteration applies pointer jumping, redirecting an edge to its parent's smallest parent, and for
    a node with several parents it links the others to the smallest. This repeats until every
    component is a star. Path lengths halve with each iteration. `like` is passed to `store`.
    """
    edges = _store_edges(edge_list, *map(col, edge_list.columns), like)
    while True:
        endpoints = edges.rows.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (id, parent)"
        )
        nodes = endpoints.groupBy("id").agg(
            F.min("parent").alias("lowest"), count("*").alias("n")
        )
        inner_nodes = nodes.filter("lowest IS NOT NULL AND n > 1").drop("n")
        inner_nodes = store(inner_nodes, "inner-nodes", edges.rows)
        if inner_nodes.rows.isEmpty():
            drop_materialized(inner_nodes)
            return edges
        joined = join_lookup(
            edges.rows,
            inner_nodes.rows.toDF("node", "lowest"),
            ["node"],
            "left",
            "parent",
        )
        grandparents = inner_nodes.rows.toDF("parent", "above")
        joined = join_lookup(
            joined, grandparents, ["parent"], "left", "node", like=edges.rows
        )
        src = when(col("parent") != col("lowest"), col("lowest")).otherwise(col("node"))
        prev_edges = edges
        edges = _store_edges(joined, src, coalesce("above", "parent"), edges.rows)
        drop_materialized(prev_edges, inner_nodes)


def _store_edges(
    df: DataFrame, src: Column, dst: Column, like: DataFrame | None
) -> MaterializedTable:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    return store(df.filter(src != dst).select(*endpoints).distinct(), "edges", like)
