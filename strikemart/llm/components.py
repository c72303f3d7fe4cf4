"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from strikemart.llm.frames import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component.

    `input_edges` has two columns of the same orderable type. Roots are omitted from the output.
    Edges are directed from the larger node to the smaller. In each iteration, a node takes its
    smallest target as its parent and repoints that edge to its grandparent (pointer jumping); its
    other edges are rewired to the parents of both endpoints.

    Path lengths halve, so the iteration count is logarithmic in component size. No step collects
    adjacency lists, and each iteration is materialized, so losing an executor only requires
    recomputing part of one iteration.
    """
    edges = _deduplicate_edges(
        input_edges, *map(col, input_edges.columns), moved=lit(True)
    )
    while not edges.filter("moved").isEmpty():
        parents = stage(edges.groupBy("node").agg(F.min("target").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("target", "next"), "target", "left"
        )
        is_parent_edge = col("target") == col("parent")
        edges = _deduplicate_edges(
            joined,
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("next", "target"),
            moved=~is_parent_edge | col("next").isNotNull(),
        )
    return edges.select("node", col("target").alias("root"))


def _deduplicate_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = [greatest(src, dst).alias("node"), least(src, dst).alias("target")]
    return stage(
        edges.filter(src != dst).groupBy(*endpoints).agg(bool_or(moved).alias("moved"))
    )
