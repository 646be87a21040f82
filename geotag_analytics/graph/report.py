"""Report tables of a tag graph and its community partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotag_analytics.graph.build import TagGraph, density_expr, graph_size, node_degree
from geotag_analytics.operators.scalars import with_scalars


def graph_stats(graph: TagGraph, communities: DataFrame) -> DataFrame:
    """One row: nodes, edges, density, mean degree 2m / n (null without nodes), communities."""
    n, m = F.col("n"), F.col("m")
    count = communities.agg(F.count_distinct("community").alias("communities"))
    return with_scalars(graph_size(graph), count).select(
        n.cast("bigint").alias("nodes"),
        m.cast("bigint").alias("edges"),
        density_expr().alias("density"),
        F.when(n == 0, F.lit(None).cast("double")).otherwise(2.0 * m / n).alias("avg_degree"),
        F.col("communities").cast("bigint").alias("communities"),
    )


def community_summary(graph: TagGraph, communities: DataFrame, shown: int = 5) -> DataFrame:
    """Per community: size, its first ``shown`` members in node order, and how many more.

    Only the first ``shown`` members per community are collected.
    """
    members = graph.nodes.join(communities, "id").withColumn(
        "_rn", F.row_number().over(Window.partitionBy("community").orderBy("idx"))
    )
    firsts = F.array_sort(F.collect_list(F.when(F.col("_rn") <= shown, F.struct("idx", "id"))))
    return (
        members.groupBy("community")
        .agg(F.count(F.lit(1)).alias("size"), firsts.alias("_first"))
        .select(
            F.col("community").cast("bigint").alias("community"),
            F.col("size").cast("bigint").alias("size"),
            F.array_join(F.col("_first.id"), ", ").alias("first_members"),
            F.greatest(F.col("size") - shown, F.lit(0)).cast("bigint").alias("more"),
        )
        .orderBy("community")
    )


def graph_attributes(graph: TagGraph, communities: DataFrame) -> DataFrame:
    """Drawing attributes: node count, degree, community and size; edge weight and width."""
    null_s, null_l, null_d = (F.lit(None).cast(t) for t in ("string", "bigint", "double"))
    nodes = (
        graph.nodes.join(node_degree(graph), "id")
        .join(communities, "id", "left")
        .select(
            F.lit("node").alias("element"), "id", "count", "degree",
            F.col("community").cast("bigint").alias("community"),
            (10 + F.col("count") / 100.0).alias("size"),
            null_s.alias("source"), null_s.alias("target"), null_l.alias("weight"), null_d.alias("width"),
        )
    )
    edges = graph.edges.select(
        F.lit("edge").alias("element"), null_s.alias("id"), null_l.alias("count"), null_l.alias("degree"),
        null_l.alias("community"), null_d.alias("size"),
        "source", "target", "weight", (0.5 + F.col("weight") / 50.0).alias("width"),
    )
    return nodes.unionByName(edges)


def graph_modularity(graph: TagGraph, communities: DataFrame) -> DataFrame:
    """One row: weighted ``modularity`` of the communities, null for a graph without edges.

    A self-loop counts once in the weights and twice in the degree of its node.
    """
    edges = graph.edges.join(communities.toDF("source", "from"), "source").join(communities.toDF("target", "to"), "target")
    inside = F.when(F.col("from") == F.col("to"), F.col("weight")).otherwise(F.lit(0).cast("bigint"))
    ends = F.array(
        F.struct(F.col("from").alias("community"), F.col("weight").alias("degree"), inside.alias("inside")),
        F.struct(F.col("to").alias("community"), F.col("weight").alias("degree"), F.lit(0).cast("bigint").alias("inside")),
    )
    totals = edges.select(F.inline(ends)).groupBy("community").agg(
        F.sum("degree").cast("double").alias("degree"), F.sum("inside").alias("inside")
    )
    # The degrees of all communities add up to twice the weight of the graph.
    twice = F.sum("degree")
    return totals.agg(
        (2 * F.sum("inside") / twice - F.sum(F.col("degree") * F.col("degree")) / (twice * twice)).alias("modularity")
    )
