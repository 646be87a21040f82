"""Tag co-occurrence graph as two DataFrames: nodes and undirected weighted edges.

Counting happens where the data is: tags and tag pairs are generated per
report and summed with map-side combine, so a tag carried by a third of all
reports costs one partial row per task.  A row holding a tag m times yields
that tag's pairs as one weighted row (m * (m - 1) / 2 self-pairs, m * m' pairs
with another tag of multiplicity m'), never one row per position pair.

The node set is the top-n tags, so it is bounded by ``top_n`` and safe to
broadcast: reports lose all other tags before pairs are made.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from geotag_analytics.operators.scalars import with_scalars

BROADCAST_NODE_LIMIT = 100_000
NODES_PER_PARTITION = 50_000
PAIRS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class TagGraph:
    """``nodes(id, count, idx)`` with ``idx`` the 0-based node order (count desc, id asc),
    and ``edges(source, target, weight)`` with ``source <= target``; self-loops allowed."""

    nodes: DataFrame
    edges: DataFrame
    top_n: int = 50

    @property
    def node_partitions(self) -> int:
        """Partitions for tables with at most one row per node."""
        return max(1, -(-self.top_n // NODES_PER_PARTITION))

    @property
    def pair_partitions(self) -> int:
        """Partitions for tables with at most one row per node pair (edges, BFS levels)."""
        return max(1, -(-(self.top_n * self.top_n) // PAIRS_PER_PARTITION))


def tag_frequency(reports: DataFrame) -> DataFrame:
    """Occurrences of every tag in any position; repeats within a row count each time."""
    return (
        reports.select(F.explode("complaint_types").alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("tag_count"))
    )


def tag_cooccurrence(reports: DataFrame) -> DataFrame:
    """Weight of every tag pair over all pairs of positions in each row's sorted tag list."""
    tags = F.array_sort("complaint_types")
    rows = reports.where(F.size("complaint_types") >= 2).select(tags.alias("t"))
    distinct = F.array_distinct("t")
    rows = rows.select(
        distinct.alias("d"),
        F.transform(distinct, lambda x: F.size(F.filter("t", lambda y: y == x))).alias("m"),
    )
    n = F.size("d")

    def pairs_from(x, i):
        mi = F.element_at("m", i + 1).cast("bigint")
        return F.transform(
            F.slice("d", i + 1, n - i),
            lambda y, j: F.struct(
                x.alias("source"),
                y.alias("target"),
                F.when(j == 0, mi * (mi - 1) / 2)
                .otherwise(mi * F.element_at("m", i + j + 1))
                .cast("bigint")
                .alias("weight"),
            ),
        )

    pairs = rows.select(F.inline(F.flatten(F.transform("d", pairs_from))))
    return (
        pairs.where(F.col("weight") > 0)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def top_tags(reports: DataFrame, top_n: int = 50) -> DataFrame:
    """The ``top_n`` most frequent tags as nodes ``(id, count, idx)``; ties by tag ascending."""
    freq = tag_frequency(reports)
    top = freq.orderBy(F.desc("tag_count"), F.asc("tag")).limit(top_n)
    # At most top_n rows reach this window.
    w = Window.orderBy(F.desc("tag_count"), F.asc("tag"))
    return top.select(
        F.col("tag").alias("id"),
        F.col("tag_count").alias("count"),
        (F.row_number().over(w) - 1).cast("bigint").alias("idx"),
    )


def _node_side(nodes: DataFrame, top_n: int, name: str) -> DataFrame:
    side = nodes.select(F.col("id").alias(name))
    return F.broadcast(side) if top_n <= BROADCAST_NODE_LIMIT else side


def edge_semi_join(pairs: DataFrame, nodes: DataFrame, top_n: int = 50) -> DataFrame:
    """Pairs whose two ends are both nodes (two semi-joins against the bounded node set)."""
    return (
        pairs.join(_node_side(nodes, top_n, "source"), "source", "left_semi")
        .join(_node_side(nodes, top_n, "target"), "target", "left_semi")
        .select("source", "target", "weight")
    )


def _only_nodes(reports: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each report's tags that are nodes, repeats kept, so that no pairs of other tags are made."""
    ids = nodes.agg(F.collect_list("id").alias("ids"))
    kept = F.filter("complaint_types", lambda tag: F.array_contains("ids", tag))
    return with_scalars(reports.select("complaint_types"), ids).select(kept.alias("complaint_types"))


def build_graph(
    reports: DataFrame, min_edge_weight: int = 5, top_n: int = 50, strict: bool = False
) -> TagGraph:
    """Top-n tags as nodes; pairs among them weighing at least ``min_edge_weight`` as edges.

    With ``strict`` the threshold is exclusive (weight > min_edge_weight).
    Isolated nodes stay in the graph.
    """
    nodes = top_tags(reports, top_n)
    pairs = tag_cooccurrence(_only_nodes(reports, nodes))
    keep = F.col("weight") > min_edge_weight if strict else F.col("weight") >= min_edge_weight
    return TagGraph(nodes, pairs.where(keep), top_n)


def graph_records(graph: TagGraph) -> DataFrame:
    """Nodes and edges as one table of 'node' and 'edge' records; unused columns null."""
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    nodes = graph.nodes.select(
        F.lit("node").alias("element"), "id", "count", F.col("id").alias("label"),
        null_s.alias("source"), null_s.alias("target"), null_l.alias("weight"),
    )
    edges = graph.edges.select(
        F.lit("edge").alias("element"), null_s.alias("id"), null_l.alias("count"), null_s.alias("label"),
        "source", "target", "weight",
    )
    return nodes.unionByName(edges)


def node_degree(graph: TagGraph) -> DataFrame:
    """Edge ends at each node; a self-loop adds 2 and isolated nodes have 0."""
    ends = graph.edges.select(F.explode(F.array("source", "target")).alias("id"))
    counts = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    return graph.nodes.select("id").join(counts, "id", "left").select(
        "id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")
    )


def graph_size(graph: TagGraph) -> DataFrame:
    """One row: n nodes and m edges."""
    n = graph.nodes.agg(F.count(F.lit(1)).alias("n"))
    m = graph.edges.agg(F.count(F.lit(1)).alias("m"))
    return with_scalars(n, m)


def degree_centrality(graph: TagGraph) -> DataFrame:
    """degree / (n - 1), and 1 for the single node of a one-node graph."""
    size = graph_size(graph).select("n")
    return with_scalars(node_degree(graph), size).select(
        "id",
        F.when(F.col("n") == 1, F.lit(1.0))
        .otherwise(F.col("degree") / (F.col("n") - 1))
        .alias("degree_centrality"),
    )


def density_expr() -> F.Column:
    n, m = F.col("n"), F.col("m")
    return F.when((m == 0) | (n <= 1), F.lit(0.0)).otherwise(2.0 * m / (n * (n - 1)))


def graph_density(graph: TagGraph) -> DataFrame:
    """2m / (n(n - 1)); 0 with no edges or at most one node."""
    return graph_size(graph).select(density_expr().alias("density"))


def top_connections(graph: TagGraph, n_top: int = 10) -> DataFrame:
    """Heaviest edges, ties by (source, target), ranked from 1."""
    top = graph.edges.orderBy(F.desc("weight"), "source", "target").limit(n_top)
    w = Window.orderBy(F.desc("weight"), "source", "target")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("source").alias("type_1"),
        F.col("target").alias("type_2"),
        F.col("weight").alias("co_occurrences"),
    )


def top_degree_nodes(graph: TagGraph, n_top: int = 10) -> DataFrame:
    """Nodes of highest degree, ties by id, ranked from 1."""
    top = node_degree(graph).orderBy(F.desc("degree"), "id").limit(n_top)
    w = Window.orderBy(F.desc("degree"), "id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "degree")
