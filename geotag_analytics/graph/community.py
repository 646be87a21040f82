"""Louvain communities (Blondel et al., 2008) as deterministic rounds of keyed sums and joins.

Modularity is weighted with resolution 1: Q = sum over communities c of
L_c / m - (D_c / 2m)^2, where m is the total edge weight (a self-loop once),
L_c the weight inside c and D_c the summed weighted degree (a self-loop
twice).  All gains are kept as exact integers scaled by 2m^2, so ties are real
ties and every run on any partitioning picks the same moves: the best community
by gain, ties to the lowest community index.

Each round computes every node's best positive move and makes those moves
that are the best move touching both their source and their target
community.  Such moves share no community, so their gains add up and every
round strictly raises modularity (the round's best move is always made).  A
level ends when no node can gain; its communities are contracted into super-nodes (inner weight becomes
a self-loop) and the next level starts.  When a level makes no move, no merge
of two communities can raise modularity any more.
"""

from __future__ import annotations

from operator import add

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotag_analytics.graph.build import TagGraph
from geotag_analytics.session import checkpoint_dir

EXACT = "decimal(38,0)"


def _indexed_edges(graph: TagGraph) -> DataFrame:
    """Edges on integer node indices (a <= b) with exact weights."""
    idx = graph.nodes.select("id", "idx")
    a = idx.withColumnRenamed("id", "source").withColumnRenamed("idx", "a")
    b = idx.withColumnRenamed("id", "target").withColumnRenamed("idx", "b")
    e = graph.edges.join(a, "source").join(b, "target")
    return e.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.col("weight").cast(EXACT).alias("w")
    )


def _degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    ends = edges.select(F.explode(F.array("a", "b")).alias("v"), "w")
    k = ends.groupBy("v").agg(F.sum("w").cast(EXACT).alias("k"))
    return vertices.join(k, "v", "left").select("v", F.coalesce("k", F.lit(0).cast(EXACT)).alias("k"))


def modularity_scaled(
    assign: DataFrame, edges: DataFrame, degrees: DataFrame, m: int
) -> int:
    """4 m^2 Q as an exact integer for the assignment (v, c)."""
    ca = assign.withColumnRenamed("v", "a").withColumnRenamed("c", "ca")
    cb = assign.withColumnRenamed("v", "b").withColumnRenamed("c", "cb")
    inner = (
        edges.join(ca, "a").join(cb, "b").where(F.col("ca") == F.col("cb"))
        .groupBy(F.col("ca").alias("c")).agg(F.sum("w").alias("L"))
    )
    tot = assign.join(degrees, "v").groupBy("c").agg(F.sum("k").alias("D"))
    four_m = F.lit(4 * m).cast(EXACT)
    value = (
        tot.join(inner, "c", "left")
        .select((four_m * F.coalesce("L", F.lit(0).cast(EXACT)) - F.col("D") * F.col("D")).alias("q"))
        .agg(F.sum("q").alias("q"))
        .first()["q"]
    )
    return int(value or 0)


def _stored(table: RDD) -> RDD:
    """``table`` kept for the steps that follow, which no longer depend on how it was made."""
    table.persist().checkpoint()
    table.count()
    return table


def _best_moves(members: RDD, ties: RDD, m: int, widths: tuple[int, int]) -> RDD:
    """``(v, (c, to, gain))`` for every node that can gain, with gain = 2m^2 * delta Q of moving alone.

    For node u with weighted degree k in community cu, joining community X
    scores 2m * kin(u, X) - k * D'(X), with D' the summed degree of X without
    u; the move gains best - own.
    """
    node_width, pair_width = widths

    def toward(row):
        x, ((u, k, w), (c, _)) = row
        return (u, k, c), (w, u == x)

    def scored(row):
        c, ((u, k, kin, own), total) = row
        if own:
            return u, ((2 * m * kin - k * (total - k), c), None)
        return u, (None, (2 * m * kin - k * total, -c))

    def better(one, other):
        return one[0] or other[0], max(filter(None, (one[1], other[1])), default=None)

    def gained(row):
        v, ((own, c), best) = row
        return [(v, (c, -best[1], best[0] - own))] if best and best[0] > own else []

    totals = members.values().reduceByKey(add, node_width)
    links = ties.join(members, pair_width).map(toward).reduceByKey(lambda a, b: (a[0] + b[0], a[1] or b[1]), pair_width)
    links = links.map(lambda row: (row[0][2], (*row[0][:2], *row[1])))
    return links.join(totals, pair_width).map(scored).reduceByKey(better, node_width).flatMap(gained)


def _disjoint_moves(moves: RDD, width: int) -> RDD:
    """``(v, to)`` of the moves that are the best move touching both their source and their target community.

    Two kept moves never share a community, so their modularity gains add up
    exactly; the round's single best move is always kept.
    """

    def touched(row):
        v, (c, to, gain) = row
        return [(c, (gain, -v, to)), (to, (gain, -v, to))]

    best = moves.flatMap(touched).reduceByKey(max, width)
    wins = best.map(lambda row: ((-row[1][1], row[1][2]), 1)).reduceByKey(add, width)
    return wins.filter(lambda row: row[1] == 2).keys()


def _local_moving(vertices: RDD, edges: RDD, m: int, widths: tuple[int, int]) -> tuple[RDD, bool]:
    """``(v, (c, k))``, the community and weighted degree of each node, and whether any node moved."""
    node_width, pair_width = widths
    ends = edges.flatMap(lambda edge: [(edge[0], edge[2]), (edge[1], edge[2])])
    degrees = _stored(vertices.map(lambda v: (v, 0)).union(ends).reduceByKey(add, node_width))
    loopless = edges.filter(lambda edge: edge[0] != edge[1])
    arcs = loopless.flatMap(lambda edge: [(edge[0], (edge[1], edge[2])), (edge[1], (edge[0], edge[2]))])

    def tied(row):
        u, ((x, w), k) = row
        return x, (u, k, w)

    # A tie of no weight to itself leads each node to its own community.
    ties = arcs.join(degrees, pair_width).map(tied)
    ties = _stored(ties.union(degrees.map(lambda row: (row[0], (*row, 0)))).coalesce(pair_width))
    members = _stored(degrees.map(lambda row: (row[0], row)))
    moved = False
    # Every round raises the modularity, so the search ends by itself.
    while True:
        moves = _disjoint_moves(_best_moves(members, ties, m, widths), node_width).persist()
        if moves.isEmpty():
            break
        moved = True
        last, members = members, _stored(
            members.leftOuterJoin(moves, node_width).mapValues(lambda row: row[0] if row[1] is None else (row[1], row[0][1]))
        )
        last.unpersist()
        moves.unpersist()
    for table in (moves, ties, degrees):
        table.unpersist()
    return members, moved


def _contract(edges: RDD, members: RDD, width: int) -> RDD:
    """Edges between communities, those within one as a self-loop."""

    def from_community(row):
        _, ((b, w), (c, _)) = row
        return b, (c, w)

    def between(row):
        _, ((one, w), (other, _)) = row
        return (min(one, other), max(one, other)), w

    half = edges.map(lambda edge: (edge[0], edge[1:])).join(members, width).map(from_community)
    return half.join(members, width).map(between).reduceByKey(add, width).map(lambda row: (*row[0], row[1]))


def louvain_communities(graph: TagGraph) -> DataFrame:
    """(id, community) for every node; community is the lowest node index of its members."""
    spark = graph.nodes.sparkSession
    checkpoint_dir(spark)
    node_width, pair_width = widths = graph.node_partitions, graph.pair_partitions
    edges = _stored(_indexed_edges(graph).rdd.map(lambda edge: (edge["a"], edge["b"], int(edge["w"]))).coalesce(pair_width))
    m = edges.map(lambda edge: edge[2]).sum()
    # The node that stands for each node of the graph at the present level, and that node.
    membership = _stored(graph.nodes.select("idx", "idx").rdd.map(tuple).coalesce(node_width))
    moved = m > 0
    while moved:
        members, moved = _local_moving(membership.keys().distinct(node_width), edges, m, widths)
        if moved:
            membership = _stored(membership.join(members, node_width).map(lambda row: (row[1][1][0], row[1][0])))
            edges = _stored(_contract(edges, members, pair_width))
    labels = membership.join(membership.reduceByKey(min, node_width), node_width).values()
    labels = spark.createDataFrame(labels, "idx long, community long")
    return graph.nodes.select("id", "idx").join(labels, "idx").select("id", "community")


def modularity(graph: TagGraph, communities: DataFrame) -> float:
    """Weighted modularity Q of a (id, community) partition of the graph."""
    edges = _indexed_edges(graph)
    total = edges.agg(F.sum("w").alias("m")).first()["m"]
    m = int(total or 0)
    if m == 0:
        return 0.0
    vertices = graph.nodes.select(F.col("idx").alias("v"))
    assign = graph.nodes.join(communities, "id").select(F.col("idx").alias("v"), F.col("community").alias("c"))
    scaled = modularity_scaled(assign, edges, _degrees(vertices, edges), m)
    return scaled / (4.0 * m * m)
