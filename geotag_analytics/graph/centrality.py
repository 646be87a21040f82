"""Unweighted centralities of a ``TagGraph`` as iterative DataFrame jobs.

All-source breadth-first search is a frontier join per hop over a
(root, node, sigma) table: sigma sums the shortest-path counts arriving at a
node, and a node is new when it is in neither of the two previous levels (in an
undirected graph a level's neighbours lie one level up, on it, or one below).
Betweenness accumulates Brandes (2001) dependencies level by level, deepest
first; closeness is an aggregate of the same table.  Eigenvector centrality is
power iteration on A + I.  Every level or round is checkpointed to the shared
checkpoint folder, so lineage stays short and a lost executor recomputes one
step, not the whole loop.  The driver only ever sees counts and one scalar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotag_analytics.graph.build import TagGraph, degree_centrality, graph_size
from geotag_analytics.session import checkpointed
from geotag_analytics.operators.scalars import with_scalars


def adjacency(graph: TagGraph) -> DataFrame:
    """Both directions of every non-loop edge as (src, dst)."""
    e = graph.edges.where(F.col("source") != F.col("target"))
    fwd = e.select(F.col("source").alias("src"), F.col("target").alias("dst"))
    back = e.select(F.col("target").alias("src"), F.col("source").alias("dst"))
    return fwd.unionByName(back).distinct()


def bfs_levels(graph: TagGraph) -> list[DataFrame]:
    """Levels of all-source BFS: level d holds (root, node, sigma) at hop distance d."""
    pairs = graph.pair_partitions
    adj = checkpointed(adjacency(graph), pairs)
    level = checkpointed(
        graph.nodes.select(F.col("id").alias("root"), F.col("id").alias("node"), F.lit(1.0).alias("sigma")),
        pairs,
    )
    levels = [level]
    while True:
        step = (
            levels[-1].join(adj, F.col("node") == F.col("src"))
            .groupBy("root", F.col("dst").alias("node"))
            .agg(F.sum("sigma").alias("sigma"))
        )
        for previous in levels[-2:]:
            step = step.join(previous.select("root", "node"), ["root", "node"], "left_anti")
        step = checkpointed(step, pairs)
        if step.isEmpty():
            return levels
        levels.append(step)


def shortest_path_table(levels: list[DataFrame]) -> DataFrame:
    """(root, node, dist, sigma) for every reachable ordered pair, the root itself at 0."""
    out = None
    for d, level in enumerate(levels):
        part = level.withColumn("dist", F.lit(d))
        out = part if out is None else out.unionByName(part)
    return out


def betweenness_centrality(graph: TagGraph, levels: list[DataFrame] | None = None) -> DataFrame:
    """Share of shortest paths through each node over ordered pairs, / ((n - 1)(n - 2))."""
    levels = bfs_levels(graph) if levels is None else levels
    adj = adjacency(graph)
    # delta(root, w) for the deepest level is 0; walk back one level at a time.
    below = levels[-1].withColumn("delta", F.lit(0.0))
    parts = []
    for d in range(len(levels) - 2, 0, -1):
        pull = (
            below.select("root", F.col("node").alias("w"), ((1.0 + F.col("delta")) / F.col("sigma")).alias("coef"))
            .join(adj, F.col("w") == F.col("dst"))
            .groupBy("root", F.col("src").alias("node"))
            .agg(F.sum("coef").alias("coef"))
        )
        current = checkpointed(
            levels[d].join(pull, ["root", "node"], "left").select(
                "root", "node", "sigma", (F.col("sigma") * F.coalesce("coef", F.lit(0.0))).alias("delta")
            ),
            graph.pair_partitions,
        )
        parts.append(current.select("node", "delta"))
        below = current
    size = graph_size(graph).select("n")
    nodes = graph.nodes.select(F.col("id").alias("node"))
    if parts:
        total = parts[0]
        for p in parts[1:]:
            total = total.unionByName(p)
        sums = total.groupBy("node").agg(F.sum("delta").alias("raw"))
        nodes = nodes.join(sums, "node", "left")
    else:
        nodes = nodes.withColumn("raw", F.lit(None).cast("double"))
    n = F.col("n")
    return with_scalars(nodes, size).select(
        F.col("node").alias("id"),
        F.when(n <= 2, F.lit(0.0))
        .otherwise(F.coalesce("raw", F.lit(0.0)) / ((n - 1) * (n - 2)))
        .alias("betweenness"),
    )


def closeness_centrality(graph: TagGraph, levels: list[DataFrame] | None = None) -> DataFrame:
    """(r / D) * (r / (n - 1)) for r reachable others at total hop distance D; 0 if r = 0."""
    levels = bfs_levels(graph) if levels is None else levels
    reach = (
        shortest_path_table(levels)
        .where(F.col("dist") > 0)
        .groupBy("root")
        .agg(F.count(F.lit(1)).alias("r"), F.sum("dist").alias("D"))
    )
    size = graph_size(graph).select("n")
    r, D, n = F.col("r"), F.col("D"), F.col("n")
    return (
        with_scalars(graph.nodes.select(F.col("id").alias("root")).join(reach, "root", "left"), size)
        .select(
            F.col("root").alias("id"),
            F.when(r.isNull() | (r == 0) | (n <= 1), F.lit(0.0))
            .otherwise((r / D) * (r / (n - 1)))
            .alias("closeness"),
        )
    )


class ConvergenceError(RuntimeError):
    """Power iteration did not converge within the allowed rounds."""


def eigenvector_centrality(
    graph: TagGraph, max_iter: int = 1000, tol: float = 1e-6, rounds_per_job: int = 8
) -> DataFrame:
    """Power iteration x <- (A + I)x / ||(A + I)x||_2 from equal scores.

    Stops once the summed absolute change of one round is below n * tol and
    fails after ``max_iter`` rounds.  Several rounds are chained per Spark job;
    extra rounds only move the scores closer to the limit.
    """
    e = graph.edges
    loops = e.where(F.col("source") == F.col("target")).select(
        F.col("source").alias("src"), F.col("target").alias("dst")
    )
    # (A + I): both directions of each edge, a self-loop once, plus the identity.
    ident = graph.nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    matrix = checkpointed(adjacency(graph).unionByName(loops).unionByName(ident), graph.pair_partitions)
    n = graph.nodes.count()
    if n == 0:
        return graph.nodes.select("id", F.lit(0.0).alias("eigenvector"))
    width = graph.node_partitions
    x = checkpointed(graph.nodes.select("id", F.lit(1.0 / n).alias("x")), width)

    def multiply(v: DataFrame) -> DataFrame:
        return (
            v.join(matrix, F.col("id") == F.col("src"))
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum("x").alias("x"))
        )

    def normalize(v: DataFrame) -> DataFrame:
        norm = v.agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm"))
        return with_scalars(v, norm).select("id", (F.col("x") / F.col("norm")).alias("x"))

    # Scaling commutes with A + I, so a chunk of rounds multiplies k - 1 times
    # and normalizes once; the last round is kept apart to measure the change.
    rounds = 0
    while rounds < max_iter:
        k = min(rounds_per_job, max_iter - rounds)
        chained = x
        for _ in range(k - 1):
            chained = multiply(chained)
        before = checkpointed(normalize(chained.cache()), width)
        after = checkpointed(normalize(multiply(before)), width)
        chained.unpersist()
        rounds += k
        change = (
            before.withColumnRenamed("x", "x0").join(after, "id")
            .agg(F.sum(F.abs(F.col("x") - F.col("x0"))).alias("c"))
            .first()["c"]
        )
        x = after
        if change is not None and change < n * tol:
            return x.select("id", F.col("x").alias("eigenvector"))
    raise ConvergenceError(f"eigenvector centrality did not converge in {max_iter} rounds")


def centrality_table(graph: TagGraph) -> DataFrame:
    """Degree, betweenness, closeness and eigenvector scores per node, sharing one BFS."""
    levels = bfs_levels(graph)
    return (
        degree_centrality(graph)
        .join(betweenness_centrality(graph, levels), "id")
        .join(closeness_centrality(graph, levels), "id")
        .join(eigenvector_centrality(graph), "id")
        .select("id", "degree_centrality", "betweenness", "closeness", "eigenvector")
    )


METRICS = ("degree_centrality", "betweenness", "closeness", "eigenvector")


def top_central_nodes(table: DataFrame, n_top: int = 10) -> DataFrame:
    """Top nodes per metric, ranked by score rounded to 6 places, ties by id."""
    long = table.unpivot("id", list(METRICS), "metric", "score")
    w = Window.partitionBy("metric").orderBy(F.desc(F.round("score", 6)), F.asc("id"))
    return (
        long.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n_top)
        .select("metric", "rank", F.col("id").alias("complaint_type"), "score")
    )
