"""Network jobs: tag counts, the co-occurrence graph, its centralities and communities.

The Louvain partition and the centrality table of the default graph are stored
once per input and reused, so every network table of one input uses the same
partition and the iterative algorithms run once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geotag_analytics.graph import build, centrality, community, report
from geotag_analytics.plans.dashboard import write_datasets
from geotag_analytics.plans.inputs import output_dir, reports, tag_graph
from geotag_analytics.session import checkpointed
from geotag_analytics.sources import parquet


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.tag_frequency(reports(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.tag_cooccurrence(reports(spark, data_dir))


def edge_semi_join(spark: SparkSession, data_dir: str, top_n: int = 50) -> DataFrame:
    table = reports(spark, data_dir)
    return build.edge_semi_join(build.tag_cooccurrence(table), build.top_tags(table, top_n), top_n)


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.graph_records(tag_graph(spark, data_dir))


def network_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.graph_records(tag_graph(spark, data_dir, min_edge_weight=5, strict=True))


def node_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.node_degree(tag_graph(spark, data_dir))


def degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.degree_centrality(tag_graph(spark, data_dir))


def betweenness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir, _graph(spark, data_dir)).select("id", "betweenness")


def closeness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir, _graph(spark, data_dir)).select("id", "closeness")


def eigenvector_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir, _graph(spark, data_dir)).select("id", "eigenvector")


def centrality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir, _graph(spark, data_dir))


def top_central_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return centrality.top_central_nodes(_scores(spark, data_dir, _graph(spark, data_dir)))


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph_and_partition(spark, data_dir)[1]


def graph_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.graph_density(tag_graph(spark, data_dir))


def top_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.top_connections(tag_graph(spark, data_dir))


def top_degree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.top_degree_nodes(tag_graph(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """A derived graph table, computed once per input and reused while complete.

    The folder is keyed by the input (see ``output_dir``), so every job over
    the same reports sees the same partition and scores.
    """
    root = f"{output_dir(spark, data_dir, 'graph_tables')}/{name}"
    return spark.read.parquet(parquet.build_once(spark, root, compute))


def _graph(spark: SparkSession, data_dir: str) -> build.TagGraph:
    graph = tag_graph(spark, data_dir)
    return build.TagGraph(checkpointed(graph.nodes), checkpointed(graph.edges), graph.top_n)


def _graph_and_partition(spark: SparkSession, data_dir: str) -> tuple[build.TagGraph, DataFrame]:
    graph = _graph(spark, data_dir)
    parts = _stored(spark, data_dir, "louvain_v1_top50_min5", lambda: community.louvain_communities(graph))
    return graph, parts


def _scores(spark: SparkSession, data_dir: str, graph: build.TagGraph) -> DataFrame:
    return _stored(spark, data_dir, "centrality_v1_top50_min5", lambda: centrality.centrality_table(graph))


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    graph, parts = _graph_and_partition(spark, data_dir)
    return report.graph_stats(graph, parts)


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    graph, parts = _graph_and_partition(spark, data_dir)
    return report.community_summary(graph, parts)


def graph_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    graph, parts = _graph_and_partition(spark, data_dir)
    return report.graph_attributes(graph, parts)


def graph_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    graph, parts = _graph_and_partition(spark, data_dir)
    return report.graph_modularity(graph, parts)


def network_tables(graph: build.TagGraph, parts: DataFrame, scores: DataFrame) -> dict[str, DataFrame]:
    """Every network table of one graph, its partition ``parts`` and centrality ``scores``."""
    return {
        "graph_stats": report.graph_stats(graph, parts),
        "top_degree_nodes": build.top_degree_nodes(graph),
        "top_connections": build.top_connections(graph),
        "community_summary": report.community_summary(graph, parts),
        "centrality_table": scores,
        "graph_attributes": report.graph_attributes(graph, parts),
    }


def graph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph once, score and partition it once, and write every network table."""
    graph, parts = _graph_and_partition(spark, data_dir)
    datasets = network_tables(graph, parts, _scores(spark, data_dir, graph))
    return write_datasets(spark, datasets, output_dir(spark, data_dir, "network"))
