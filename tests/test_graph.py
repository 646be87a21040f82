"""Centralities and communities on small graphs with known answers."""

from __future__ import annotations

import itertools

import pytest

from geotag_analytics.graph.build import TagGraph, graph_density
from geotag_analytics.graph.centrality import centrality_table
from geotag_analytics.graph.community import louvain_communities, modularity
from geotag_analytics.graph.report import community_summary, graph_modularity, graph_stats


def make_graph(spark, names, edges):
    nodes = spark.createDataFrame([(n, 100 - i, i) for i, n in enumerate(names)], "id string, count long, idx long")
    rows = [(min(a, b), max(a, b), w) for a, b, w in edges]
    return TagGraph(nodes, spark.createDataFrame(rows, "source string, target string, weight long"))


def scores(graph):
    return {r["id"]: r for r in centrality_table(graph).collect()}


def test_path(spark):
    s = scores(make_graph(spark, "abc", [("a", "b", 1), ("b", "c", 1)]))
    assert [s[x]["betweenness"] for x in "abc"] == [0, 1, 0]
    assert [s[x]["closeness"] for x in "abc"] == pytest.approx([2 / 3, 1, 2 / 3])
    assert [s[x]["eigenvector"] for x in "abc"] == pytest.approx([0.5, 0.70710678, 0.5], abs=1e-4)
    assert [s[x]["degree_centrality"] for x in "abc"] == [0.5, 1.0, 0.5]


def test_four_cycle_has_tied_paths(spark):
    s = scores(make_graph(spark, "abcd", [("a", "b", 1), ("b", "c", 1), ("c", "d", 1), ("a", "d", 1)]))
    for x in "abcd":
        assert s[x]["betweenness"] == pytest.approx(1 / 6)
        assert s[x]["closeness"] == pytest.approx(0.75)
        assert s[x]["eigenvector"] == pytest.approx(0.5, abs=1e-4)


def test_isolated_node(spark):
    g = make_graph(spark, "abc", [("a", "b", 1)])
    s = scores(g)
    assert [s[x]["closeness"] for x in "abc"] == pytest.approx([0.5, 0.5, 0.0])
    assert s["c"]["eigenvector"] == pytest.approx(0.0, abs=1e-4)
    assert graph_density(g).first()["density"] == pytest.approx(1 / 3)


def test_self_loop_counts_in_degree_but_not_paths(spark):
    s = scores(make_graph(spark, "abc", [("a", "a", 3), ("a", "b", 1), ("b", "c", 1)]))
    assert s["a"]["degree_centrality"] == pytest.approx(1.5)
    assert s["b"]["betweenness"] == 1.0


def brute_force_check(graph, parts):
    """No merge of two communities raises modularity; the result beats singletons."""
    labels = {r["id"]: r["community"] for r in parts.collect()}
    spark = graph.nodes.sparkSession
    q = modularity(graph, parts)
    singles = spark.createDataFrame([(n, i) for i, n in enumerate(labels)], "id string, community long")
    assert q >= modularity(graph, singles) - 1e-12
    for c1, c2 in itertools.combinations(sorted(set(labels.values())), 2):
        merged = {n: (c1 if c == c2 else c) for n, c in labels.items()}
        df = spark.createDataFrame(list(merged.items()), "id string, community long")
        assert modularity(graph, df) <= q + 1e-12
    return labels, q


def test_two_triangles(spark):
    g = make_graph(
        spark, "abcdef",
        [("a", "b", 1), ("b", "c", 1), ("a", "c", 1), ("d", "e", 1), ("e", "f", 1), ("d", "f", 1), ("c", "d", 1)],
    )
    parts = louvain_communities(g)
    labels, q = brute_force_check(g, parts)
    assert q == pytest.approx(5 / 14)
    assert labels["a"] == labels["b"] == labels["c"] != labels["d"] == labels["e"] == labels["f"]
    again = {r["id"]: r["community"] for r in louvain_communities(g).collect()}
    assert again == labels
    summary = {r["community"]: r for r in community_summary(g, parts).collect()}
    assert summary[0]["first_members"] == "a, b, c" and summary[0]["more"] == 0
    stats = graph_stats(g, parts).first()
    assert (stats["nodes"], stats["edges"], stats["communities"]) == (6, 7, 2)


def test_weighted_graph_with_isolated_and_loops(spark):
    names = list("abcdefgh")
    edges = [("a", "b", 5), ("b", "c", 4), ("a", "c", 1), ("c", "d", 1), ("d", "e", 6), ("e", "f", 2),
             ("d", "f", 3), ("f", "g", 1), ("g", "g", 2)]
    g = make_graph(spark, names, edges)
    labels, _ = brute_force_check(g, louvain_communities(g))
    assert sum(1 for n in names if labels[n] == labels["h"]) == 1  # the isolated node stands alone


def test_no_edges_gives_singletons(spark):
    g = make_graph(spark, "abc", [])
    labels = {r["id"]: r["community"] for r in louvain_communities(g).collect()}
    assert len(set(labels.values())) == 3
    assert graph_density(g).first()["density"] == 0.0


def test_modularity_table(spark):
    edges = [("a", "b", 2), ("b", "c", 2), ("a", "c", 2), ("d", "e", 2), ("e", "f", 2), ("d", "f", 2), ("c", "d", 2)]
    parts = spark.createDataFrame([(x, 0 if x < "d" else 3) for x in "abcdef"], "id string, community long")
    assert graph_modularity(make_graph(spark, "abcdef", edges), parts).first()["modularity"] == pytest.approx(5 / 14)
    loop = make_graph(spark, "abcdef", [("a", "a", 3), ("e", "f", 1)])
    assert graph_modularity(loop, parts).first()["modularity"] == pytest.approx(modularity(loop, parts))
    alone = make_graph(spark, "abcdef", [("a", "b", 1)])
    none = graph_modularity(type(alone)(alone.nodes, alone.edges.where("false")), parts)
    assert [r["modularity"] for r in none.collect()] == [None]


def test_joins_of_tables_do_not_grow_with_the_rounds(spark, monkeypatch):
    """A join of small tables sends one of them through the driver, and the search of a long path has many rounds."""
    frame, joins = type(spark.range(0)), []
    join = frame.join
    monkeypatch.setattr(frame, "join", lambda self, *args, **kwargs: joins.append(self) or join(self, *args, **kwargs))
    counts = []
    for names in ("abc", "abcdefghijkl"):
        joins.clear()
        labels = louvain_communities(make_graph(spark, names, [(a, b, 1) for a, b in zip(names, names[1:])])).collect()
        assert len(labels) == len(names)
        counts.append(len(joins))
    assert counts[0] == counts[1]
