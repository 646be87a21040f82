"""The tag graph of sf0.01 scored by brute force in plain Python, compared with the Spark jobs."""

from __future__ import annotations

import itertools
from collections import deque

import numpy as np
import pytest

from geotag_analytics.plans import network
from geotag_analytics.plans.inputs import tag_graph


@pytest.fixture(scope="module")
def small_graph(spark, sf001):
    graph = tag_graph(spark, sf001)
    nodes = [r["id"] for r in graph.nodes.orderBy("idx").collect()]
    edges = [(r["source"], r["target"], r["weight"]) for r in graph.edges.collect()]
    return nodes, edges


def bfs(adj, source):
    dist, sigma = {source: 0}, {source: 1}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        for w in adj[u]:
            if w not in dist:
                dist[w] = dist[u] + 1
                sigma[w] = 0
                queue.append(w)
            if dist[w] == dist[u] + 1:
                sigma[w] += sigma[u]
    return dist, sigma


def brute_force_scores(nodes, edges):
    adj = {n: set() for n in nodes}
    for a, b, _ in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    n = len(nodes)
    paths = {s: bfs(adj, s) for s in nodes}
    between = {v: 0.0 for v in nodes}
    for s, t in itertools.permutations(nodes, 2):
        ds, ss = paths[s]
        if t not in ds:
            continue
        for v in nodes:
            if v in (s, t) or v not in ds:
                continue
            dv, sv = paths[v]
            if t in dv and ds[v] + dv[t] == ds[t]:
                between[v] += ss[v] * sv[t] / ss[t]
    between = {v: (x / ((n - 1) * (n - 2)) if n > 2 else 0.0) for v, x in between.items()}
    close = {}
    for v in nodes:
        dist = paths[v][0]
        r, total = len(dist) - 1, sum(dist.values())
        close[v] = (r / total) * (r / (n - 1)) if r > 0 else 0.0
    index = {v: i for i, v in enumerate(nodes)}
    a = np.eye(n)
    for x, y, _ in edges:
        if x == y:
            a[index[x], index[x]] += 1
        else:
            a[index[x], index[y]] = a[index[y], index[x]] = 1
    vec = np.full(n, 1.0 / n)
    for _ in range(100_000):
        nxt = a @ vec
        nxt /= np.linalg.norm(nxt)
        if np.abs(nxt - vec).sum() < n * 1e-12:
            break
        vec = nxt
    eigen = {v: float(nxt[index[v]]) for v in nodes}
    return between, close, eigen


def test_centralities_match_brute_force(spark, sf001, small_graph):
    nodes, edges = small_graph
    between, close, eigen = brute_force_scores(nodes, edges)
    table = {r["id"]: r for r in network.centrality_table(spark, sf001).collect()}
    assert set(table) == set(nodes)
    for v in nodes:
        assert table[v]["betweenness"] == pytest.approx(between[v], abs=1e-12)
        assert table[v]["closeness"] == pytest.approx(close[v], abs=1e-12)
        assert table[v]["eigenvector"] == pytest.approx(eigen[v], abs=1e-4)


def modularity(labels, edges):
    m = sum(w for _, _, w in edges)
    inner, degree = {}, {}
    for a, b, w in edges:
        degree[labels[a]] = degree.get(labels[a], 0) + w
        degree[labels[b]] = degree.get(labels[b], 0) + w
        if labels[a] == labels[b]:
            inner[labels[a]] = inner.get(labels[a], 0) + w
    return sum(inner.get(c, 0) / m - (d / (2 * m)) ** 2 for c, d in degree.items())


def test_louvain_partition_is_locally_optimal(spark, sf001, small_graph):
    nodes, edges = small_graph
    labels = {r["id"]: r["community"] for r in network.louvain_communities(spark, sf001).collect()}
    assert set(labels) == set(nodes)
    q = modularity(labels, edges)
    assert q >= modularity({v: i for i, v in enumerate(nodes)}, edges)
    for c1, c2 in itertools.combinations(sorted(set(labels.values())), 2):
        merged = {v: (c1 if c == c2 else c) for v, c in labels.items()}
        assert modularity(merged, edges) <= q + 1e-12
    touched = {a for a, _, _ in edges} | {b for _, b, _ in edges}
    for v in set(nodes) - touched:
        assert sum(1 for c in labels.values() if c == labels[v]) == 1
