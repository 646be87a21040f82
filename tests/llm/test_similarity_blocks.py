"""Large groups of near copies are compared in blocks without missing a link."""

from __future__ import annotations

import random

import numpy as np

from geotag_analytics.llm import comparison
from geotag_analytics.llm.similarity import similar_groups


def _shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_overlaps_of_sets():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3], [2, 3, 4, 5], [9], [])]
    assert comparison.overlaps(sets[:2], sets).tolist() == [[3, 2, 0, 0], [2, 4, 0, 0]]


def test_groups_are_joined_by_links_between_later_members():
    """Each set is like the next one along the line only, and the ends of the line come first."""
    line = [np.arange(k, k + 100, dtype=np.uint64) for k in (0, 11, 22, 33)]
    assert comparison.joined([line[0], line[3], line[1], line[2]], 80).tolist() == [0, 0, 0, 0]
    assert comparison.joined([line[0], line[3], line[1]], 80).tolist() == [0, 1, 0]


def test_chains_of_versions(spark):
    """Windows that slide over made-up texts: only neighbours overlap enough."""
    words = [[f"t{text}w{k}" for k in range(400)] for text in range(12)]
    rows = [(text * 100 + place, " ".join(words[text][11 * shift : 11 * shift + 104])) for text in range(12) for place, shift in enumerate((0, 3, 6, 9, 1, 2, 4, 5, 7, 8))]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {key: key // 100 * 100 for key, _ in rows}


def test_groups_do_not_depend_on_the_size_of_blocks(spark, monkeypatch):
    """Versions of one text, made up for the test, with few to many words changed."""
    rng = random.Random(5)
    first = [f"w{rng.randrange(400)}" for _ in range(90)]
    texts = []
    for _ in range(120):
        words = list(first)
        for place in rng.sample(range(90), rng.randrange(9)):
            words[place] = f"new{rng.randrange(40)}"
        texts.append(" ".join(words))
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if 100 * len(one & sets[b]) >= 80 * len(one | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(texts)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for most in (comparison.BLOCK_NODES, 16):
        monkeypatch.setattr(comparison, "BLOCK_NODES", most)
        found = {r["doc_id"]: r["component_id"] for r in similar_groups(docs).collect()}
        assert [found[i] for i in range(len(texts))] == group
