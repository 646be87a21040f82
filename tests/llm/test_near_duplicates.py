"""MinHash groups against comparing all pairs.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from geotag_analytics.llm import minhash


def _shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))) if words else frozenset()


def test_minima_agree_as_often_as_sets_overlap():
    numbers = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    least = minhash.minima([np.sort(numbers[:2000]), np.sort(numbers[500:2500]), np.zeros(0, np.uint64)])
    assert abs((least[0] == least[1]).mean() - 0.6) < 0.12
    assert (least[2] == 2**32 - 1).all()
    keys = minhash.band_keys(least[[0, 0, 1]])
    assert (keys[0] == keys[1]).all() and len(set(keys[0])) == minhash.BANDS


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(6)
    passage = [f"shared{k}" for k in range(40)]
    texts: list[str | None] = []
    for family in range(6):
        first = [f"w{rng.randrange(900)}" for _ in range(150)]
        for _ in range(25):
            words = list(first)
            for place in rng.sample(range(150), rng.randrange(6)):
                words[place] = f"new{rng.randrange(40)}"
            texts.append(" ".join(passage + words if family % 2 else words))
    texts += [texts[3].upper(), texts[3], None, "", " \n", "two words", "Two  words", None, "long " * 5000 + "end"]
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= 85 * len(one | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 20 < len(set(group)) < 100
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, size string")
    found = sorted(map(tuple, minhash.near_duplicates(docs).collect()))
    assert found == [(k, len(sets[k]), group[k], group[k] == k) for k in range(len(texts))]


def test_chains_of_versions(spark):
    """Windows that slide over a text: only neighbours overlap enough, and the ends have the lowest ids."""
    words = [[f"t{text}w{k}" for k in range(400)] for text in range(12)]
    rows = [(text * 100 + place, " ".join(words[text][8 * shift : 8 * shift + 104])) for text in range(12) for place, shift in enumerate((0, 3, 6, 9, 1, 2, 4, 5, 7, 8))]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {key: key // 100 * 100 for key, _ in rows}


def test_odd_rows(spark):
    text = "one two three four five six"
    rows = [(7, text), (7, text), (None, text), (None, "alone"), (None, None), (9, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(
        map(repr, [(7, 2, 7, True), (7, 2, 7, True), (None, 2, 7, False), (None, 1, None, False), (None, 0, None, False), (9, 0, 9, True)])
    )
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
