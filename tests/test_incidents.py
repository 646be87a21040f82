"""Incidents against comparing all pairs of reports, and components of known graphs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from geotag_analytics.graph.components import connected_components
from geotag_analytics.operators.incidents import incident_groups

SCHEMA = "record_id long, primary_type string, lat double, lon double, timestamp timestamp"
START = datetime(2023, 1, 1)


def _expected(rows):
    group = {r[0]: r[0] for r in rows}
    known = [r for r in rows if r[1] not in ("Unknown", "", None)]
    for i, a in enumerate(known):
        for b in known[:i]:
            near = all(abs(round(a[k] * 1e5) - round(b[k] * 1e5)) <= 200 for k in (2, 3))
            if a[1] == b[1] and near and abs(a[4] - b[4]) <= timedelta(days=30) and group[a[0]] != group[b[0]]:
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if g == high else g for k, g in group.items()}
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    return sorted((k, g, sizes[g]) for k, g in group.items())


def test_incidents_match_comparing_all_pairs(spark):
    rng = random.Random(3)
    for spread, days, count in ((0.02, 400, 500), (0.006, 90, 60), (0.012, 700, 900)):
        rows = [
            (
                rng.randrange(count * 3),
                rng.choice(["road", "road", "flood", "Unknown", ""]),
                round(13.7 + rng.random() * spread, 5),
                round(100.5 + rng.random() * spread, 5),
                START + timedelta(days=rng.randrange(days), microseconds=rng.randrange(3)),
            )
            for _ in range(count)
        ]
        rows += rows[:20]
        found = sorted(map(tuple, incident_groups(spark.createDataFrame(rows, SCHEMA)).collect()))
        assert found == _expected(rows)
        assert len({g for _, g, _ in found}) > 5


def test_limits_are_included(spark):
    def groups(*others):
        rows = [(1, "road", 13.70000, 100.50000, START), *[(k + 2, "road", *o) for k, o in enumerate(others)]]
        return [r["incident_id"] for r in incident_groups(spark.createDataFrame(rows, SCHEMA)).orderBy("record_id").collect()]

    month = timedelta(days=30)
    assert groups((13.702, 100.498, START + month)) == [1, 1]
    assert groups((13.70201, 100.5, START), (13.7, 100.50201, START), (13.7, 100.5, START + month + timedelta(microseconds=1))) == [1, 2, 3, 4]


def test_busy_place_is_one_clump(spark):
    """A place with a third of all reports costs no more than its distinct positions."""
    reports = spark.range(60_000).select(
        F.col("id").alias("record_id"),
        F.lit("road").alias("primary_type"),
        F.when(F.col("id") % 3 == 0, 13.7).otherwise(13.5 + F.col("id") % 100 / 200).alias("lat"),
        F.lit(100.5).alias("lon"),
        (F.lit(START) + F.make_dt_interval((F.col("id") % 300).cast("int"))).alias("timestamp"),
    )
    sizes = incident_groups(reports).groupBy("incident_id").agg(F.max("incident_size").alias("n"), F.count("*").alias("rows"))
    assert sizes.where("n != rows").count() == 0 and sizes.agg(F.max("n")).first()[0] >= 20_000


def test_components_of_known_graphs(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(500, k) for k in range(200, 300)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (9, 8), (8, 9), (9, 8), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    expected = {k: 100 for k in range(100, 161)} | {k: 200 for k in range(200, 300)} | {500: 200, 8: 8, 9: 8}
    assert found == expected
    assert connected_components(links.limit(0)).count() == 0
