"""Sketch estimates against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from geotag_analytics.operators import estimates
from geotag_analytics.operators.clean import clean_reports


def reports_of(spark, sf):
    return clean_reports(spark.read.parquet(f"{sf}/complaint_reports.parquet"))


def test_distinct_estimates(spark, sf001):
    r = reports_of(spark, sf001)
    exact = {
        row["year_month"]: row
        for row in r.groupBy("year_month").agg(
            F.count_distinct("district").alias("d"), F.count_distinct("record_id").alias("n")
        ).collect()
    }
    tags = dict(
        r.select("year_month", F.explode("complaint_types").alias("t"))
        .groupBy("year_month").agg(F.count_distinct("t")).collect()
    )
    for row in estimates.approx_distinct_counts(r).collect():
        for est, true in ((row["districts_est"], exact[row["year_month"]]["d"]),
                          (row["reports_est"], exact[row["year_month"]]["n"]),
                          (row["tags_est"], tags.get(row["year_month"], 0))):
            assert est == true if true <= 100 else abs(est - true) <= 0.05 * true


def test_quantile_ranks(spark, sf001):
    r = reports_of(spark, sf001)
    values: dict[str, list[float]] = {}
    for row in r.where(F.col("district").isNotNull() & F.col("solve_days").isNotNull()).collect():
        values.setdefault(row["district"], []).append(row["solve_days"])
    for row in estimates.approx_solve_days_quantiles(r).collect():
        vals = sorted(values[row["district"]])
        n = len(vals)
        assert row["n"] == n
        for q, est in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_tags_bounds(spark, data_root):
    r = reports_of(spark, f"{data_root}/sf0.1")
    exact = dict(r.select(F.explode("complaint_types").alias("t")).groupBy("t").count().collect())
    total = sum(exact.values())
    got = {row["tag"]: row["est_count"] for row in estimates.approx_top_tags(r.repartition(16)).collect()}
    assert len(got) == 20
    twentieth = sorted(exact.values(), reverse=True)[19]
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * total
    for tag, n in exact.items():
        if n > twentieth + 0.002 * total:
            assert tag in got


def test_small_summaries_stay_within_bound(spark):
    # Many distinct tags and few counters force the summary to reduce.
    rows = [(i, [f"t{i % 7}", f"u{i % 501}", f"v{i}"]) for i in range(4000)]
    df = spark.createDataFrame(rows, "record_id long, complaint_types array<string>").repartition(4)
    exact = dict(df.select(F.explode("complaint_types").alias("t")).groupBy("t").count().collect())
    total = sum(exact.values())
    got = {row["tag"]: row["est_count"] for row in estimates.approx_top_tags(df, 7, counters=50).collect()}
    assert set(got) == {f"t{i}" for i in range(7)}
    assert all(exact[t] - total / 51 <= est <= exact[t] for t, est in got.items())
