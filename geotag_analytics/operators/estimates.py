"""Approximate aggregates for very large report tables.

* Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``), one
  small sketch per month instead of a shuffle of every distinct value.
* Quantiles use Spark's Greenwald-Khanna ``percentile_approx`` per district,
  whose buffer is bounded however many rows a district holds.
* Frequent tags use Misra-Gries summaries: each partition keeps at most
  ``counters`` candidate tags with lower-bound counts, the summaries are
  summed per tag, and the top tags are read off.  Each estimate undercounts by
  at most T / (counters + 1) for T tag occurrences, and the shuffle carries at
  most ``counters`` rows per partition whatever the tag cardinality.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sketchable(text: str) -> F.Column:
    """Text with a fixed prefix: the sketch skips empty strings, which are real values here."""
    return F.concat(F.lit("v:"), F.col(text))


def approx_distinct_counts(reports: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per month: estimated distinct districts, tags and report ids (HLL sketches)."""
    base = reports.groupBy("year_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable("district"), lg_config_k)).alias("districts_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("record_id", lg_config_k)).alias("reports_est"),
    )
    tags = (
        reports.select("year_month", F.explode("complaint_types").alias("tag"))
        .groupBy("year_month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable("tag"), lg_config_k)).alias("tags_est"))
    )
    return base.join(tags, "year_month", "left").select(
        "year_month",
        F.col("districts_est").cast("bigint").alias("districts_est"),
        F.coalesce("tags_est", F.lit(0)).cast("bigint").alias("tags_est"),
        F.col("reports_est").cast("bigint").alias("reports_est"),
    ).orderBy("year_month")


def approx_solve_days_quantiles(
    reports: DataFrame, quantiles: tuple[float, float] = (0.5, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Per district: exact value count and approximate p50 and p90 of solve days."""
    rows = reports.where(F.col("district").isNotNull() & F.col("solve_days").isNotNull())
    return (
        rows.groupBy("district")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("solve_days", list(quantiles), accuracy).alias("q"),
        )
        .select("district", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch["tag"].value_counts(), fill_value=0)
            if len(counts) > counters:
                cut = counts.nlargest(counters + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"tag": counts.index.astype(str), "est_count": counts.values.astype("int64")})

    return summarize


def approx_top_tags(reports: DataFrame, k: int = 20, counters: int = 2000) -> DataFrame:
    """The ``k`` most frequent tags with Misra-Gries count estimates, in one pass."""
    tags = reports.select(F.explode("complaint_types").alias("tag")).where(F.col("tag").isNotNull())
    partial = tags.mapInPandas(_misra_gries(counters), "tag string, est_count long")
    summed = partial.groupBy("tag").agg(F.sum("est_count").alias("est_count"))
    return summed.orderBy(F.desc("est_count"), "tag").limit(k)
