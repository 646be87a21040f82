"""Dashboard and console summaries over the cleaned report table.

Every figure is an aggregate with map-side combine; rankings are top-k
(``orderBy().limit()``), which Spark plans as a per-task top-k followed by one
small merge.  Map-valued columns are built from at most k aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotag_analytics.operators.selection import ALL_TYPES, outlier_filter, sample_fraction, type_filter
from geotag_analytics.operators.scalars import with_scalars


def ranked_counts(df: DataFrame, key: str, k: int, count_name: str = "complaint_count") -> DataFrame:
    """The ``k`` most frequent values of ``key`` with ``rank`` from 1; ties by key ascending."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(key)).limit(k)
    # ``top`` holds at most k rows, so the global window runs on k rows only.
    w = Window.orderBy(F.desc(count_name), F.asc(key))
    return top.withColumn("rank", F.row_number().over(w))


def _count_map(key: str, value: str) -> Column:
    """Aggregate expression turning (key, value) rows into a map, largest value first."""
    entries = F.array_sort(
        F.collect_list(F.struct(-F.col(value).alias("o"), F.col(key).alias("k"), F.col(value).alias("v")))
    )
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(e["k"], e["v"])))


def _overview(reports: DataFrame) -> DataFrame:
    return reports.agg(
        F.count(F.lit(1)).alias("total_complaints"),
        F.date_format(F.min("timestamp"), "yyyy-MM-dd").alias("start_date"),
        F.date_format(F.max("timestamp"), "yyyy-MM-dd").alias("end_date"),
        F.avg("solve_days").alias("avg_solve_days"),
        F.avg((F.col("count_reopen") > 0).cast("double")).alias("reopen_rate"),
        F.count_distinct("district").alias("districts"),
    )


def summary_stats(reports: DataFrame, top_k: int = 10) -> DataFrame:
    """One row: size, date range, top types map, mean solve days, reopen share, districts, state map."""
    top = ranked_counts(reports, "primary_type", top_k, "n").agg(
        _count_map("primary_type", "n").alias("top_types")
    )
    states = (
        reports.groupBy("state")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(_count_map("state", "n").alias("state_distribution"))
    )
    return with_scalars(_overview(reports), top, states).select(
        "total_complaints", "start_date", "end_date", "top_types", "avg_solve_days",
        "reopen_rate", "districts", "state_distribution",
    )


def _shares(counts: Column) -> Column:
    return F.transform_values(counts, lambda _, v: v / F.col("total_complaints"))


def quick_stats(reports: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """``summary_stats`` of a reproducible sample, plus each top type's and state's share of it."""
    stats = summary_stats(sample_fraction(reports, fraction, seed))
    return stats.withColumns(
        {"top_share": _shares(F.col("top_types")), "state_share": _shares(F.col("state_distribution"))}
    )


def headline_metrics(reports: DataFrame) -> DataFrame:
    """Total reports, distinct districts, mean solve days and the modal primary type."""
    per_type = reports.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("solve_days").alias("s"),
        F.count("solve_days").alias("c"),
    )
    cards = per_type.agg(
        F.sum("n").cast("bigint").alias("total_complaints"),
        (F.sum("s") / F.sum("c")).alias("avg_solve_days"),
        F.min_by("primary_type", F.struct(-F.col("n"), F.col("primary_type"))).alias("top_type"),
    )
    districts = reports.agg(F.count_distinct("district").alias("districts"))
    return with_scalars(cards, districts).select("total_complaints", "districts", "avg_solve_days", "top_type")


def state_distribution(reports: DataFrame) -> DataFrame:
    """Count and percentage of all reports per state, largest first."""
    counts = reports.groupBy("state").agg(F.count(F.lit(1)).alias("complaint_count"))
    total = counts.agg(F.sum("complaint_count").alias("_total"))
    return (
        with_scalars(counts, total)
        .select("state", "complaint_count", (100.0 * F.col("complaint_count") / F.col("_total")).alias("percentage"))
        .orderBy(F.desc("complaint_count"), "state")
    )


def top_types(reports: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent primary types with their share of all rows and of the top k."""
    top = ranked_counts(reports, "primary_type", k)
    total = reports.agg(F.count(F.lit(1)).alias("_all"))
    kept = top.agg(F.sum("complaint_count").alias("_top"))
    return (
        with_scalars(top, total, kept)
        .select(
            F.col("rank").cast("int").alias("rank"),
            "primary_type",
            "complaint_count",
            (F.col("complaint_count") / F.col("_all")).alias("share_all"),
            (F.col("complaint_count") / F.col("_top")).alias("share_top"),
        )
        .orderBy("rank")
    )


def top_districts(reports: DataFrame, primary_type: str = ALL_TYPES, n: int = 15) -> DataFrame:
    """The n districts with most reports of the type (null districts left out)."""
    rows = type_filter(reports, primary_type).where(F.col("district").isNotNull())
    return ranked_counts(rows, "district", n).select(
        F.col("rank").cast("int").alias("rank"), "district", "complaint_count"
    ).orderBy("rank")


def solve_time_histogram(
    reports: DataFrame, primary_type: str = ALL_TYPES, limit: float = 200.0, width: float = 4.0
) -> DataFrame:
    """Left-closed bins of ``width`` over solve days below ``limit``; only occupied bins."""
    kept = outlier_filter(reports, primary_type, limit)
    return (
        kept.groupBy(F.floor(F.col("solve_days") / F.lit(width)).cast("bigint").alias("bin"))
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .select(
            "bin",
            (F.col("bin") * F.lit(width)).cast("double").alias("bin_start"),
            ((F.col("bin") + 1) * F.lit(width)).cast("double").alias("bin_end"),
            "complaint_count",
        )
        .orderBy("bin")
    )
