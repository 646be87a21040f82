"""Row selection over the cleaned report table: filters and reproducible samples.

Samples use a seeded hash of ``record_id`` rather than a random generator, so
the kept set depends only on the seed, the fraction or cap, and the rows - never
on partitioning, order or retries after a lost executor.  Rows without an id are
hashed by their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotag_analytics.functions import row_hash
from geotag_analytics.operators.scalars import with_scalars

ALL_TYPES = "ALL"


def period_filter(reports: DataFrame, period: str | None = None) -> DataFrame:
    """Rows of one 'yyyy-MM' month, or all rows when ``period`` is None.

    On a table stored partitioned by ``year_month`` this prunes to one folder.
    """
    if period is None:
        return reports
    return reports.where(F.col("year_month") == F.lit(period))


def type_filter(reports: DataFrame, primary_type: str = ALL_TYPES) -> DataFrame:
    """Rows whose primary type equals ``primary_type`` exactly; 'ALL' keeps every row."""
    if primary_type == ALL_TYPES:
        return reports
    return reports.where(F.col("primary_type") == F.lit(primary_type))


def outlier_filter(
    reports: DataFrame, primary_type: str = ALL_TYPES, limit: float = 200.0
) -> DataFrame:
    """Rows of the type with known solve days below ``limit`` (negatives stay)."""
    return type_filter(reports, primary_type).where(F.col("solve_days") < F.lit(limit))


def sampling_hash(reports: DataFrame, seed: int = 42) -> Column:
    """Seeded hash in [0, 2^32) of the record id or, for a row without one, of all its values."""
    content = F.xxhash64(F.lit(seed), *reports.columns).bitwiseAND(F.lit(2**32 - 1))
    return F.coalesce(row_hash("record_id", seed), content)


def with_row_hash(reports: DataFrame, seed: int = 42) -> DataFrame:
    return reports.withColumn("_h", sampling_hash(reports, seed))


def _hash_prefix(hashed: DataFrame, n: int, keys: list[str]) -> DataFrame:
    """Rows of each group in the shortest hash prefix holding at least ``n`` of them.

    Hashes fall into about 129 geometric buckets (each a factor 2^(1/4) apart,
    smaller hash, larger bucket); one aggregate counts rows per (group,
    bucket), and the cut is the largest bucket whose cumulative count reaches
    ``n``.  Bucketing is monotone in the hash, so the kept prefix always holds
    a group's first ``n`` rows in (hash, record_id) order, and it holds about
    1.2 n rows, however large the group.  The final ordering therefore never
    gathers more than that into one task.
    """
    bucket = F.floor(F.lit(4.0) * (F.lit(32.0) - F.log2(F.col("_h") + 1))).cast("int")
    rows = hashed.withColumn("_b", bucket)
    counts = rows.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    # At most ~129 bucket rows per group reach this window.
    w = Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        counts.withColumn("_cum", F.sum("_c").over(w))
        .groupBy(*keys)
        .agg(F.coalesce(F.max(F.when(F.col("_cum") >= n, F.col("_b"))), F.min("_b")).alias("_cut"))
    )
    # One row a group, and groups are months: few enough for every executor.
    joined = rows.join(F.broadcast(cuts), keys) if keys else with_scalars(rows, cuts)
    return joined.where(F.col("_b") >= F.col("_cut")).drop("_b", "_cut")


def _first_rows(prefixed: DataFrame, n: int, keys: list[str]) -> DataFrame:
    """The first ``n`` rows per group in (hash, record_id) order, copies counted separately.

    Exact copies are first collapsed into one row with a multiplicity (map-side,
    so a record copied very many times costs one row per task); the cut then
    runs over at most about 1.2 n distinct rows per group and each kept row is
    repeated as many times as it counts.
    """
    collapsed = prefixed.groupBy(*prefixed.columns).agg(F.count(F.lit(1)).alias("_m"))
    # Rows that share an id but differ elsewhere are told apart by a hash of all values.
    order = Window.partitionBy(*keys).orderBy("_h", "record_id", F.xxhash64(*prefixed.columns))
    w = order.rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("_cum") - F.col("_m")
    take = F.least(F.col("_m"), F.lit(n) - before)
    return (
        collapsed.withColumn("_cum", F.sum("_m").over(w))
        .where(before < n)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), take.cast("int"))))
        .drop("_m", "_cum", "_copy")
    )


def sample_fraction(reports: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Rows whose seeded hash falls below ``fraction * 2^32``; a larger fraction keeps a superset."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    threshold = fraction * 2**32
    return reports.where(sampling_hash(reports, seed) < F.lit(threshold))


def sample_cap(
    reports: DataFrame, n: int = 5000, seed: int = 42, period: str | None = None
) -> DataFrame:
    """At most ``n`` rows: those first in (hash, record_id); all rows when there are fewer.

    A hash prefix of about 1.2 n rows is selected first and exact copies are
    collapsed, so the final cut orders only those, never n rows from every
    input partition.
    """
    chosen = _hash_prefix(with_row_hash(period_filter(reports, period), seed), n, [])
    return _first_rows(chosen, n, []).drop("_h")


def sample_per_period(reports: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """Up to ``n`` rows per month, first in (hash, record_id); smaller months keep all rows.

    Each month is first cut to its hash prefix of about 1.2 n rows and exact
    copies are collapsed, so the per-month window stays small even for a month
    holding a third of all rows.
    """
    chosen = _hash_prefix(with_row_hash(reports, seed), n, ["year_month"])
    return _first_rows(chosen, n, ["year_month"]).drop("_h")


def distinct_periods(reports: DataFrame) -> DataFrame:
    """Months holding at least one report, ascending."""
    return reports.select("year_month").distinct().orderBy("year_month")


def latest_periods(reports: DataFrame, n: int = 12) -> DataFrame:
    """Rows of the ``n`` latest observed months (not necessarily consecutive).

    The chosen months are at most ``n`` rows, so they are broadcast to the
    semi-join.
    """
    months = distinct_periods(reports).orderBy(F.desc("year_month")).limit(n)
    return reports.join(F.broadcast(months), "year_month", "left_semi")
