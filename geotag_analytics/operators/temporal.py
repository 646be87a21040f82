"""Time series over the cleaned report table.

Each period is profiled with a two-level aggregate: first per (period,
primary_type), which map-side combine shrinks to one row per pair before any
shuffle however skewed a type is; then per period, where the modal type is a
``min_by`` over (-count, type), i.e. the most frequent type with ties going to
the lowest in code-point order.  Gap filling joins the profile to a calendar
built from the profile's own bounds, so the raw table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotag_analytics.functions import UNKNOWN
from geotag_analytics.operators.selection import ALL_TYPES, type_filter

_PERIODS = ("D", "W", "M")


def profile(reports: DataFrame, keys: list[Column]) -> DataFrame:
    """Per key: complaint_count, modal primary_type, mean solve_days, summed count_reopen."""
    per_type = reports.groupBy(*keys, "primary_type").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("solve_days").alias("_s"),
        F.count("solve_days").alias("_c"),
        F.sum("count_reopen").alias("_r"),
    )
    key_names = [c for c in per_type.columns if c not in ("primary_type", "_n", "_s", "_c", "_r")]
    return per_type.groupBy(*key_names).agg(
        F.sum("_n").alias("complaint_count"),
        F.min_by("primary_type", F.struct(-F.col("_n"), F.col("primary_type"))).alias("primary_type"),
        (F.sum("_s") / F.sum("_c")).alias("solve_days"),
        F.sum("_r").cast("bigint").alias("count_reopen"),
    )


def period_end(freq: str) -> Column:
    """Label of the period holding ``date``: the day itself, the week's Sunday, the month's last day."""
    d = F.col("date")
    if freq == "D":
        return d
    if freq == "W":
        return F.next_day(F.date_sub(d, 1), "SU")
    if freq == "M":
        return F.last_day(d)
    raise ValueError(f"freq must be one of {_PERIODS}, got {freq!r}")


def _calendar(bounds: DataFrame, freq: str) -> DataFrame:
    lo, hi = F.col("lo"), F.col("hi")
    if freq == "D":
        days = F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))
    elif freq == "W":
        days = F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))
    else:
        # Step over month starts and take each month's last day; stepping from
        # month ends would drift (Jan 31 + 1 month = Feb 28, + 1 month = Mar 28).
        starts = F.sequence(F.trunc(lo, "MM"), F.trunc(hi, "MM"), F.expr("INTERVAL 1 MONTH"))
        days = F.transform(starts, lambda s: F.last_day(s))
    return bounds.select(F.explode(days).alias("period_end"))


def resample(reports: DataFrame, freq: str = "M") -> DataFrame:
    """Dense time series by day ('D'), Monday-to-Sunday week ('W') or month ('M').

    Empty periods between the first and last report get count 0, type
    'Unknown', null mean and 0 reopens.  Counts sum to the input row count.
    """
    prof = profile(reports, [period_end(freq).alias("period_end")])
    bounds = prof.agg(F.min("period_end").alias("lo"), F.max("period_end").alias("hi"))
    calendar = _calendar(bounds, freq)
    return (
        calendar.join(prof, "period_end", "left")
        .select(
            "period_end",
            F.coalesce("complaint_count", F.lit(0)).cast("bigint").alias("complaint_count"),
            F.coalesce("primary_type", F.lit(UNKNOWN)).alias("primary_type"),
            "solve_days",
            F.coalesce("count_reopen", F.lit(0)).cast("bigint").alias("count_reopen"),
        )
        .orderBy("period_end")
    )


def resample_month(reports: DataFrame) -> DataFrame:
    return resample(reports, "M")


def resample_week(reports: DataFrame) -> DataFrame:
    return resample(reports, "W")


def resample_day(reports: DataFrame) -> DataFrame:
    return resample(reports, "D")


def monthly_counts(reports: DataFrame, primary_type: str = ALL_TYPES) -> DataFrame:
    """Reports per observed month for one primary type or all; no gap filling."""
    return (
        type_filter(reports, primary_type)
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .orderBy("year_month")
    )
