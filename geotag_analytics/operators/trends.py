"""Tables by month that show where reports pile up or come back.

Reports are first counted per key and month, which map-side combine shrinks to
one row per pair in each task.  Everything after that, calendars and running
totals included, works on those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotag_analytics.functions import STATE_LABELS
from geotag_analytics.operators.scalars import with_scalars

DONE = STATE_LABELS[-1]
#: Longest solve time taken into account, in days: longer than four-digit years last.
LONGEST_DAYS = 4_000_000.0
_DAY_MICROS = 86_400_000_000


def _month(instant: Column) -> Column:
    return F.to_date(F.date_trunc("month", instant))


def _every_month(districts: DataFrame, reports: DataFrame) -> DataFrame:
    """Each district with every month from the earliest to the latest report, as ``district`` and ``month``."""
    span = reports.agg(_month(F.min("timestamp")).alias("first"), _month(F.max("timestamp")).alias("last"))
    months = F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))
    return with_scalars(districts.select("district").distinct(), span).select("district", F.explode(months).alias("month"))


def _label(month: str) -> Column:
    return F.date_format(month, "yyyy-MM").alias("year_month")


def district_month_matrix(reports: DataFrame) -> DataFrame:
    """``complaint_count`` of every district in every month, 0 where there are no reports.

    Reports without a district are not counted, but the months span theirs too.
    """
    counts = (
        reports.where(F.col("district").isNotNull())
        .groupBy("district", _month(F.col("timestamp")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        _every_month(counts, reports)
        .join(counts, ["district", "month"], "left")
        .select("district", _label("month"), F.coalesce("n", F.lit(0)).cast("bigint").alias("complaint_count"))
        .orderBy("district", "year_month")
    )


def backlog_by_month(reports: DataFrame) -> DataFrame:
    """Reports opened and closed per district and month, and those still open at its end.

    A finished report closes its solve days after it was made, at once if they are
    negative; all others stay open.  Finished reports without solve days and reports
    without a district are left out.
    """
    done = F.col("state") == DONE
    known = reports.where(F.col("district").isNotNull() & ~(done & F.col("solve_days").isNull()))
    days = F.least(F.greatest("solve_days", F.lit(0.0)), F.lit(LONGEST_DAYS))
    closing = F.timestamp_micros(F.unix_micros("timestamp") + F.round(days * _DAY_MICROS).cast("bigint"))
    events = F.array(
        F.struct(_month(F.col("timestamp")).alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(_month(F.when(done, closing)).alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    moved = (
        known.select("district", F.inline(events))
        .groupBy("district", "month")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    so_far = Window.partitionBy("district").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        _every_month(moved, reports)
        .join(moved, ["district", "month"], "left")
        .na.fill(0, ["opened", "closed"])
        .withColumn("open_end", F.sum(F.col("opened") - F.col("closed")).over(so_far))
        .select("district", _label("month"), "opened", "closed", "open_end")
        .orderBy("district", "year_month")
    )


def reopen_rate_by_type(reports: DataFrame) -> DataFrame:
    """Share of reports reopened at least once, per primary type and month with reports."""
    return (
        reports.groupBy("primary_type", "year_month")
        .agg(F.count(F.lit(1)).alias("complaint_count"), F.count_if(F.col("count_reopen") > 0).alias("reopened_count"))
        .withColumn("reopen_rate", F.col("reopened_count") / F.col("complaint_count"))
        .orderBy("primary_type", "year_month")
    )
