"""Expected days to resolve a report, learned from finished ones.

The order that an office plans for a report says how much work it takes.  Absolute
error is least with a median, so the model is a table of medians by planned
effort and hours.  A group with few finished reports falls back to the hours
alone, then to the effort alone, then to all reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotag_analytics.functions import STATE_LABELS, row_hash
from geotag_analytics.operators.scalars import with_scalars

DONE = STATE_LABELS[2]
#: Planned hours from here on stand for an unknown number.
UNKNOWN_HOURS = 9999.0
#: What reports are grouped by, the most telling first.
LEVELS = (("effort", "hours"), ("hours",), ("effort",))


def training_rows(reports: DataFrame, holdout: float = 0.2, seed: int = 42) -> DataFrame:
    """Finished reports with known, non-negative solve days, outside the hashed holdout."""
    return reports.where(
        (F.col("state") == DONE)
        & F.col("solve_days").isNotNull()
        & (F.col("solve_days") >= 0)
        & (row_hash("record_id", seed) >= F.lit(holdout * 2**32))
    )


def planned_work(orders: DataFrame) -> DataFrame:
    """``effort`` and ``hours`` of each report's latest order; hours are half steps of a doubling.

    Repeated orders change nothing.  Values that are missing or stand for an
    unknown number form groups of their own.
    """
    latest = F.max_by(F.struct("effort", "planned_hours"), F.struct("planned_at", "order_id"))
    known = (F.col("order.planned_hours") > 0) & (F.col("order.planned_hours") < UNKNOWN_HOURS)
    return (
        orders.groupBy("record_id")
        .agg(latest.alias("order"))
        .select(
            "record_id",
            F.coalesce(F.lower(F.trim("order.effort")), F.lit("")).alias("effort"),
            F.coalesce(F.when(known, F.rint(2 * F.log2("order.planned_hours"))), F.lit(-99.0)).alias("hours"),
        )
    )


def predict_solve_days(
    reports: DataFrame, orders: DataFrame, holdout: float = 0.2, seed: int = 42, support: int = 30, accuracy: int = 10_000
) -> DataFrame:
    """``predicted_solve_days`` for every distinct ``record_id``, with or without an order."""
    work = planned_work(orders)
    train = training_rows(reports, holdout, seed).select("record_id", "solve_days").join(work, "record_id", "left")
    median = F.percentile_approx("solve_days", 0.5, accuracy)
    scored = reports.select("record_id").distinct().join(work, "record_id", "left")
    for number, level in enumerate(LEVELS):
        medians = train.groupBy(*level).agg(median.alias(f"median_{number}"), F.count("*").alias("rows"))
        scored = scored.join(medians.where(F.col("rows") >= support).drop("rows"), list(level), "left")
    scored = with_scalars(scored, train.agg(median.alias("overall")))
    found = F.coalesce(*[f"median_{number}" for number in range(len(LEVELS))], "overall", F.lit(0.0))
    return scored.select("record_id", found.alias("predicted_solve_days"))
