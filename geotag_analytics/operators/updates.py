"""Status updates delivered after intake, merged into the cleaned report table.

Updates arrive at least once and out of order.  Repeated deliveries of one
``update_id`` are dropped, and each report takes its latest update by
(updated_at, update_id).  The latest update per report is one ``max_by``
aggregate, which combines map-side, so a report with very many updates costs
one partial row per task, not a group held in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotag_analytics.functions import STATE_FLAGS, decode_state

UPDATED_FIELDS = (*STATE_FLAGS, "count_reopen", "solve_days", "last_activity")


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per ``update_id`` (repeated deliveries are identical copies)."""
    return updates.dropDuplicates(["update_id"])


def _latest(updates: DataFrame) -> DataFrame:
    """Per record_id: the latest update's fields and the number of rows."""
    order = F.struct("updated_at", "update_id")
    payload = F.struct("update_id", "updated_at", *UPDATED_FIELDS)
    return (
        updates.groupBy("record_id")
        .agg(F.max_by(payload, order).alias("u"), F.count(F.lit(1)).alias("update_count"))
        .select("record_id", "u.*", "update_count")
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per record_id: the latest update's fields and the number of distinct updates."""
    return _latest(distinct_updates(updates))


def latest_status(updates: DataFrame) -> DataFrame:
    """Each report's current status row: latest update, decoded state and update count."""
    return latest_updates(updates).select(
        "record_id", "update_id", "updated_at",
        decode_state(list(STATE_FLAGS)).alias("state"),
        "count_reopen", "solve_days", "last_activity", "update_count",
    )


def apply_updates(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Reports with their latest update applied; null update fields keep the report's value.

    ``state`` is re-decoded from the merged flags.  Reports without updates are
    unchanged, and updates for unknown reports add no rows.  Applying the same
    updates twice gives the same table.
    """
    # Repeated deliveries are equal, so the latest update is the same with them.
    latest = _latest(updates).select(
        "record_id", *[F.col(f).alias(f"_u_{f}") for f in UPDATED_FIELDS]
    )
    merged = reports.join(latest, "record_id", "left")
    cols = []
    for name in reports.columns:
        if name in UPDATED_FIELDS:
            cols.append(F.coalesce(F.col(f"_u_{name}"), F.col(name)).cast(reports.schema[name].dataType).alias(name))
        elif name == "state":
            cols.append(decode_state([F.coalesce(F.col(f"_u_{f}"), F.col(f)) for f in STATE_FLAGS]).alias("state"))
        else:
            cols.append(F.col(name))
    return merged.select(*cols)


def status_history(updates: DataFrame) -> DataFrame:
    """Each report's statuses in order, with start, end and number of updates.

    Successive updates with the same state form one period; the last period of a
    report has no end.  Repeated deliveries lie next to each other in order of
    time, so that one shuffle by report does for everything.
    """
    by_time = Window.partitionBy("record_id").orderBy("updated_at", "update_id")
    periods = (
        updates.select("record_id", "update_id", "updated_at", decode_state(list(STATE_FLAGS)).alias("state"))
        .withColumn("before", F.lag("update_id").over(by_time))
        .where("before IS NULL OR before != update_id")
        .withColumn("changed", F.coalesce(F.col("state") != F.lag("state").over(by_time), F.lit(True)).cast("bigint"))
        .withColumn("period", F.sum("changed").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("record_id", "period")
        .agg(F.min("state").alias("state"), F.min("updated_at").alias("valid_from"), F.count(F.lit(1)).alias("update_count"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("record_id").orderBy("period"))
    return periods.select("record_id", "period", "state", "valid_from", following.alias("valid_to"), "update_count")
