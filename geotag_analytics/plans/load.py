"""Load jobs: cleaning, storage, quarantine, de-duplication and status merges.

The column-level jobs (``parse_tags`` and the like) run one cleaning function
over every raw row so each rule can be inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotag_analytics.functions import (
    calendar_parts as calendar_columns,
    decode_state as decode_state_column,
    parse_decimal,
    parse_instant,
    parse_reopen_count,
    parse_tags as parse_tags_column,
    primary_tag as primary_tag_column,
)
from geotag_analytics.operators import clean, updates
from geotag_analytics.plans.inputs import LITE, REPORTS, UPDATES, output_dir, raw_reports, reports
from geotag_analytics.sources import parquet
from geotag_analytics.session import use_utc
from geotag_analytics.sources.cache import cached_load as load_cached
from geotag_analytics.sources.cache import input_fingerprint
from geotag_analytics.sources.monthly import MonthlyTable
from geotag_analytics.sources.tables import read_table, table_path


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every raw report and store the table partitioned by month (reused if complete)."""
    return reports(spark, data_dir)


def cached_load(spark: SparkSession, data_dir: str, refresh: bool = False, fraction: float | None = None) -> DataFrame:
    """The cleaned table through the keyed store, optionally rebuilt or sampled."""
    use_utc(spark)
    return load_cached(spark, table_path(data_dir, REPORTS), refresh=refresh, fraction=fraction)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as month-partitioned Snappy Parquet and read it back."""
    table = reports(spark, data_dir)
    target = output_dir(spark, data_dir, "reports_by_month")
    parquet.parquet_sink(table, target)
    return parquet.read_stored(spark, target, table.schema)


def clean_lite_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return clean.clean_lite_reports(read_table(spark, data_dir, LITE))


def combined_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.combined_reports(raw_reports(spark, data_dir), read_table(spark, data_dir, LITE))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected raw row with its reason to a quarantine table and return it."""
    rejects = clean.quarantine_rejects(raw_reports(spark, data_dir))
    target = output_dir(spark, data_dir, "quarantine")
    parquet.parquet_sink(rejects, target, partition_by="reason")
    return parquet.read_stored(spark, target, rejects.schema)


def dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedupe_reports(reports(spark, data_dir))


def merge_updates(table: MonthlyTable, reports: DataFrame, delivered: DataFrame, delivery: str) -> None:
    """Bring ``table`` up to date: ``reports`` with all updates ``delivered`` so far.

    Only months with a report whose latest update is new are written again.
    ``delivery`` tells one state of the delivered updates from another; the same
    one again changes nothing.
    """
    version, done, _ = table.current()
    if done == delivery:
        return
    order = F.max(F.struct("updated_at", "update_id"))
    latest = delivered.groupBy("record_id").agg(order.alias("latest")).select("record_id", "latest.*")
    touched = reports.select("record_id", "year_month")
    if version:
        before = table.read_extra().withColumnsRenamed({"updated_at": "old_at", "update_id": "old_id"})
        same = F.col("old_at").eqNullSafe(F.col("updated_at")) & F.col("old_id").eqNullSafe(F.col("update_id"))
        changed = latest.join(before, "record_id", "full").where(~same).select("record_id")
        touched = touched.join(changed, "record_id", "left_semi")
    months = [row[0] for row in touched.select("year_month").distinct().collect()]
    rows = updates.apply_updates(reports.where(F.col("year_month").isin(months)), delivered)
    table.replace(rows, months, delivery, latest)


def report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivered status updates into the stored current table, in the months that they touch."""
    base = clean.dedupe_reports(reports(spark, data_dir))
    table = MonthlyTable(spark, output_dir(spark, data_dir, "reports_current"), base.schema)
    merge_updates(table, base, read_table(spark, data_dir, UPDATES), input_fingerprint(spark, table_path(data_dir, UPDATES)))
    return table.read()


def bounds_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.bounds_filter(raw_reports(spark, data_dir)).select("record_id", "lat", "lon")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_incomplete(raw_reports(spark, data_dir)).select("record_id", F.col("ts").alias("timestamp"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports(spark, data_dir).select(
        "record_id",
        parse_instant("timestamp").alias("timestamp"),
        parse_instant("last_activity").alias("last_activity"),
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = raw_reports(spark, data_dir).select("record_id", parse_instant("timestamp").alias("timestamp"))
    return parsed.where(F.col("timestamp").isNotNull()).select(
        "record_id", "timestamp", *[c.alias(n) for n, c in calendar_columns("timestamp").items()]
    )


def parse_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports(spark, data_dir).select(
        "record_id", parse_tags_column("type").alias("complaint_types")
    ).withColumn("num_types", F.size("complaint_types"))


def primary_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports(spark, data_dir).select(
        "record_id", primary_tag_column(parse_tags_column("type")).alias("primary_type")
    )


def decode_state(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_reports(spark, data_dir)
    flags = [f if f in raw.columns else None for f in ("state_in_progress", "state_waiting", "state_done")]
    return raw.select("record_id", decode_state_column(flags).alias("state"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports(spark, data_dir).select(
        "record_id",
        parse_decimal("solve_days").alias("solve_days"),
        parse_reopen_count("count_reopen").alias("count_reopen"),
    )
