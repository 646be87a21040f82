"""Streaming jobs over report exports and status updates.

Sources are folders of Parquet files that grow as exports arrive.  Each job
runs until the files present are processed (``availableNow``), which is how a
scheduled incremental job runs; with a processing-time trigger the same code
runs continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from geotag_analytics.functions import STATE_FLAGS, decode_state
from geotag_analytics.operators.clean import clean_reports
from geotag_analytics.sources.parquet import read_stored
from geotag_analytics.streaming.sinks import batch_writer, compact, current_rows, latest_snapshot_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (dedupe keys, per-report status) off the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(key, ROCKSDB)


def _compact_if_long(spark: SparkSession, query, table: str, keys: list[str], schema: str, every: int) -> None:
    """Snapshot the upsert log once ``every`` batches have accumulated since the last snapshot."""
    progress = query.lastProgress
    last = progress.get("batchId") if progress else None
    if last is not None and last - latest_snapshot_batch(spark, table) >= every:
        compact(spark, table, keys, schema)


def file_stream(spark: SparkSession, source: str, pattern: str | None, max_files: int | None) -> DataFrame:
    static = spark.read.option("pathGlobFilter", pattern) if pattern else spark.read
    schema = static.parquet(source).schema
    reader: DataStreamReader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def stream_clean_reports(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Clean raw export files as they arrive and append them to ``table``.

    The file sink and the checkpoint record which files and batches are
    committed, so each input row lands exactly once even across restarts;
    late rows are kept like any other.  Returns the table as stored so far.
    """
    cleaned = clean_reports(file_stream(spark, source, pattern, max_files))
    query = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("compression", "snappy")
        .partitionBy("year_month")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()
    return read_stored(spark, table, cleaned.schema)


MONTHLY_COUNT_SCHEMA = "year_month string, primary_type string, complaint_count long"


def stream_monthly_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files: int | None = None,
    compact_every: int = 20,
) -> DataFrame:
    """Running report counts per (month, primary type), late reports included.

    No watermark is set: a late report updates its own month however late it
    is.  The key space is months x types, so the state stays small.
    """
    use_rocksdb_state(spark)
    counts = (
        clean_reports(file_stream(spark, source, pattern, max_files))
        .groupBy("year_month", "primary_type")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
    )
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    keys = ["year_month", "primary_type"]
    _compact_if_long(spark, query, table, keys, MONTHLY_COUNT_SCHEMA, compact_every)
    return current_rows(spark, table, keys, MONTHLY_COUNT_SCHEMA)


LATEST_UPDATE_SCHEMA = (
    "record_id long, update_id long, updated_at timestamp, state_in_progress double, "
    "state_waiting double, state_done double, count_reopen long, solve_days double, "
    "last_activity timestamp, update_count long"
)
STATUS_SCHEMA = (
    "record_id long, update_id long, updated_at timestamp, state string, count_reopen long, "
    "solve_days double, last_activity timestamp, update_count long"
)


def stream_latest_status(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files: int | None = None,
    compact_every: int = 20,
) -> DataFrame:
    """Each report's latest status from a stream of at-least-once, out-of-order updates.

    Repeated deliveries are dropped by ``update_id`` in streaming state; the
    latest update per report is a stateful ``max_by`` over (updated_at,
    update_id), so arrival order does not matter.
    """
    use_rocksdb_state(spark)
    updates = file_stream(spark, source, pattern, max_files).dropDuplicates(["update_id"])
    order = F.struct("updated_at", "update_id")
    payload = F.struct("update_id", "updated_at", *STATE_FLAGS, "count_reopen", "solve_days", "last_activity")
    latest = (
        updates.groupBy("record_id")
        .agg(F.max_by(payload, order).alias("u"), F.count(F.lit(1)).alias("update_count"))
        .select("record_id", "u.*", "update_count")
    )
    query = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _compact_if_long(spark, query, table, ["record_id"], LATEST_UPDATE_SCHEMA, compact_every)
    rows = current_rows(spark, table, ["record_id"], LATEST_UPDATE_SCHEMA)
    return latest_status_view(rows)


def latest_status_view(rows: DataFrame) -> DataFrame:
    """Decode the stored latest-update rows into status rows."""
    return rows.select(
        "record_id", "update_id", "updated_at", decode_state(list(STATE_FLAGS)).alias("state"),
        "count_reopen", "solve_days", "last_activity", "update_count",
    )

