"""A live board: how many reports stand in each status per district.

Reports and status updates arrive as two streams, in any order.  What they tell
is kept beside the board: every different row of a report, and its latest update,
so an update that comes before its report waits there.

Each batch looks up what was known of the reports it touches.  It takes off the
board what they counted as, adds what they count as now, and writes the whole
board, which is small, as the next version.  A batch that is replayed after a
failure starts from what the batches before it wrote and replaces its own
version, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from geotag_analytics.functions import STATE_FLAGS, decode_state
from geotag_analytics.operators.clean import clean_reports
from geotag_analytics.streaming.jobs import file_stream

FIELDS = (*STATE_FLAGS, "count_reopen")
BOARD = "district string, state string, complaint_count long, reopened_count long"
#: What is known: ``row`` tells a report's different rows apart and is null for its latest update.
KNOWN = "report string, row string, updated_at long, update_id long, district string, " + ", ".join(f"{name} double" for name in FIELDS)
#: Batches after which everything known is written together again.
GATHER_EVERY = 20


def _events(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Both streams in the layout of ``KNOWN``."""
    fields = [F.col(name).cast("double").alias(name) for name in FIELDS]
    whole = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    rows = F.md5(F.to_json(F.struct(*reports.columns), whole))
    number, text = F.lit(None).cast("long"), F.lit(None).cast("string")
    # Rows without an id get no updates, and each different one is a report of its own.
    report = F.coalesce(F.col("record_id").cast("string"), "row").alias("report")
    arrived = (
        reports.withColumn("row", rows)
        .where("district IS NOT NULL")
        .select(report, "row", number.alias("updated_at"), number.alias("update_id"), "district", *fields)
    )
    changed = updates.where("record_id IS NOT NULL").select(
        F.col("record_id").cast("string").alias("report"),
        text.alias("row"),
        F.unix_micros("updated_at").alias("updated_at"),
        "update_id",
        text.alias("district"),
        *fields,
    )
    return arrived.unionByName(changed)


def _latest(events: DataFrame) -> DataFrame:
    """Each different row of a report once, and its latest update."""
    told = F.struct("updated_at", "update_id", "district", *FIELDS)
    return events.groupBy("report", "row").agg(F.max(told).alias("told")).select("report", "row", "told.*")


def _counted(known: DataFrame) -> DataFrame:
    """The board of the reports in ``known``, each row with the fields that its latest update sets."""
    known = _latest(known)
    updates = known.where("row IS NULL").select("report", F.struct(*FIELDS).alias("latest"))
    current = [F.coalesce(F.col(f"latest.{name}"), F.col(name)).alias(name) for name in FIELDS]
    return (
        known.where("row IS NOT NULL")
        .join(updates, "report", "left")
        .select("district", *current)
        .groupBy("district", decode_state(list(STATE_FLAGS)).alias("state"))
        .agg(F.count("*").alias("complaint_count"), F.count_if(F.col("count_reopen") > 0).alias("reopened_count"))
    )


def _known_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """What the batches before ``batch_id`` told: the last gathered copy and the news after it."""
    try:
        parts = spark.read.schema(f"{KNOWN}, gathered boolean, batch_id long").parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException:
        return spark.createDataFrame([], KNOWN)
    last = parts.where("gathered").agg(F.max("batch_id")).first()[0]
    if last is not None:
        parts = parts.where((F.col("batch_id") > last) | (F.col("gathered") & (F.col("batch_id") == last)))
    else:
        parts = parts.where("NOT gathered")
    return parts.drop("gathered", "batch_id")


def _board_writer(spark: SparkSession, table: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that writes the board as it is after a batch, under ``batch_id=<id>``."""
    path = f"{table}_known"

    def write(events: DataFrame, batch_id: int) -> None:
        told = f"{path}/gathered=false/batch_id={batch_id}"
        _latest(events).write.mode("overwrite").parquet(told)
        news, earlier = spark.read.schema(KNOWN).parquet(told), _known_before(spark, path, batch_id)
        touched = earlier.join(news.select("report").distinct(), "report", "left_semi")
        before = _counted(touched).withColumns({name: -F.col(name) for name in ("complaint_count", "reopened_count")})
        board = (
            read_board(spark, table, batch_id)
            .unionByName(before)
            .unionByName(_counted(touched.unionByName(news)))
            .groupBy("district", "state")
            .agg(F.sum("complaint_count").alias("complaint_count"), F.sum("reopened_count").alias("reopened_count"))
            .where("complaint_count > 0")
        )
        board.coalesce(1).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        if batch_id % GATHER_EVERY == GATHER_EVERY - 1:
            _latest(earlier.unionByName(news)).write.mode("overwrite").parquet(f"{path}/gathered=true/batch_id={batch_id}")

    return write


def read_board(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The board after the last batch, or after the last one ahead of batch ``before``."""
    try:
        versions = spark.read.schema(f"{BOARD}, batch_id long").parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], BOARD)
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def live_status_board(spark: SparkSession, reports: dict, updates: dict, table: str, checkpoint: str) -> DataFrame:
    """Bring the board in ``table`` up to date with the files that arrived since the last run, and return it.

    ``reports`` and ``updates`` say where their files arrive: ``source``,
    ``pattern`` and ``max_files`` of a batch.  Returns ``district``, ``state``,
    ``complaint_count`` and ``reopened_count``.  Reports without a district are
    not on the board, repeated rows and updates count once, and the board does
    not depend on the order of arrival.
    """
    events = _events(clean_reports(file_stream(spark, **reports)), file_stream(spark, **updates))
    query = (
        events.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_board_writer(spark, table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_board(spark, table)
