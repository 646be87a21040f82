"""An upsert table kept as an append-only log of per-batch changes.

Stateful streams emit, per micro-batch, the complete current row of every key
the batch changed (output mode ``update``).  Each batch's rows are written to
the folder ``batch_id=<id>``, replacing that folder if the batch is replayed
after a failure, so a write is idempotent.  The current table is the row of
each key from its latest batch, resolved with one ``max_by`` aggregate.

``compact`` writes the current rows as a snapshot covering every batch so far
(in ``<path>_snapshots``, through the committed-attempt store); readers then
combine the newest snapshot with only the later batches, which partition
pruning on ``batch_id`` selects, so reads stay proportional to recent changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from geotag_analytics.sources.parquet import build_once, latest_complete


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing a batch's changed rows under ``batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _snapshot_root(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[str | None, int]:
    built = latest_complete(spark, _snapshot_root(path))
    if built is None:
        return None, -1
    upto = spark.read.parquet(built).agg(F.max("batch_id").alias("b")).first()["b"]
    return built, -1 if upto is None else int(upto)


def latest_snapshot_batch(spark: SparkSession, path: str) -> int:
    """Last batch id covered by the newest snapshot of the log at ``path`` (-1 if none)."""
    return _latest_snapshot(spark, path)[1]


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The latest row of every key: newest snapshot plus the batches written after it."""
    snapshot, upto = _latest_snapshot(spark, path)
    try:
        log = spark.read.schema(f"{schema}, batch_id long").parquet(path).where(F.col("batch_id") > upto)
    except AnalysisException:
        log = None
    parts = [df for df in (log, spark.read.parquet(snapshot) if snapshot else None) if df is not None]
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return rows.groupBy(*keys).agg(latest.alias("_row")).select(*keys, "_row.*")


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> str:
    """Write the current rows (with the batch each came from) as a new snapshot; returns it."""
    snapshot, upto = _latest_snapshot(spark, path)
    log = spark.read.schema(f"{schema}, batch_id long").parquet(path).where(F.col("batch_id") > upto)
    rows = log if snapshot is None else log.unionByName(spark.read.parquet(snapshot))
    values = [c for c in rows.columns if c not in keys]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    current = rows.groupBy(*keys).agg(latest.alias("_row")).select(*keys, "_row.*")
    return build_once(spark, _snapshot_root(path), lambda: current, refresh=True)
