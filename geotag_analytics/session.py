"""Session helpers shared by every job.

Jobs need two things from the session: calendar arithmetic in UTC, and a
shared folder for stored tables, checkpoints and stream progress.  The folder
comes from the cluster's ``spark.checkpoint.dir`` (or an explicit
``spark.geotag.storageDir``); a local session without either gets a fresh
temporary folder, which is never done on a cluster.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

STORAGE_CONF = "spark.geotag.storageDir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so calendar parts are UTC parts."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for iterative and stored jobs"
            )
        configured = tempfile.mkdtemp(prefix="geotag-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Shared folder under which jobs keep stored tables and stream progress."""
    explicit = spark.conf.get(STORAGE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/geotag"
    return checkpoint_dir(spark).rstrip("/") + "/geotag"


def storage_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([storage_root(spark), *parts])


def checkpointed(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Materialize ``df`` to the reliable checkpoint folder, cutting its lineage.

    ``partitions`` narrows the stored copy (without a shuffle) when the caller
    knows a bound on its size, so later stages do not launch idle tasks.
    """
    checkpoint_dir(df.sparkSession)
    if partitions is not None:
        df = df.coalesce(partitions)
    return df.checkpoint(eager=True)
