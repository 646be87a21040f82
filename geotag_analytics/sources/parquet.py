"""Parquet storage of the cleaned report table, partitioned by month."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from geotag_analytics.sources.tables import path_exists


def parquet_sink(df: DataFrame, path: str, partition_by: str | None = "year_month") -> None:
    """Write ``df`` as Snappy Parquet, one folder per ``partition_by`` value, replacing ``path``.

    Rows are rebalanced on the partition column first, so each folder gets a
    few files of the advisory size instead of one small file from every input
    task; adaptive execution splits a month that holds a large share of the
    rows.  Spark's committer writes ``_SUCCESS`` only after every task has
    committed, so a reader can tell a finished table from an interrupted write.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table write at ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table back with its original column order and types."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def latest_complete(spark: SparkSession, root: str) -> str | None:
    """The newest finished build under ``root``, from its append-only commit log."""
    try:
        commits = spark.read.schema("path string").json(f"{root.rstrip('/')}/commits")
        return commits.agg(F.max("path").alias("p")).first()["p"]
    except AnalysisException:
        return None


def build_once(
    spark: SparkSession,
    root: str,
    compute: Callable[[], DataFrame],
    refresh: bool = False,
    partition_by: str | None = None,
) -> str:
    """Path of a finished build of ``compute()`` under ``root``, writing one if needed.

    Every build writes its own time-ordered attempt folder, so jobs that start
    together on a cold store never overwrite each other.  Only after the data
    write has committed is the attempt appended to ``commits`` (a JSON log to
    which concurrent builders append separate files); readers take the newest
    committed attempt, so an interrupted build is never chosen.  ``refresh``
    writes a newer attempt.
    """
    found = None if refresh else latest_complete(spark, root)
    if found is not None:
        return found
    target = f"{root.rstrip('/')}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    parquet_sink(compute(), target, partition_by)
    record = spark.createDataFrame([(target,)], "path string").coalesce(1)
    record.write.mode("append").json(f"{root.rstrip('/')}/commits")
    return target
