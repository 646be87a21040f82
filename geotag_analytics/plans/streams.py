"""Streaming jobs over a data folder: the export and update tables arrive as files there.

A table kept as a folder is streamed from that folder: its progress belongs to
the location, so the next run reads only files that have been added.  A table
kept as a single file is new whenever the file is replaced.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from geotag_analytics.plans.inputs import REPORTS, UPDATES
from geotag_analytics.session import storage_path, use_utc
from geotag_analytics.sources.cache import cache_key
from geotag_analytics.sources.tables import table_path
from geotag_analytics.streaming import board, jobs


MAX_FILES = 1_000


def _source(spark: SparkSession, data_dir: str, name: str, job: str) -> dict[str, str | int | None]:
    """Where the job reads table ``name`` and keeps its own table and progress."""
    use_utc(spark)
    path = table_path(data_dir, name)
    files = spark.read.parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    key = cache_key(spark, path) if single else hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]
    root = storage_path(spark, "output", job, key)
    return {
        "source": data_dir if single else path,
        "pattern": f"{name}.parquet" if single else None,
        "table": f"{root}/table",
        "checkpoint": f"{root}/progress",
        "max_files": MAX_FILES,
    }


def stream_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stream_clean_reports(spark, **_source(spark, data_dir, REPORTS, "stream_clean_reports"))


def stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stream_monthly_counts(spark, **_source(spark, data_dir, REPORTS, "stream_monthly_counts"))


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stream_latest_status(spark, **_source(spark, data_dir, UPDATES, "stream_latest_status"))


def live_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports in each status per district, brought up to date with what arrived since the last run."""
    reports, updates = (_source(spark, data_dir, name, "live_status_board") for name in (REPORTS, UPDATES))
    # Progress belongs to both inputs together.
    root = f"{reports['table']}/{updates['table'].rstrip('/').split('/')[-2]}"
    where = [{name: source[name] for name in ("source", "pattern", "max_files")} for source in (reports, updates)]
    return board.live_status_board(spark, *where, table=f"{root}/board_v2", checkpoint=f"{root}/progress_v2")
