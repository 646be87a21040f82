"""Inputs shared by the jobs: raw tables, the stored cleaned table and the tag graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotag_analytics.graph.build import TagGraph, build_graph
from geotag_analytics.session import storage_path, use_utc
from geotag_analytics.sources.cache import cache_key, cached_load
from geotag_analytics.sources.tables import read_table, table_path

REPORTS = "complaint_reports"
LITE = "reports_lite"
UPDATES = "report_updates"
ORDERS = "work_orders"


def raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, REPORTS)


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned report table of ``data_dir``, stored once and reused by every job."""
    use_utc(spark)
    return cached_load(spark, table_path(data_dir, REPORTS))


def output_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder for a job's written tables, keyed by its input so reruns replace it."""
    key = cache_key(spark, table_path(data_dir, REPORTS))
    return storage_path(spark, "output", job, key)


def tag_graph(
    spark: SparkSession, data_dir: str, min_edge_weight: int = 5, top_n: int = 50, strict: bool = False
) -> TagGraph:
    return build_graph(reports(spark, data_dir), min_edge_weight, top_n, strict)
