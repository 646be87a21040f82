"""The nightly run: one current report table, and every dashboard, map and network table from it.

All tables of a run lie in the run's own folder.  The run counts only once its
name is in the log ``runs``, after everything is written.  Readers take the
newest name there, so that all they read shows the same reports, also while the
next run is at work or after one that failed.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from geotag_analytics.graph import build, centrality, community
from geotag_analytics.operators import clean, updates
from geotag_analytics.plans.dashboard import dashboard_tables, write_datasets
from geotag_analytics.plans.inputs import LITE, UPDATES, output_dir, raw_reports
from geotag_analytics.plans.maps import write_maps
from geotag_analytics.plans.network import network_tables
from geotag_analytics.session import checkpointed
from geotag_analytics.sources import parquet
from geotag_analytics.sources.tables import read_table

#: Written with the others, but its number of rows depends on the partition found.
UNCOUNTED = "community_summary"


def current_reports(export: DataFrame, lite: DataFrame, delivered: DataFrame) -> DataFrame:
    """The different reports of both intakes with all updates applied; rows without an id get none."""
    return updates.apply_updates(clean.dedupe_reports(clean.combined_reports(export, lite).drop("source")), delivered)


def published_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest finished run under ``root``; each table is in ``<job>/<dataset>`` there."""
    try:
        return spark.read.schema("run string").json(f"{root}/runs").agg(F.max("run")).first()[0]
    except AnalysisException:
        return None


def refresh_all(spark: SparkSession, reports: DataFrame, root: str) -> DataFrame:
    """Write all tables over ``reports`` as a new run under ``root`` and publish them together.

    Returns ``job``, ``dataset`` and ``row_count`` of what was written.
    """
    run = f"{root}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    parquet.parquet_sink(reports, f"{run}/reports")
    table = parquet.read_stored(spark, f"{run}/reports", reports.schema)

    graph = build.build_graph(table, 5, 50, False)
    graph = build.TagGraph(checkpointed(graph.nodes), checkpointed(graph.edges), graph.top_n)
    parts, scores = checkpointed(community.louvain_communities(graph)), checkpointed(centrality.centrality_table(graph))
    written = {
        "dashboard_refresh": write_datasets(spark, dashboard_tables(table), f"{run}/dashboard_refresh"),
        "map_export": write_maps(spark, table, f"{run}/map_export"),
        "graph_export": write_datasets(spark, network_tables(graph, parts, scores), f"{run}/graph_export"),
    }
    counts = reduce(DataFrame.unionByName, [rows.select(F.lit(job).alias("job"), "*") for job, rows in written.items()])
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").json(f"{root}/runs")
    return counts.where(F.col("dataset") != UNCOUNTED)


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring both intakes and all updates together and rewrite every table from them."""
    export, lite, delivered = raw_reports(spark, data_dir), read_table(spark, data_dir, LITE), read_table(spark, data_dir, UPDATES)
    return refresh_all(spark, current_reports(export, lite, delivered), output_dir(spark, data_dir, "nightly"))
