"""Whole jobs: exported tables read back equal the queries they stand for."""

from __future__ import annotations

from geotag_analytics.plans import dashboard, inputs, maps, network
from geotag_analytics.operators import spatial, summary
from tests.helpers import rows_equal


def test_dashboard_refresh_writes_every_table(spark, sf001):
    counts = {r["dataset"]: r["row_count"] for r in dashboard.dashboard_refresh(spark, sf001).collect()}
    table = inputs.reports(spark, sf001)
    assert counts["top_types_k20"] == summary.top_types(table, 20).count()
    assert counts["top_types_k10"] == dashboard.top_types(spark, sf001).count()
    assert counts["monthly_counts"] == dashboard.monthly_counts(spark, sf001).count()
    assert counts["headline_metrics"] == 1 and len(counts) == 8
    root = inputs.output_dir(spark, sf001, "dashboard")
    back = spark.read.parquet(f"{root}/solve_time_histogram").collect()
    assert rows_equal(back, dashboard.solve_time_histogram(spark, sf001).collect())[0]
    again = {r["dataset"]: r["row_count"] for r in dashboard.dashboard_refresh(spark, sf001).collect()}
    assert again == counts  # a rerun replaces, never appends


def test_map_export_writes_geojson_lines(spark, sf001):
    counts = {r["dataset"]: r["row_count"] for r in maps.map_export(spark, sf001).collect()}
    assert counts["timeline_features"] == maps.timeline_features(spark, sf001).count()
    assert counts["district_bubbles"] == maps.district_bubbles(spark, sf001).count()
    root = inputs.output_dir(spark, sf001, "maps")
    line = spark.read.json(f"{root}/timeline_features").first()
    assert line["type"] == "Feature" and line["geometry"]["type"] == "Point"
    assert len(line["geometry"]["coordinates"]) == 2
    table = inputs.reports(spark, sf001)
    assert rows_equal(
        spark.read.parquet(f"{root}/heat_points").collect(), spatial.heat_points(table).collect()
    )[0]


def test_graph_export_uses_one_partition(spark, sf001):
    counts = {r["dataset"]: r["row_count"] for r in network.graph_export(spark, sf001).collect()}
    assert counts["centrality_table"] == 50 and counts["graph_stats"] == 1
    parts = {r["id"]: r["community"] for r in network.louvain_communities(spark, sf001).collect()}
    attrs = {
        r["id"]: r["community"]
        for r in network.graph_attributes(spark, sf001).where("element = 'node'").collect()
    }
    assert attrs == parts
    summary_rows = network.community_summary(spark, sf001).collect()
    assert sum(r["size"] for r in summary_rows) == len(parts)
    assert network.graph_stats(spark, sf001).first()["communities"] == len(set(parts.values()))
