"""Every job with a DuckDB statement returns exactly the statement's rows at sf0.01."""

from __future__ import annotations

import duckdb
import pytest

from geotag_analytics.plans import dashboard, load, maps, network, reference_sql, streams, trends
from tests.helpers import rows_equal

JOBS = {
    load: [
        "clean_reports", "cached_load", "parquet_sink", "clean_lite_reports", "combined_reports",
        "quarantine_rejects", "dedupe_reports", "report_upsert", "bounds_filter", "drop_incomplete",
        "parse_timestamps", "calendar_parts", "parse_tags", "primary_tag", "decode_state", "coerce_numeric",
    ],
    dashboard: [
        "period_filter", "type_filter", "outlier_filter", "sample_fraction", "sample_cap", "distinct_periods",
        "summary_stats", "headline_metrics", "resample_month", "resample_week", "resample_day",
        "monthly_counts", "state_distribution", "solve_time_histogram", "top_types", "top_districts",
        "quick_stats", "dashboard_refresh",
    ],
    maps: [
        "grid_snap", "spatial_grid", "district_stats", "district_centres", "district_join", "max_normalize",
        "district_bubbles", "heat_points", "density_surface", "marker_clusters", "category_rank",
        "category_lookup", "report_labels", "sample_per_period", "latest_periods", "marker_points",
        "timeline_features", "map_export",
    ],
    network: [
        "tag_frequency", "tag_cooccurrence", "edge_semi_join", "build_graph", "network_payload", "node_degree",
        "degree_centrality", "graph_density", "top_connections", "top_degree_nodes",
    ],
    trends: [
        "district_month_matrix", "backlog_by_month", "reopen_rate_by_type", "office_scorecard", "status_history",
    ],
    streams: ["stream_clean_reports", "stream_monthly_counts", "stream_latest_status", "live_status_board"],
}
CASES = [(module, name) for module, names in JOBS.items() for name in names]
TABLES = ("complaint_reports", "reports_lite", "report_updates")


@pytest.fixture(scope="module")
def duck(sf001: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf001}/{table}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, module, name):
    statement = getattr(reference_sql, f"{name.upper()}_SQL")
    got = getattr(module, name)(spark, sf001).collect()
    want = duck.execute(statement).fetchall()
    ok, why = rows_equal(got, want)
    assert ok, f"{name}: {why}"


@pytest.mark.parametrize("name", ["sample_cap", "sample_per_period", "marker_points", "timeline_features"])
def test_caps_bind_at_larger_scale(spark, data_root, name):
    """At sf0.1 the 5000-row cap and the 500-per-month cap both bind."""
    sf = f"{data_root}/sf0.1"
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf}/{table}.parquet')")
    module = dashboard if hasattr(dashboard, name) else maps
    got = getattr(module, name)(spark, sf).collect()
    want = con.execute(getattr(reference_sql, f"{name.upper()}_SQL")).fetchall()
    ok, why = rows_equal(got, want)
    assert ok, f"{name}: {why}"


ODD_CASES = [
    (load, "clean_reports"), (load, "quarantine_rejects"), (load, "dedupe_reports"), (load, "report_upsert"),
    (load, "clean_lite_reports"), (dashboard, "summary_stats"), (dashboard, "resample_day"),
    (maps, "district_bubbles"), (maps, "sample_per_period"), (network, "tag_cooccurrence"),
    (streams, "stream_latest_status"), (streams, "live_status_board"), (trends, "backlog_by_month"), (trends, "office_scorecard"),
    (trends, "status_history"),
]


@pytest.mark.parametrize("module,name", ODD_CASES, ids=[n for _, n in ODD_CASES])
def test_odd_rows_match_reference_sql(spark, data_root, module, name):
    """The small tables full of nulls, repeated rows and repeated keys give the same rows."""
    odd = f"{data_root}/odd"
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{odd}/{table}.parquet')")
    got = getattr(module, name)(spark, odd).collect()
    want = con.execute(getattr(reference_sql, f"{name.upper()}_SQL")).fetchall()
    ok, why = rows_equal(got, want)
    assert ok, f"{name}: {why}"
