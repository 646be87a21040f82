"""The nightly run publishes all tables over one current report table together."""

from __future__ import annotations

import pytest

from geotag_analytics.operators import spatial, summary, temporal
from geotag_analytics.plans import inputs, nightly
from geotag_analytics.sources.tables import read_table
from tests.helpers import rows_equal


def test_all_tables_show_the_same_reports(spark, data_root, monkeypatch):
    small = f"{data_root}/sf0.001"
    counts = {(r["job"], r["dataset"]): r["row_count"] for r in nightly.nightly_refresh(spark, small).collect()}
    root = inputs.output_dir(spark, small, "nightly")
    run = nightly.published_run(spark, root)
    current = spark.read.parquet(f"{run}/reports")
    tables = [read_table(spark, small, t) for t in ("complaint_reports", "reports_lite", "report_updates")]
    expected = nightly.current_reports(*tables)
    assert rows_equal(current.select(expected.columns).collect(), expected.collect())[0]
    assert current.where("record_id IS NULL").count() > 0
    assert len(counts) == 8 + 6 + 5
    assert counts["dashboard_refresh", "monthly_counts"] == temporal.monthly_counts(expected).count()
    assert counts["map_export", "marker_clusters"] == spatial.marker_clusters(expected).count()
    cards = spark.read.parquet(f"{run}/dashboard_refresh/headline_metrics").collect()
    assert rows_equal(cards, summary.headline_metrics(expected).collect())[0]
    members = sum(r["size"] for r in spark.read.parquet(f"{run}/graph_export/community_summary").collect())
    assert members == counts["graph_export", "centrality_table"]

    # A run that fails half-way leaves the published tables as they were.
    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(nightly, "write_maps", fail)
    with pytest.raises(OSError):
        nightly.refresh_all(spark, expected, root)
    assert nightly.published_run(spark, root) == run
