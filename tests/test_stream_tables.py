"""Streaming jobs over tables kept as folders of part files."""

from __future__ import annotations

from geotag_analytics.plans import streams


def test_added_files_are_read_on_the_next_run(spark, sf001, scratch):
    reports = spark.read.parquet(f"{sf001}/complaint_reports.parquet")
    updates = spark.read.parquet(f"{sf001}/report_updates.parquet")
    first, second = reports.where("record_id % 40 = 0"), reports.where("record_id % 40 = 1")
    first.coalesce(1).write.parquet(f"{scratch}/complaint_reports.parquet")
    updates.where("record_id % 40 = 0").coalesce(1).write.parquet(f"{scratch}/report_updates.parquet")
    before = streams.stream_clean_reports(spark, scratch).count()
    known = streams.stream_latest_status(spark, scratch).count()
    second.coalesce(1).write.mode("append").parquet(f"{scratch}/complaint_reports.parquet")
    updates.where("record_id % 40 = 1").coalesce(1).write.mode("append").parquet(f"{scratch}/report_updates.parquet")
    after = streams.stream_clean_reports(spark, scratch)
    assert 0 < before < after.count()
    assert after.where("record_id % 40 = 0").count() == before
    assert streams.stream_latest_status(spark, scratch).count() > known > 0
