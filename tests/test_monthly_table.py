"""Deliveries of updates are merged into the stored table month by month."""

from __future__ import annotations

from pyspark.sql import functions as F

from geotag_analytics.operators.clean import clean_reports
from geotag_analytics.operators.updates import apply_updates
from geotag_analytics.plans.load import merge_updates
from geotag_analytics.sources.monthly import MonthlyTable
from tests.helpers import rows_equal


def test_a_delivery_rewrites_only_the_months_it_touches(spark, data_root, scratch):
    reports = clean_reports(spark.read.parquet(f"{data_root}/sf0.001/complaint_reports.parquet")).distinct().cache()
    updates = spark.read.parquet(f"{data_root}/sf0.001/report_updates.parquet")
    months = reports.select("year_month", "record_id")
    one, other = (r[0] for r in months.select("year_month").distinct().orderBy("year_month").limit(2).collect())
    held_back = months.where(F.col("year_month") == one).select("record_id")
    table = MonthlyTable(spark, f"{scratch}/current", reports.schema)
    assert table.read().count() == 0

    first = updates.join(held_back, "record_id", "left_anti")
    merge_updates(table, reports, first, "first")
    assert rows_equal(table.read().collect(), apply_updates(reports, first).collect())[0]
    before = table.current()

    merge_updates(table, reports, updates, "second")
    assert rows_equal(table.read().collect(), apply_updates(reports, updates).collect())[0]
    after = table.current()
    assert {month for month, version in after[2].items() if before[2][month] != version} == {one}
    assert after[2][other] == before[2][other]

    # The same updates again, under the same name or as another delivery, leave all months alone.
    merge_updates(table, reports, updates, "second")
    assert table.current() == after
    merge_updates(table, reports, updates.unionByName(updates.limit(30)), "third")
    assert table.current()[2] == after[2]
    assert rows_equal(table.read().collect(), apply_updates(reports, updates).collect())[0]
