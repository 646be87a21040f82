"""What is learned from past reports, judged on reports held out, and odd inputs."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql import functions as F

from geotag_analytics.functions import UNKNOWN, row_hash
from geotag_analytics.operators import solve_time, suggestions
from geotag_analytics.plans import estimates
from geotag_analytics.plans.inputs import reports


def held_out():
    return row_hash("record_id") < 0.2 * 2**32


@pytest.fixture(scope="module")
def table(spark, data_root):
    return reports(spark, f"{data_root}/sf0.1").cache()


def test_solve_days_on_held_out_reports(spark, data_root, table):
    found = estimates.predict_solve_days(spark, f"{data_root}/sf0.1").cache()
    assert found.count() == table.select("record_id").distinct().count()
    assert found.where("predicted_solve_days IS NULL OR isnan(predicted_solve_days) OR predicted_solve_days < 0").count() == 0
    typical = median(r[0] for r in solve_time.training_rows(table).select("solve_days").collect())
    done = table.where(held_out() & (F.col("state") == solve_time.DONE) & (F.col("solve_days") >= 0)).join(found, "record_id")
    ours, plain = done.agg(
        F.avg(F.abs(F.col("solve_days") - F.col("predicted_solve_days"))), F.avg(F.abs(F.col("solve_days") - typical))
    ).first()
    assert ours < 0.65 * plain


def test_solve_days_without_orders_or_finished_reports(spark):
    rows = [(k, "เสร็จสิ้น", 4.0) for k in range(100)] + [(100, "Unknown", None), (100, "Unknown", None)]
    table = spark.createDataFrame(rows, "record_id long, state string, solve_days double")
    orders = spark.createDataFrame([], "record_id long, order_id long, planned_at timestamp, effort string, planned_hours double")
    found = {r[0]: r[1] for r in solve_time.predict_solve_days(table, orders).collect()}
    assert found == {k: 4.0 for k in range(101)}
    assert [r[1] for r in solve_time.predict_solve_days(table.where("record_id = 100"), orders).collect()] == [0.0]


def test_latest_order_counts(spark):
    rows = [(1, 5, "2023-01-02", "MAJOR ", 8.0), (1, 5, "2023-01-02", "MAJOR ", 8.0), (1, 9, "2023-01-01", "minor", 1.0), (1, 10, None, "minor", 1.0), (2, 11, None, None, 9999.0)]
    orders = spark.createDataFrame(rows, "record_id long, order_id long, planned_at string, effort string, planned_hours double")
    assert sorted(map(tuple, solve_time.planned_work(orders).collect())) == [(1, "major", 6.0), (2, "", -99.0)]


def test_suggested_types_on_held_out_reports(spark, data_root, table):
    found = estimates.suggest_types(spark, f"{data_root}/sf0.1").cache()
    assert found.count() == found.select("record_id").distinct().count() == table.select("record_id").distinct().count()
    assert found.where(f"size(array_distinct(suggested_types)) != 3 OR array_contains(suggested_types, '{UNKNOWN}')").count() == 0
    known = table.where(F.col("primary_type") != UNKNOWN)
    common = [r[0] for r in known.where(~held_out()).groupBy("primary_type").count().orderBy(F.desc("count")).limit(3).collect()]
    hits, plain = (
        known.where(held_out())
        .join(found, "record_id")
        .agg(
            F.avg(F.array_contains("suggested_types", F.col("primary_type")).cast("int")),
            F.avg(F.col("primary_type").isin(common).cast("int")),
        )
        .first()
    )
    assert hits > plain + 0.08


REPORT = "record_id long, primary_type string, comment string, district string, subdistrict string, organization string, lat double, lon double"


def test_words_of_comments_tell_the_type(spark):
    """Made-up comments in which one word gives the type away."""
    kinds = ["road", "light", "canal", "noise", "dogs", "signs"]
    rows = [(k, kinds[k % 6] if k % 5 else UNKNOWN, f"Please, {kinds[k % 6]}-thing number {k}", None, "", None, None, None) for k in range(1500)]
    found = {r[0]: r[1] for r in suggestions.suggest_types(spark.createDataFrame(rows, REPORT)).collect()}
    assert sum(found[k][0] == kinds[k % 6] for k in range(1500)) > 1450


def test_few_or_no_types(spark):
    rows = [(k, ["a", "b"][k % 3 == 0] if k < 40 else UNKNOWN, None, None, None, None, None, None) for k in range(50)]
    table = spark.createDataFrame(rows, REPORT)
    assert {tuple(r[1]) for r in suggestions.suggest_types(table).collect()} == {("a", "b")}
    assert [r[1] for r in suggestions.suggest_types(table.where("record_id = 45")).collect()] == [[]]
