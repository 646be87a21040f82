"""The live board equals a count over the merged table, however its inputs arrive."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from geotag_analytics.operators.clean import clean_reports
from geotag_analytics.operators.updates import apply_updates
from geotag_analytics.streaming import board
from geotag_analytics.streaming.board import live_status_board, read_board
from tests.helpers import rows_equal


def _expected(reports, updates):
    merged = apply_updates(clean_reports(reports).distinct(), updates).where("district IS NOT NULL")
    return merged.groupBy("district", "state").agg(F.count("*"), F.count_if(F.col("count_reopen") > 0)).collect()


def _arrive(table, folder, name):
    table.coalesce(1).write.parquet(f"{folder}-{name}")
    (part,) = [f for f in os.listdir(f"{folder}-{name}") if f.endswith(".parquet")]
    os.makedirs(folder, exist_ok=True)
    os.rename(f"{folder}-{name}/{part}", f"{folder}/{name}.parquet")


def test_board_for_any_order_and_restarts(spark, data_root, scratch):
    reports, updates = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("complaint_reports", "report_updates"))
    third = F.pmod(F.xxhash64("record_id", F.lit(7)), F.lit(3))
    where = [{"source": f"{scratch}/{t}", "pattern": None, "max_files": 1} for t in ("reports", "updates")]

    def run():
        return live_status_board(spark, *where, table=f"{scratch}/board", checkpoint=f"{scratch}/progress")

    # Most updates come before their reports, and some are delivered again later.
    _arrive(reports.where(third == 0), f"{scratch}/reports", "a")
    _arrive(updates.orderBy(F.desc("update_id")), f"{scratch}/updates", "a")
    assert rows_equal(run().collect(), _expected(reports.where(third == 0), updates))[0]
    _arrive(reports.where(third == 1), f"{scratch}/reports", "b")
    _arrive(reports.where(third != 1), f"{scratch}/reports", "c")
    _arrive(updates.where("update_id % 4 = 0"), f"{scratch}/updates", "b")
    assert rows_equal(run().collect(), _expected(reports, updates))[0]
    # Nothing new has arrived, so nothing changes.
    assert rows_equal(run().collect(), _expected(reports, updates))[0]

    # A batch that is done again after a failure replaces its own version of the board.
    last = spark.read.parquet(f"{scratch}/board").agg(F.max("batch_id")).first()[0]
    earlier = read_board(spark, f"{scratch}/board", last)
    assert not rows_equal(earlier.collect(), read_board(spark, f"{scratch}/board").collect())[0]
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{scratch}/progress/commits/{name}")
    assert rows_equal(run().collect(), _expected(reports, updates))[0]


def test_reports_without_id(spark, scratch):
    rows = [(None, "north", 13.7, 100.5, "2023-01-01 10:00:00", 1.0), (None, "north", 13.7, 100.5, "2023-01-01 10:00:00", 1.0), (None, "north", 13.7, 100.6, "2023-01-01 10:00:00", 1.0)]
    reports = spark.createDataFrame(rows, "record_id long, district string, lat double, lon double, timestamp string, state_done double")
    updates = spark.sql("SELECT 1L update_id, 5L record_id, now() updated_at, 1D state_in_progress, 0D state_waiting, 0D state_done, 1L count_reopen")
    _arrive(reports, f"{scratch}/reports", "a")
    _arrive(updates, f"{scratch}/updates", "a")
    where = [{"source": f"{scratch}/{t}", "pattern": None, "max_files": 1} for t in ("reports", "updates")]
    found = live_status_board(spark, *where, table=f"{scratch}/board", checkpoint=f"{scratch}/progress")
    assert [(r["district"], r["complaint_count"], r["reopened_count"]) for r in found.collect()] == [("north", 2, 0)]


def test_batches_after_a_gathered_copy(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(board, "GATHER_EVERY", 2)
    reports, updates = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("complaint_reports", "report_updates"))
    for part in range(4):
        _arrive(reports.where(F.pmod("record_id", F.lit(4)) == part), f"{scratch}/reports", str(part))
        _arrive(updates.where(F.pmod("update_id", F.lit(4)) == part), f"{scratch}/updates", str(part))
    where = [{"source": f"{scratch}/{t}", "pattern": None, "max_files": 1} for t in ("reports", "updates")]
    found = live_status_board(spark, *where, table=f"{scratch}/board", checkpoint=f"{scratch}/progress")
    assert rows_equal(found.collect(), _expected(reports, updates))[0]


def test_reports_are_counted_without_python(spark, scratch):
    """A call of Python for each report would take hours for millions of them."""
    rows = spark.createDataFrame([("1", None, 5, 2, None, 1.0, 0.0, 0.0, 1.0), ("1", "a", None, None, "north", 0.0, 0.0, 1.0, 0.0)], board.KNOWN)
    board._board_writer(spark, f"{scratch}/board")(rows, 0)
    assert [tuple(r)[2:] for r in read_board(spark, f"{scratch}/board").collect()] == [(1, 1)]
    plan = board._counted(rows)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
