"""CSV scan, stored-table reuse, and streams that stop and resume."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from geotag_analytics.operators.clean import clean_reports
from geotag_analytics.operators.updates import apply_updates, latest_status
from geotag_analytics.sources.cache import cached_load
from geotag_analytics.sources.csv import read_report_csv
from geotag_analytics.sources.parquet import is_complete, latest_complete, parquet_sink
from geotag_analytics.streaming.jobs import stream_clean_reports, stream_latest_status, stream_monthly_counts
from tests.helpers import rows_equal

# Rows made up for the test: quoted commas, doubled quotes, line breaks, padding, empty fields.
CSV_TEXT = (
    ',type,comment,lat,lon,timestamp,district,solve_days,count_reopen,star_1.0,state_เสร็จสิ้น\n'
    '7,"{a,b}","say ""hi"", then\n\nmore",13.7,100.5,2022-01-01 10:00:00.000000+00:00,d1,5,0,1.0,1.0\n'
    '9,{c},"  padded  ",13.8,100.6,2022-01-02 10:00:00,,,NA,0.0,0.0\n'
)
LAYOUT_TWO = "district,lon,lat,timestamp,type,\nd2,100.7,13.9,2022-02-01,{z},11\n"


def test_csv_scan_by_header_name(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w", encoding="utf-8") as fh:
        fh.write(CSV_TEXT)
    with open(f"{scratch}/in/b.csv", "w", encoding="utf-8") as fh:
        fh.write(LAYOUT_TWO)
    rows = {r["record_id"]: r for r in read_report_csv(spark, [f"{scratch}/in/a.csv"]).collect()}
    assert rows[7]["comment"] == 'say "hi", then\n\nmore' and rows[7]["type"] == "{a,b}"
    assert rows[9]["comment"] == "  padded  " and rows[9]["district"] is None and rows[9]["solve_days"] is None
    assert rows[7]["province"] is None and rows[7]["lat"] == 13.7
    other = read_report_csv(spark, f"{scratch}/in/b.csv").first()
    assert (other["record_id"], other["district"], other["lon"], other["type"]) == (11, "d2", 100.7, "{z}")


def test_cached_load_reuses_complete_copy_only(spark, sf001, scratch):
    path = f"{sf001}/complaint_reports.parquet"
    store = f"{scratch}/store"
    cold = cached_load(spark, path, store=store).collect()
    first = latest_complete(spark, store)
    assert first is not None and is_complete(spark, first)
    warm = cached_load(spark, path, store=store)
    assert latest_complete(spark, store) == first
    assert rows_equal(cold, warm.collect())[0]
    rebuilt = cached_load(spark, path, store=store, refresh=True)
    assert latest_complete(spark, store) > first
    assert rows_equal(cold, rebuilt.collect())[0]
    sampled = cached_load(spark, path, store=store, fraction=0.1)
    assert rows_equal(sampled.collect(), cached_load(spark, path, store=store, fraction=0.1).collect())[0]
    # An attempt without the completion marker is never read: a new copy is built.
    broken = f"{scratch}/broken"
    spark.range(3).write.parquet(f"{broken}/attempt=99999999999999999999-dead/year_month=2020-01")
    assert latest_complete(spark, broken) is None
    assert cached_load(spark, path, store=broken).count() == len(cold)
    assert "dead" not in latest_complete(spark, broken)


def test_parquet_sink_overwrites(spark, sf001, scratch):
    table = clean_reports(spark.read.parquet(f"{sf001}/complaint_reports.parquet"))
    parquet_sink(table, f"{scratch}/t")
    parquet_sink(table, f"{scratch}/t")
    back = spark.read.parquet(f"{scratch}/t")
    assert back.count() == table.count()
    assert back.select("year_month").distinct().count() == table.select("year_month").distinct().count()


def _write_file(df, staging, target):
    """Write ``df`` as one Parquet file at ``target`` (an arriving export file)."""
    df.coalesce(1).write.parquet(staging)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.rename(os.path.join(staging, part), target)


def _split(spark, df, key, folder, parts, staging):
    """Write ``df`` as ``parts`` files named part<i>.parquet, split by ranges of ``key``."""
    bounds = df.agg(F.min(key), F.max(key)).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    for i in range(parts):
        piece = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        _write_file(piece.orderBy(F.rand(i)), f"{staging}/s{i}", f"{folder}/part{i}.parquet")


def test_stream_clean_resumes_without_loss_or_repeats(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/complaint_reports.parquet")
    _split(spark, raw, "record_id", f"{scratch}/staged", 3, f"{scratch}/tmp")
    source = f"{scratch}/source"
    os.makedirs(source)
    os.rename(f"{scratch}/staged/part0.parquet", f"{source}/part0.parquet")
    table, progress = f"{scratch}/table", f"{scratch}/progress"
    first = stream_clean_reports(spark, source, table, progress).count()
    assert 0 < first
    for i in (1, 2):
        os.rename(f"{scratch}/staged/part{i}.parquet", f"{source}/part{i}.parquet")
    done = stream_clean_reports(spark, source, table, progress)
    again = stream_clean_reports(spark, source, table, progress)
    expected = clean_reports(raw).collect()
    assert rows_equal(done.collect(), expected)[0]
    assert again.count() == len(expected)


def test_stream_counts_include_late_rows(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/complaint_reports.parquet")
    # Arrival split by a hash, so each file mixes old and new report times.
    source = f"{scratch}/source"
    for i in range(3):
        piece = raw.where(F.pmod(F.xxhash64("record_id"), F.lit(3)) == i)
        _write_file(piece, f"{scratch}/tmp{i}", f"{source}/p{i}.parquet")
    got = stream_monthly_counts(spark, source, f"{scratch}/t", f"{scratch}/c", max_files=1)
    want = clean_reports(raw).groupBy("year_month", "primary_type").agg(F.count(F.lit(1)).alias("n"))
    assert rows_equal(got.collect(), want.collect())[0]


def test_stream_status_ignores_repeats_and_order(spark, sf001, scratch):
    updates = spark.read.parquet(f"{sf001}/report_updates.parquet")
    _split(spark, updates.orderBy(F.desc("update_id")), "record_id", f"{scratch}/source", 3, f"{scratch}/tmp")
    # Repeated deliveries of some updates, in a later file.
    _write_file(updates.limit(50), f"{scratch}/tmp/again", f"{scratch}/source/again.parquet")
    got = stream_latest_status(spark, f"{scratch}/source", f"{scratch}/t", f"{scratch}/c", max_files=1)
    assert rows_equal(got.collect(), latest_status(updates).collect())[0]


def test_upsert_is_idempotent(spark, sf001):
    reports = clean_reports(spark.read.parquet(f"{sf001}/complaint_reports.parquet")).distinct()
    updates = spark.read.parquet(f"{sf001}/report_updates.parquet")
    once = apply_updates(reports, updates)
    twice = apply_updates(once, updates)
    assert rows_equal(once.collect(), twice.collect())[0]
    shuffled = apply_updates(reports, updates.orderBy(F.rand(3)).repartition(5))
    assert rows_equal(once.collect(), shuffled.collect())[0]


def test_compacted_log_gives_the_same_rows(spark, sf001, scratch):
    from geotag_analytics.streaming.jobs import LATEST_UPDATE_SCHEMA
    from geotag_analytics.streaming.sinks import compact, current_rows, latest_snapshot_batch

    updates = spark.read.parquet(f"{sf001}/report_updates.parquet")
    _split(spark, updates, "record_id", f"{scratch}/source", 4, f"{scratch}/tmp")
    table = f"{scratch}/t"
    before = stream_latest_status(spark, f"{scratch}/source", table, f"{scratch}/c", max_files=1).collect()
    compact(spark, table, ["record_id"], LATEST_UPDATE_SCHEMA)
    assert latest_snapshot_batch(spark, table) == 3
    after = stream_latest_status(spark, f"{scratch}/source", table, f"{scratch}/c", max_files=1).collect()
    assert rows_equal(before, after)[0]
    # More updates after the snapshot are combined with it.
    _write_file(updates.limit(40), f"{scratch}/tmp/late", f"{scratch}/source/late.parquet")
    later = stream_latest_status(spark, f"{scratch}/source", table, f"{scratch}/c", max_files=1)
    assert rows_equal(later.collect(), latest_status(updates).collect())[0]
    rows = current_rows(spark, table, ["record_id"], LATEST_UPDATE_SCHEMA)
    assert rows.count() == updates.select("record_id").distinct().count()
