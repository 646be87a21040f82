"""Cleaning and aggregation rules on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geotag_analytics.functions import parse_decimal, parse_instant, parse_reopen_count, parse_tags, primary_tag
from geotag_analytics.graph.build import build_graph, node_degree, tag_cooccurrence, tag_frequency, top_connections
from geotag_analytics.operators import clean, selection, spatial, summary, temporal

RAW = (
    "record_id long, type string, organization string, comment string, coords string, address string, "
    "subdistrict string, district string, province string, timestamp string, count_reopen string, "
    "last_activity string, state_in_progress double, state_waiting double, state_done double, "
    "lon double, lat double, solve_days string"
)


def raw_row(rid, type_=None, ts="2022-01-10 10:00:00", lat=13.7, lon=100.5, district="d1", solve="5",
            reopen="0", flags=(0.0, 0.0, 1.0), comment="c"):
    return (rid, type_, None, comment, None, None, None, district, None, ts, reopen, None, *flags, lon, lat, solve)


@pytest.mark.parametrize(
    "text,tags",
    [
        (None, []), ("{}", []), ("{a, b}", ["a", "b"]), ("a", ["a"]), ("{{a}}", ["a"]),
        ("{a,,b,}", ["a", "", "b", ""]), ("{ }", [""]), (" {a}", ["{a"]), ("{\tcanal }", ["canal"]),
        ("{Road,road}", ["Road", "road"]), ("{a,a,b}", ["a", "a", "b"]),
    ],
)
def test_parse_tags(spark, text, tags):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_tags("t").alias("tags"), primary_tag(parse_tags("t")).alias("p")
    ).first()
    assert row["tags"] == tags
    assert row["p"] == (tags[0] if tags else "Unknown")


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2020-02-01 03:04:05+07:00", dt.datetime(2020, 1, 31, 20, 4, 5)),
        ("2022-01-31T10:00:00.123456789Z", dt.datetime(2022, 1, 31, 10, 0, 0, 123456)),
        ("2022-01-01", dt.datetime(2022, 1, 1)),
        ("2022-01-01 10:00", dt.datetime(2022, 1, 1, 10, 0)),
        ("  2022-01-01 10:00:05\t", dt.datetime(2022, 1, 1, 10, 0, 5)),
        ("2021-09-14 10:46:11.", None), ("0000-00-00 00:00:00", None), ("2022-02-31 10:00:00", None),
        ("31/02/2022 10:00", None), ("bad", None), ("N/A", None), ("-", None), ("", None), (None, None),
    ],
)
def test_parse_instant(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_instant("t").alias("v")).first()["v"] == expected


@pytest.mark.parametrize(
    "text,solve,reopen",
    [("1.0", 1.0, 1), ("abc", None, 0), ("12.5", 12.5, 12), ("NA", None, 0), ("NaN", None, 0), ("", None, 0),
     (None, None, 0), (" -2 ", -2.0, -2), ("1e2", 100.0, 100), ("Infinity", None, 0), ("1e999", None, 0)],
)
def test_coerce_numeric(spark, text, solve, reopen):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_decimal("t").alias("s"), parse_reopen_count("t").alias("r")
    ).first()
    assert (row["s"], row["r"]) == (solve, reopen)


def test_clean_rules_and_state(spark):
    rows = [
        raw_row(1, "{a}", lat=13.5), raw_row(2, "{a}", lat=14.0), raw_row(3, "{a}", lat=14.00001),
        raw_row(4, "{a}", lat=None), raw_row(5, "{a}", ts="bad"),
        raw_row(6, "{b}", flags=(1.0, 0.0, 1.0)), raw_row(7, "{b}", flags=(None, None, None)),
        raw_row(8, "{b}", flags=(1.0, 1.0, 0.0)), raw_row(8, "{b}", flags=(1.0, 1.0, 0.0)),
        raw_row(9, None, ts="2020-02-01 03:04:05+07:00", solve="abc", reopen="abc"),
    ]
    raw = spark.createDataFrame(rows, RAW)
    out = {r["record_id"]: r for r in clean.clean_reports(raw).collect()}
    assert sorted(out) == [1, 2, 6, 7, 8, 9]
    assert clean.clean_reports(raw).count() == 7  # the repeated row stays repeated
    assert out[6]["state"] == "เสร็จสิ้น" and out[7]["state"] == "Unknown" and out[8]["state"] == "รอรับเรื่อง"
    nine = out[9]
    assert (nine["year_month"], nine["day"], nine["date"]) == ("2020-01", 31, dt.date(2020, 1, 31))
    assert nine["solve_days"] is None and nine["count_reopen"] == 0 and nine["primary_type"] == "Unknown"
    reasons = {r["record_id"]: r["reason"] for r in clean.quarantine_rejects(raw).collect()}
    assert reasons == {3: "out_of_bounds", 4: "missing_position", 5: "bad_timestamp"}


def _reports(spark, rows):
    return clean.clean_reports(spark.createDataFrame(rows, RAW))


def test_grid_snap_rounds_half_to_even(spark):
    reports = _reports(spark, [raw_row(1, lat=13.705), raw_row(2, lat=13.715)])
    cells = {r["record_id"]: r["lat_cell"] for r in spatial.grid_snap(reports).collect()}
    assert cells == {1: 1370, 2: 1372}


def test_outlier_filter_and_histogram_bins(spark):
    reports = _reports(spark, [raw_row(i, solve=s) for i, s in enumerate(["-1", "199.9", "200", None, "0", "3.9", "4"])])
    kept = sorted(r["solve_days"] for r in selection.outlier_filter(reports).collect())
    assert kept == [-1.0, 0.0, 3.9, 4.0, 199.9]
    bins = {r["bin"]: r["complaint_count"] for r in summary.solve_time_histogram(reports).collect()}
    assert bins == {-1: 1, 0: 2, 1: 1, 49: 1}


def test_week_labels_and_empty_periods(spark):
    reports = _reports(
        spark,
        [raw_row(1, "{x}", ts="2024-02-04 23:59:00"), raw_row(2, "{y}", ts="2024-02-05 00:00:00"),
         raw_row(3, "{z}", ts="2024-02-20 00:00:00")],
    )
    weeks = [(r["period_end"], r["complaint_count"], r["primary_type"]) for r in temporal.resample_week(reports).collect()]
    assert weeks == [
        (dt.date(2024, 2, 4), 1, "x"), (dt.date(2024, 2, 11), 1, "y"),
        (dt.date(2024, 2, 18), 0, "Unknown"), (dt.date(2024, 2, 25), 1, "z"),
    ]


def test_modal_type_ties_go_to_lowest(spark):
    reports = _reports(spark, [raw_row(1, "{b}"), raw_row(2, "{a}"), raw_row(3, "{b}"), raw_row(4, "{a}")])
    month = temporal.resample_month(reports).first()
    assert month["primary_type"] == "a" and month["complaint_count"] == 4
    assert summary.headline_metrics(reports).first()["top_type"] == "a"


def test_month_calendar_does_not_drift(spark):
    reports = _reports(spark, [raw_row(1, ts="2022-01-31 10:00:00"), raw_row(2, ts="2022-05-01 10:00:00")])
    ends = [r["period_end"] for r in temporal.resample_month(reports).collect()]
    assert ends == [dt.date(2022, 1, 31), dt.date(2022, 2, 28), dt.date(2022, 3, 31), dt.date(2022, 4, 30),
                    dt.date(2022, 5, 31)]


def test_null_districts_form_no_group(spark):
    reports = _reports(spark, [raw_row(1, district=None), raw_row(2, district="d1"), raw_row(3, district="d1 ")])
    assert sorted(r["district"] for r in spatial.district_stats(reports).collect()) == ["d1", "d1 "]
    assert [r["district"] for r in summary.top_districts(reports).collect()] == ["d1", "d1 "]


def test_cooccurrence_counts_positions(spark):
    reports = _reports(spark, [raw_row(1, "{a,a,b}"), raw_row(2, "{b,a}"), raw_row(3, "{c}"), raw_row(4, "{}")])
    pairs = {(r["source"], r["target"]): r["weight"] for r in tag_cooccurrence(reports).collect()}
    assert pairs == {("a", "a"): 1, ("a", "b"): 3}
    freq = {r["tag"]: r["tag_count"] for r in tag_frequency(reports).collect()}
    assert freq == {"a": 3, "b": 2, "c": 1}


def test_edge_thresholds_and_self_loops(spark):
    rows = [raw_row(i, "{a,b}") for i in range(5)] + [raw_row(10 + i, "{c,c}") for i in range(6)]
    reports = _reports(spark, rows)
    inclusive = build_graph(reports, min_edge_weight=5)
    strict = build_graph(reports, min_edge_weight=5, strict=True)
    assert {(r["source"], r["target"]) for r in inclusive.edges.collect()} == {("a", "b"), ("c", "c")}
    assert {(r["source"], r["target"]) for r in strict.edges.collect()} == {("c", "c")}
    degrees = {r["id"]: r["degree"] for r in node_degree(inclusive).collect()}
    assert degrees == {"a": 1, "b": 1, "c": 2}


def test_top_connections_without_edges_is_empty(spark):
    reports = _reports(spark, [raw_row(1, "{a}"), raw_row(2, "{b}")])
    out = top_connections(build_graph(reports))
    assert out.count() == 0
    assert out.columns == ["rank", "type_1", "type_2", "co_occurrences"]


def test_sampling_is_reproducible_and_nested(spark):
    reports = _reports(spark, [raw_row(i, ts=f"2022-0{1 + i % 3}-05 10:00:00") for i in range(300)])
    small = {r["record_id"] for r in selection.sample_fraction(reports, 0.1).collect()}
    large = {r["record_id"] for r in selection.sample_fraction(reports.repartition(7), 0.5).collect()}
    assert small and small <= large
    assert {r["record_id"] for r in selection.sample_fraction(reports.repartition(3), 0.1).collect()} == small
    capped = selection.sample_cap(reports, 40)
    assert capped.count() == 40
    per_month = selection.sample_per_period(reports, 30).groupBy("year_month").count().collect()
    assert sorted(r["count"] for r in per_month) == [30, 30, 30]
    assert selection.sample_per_period(reports, 1000).count() == 300  # months smaller than the cap keep all


def test_density_keeps_mass_and_clusters_sum(spark):
    reports = _reports(spark, [raw_row(i, lat=13.6 + i * 0.003, lon=100.5 + i * 0.002) for i in range(50)])
    total = spatial.density_surface(reports).agg(F.sum("density")).first()[0]
    assert total == pytest.approx(50.0)
    sums = spatial.marker_clusters(reports).groupBy("zoom").agg(F.sum("point_count").alias("n")).collect()
    assert {r["n"] for r in sums} == {50}


def test_category_colors(spark):
    rows = [raw_row(i, None) for i in range(5)] + [raw_row(10 + i, "{x}") for i in range(3)] + [raw_row(20, "{y}")]
    reports = _reports(spark, rows)
    ranks = [(r["rank"], r["primary_type"], r["color"]) for r in spatial.category_rank(reports).orderBy("rank").collect()]
    assert ranks == [(1, "Unknown", "gray"), (2, "x", "blue"), (3, "y", "green")]
    labels = spatial.report_labels(_reports(spark, [raw_row(1, "{x}", solve="2.5", comment=None, district=None)])).first()
    assert (labels["solve_days_whole"], labels["excerpt"], labels["title"]) == (2, None, None)


def test_caps_count_copies_separately(spark):
    import hashlib
    from collections import Counter

    def h(rid):
        return int(hashlib.md5(f"42:{rid}".encode()).hexdigest()[:8], 16)

    rows = [raw_row(7, ts="2022-01-05 10:00:00") for _ in range(300)]
    rows += [raw_row(i, ts=f"2022-0{1 + i % 2}-05 10:00:00") for i in range(100, 160)]
    reports = _reports(spark, rows)
    ids = [r[0] for r in rows]
    expected = Counter(sorted(ids, key=lambda rid: (h(rid), rid))[:40])
    got = Counter(r["record_id"] for r in selection.sample_cap(reports, 40).collect())
    assert got == expected
    january = [r[0] for r in rows if r[9].startswith("2022-01")]
    expected_month = Counter(sorted(january, key=lambda rid: (h(rid), rid))[:25])
    per_month = selection.sample_per_period(reports, 25).where("year_month = '2022-01'").collect()
    assert Counter(r["record_id"] for r in per_month) == expected_month
