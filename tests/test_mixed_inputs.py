"""Samples of rows without ids, and CSV files of one folder with different headers.

All rows are made up for these tests.
"""

from __future__ import annotations

import os

from geotag_analytics.operators.selection import sample_cap, sample_fraction, sample_per_period
from geotag_analytics.sources.csv import read_report_csv


def _reports(spark):
    rows = [(None, "2024-01", f"lite {k}") for k in range(30)]
    rows += [(7, "2024-02", f"same id {k}") for k in range(30)]
    return spark.createDataFrame(rows, "record_id long, year_month string, comment string")


def test_samples_keep_rows_without_an_id(spark):
    reports = _reports(spark)
    assert sample_fraction(reports, 1.0).count() == 60
    assert sample_cap(reports, 1000).count() == 60
    assert sample_per_period(reports, 1000).count() == 60


def test_capped_samples_do_not_depend_on_partitioning(spark):
    reports = _reports(spark)
    for sample in (lambda d: sample_cap(d, 37), lambda d: sample_per_period(d, 11)):
        chosen = {tuple(sorted(r["comment"] for r in sample(reports.repartition(n)).collect())) for n in (1, 3, 7)}
        assert len(chosen) == 1


def test_csv_folder_with_different_headers(spark, scratch):
    folder = os.path.join(scratch, "a folder")
    os.makedirs(folder)
    files = {
        "one.csv": ",type,district,lon,lat,state_เสร็จสิ้น\n1,{road},Bang Rak,100.5,13.7,1.0\n",
        "two.csv": ",lat,state_done,lon,type,district\n2,13.8,0.0,100.6,{flood},Sathon\n",
        "three.csv": ",type,lat,lon\n3,{light},13.9,100.4\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(text)
    rows = read_report_csv(spark, folder).select("record_id", "type", "district", "lon", "lat", "state_done").collect()
    assert sorted(map(tuple, rows)) == [
        (1, "{road}", "Bang Rak", 100.5, 13.7, 1.0),
        (2, "{flood}", "Sathon", 100.6, 13.8, 0.0),
        (3, "{light}", None, 100.4, 13.9, None),
    ]
