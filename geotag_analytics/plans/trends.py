"""Jobs that follow reports, their statuses and the offices over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotag_analytics.operators import clean, incidents, offices, trends, updates
from geotag_analytics.plans.inputs import UPDATES, raw_reports, reports
from geotag_analytics.session import use_utc
from geotag_analytics.sources.tables import read_table


def district_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.district_month_matrix(reports(spark, data_dir))


def backlog_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.backlog_by_month(reports(spark, data_dir))


def reopen_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.reopen_rate_by_type(reports(spark, data_dir))


def office_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read from the raw export, since the stored table leaves the ratings out."""
    return offices.office_scorecard(clean.clean_reports(raw_reports(spark, data_dir), extra=offices.STARS))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return updates.status_history(read_table(spark, data_dir, UPDATES))


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident that each report belongs to, so that work is planned and counted once."""
    return incidents.incident_groups(reports(spark, data_dir))
