"""Estimate jobs: sketch-based distinct counts, quantiles, frequent tags, and what is learned from past reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotag_analytics.operators import estimates, solve_time, suggestions
from geotag_analytics.plans.inputs import ORDERS, reports
from geotag_analytics.sources.tables import read_table


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_counts(reports(spark, data_dir))


def approx_solve_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_solve_days_quantiles(reports(spark, data_dir))


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_tags(reports(spark, data_dir))


def predict_solve_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected days to resolve each report, from the work that its office planned."""
    return solve_time.predict_solve_days(reports(spark, data_dir), read_table(spark, data_dir, ORDERS))


def suggest_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three likely complaint types for each report, typed or not."""
    return suggestions.suggest_types(reports(spark, data_dir))
