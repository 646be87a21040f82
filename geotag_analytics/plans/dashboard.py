"""Dashboard jobs: the cards, option lists, chart tables and their batch refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotag_analytics.operators import selection, summary, temporal
from geotag_analytics.plans.inputs import output_dir, reports
from geotag_analytics.sources import parquet


def period_filter(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    return selection.period_filter(reports(spark, data_dir), period).select("record_id", "year_month")


def type_filter(spark: SparkSession, data_dir: str, primary_type: str = selection.ALL_TYPES) -> DataFrame:
    return selection.type_filter(reports(spark, data_dir), primary_type).select("record_id", "primary_type")


def outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.outlier_filter(reports(spark, data_dir)).select("record_id", "solve_days")


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    return selection.sample_fraction(reports(spark, data_dir), fraction).select("record_id", "year_month")


def sample_cap(spark: SparkSession, data_dir: str, n: int = 5000, period: str | None = None) -> DataFrame:
    return selection.sample_cap(reports(spark, data_dir), n, period=period).select("record_id", "year_month")


def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.distinct_periods(reports(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summary_stats(reports(spark, data_dir))


def quick_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.quick_stats(reports(spark, data_dir))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.headline_metrics(reports(spark, data_dir))


def resample_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.resample_month(reports(spark, data_dir))


def resample_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.resample_week(reports(spark, data_dir))


def resample_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.resample_day(reports(spark, data_dir))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.monthly_counts(reports(spark, data_dir))


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.state_distribution(reports(spark, data_dir))


def solve_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.solve_time_histogram(reports(spark, data_dir))


def top_types(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return summary.top_types(reports(spark, data_dir), k)


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.top_districts(reports(spark, data_dir))


def dashboard_tables(table: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard dataset over the cleaned table, with default parameters and no filter."""
    return {
        "headline_metrics": summary.headline_metrics(table),
        "distinct_periods": selection.distinct_periods(table),
        "top_types_k20": summary.top_types(table, 20),
        "top_types_k10": summary.top_types(table, 10),
        "monthly_counts": temporal.monthly_counts(table),
        "top_districts": summary.top_districts(table),
        "state_distribution": summary.state_distribution(table),
        "solve_time_histogram": summary.solve_time_histogram(table),
    }


def write_datasets(spark: SparkSession, datasets: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each dataset to its own folder (replacing it) and count the rows read back."""
    counts = None
    for name, df in datasets.items():
        path = f"{root}/{name}"
        parquet.parquet_sink(df, path, partition_by=None)
        written = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        row = written.select(F.lit(name).alias("dataset"), F.col("row_count").cast("bigint"))
        counts = row if counts is None else counts.unionByName(row)
    return counts.orderBy("dataset")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write every dashboard table; one (dataset, row_count) row per table."""
    table = reports(spark, data_dir)
    return write_datasets(spark, dashboard_tables(table), output_dir(spark, data_dir, "dashboard"))
