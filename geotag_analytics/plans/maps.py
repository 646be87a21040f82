"""Map jobs: grid, district, heat, cluster, marker and timeline datasets and their export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotag_analytics.operators import selection, spatial
from geotag_analytics.plans.dashboard import write_datasets
from geotag_analytics.plans.inputs import output_dir, reports


def grid_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.grid_snap(reports(spark, data_dir))


def spatial_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.spatial_grid(reports(spark, data_dir))


def district_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.district_stats(reports(spark, data_dir))


def district_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.district_centres(reports(spark, data_dir))


def district_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.district_join(reports(spark, data_dir))


def max_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = spatial.district_join(reports(spark, data_dir))
    return spatial.max_normalize(joined).select("district", "complaint_count", "intensity")


def district_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.district_bubbles(reports(spark, data_dir))


def heat_points(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    return spatial.heat_points(reports(spark, data_dir), period)


def density_surface(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    return spatial.density_surface(reports(spark, data_dir), period)


def marker_clusters(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    return spatial.marker_clusters(reports(spark, data_dir), period)


def category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.category_rank(reports(spark, data_dir))


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.category_lookup(reports(spark, data_dir)).select("record_id", "primary_type", "color")


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.report_labels(reports(spark, data_dir)).select(
        "record_id", "day_text", "solve_days_whole", "excerpt", "title"
    )


def sample_per_period(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    return selection.sample_per_period(reports(spark, data_dir), n).select("record_id", "year_month")


def latest_periods(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    return selection.latest_periods(reports(spark, data_dir), n).select("record_id", "year_month")


def marker_points(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    return spatial.marker_points(reports(spark, data_dir), period)


def timeline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.timeline_features(reports(spark, data_dir))


def map_datasets(table: DataFrame) -> dict[str, DataFrame]:
    """Every map dataset over the cleaned table, all months, default parameters."""
    return {
        "marker_points": spatial.marker_points(table),
        "marker_clusters": spatial.marker_clusters(table),
        "heat_points": spatial.heat_points(table),
        "density_surface": spatial.density_surface(table),
        "district_bubbles": spatial.district_bubbles(table),
    }


def write_maps(spark: SparkSession, table: DataFrame, root: str) -> DataFrame:
    """Write every map dataset to its own folder under ``root``; timeline features as GeoJSON lines."""
    counts = write_datasets(spark, map_datasets(table), root)
    features = f"{root}/timeline_features"
    spatial.as_geojson(spatial.timeline_features(table)).write.mode("overwrite").text(features)
    lines = spark.read.text(features).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    timeline = lines.select(F.lit("timeline_features").alias("dataset"), "row_count")
    return counts.unionByName(timeline).orderBy("dataset")


def map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all maps; returns one (dataset, row_count) row per dataset, counted from what was written."""
    return write_maps(spark, reports(spark, data_dir), output_dir(spark, data_dir, "maps"))
