"""Map datasets over the cleaned report table: grids, districts, heat, clusters, markers.

Positions are grouped on integer cell indices (never on floating grid
coordinates), so cells are exact and the same on every executor.  What is
broadcast or inlined here is bounded by a parameter, never by the data: the
colour ranking holds at most 15 rows and the density kernel (2r + 1)^2 offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotag_analytics.functions import UNKNOWN, grid_cell
from geotag_analytics.operators.selection import latest_periods, period_filter, sample_cap, sample_per_period
from geotag_analytics.operators.summary import ranked_counts
from geotag_analytics.operators.temporal import profile
from geotag_analytics.operators.scalars import with_scalars

# Marker colour classes, given to the most frequent primary types in rank order.
PALETTE = (
    "red", "blue", "green", "purple", "orange", "darkred", "lightred", "beige",
    "darkblue", "darkgreen", "cadetblue", "darkpurple", "pink", "lightblue", "lightgreen",
)
OTHER_COLOR = "gray"


def grid_snap(reports: DataFrame, grid: float = 0.01) -> DataFrame:
    """Nearest grid point of each report: integer cells (half to even) and their coordinates."""
    return reports.select(
        "record_id",
        grid_cell("lat", grid).alias("lat_cell"),
        grid_cell("lon", grid).alias("lon_cell"),
    ).withColumns(
        {"lat_grid": F.col("lat_cell") * F.lit(grid), "lon_grid": F.col("lon_cell") * F.lit(grid)}
    )


def spatial_grid(reports: DataFrame, grid: float = 0.01) -> DataFrame:
    """Per occupied cell: count, modal primary type and mean solve days."""
    prof = profile(
        reports,
        [grid_cell("lat", grid).alias("lat_cell"), grid_cell("lon", grid).alias("lon_cell")],
    )
    return prof.select(
        "lat_cell",
        "lon_cell",
        (F.col("lat_cell") * F.lit(grid)).alias("lat_grid"),
        (F.col("lon_cell") * F.lit(grid)).alias("lon_grid"),
        "complaint_count",
        "primary_type",
        "solve_days",
    )


def district_profile(reports: DataFrame) -> DataFrame:
    """Count, mean solve days and mean position per non-null district, in one aggregate."""
    return (
        reports.where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(
            F.count(F.lit(1)).alias("complaint_count"),
            F.avg("solve_days").alias("avg_solve_days"),
            F.avg("lat").alias("centre_lat"),
            F.avg("lon").alias("centre_lon"),
        )
    )


def district_stats(reports: DataFrame) -> DataFrame:
    """Report count and mean solve days per district (exact text; nulls left out)."""
    return district_profile(reports).select("district", "complaint_count", "avg_solve_days")


def district_centres(reports: DataFrame) -> DataFrame:
    """Mean position of each district's reports."""
    return district_profile(reports).select("district", "centre_lat", "centre_lon")


def district_join(reports: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """District centres joined (inner, exact text) to statistics, computed or supplied."""
    cols = ["district", "centre_lat", "centre_lon", "complaint_count", "avg_solve_days"]
    if stats is None:
        return district_profile(reports).select(*cols)
    supplied = stats.select("district", "complaint_count", "avg_solve_days")
    return district_centres(reports).join(supplied, "district", "inner").select(*cols)


def max_normalize(df: DataFrame, value: str = "complaint_count", out: str = "intensity") -> DataFrame:
    """Divide ``value`` by its largest value over the table (one-row maximum, cross-joined)."""
    top = df.agg(F.max(value).alias("_max"))
    return with_scalars(df, top).withColumn(out, F.col(value) / F.col("_max")).drop("_max")


def district_bubbles(reports: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """District centre, count, mean solve days, intensity, radius and opacity."""
    joined = max_normalize(district_join(reports, stats))
    return joined.select(
        "district", "centre_lat", "centre_lon", "complaint_count", "avg_solve_days", "intensity",
        (10 + 30 * F.col("intensity")).alias("radius"),
        (0.3 + 0.5 * F.col("intensity")).alias("opacity"),
    )


def heat_points(reports: DataFrame, period: str | None = None) -> DataFrame:
    """Every distinct position of the selected rows, weighted by its row count."""
    return (
        period_filter(reports, period)
        .groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def density_surface(
    reports: DataFrame, period: str | None = None, grid: float = 0.01, radius: int = 2
) -> DataFrame:
    """Cell counts spread over neighbours with a separable tent kernel; total mass is kept.

    A cell with count c gives c * (r + 1 - |dx|) * (r + 1 - |dy|) / (r + 1)^4 to
    the cell at offset (dx, dy), |dx|, |dy| <= r.  Counts are aggregated per
    cell first, so the kernel expands cells, not reports.
    """
    r = radius
    offsets = [(dx, dy, (r + 1 - abs(dx)) * (r + 1 - abs(dy))) for dx in range(-r, r + 1) for dy in range(-r, r + 1)]
    kernel = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(w).alias("w")) for dx, dy, w in offsets])
    cells = (
        period_filter(reports, period)
        .groupBy(grid_cell("lat", grid).alias("lat_cell"), grid_cell("lon", grid).alias("lon_cell"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    spread = cells.select("lat_cell", "lon_cell", "c", F.explode(kernel).alias("k")).select(
        (F.col("lat_cell") + F.col("k.dx")).alias("lat_cell"),
        (F.col("lon_cell") + F.col("k.dy")).alias("lon_cell"),
        (F.col("c") * F.col("k.w")).alias("mass"),
    )
    norm = float((r + 1) ** 4)
    return spread.groupBy("lat_cell", "lon_cell").agg((F.sum("mass") / F.lit(norm)).alias("density"))


def marker_clusters(
    reports: DataFrame, period: str | None = None, zooms: Sequence[int] = tuple(range(10, 19))
) -> DataFrame:
    """Square clusters per zoom level: cell side 360 / 2^(zoom + 2) degrees, count and centroid.

    Four cells of a zoom level make up one of the level before.  Reports are
    grouped once, at the highest level, and the other levels add up its cells.
    """
    highest = max(zooms)
    side = F.lit(360.0 / 2 ** (highest + 2))
    cells = (
        period_filter(reports, period)
        .groupBy(F.floor(F.col("lat") / side).alias("lat_idx"), F.floor(F.col("lon") / side).alias("lon_idx"))
        .agg(F.count(F.lit(1)).alias("points"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"))
    )
    levels = F.explode(F.array(*[F.lit(int(z)) for z in zooms]))
    count = F.sum("points")
    return (
        cells.withColumn("zoom", levels)
        .groupBy(
            "zoom",
            F.expr(f"shiftright(lat_idx, {highest} - zoom)").alias("lat_idx"),
            F.expr(f"shiftright(lon_idx, {highest} - zoom)").alias("lon_idx"),
        )
        .agg(
            count.alias("point_count"),
            (F.sum("lat") / count).alias("centre_lat"),
            (F.sum("lon") / count).alias("centre_lon"),
        )
    )


def category_rank(reports: DataFrame, k: int = 15, palette: Sequence[str] = PALETTE) -> DataFrame:
    """Colour class of the k most frequent primary types; 'Unknown' keeps its rank but is gray."""
    colors = F.array(*[F.lit(c) for c in palette])
    top = ranked_counts(reports, "primary_type", min(k, len(palette)), "n")
    return top.select(
        F.col("rank").cast("int").alias("rank"),
        "primary_type",
        F.when(F.col("primary_type") == UNKNOWN, F.lit(OTHER_COLOR))
        .otherwise(F.element_at(colors, F.col("rank").cast("int")))
        .alias("color"),
    )


def category_lookup(reports: DataFrame, ranking: DataFrame | None = None) -> DataFrame:
    """Attach each report's colour class; types outside the ranking are gray.

    The ranking holds at most one row per palette entry, so broadcasting it is safe.
    """
    ranking = category_rank(reports) if ranking is None else ranking
    classes = F.broadcast(ranking.select("primary_type", "color"))
    return reports.join(classes, "primary_type", "left").withColumn(
        "color", F.coalesce("color", F.lit(OTHER_COLOR))
    )


def report_labels(reports: DataFrame) -> DataFrame:
    """Marker display fields: UTC day, whole solve days (half to even), excerpt and title."""
    return reports.withColumns(
        {
            "day_text": F.date_format("timestamp", "yyyy-MM-dd"),
            "solve_days_whole": F.rint("solve_days").cast("bigint"),
            "excerpt": F.concat(F.substring("comment", 1, 100), F.lit("...")),
            "title": F.concat(F.col("primary_type"), F.lit(" - "), F.col("district")),
        }
    )


MARKER_COLUMNS = [
    "record_id", "lat", "lon", "primary_type", "district", "subdistrict", "state", "count_reopen",
    "day_text", "solve_days_whole", "excerpt", "title", "color",
]


def marker_points(reports: DataFrame, period: str | None = None, n: int = 5000, seed: int = 42) -> DataFrame:
    """A capped, reproducible set of marker rows with display fields and colour.

    The colour ranking is taken over all reports, not only the selected month.
    """
    chosen = sample_cap(reports, n, seed, period)
    return category_lookup(report_labels(chosen), category_rank(reports)).select(*MARKER_COLUMNS)


TIMELINE_COLUMNS = ["record_id", "time", "lon", "lat", "color", "primary_type", "district"]


def timeline_features(reports: DataFrame, months: int = 12, cap: int = 500, seed: int = 42) -> DataFrame:
    """Sampled reports of the latest observed months, stamped with their month's first day."""
    rows = sample_per_period(latest_periods(reports, months), cap, seed)
    return (
        category_lookup(rows, category_rank(reports))
        .withColumn("time", F.concat(F.col("year_month"), F.lit("-01")))
        .select(*TIMELINE_COLUMNS)
    )


def as_geojson(features: DataFrame) -> DataFrame:
    """One GeoJSON point feature per row as a single ``value`` text column (nulls kept)."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array(F.col("lon"), F.col("lat")).alias("coordinates"),
        ).alias("geometry"),
        F.struct("record_id", "time", "color", "primary_type", "district").alias("properties"),
    )
    return features.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))
