"""The shared load: raw report rows in, the typed and derived report table out.

Everything here is a narrow transformation (one stage, no shuffle) except
``dedupe_reports``, which is a distinct with map-side combine.  The bounds
filter is written on the raw double columns so it reaches the Parquet scan as
pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from geotag_analytics.functions import (
    STATE_FLAGS,
    calendar_parts,
    decode_state,
    parse_decimal,
    parse_instant,
    parse_reopen_count,
    parse_tags,
    primary_tag,
)


@dataclass(frozen=True)
class CityBox:
    """Inclusive latitude and longitude bounds of the service area, in degrees."""

    lat_min: float = 13.5
    lat_max: float = 14.0
    lon_min: float = 100.3
    lon_max: float = 100.9


DEFAULT_BOX = CityBox()

# Raw export columns kept by the load, with their types after the scan.
RAW_SCHEMA: list[tuple[str, object]] = [
    ("record_id", LongType()),
    ("type", StringType()),
    ("organization", StringType()),
    ("comment", StringType()),
    ("coords", StringType()),
    ("address", StringType()),
    ("subdistrict", StringType()),
    ("district", StringType()),
    ("province", StringType()),
    ("timestamp", StringType()),
    ("count_reopen", StringType()),
    ("last_activity", StringType()),
    ("state_in_progress", DoubleType()),
    ("state_waiting", DoubleType()),
    ("state_done", DoubleType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("solve_days", StringType()),
]
RAW_COLUMNS = [name for name, _ in RAW_SCHEMA]

# Column order of the cleaned report table.
CLEAN_COLUMNS = [
    "record_id", "type", "organization", "comment", "coords", "address", "subdistrict",
    "district", "province", "timestamp", "count_reopen", "last_activity",
    "state_in_progress", "state_waiting", "state_done", "lon", "lat", "solve_days",
    "year", "month", "day", "year_month", "date", "complaint_types", "num_types",
    "primary_type", "state",
]


def _position(df: DataFrame, name: str) -> Column:
    """A coordinate as double: typed columns pass through, text is read as a decimal."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_decimal(name)
    return F.col(name).cast("double")


def conform_raw(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Select the raw export columns by name; absent optional columns become typed nulls.

    ``extra`` names further numeric columns to carry along.
    """
    present = set(raw.columns)
    cols = []
    for name, dtype in RAW_SCHEMA:
        if name in ("lat", "lon") and name in present:
            cols.append(_position(raw, name).alias(name))
        elif name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    carried = [F.col(name) if name in present else F.lit(None).cast("double").alias(name) for name in extra]
    return raw.select(*cols, *carried)


def in_box(box: CityBox = DEFAULT_BOX) -> Column:
    """Inclusive bounds test on lat and lon; a null coordinate fails."""
    lat, lon = F.col("lat"), F.col("lon")
    return lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)


def bounds_filter(raw: DataFrame, box: CityBox = DEFAULT_BOX) -> DataFrame:
    """Keep raw rows positioned inside the city box (ends included)."""
    return raw.where(in_box(box))


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Keep raw rows with a position and a readable report time; adds ``ts``."""
    return raw.withColumn("ts", parse_instant("timestamp")).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("ts").isNotNull()
    )


def derive_report_columns(df: DataFrame) -> DataFrame:
    """Add the typed and derived columns to conformed raw rows (no filtering)."""
    flags = [f if f in df.columns else None for f in STATE_FLAGS]
    parts = calendar_parts("timestamp")
    return (
        df.withColumns(
            {
                "timestamp": parse_instant("timestamp"),
                "last_activity": parse_instant("last_activity"),
                "solve_days": parse_decimal("solve_days"),
                "count_reopen": parse_reopen_count("count_reopen"),
                "complaint_types": parse_tags("type"),
                "state": decode_state(flags),
            }
        )
        .withColumns(parts)
        .withColumns(
            {
                "num_types": F.size("complaint_types"),
                "primary_type": primary_tag("complaint_types"),
            }
        )
    )


def clean_reports(raw: DataFrame, box: CityBox = DEFAULT_BOX, extra: Sequence[str] = ()) -> DataFrame:
    """Raw export rows to the cleaned report table.

    Keeps rows inside ``box`` whose report time parses; repeated raw rows stay
    repeated.  The result does not depend on input order or partitioning.
    ``extra`` raw columns follow the cleaned ones unchanged.
    """
    conformed = conform_raw(raw, extra).where(in_box(box))
    derived = derive_report_columns(conformed).where(F.col("timestamp").isNotNull())
    return derived.select(*CLEAN_COLUMNS, *extra)


def clean_lite_reports(lite: DataFrame, box: CityBox = DEFAULT_BOX) -> DataFrame:
    """Reports in the minimal six-column layout, cleaned into the full report table.

    Positions arrive as text and are read as decimals after trimming; columns
    the layout lacks are null, so state is 'Unknown' and count_reopen 0.
    """
    return clean_reports(lite, box)


def combined_reports(export: DataFrame, lite: DataFrame, box: CityBox = DEFAULT_BOX) -> DataFrame:
    """Both intakes as one cleaned table, tagged by ``source`` ('export' or 'lite')."""
    return clean_reports(export, box).withColumn("source", F.lit("export")).unionByName(
        clean_lite_reports(lite, box).withColumn("source", F.lit("lite"))
    )


def quarantine_rejects(raw: DataFrame, box: CityBox = DEFAULT_BOX) -> DataFrame:
    """Every raw row the cleaning drops, with the first rule it fails.

    Reasons, checked in order: 'missing_position', 'out_of_bounds', 'bad_timestamp'.
    """
    conformed = conform_raw(raw)
    lat, lon = F.col("lat"), F.col("lon")
    reason = (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing_position"))
        .when(~in_box(box), F.lit("out_of_bounds"))
        .when(parse_instant("timestamp").isNull(), F.lit("bad_timestamp"))
    )
    return (
        conformed.select("record_id", "lat", "lon", "timestamp", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """One row per distinct cleaned row, all columns compared (null equals null).

    A distinct aggregates map-side first, so a row copied many times is
    collapsed before the shuffle.
    """
    return reports.distinct()
