"""Keyed, reusable store of the cleaned report table.

The key covers the input (location, file count, total size, latest
modification time) and the cleaning options, so a changed input or option
never reuses an old copy.  The stored copy holds the unsampled cleaned rows;
sampling happens after loading, so every fraction sees the same base rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geotag_analytics.operators.clean import DEFAULT_BOX, CityBox, clean_reports
from geotag_analytics.operators.selection import sample_fraction
from geotag_analytics.session import storage_path
from geotag_analytics.sources.parquet import build_once, read_stored

# Bumped whenever the cleaning rules change, so old copies are not reused.
CLEANING_VERSION = "3"


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of the files under ``path``: count, total size, latest change and names.

    The listing is aggregated on the executors into one row; file contents are
    not read.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("length").alias("size"),
        F.max("modificationTime").cast("string").alias("mtime"),
        F.sum(F.xxhash64("path", "length", "modificationTime") % F.lit(1 << 31)).alias("names"),
    ).first()
    text = f"{path}|{row['n']}|{row['size']}|{row['mtime']}|{row['names']}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def cache_key(spark: SparkSession, path: str, box: CityBox = DEFAULT_BOX, extra: str = "") -> str:
    options = f"v{CLEANING_VERSION}|{box.lat_min},{box.lat_max},{box.lon_min},{box.lon_max}|{extra}"
    digest = hashlib.sha1(f"{input_fingerprint(spark, path)}|{options}".encode()).hexdigest()
    return digest[:16]


def cached_load(
    spark: SparkSession,
    path: str,
    refresh: bool = False,
    fraction: float | None = None,
    seed: int = 42,
    box: CityBox = DEFAULT_BOX,
    reader: Callable[[SparkSession, str], DataFrame] | None = None,
    store: str | None = None,
) -> DataFrame:
    """The cleaned report table for the raw input at ``path``, built once and reused.

    The newest complete stored copy for the same input and options is read
    back unless ``refresh`` is set; otherwise the table is rebuilt into a new
    copy (an interrupted copy is never read).  ``fraction`` samples the loaded
    rows.
    """
    read = reader or (lambda s, p: s.read.parquet(p))
    root = store or storage_path(spark, "clean_reports", cache_key(spark, path, box))
    cleaned = clean_reports(read(spark, path), box)
    schema: StructType = cleaned.schema
    built = build_once(spark, root, lambda: cleaned, refresh=refresh, partition_by="year_month")
    reports = read_stored(spark, built, schema)
    return sample_fraction(reports, fraction, seed) if fraction is not None else reports
