"""Raw report CSV: headered UTF-8 files whose fields may be quoted and span lines."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotag_analytics.operators.clean import RAW_SCHEMA

# Names under which the unnamed row-number column can arrive; Spark names an
# empty header ``_c<position>``.
ROW_NUMBER_NAMES = ("record_id", "", "Unnamed: 0")
#: Headers under which the city publishes the status columns.
PUBLISHED_NAMES = {
    "state_in_progress": "state_กำลังดำเนินการ",
    "state_waiting": "state_รอรับเรื่อง",
    "state_done": "state_เสร็จสิ้น",
}
_POSITIONAL = re.compile(r"_c\d+")


def read_report_csv(
    spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Read raw report CSV by header name, keeping the allow-listed columns.

    Files with the same header line are read together and every field is taken
    by name, so files of one folder may list the columns in different orders,
    use either spelling of the status headers and lack optional columns, which
    are then null.  With
    ``multi_line`` a quoted field may hold line breaks, which makes each file a
    single split: convert to Parquet once (see ``cached_load``) rather than
    rescanning CSV.
    """
    tables = [_read_alike(spark, files, multi_line) for files in _files_by_header(spark, paths)]
    return reduce(DataFrame.unionByName, tables)


def _files_by_header(spark: SparkSession, paths: str | Sequence[str]) -> list[list[str]]:
    """The files of ``paths``, those with equal header lines together."""
    paths = paths if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file"),
        F.monotonically_increasing_id().alias("nth"), "value",
    )
    headers = lines.groupBy("file").agg(F.min_by("value", "nth").alias("header"))
    alike = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header")
    return [row["files"] for row in alike.collect()] or [[paths] if isinstance(paths, str) else paths]


def _read_alike(spark: SparkSession, files: Sequence[str], multi_line: bool) -> DataFrame:
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
    )
    raw = reader.csv(list(files))
    present = raw.columns
    row_number = next((c for c in ROW_NUMBER_NAMES if c in present), None)
    if row_number is None:
        row_number = next((c for c in present if _POSITIONAL.fullmatch(c)), None)
    cols = []
    for name, dtype in RAW_SCHEMA:
        known = (name, PUBLISHED_NAMES.get(name))
        source = row_number if name == "record_id" else next((c for c in known if c in present), None)
        if source is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        value = F.col(f"`{source}`")
        # An empty field, quoted or not, is a missing value.
        value = F.when(value != "", value)
        cols.append(value.try_cast(dtype).alias(name))
    return raw.select(*cols)
