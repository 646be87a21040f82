"""A stored table that is updated in place, month by month.

Each update writes only the months it changes, as folders of a new version.  A
record in the log ``versions`` then names the version that every month is in.
That one record publishes the update: readers see all of it or, if it was
interrupted, nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from geotag_analytics.sources.parquet import parquet_sink

RECORD = "version string, delivery string, months map<string, string>"


class MonthlyTable:
    """The table under ``root``, with columns ``schema``, kept by the month in ``year_month``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def current(self) -> tuple[str | None, str | None, dict[str, str]]:
        """The newest version, the delivery it holds and the version of every month."""
        try:
            log = self.spark.read.schema(RECORD).json(f"{self.root}/versions")
            return tuple(log.orderBy(F.desc("version")).first() or (None, None, {}))
        except AnalysisException:
            return None, None, {}

    def read(self) -> DataFrame:
        paths = [f"{self.root}/data/version={version}/year_month={month}" for month, version in self.current()[2].items()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        table = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data").parquet(*paths)
        return table.select(*self.schema.fieldNames())

    def read_extra(self) -> DataFrame | None:
        """The table written beside the newest version, if there is one."""
        version = self.current()[0]
        return self.spark.read.parquet(f"{self.root}/extra/version={version}") if version else None

    def replace(self, rows: DataFrame, months: Iterable[str], delivery: str, extra: DataFrame) -> None:
        """Publish a version in which ``rows`` are all rows of ``months``; other months stay as they are."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        kept = self.current()[2]
        parquet_sink(rows, f"{self.root}/data/version={version}")
        parquet_sink(extra, f"{self.root}/extra/version={version}", partition_by=None)
        record = self.spark.createDataFrame([(version, delivery, kept | dict.fromkeys(months, version))], RECORD)
        record.coalesce(1).write.mode("append").json(f"{self.root}/versions")
