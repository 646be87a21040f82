"""How the offices that handle reports compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotag_analytics.functions import STATE_LABELS, strip_space

STARS = tuple(f"star_{k}" for k in range(1, 6))


def office_names(organization: str) -> Column:
    """The different offices in a comma-separated list, without white space around them or empty names."""
    names = F.transform(F.split(organization, ","), strip_space)
    return F.array_distinct(F.filter(names, lambda name: name != ""))


def rating() -> Column:
    """The highest star whose column equals 1.0, else null."""
    return F.coalesce(*[F.when(F.col(STARS[k - 1]) == 1.0, F.lit(k)) for k in range(len(STARS), 0, -1)])


def office_scorecard(reports: DataFrame) -> DataFrame:
    """Workload, share done, solve time, reopened share and ratings of each office.

    ``reports`` are cleaned reports that still have their ``star_`` columns.  A
    report counts fully for each of its offices.
    """
    return (
        reports.select(
            F.explode(office_names("organization")).alias("office"),
            F.col("state") == STATE_LABELS[-1],
            "solve_days",
            F.col("count_reopen") > 0,
            rating(),
        )
        .toDF("office", "done", "solve_days", "reopened", "stars")
        .groupBy("office")
        .agg(
            F.count(F.lit(1)).alias("complaint_count"),
            F.avg(F.col("done").cast("double")).alias("done_share"),
            F.avg("solve_days").alias("avg_solve_days"),
            F.avg(F.col("reopened").cast("double")).alias("reopen_rate"),
            F.count("stars").alias("rated_count"),
            F.avg("stars").alias("avg_rating"),
        )
        .orderBy("office")
    )
