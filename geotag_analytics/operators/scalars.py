"""Attaching one-row aggregates (totals, maxima, norms) to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, *one_row: DataFrame) -> DataFrame:
    """Append the columns of each one-row aggregate to every row of ``df``.

    Each right side is a global aggregate, so it holds exactly one row; it is
    broadcast and the join adds columns without multiplying rows.
    """
    out = df
    for scalars in one_row:
        out = out.crossJoin(F.broadcast(scalars))
    return out
