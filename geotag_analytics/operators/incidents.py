"""Incidents: reports of the same problem, sent in by several residents or again later.

Two reports are linked when they have the same primary type and lie close to each
other in space and time; links chain.  Comparing all reports of a busy place
would take a square of their number, so reports are first put into clumps whose
members are all linked: one type, one square of the grid, one span of time.  A
clump is a grouped aggregate, however many reports it holds.  Clumps are then
linked with their neighbours:

* by their outlines alone, where that decides it;
* else, and only if no chain joins them yet, by their distinct positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotag_analytics.functions import UNKNOWN
from geotag_analytics.graph.components import connected_components
from geotag_analytics.session import checkpointed

#: Farthest that linked reports may be apart, in steps of 0.00001 degrees and in days.
STEPS, DAYS = 200, 30
AXES = ("y", "x", "t")


def _cell(value: str, side: int) -> Column:
    return F.expr(f"({value} - pmod({value}, {side}L)) div {side}L")


def _gap(axis: str) -> Column:
    """How far apart the ranges of two clumps or positions are along an axis."""
    return F.greatest(F.col(f"low_{axis}") - F.col(f"other_high_{axis}"), F.col(f"other_low_{axis}") - F.col(f"high_{axis}"))


def _near(limits: dict[str, int]) -> Column:
    return (_gap("y") <= limits["y"]) & (_gap("x") <= limits["x"]) & (_gap("t") <= limits["t"])


def _others(rows: DataFrame) -> DataFrame:
    """The same rows under names that set them apart in a join."""
    return rows.toDF(*[f"other_{name}" for name in rows.columns])


def incident_groups(reports: DataFrame, steps: int = STEPS, days: int = DAYS) -> DataFrame:
    """``record_id``, ``incident_id`` and ``incident_size`` of every distinct record id of ``reports``.

    Reports are linked if they have the same known ``primary_type``, are at most
    ``days`` apart and differ by at most ``steps`` steps of 0.00001 degrees in
    latitude and in longitude; so are rows with the same ``record_id``.
    ``incident_id`` is the smallest record id that links lead to, and
    ``incident_size`` counts the distinct ones.  Rows without an id are left out.
    """
    limits = {"y": steps, "x": steps, "t": days * 86_400_000_000}
    kind = F.when(~F.col("primary_type").isin(UNKNOWN, ""), F.col("primary_type"))
    places = (
        reports.where("record_id IS NOT NULL")
        .select(
            "record_id",
            kind.alias("kind"),
            F.round(F.round("lat", 5) * 100_000).cast("long").alias("y"),
            F.round(F.round("lon", 5) * 100_000).cast("long").alias("x"),
            F.unix_micros("timestamp").alias("t"),
        )
        # Within a cell, all reports are near enough along every axis.
        .withColumns({"cell_y": _cell("y", steps + 1), "cell_x": _cell("x", steps + 1), "cell_t": _cell("t", limits["t"])})
    )
    cell = ["kind", "cell_y", "cell_x", "cell_t"]
    # Earliest and latest report stand for all reports at one position within a span of time.
    spots = checkpointed(
        places.where("kind IS NOT NULL")
        .groupBy(*cell, "y", "x")
        .agg(F.min("record_id").alias("node"), F.min("t").alias("low_t"), F.max("t").alias("high_t"))
        .selectExpr(*cell, "node", "y AS low_y", "y AS high_y", "x AS low_x", "x AS high_x", "low_t", "high_t")
    )
    edges = [f"{end}_{axis}" for axis in AXES for end in ("low", "high")]
    outlines = [(F.min if edge.startswith("low") else F.max)(edge).alias(edge) for edge in edges]
    clumps = checkpointed(spots.groupBy(*cell).agg(F.min("node").alias("node"), *outlines))
    # Each pair of neighbouring cells is looked at once, from the one that comes first.
    ahead = F.expr(
        "filter(flatten(flatten(transform(array(0L, 1L), y -> transform(array(-1L, 0L, 1L), x -> "
        "transform(array(-1L, 0L, 1L), t -> struct(y, x, t)))))), s -> s > struct(0L, 0L, 0L))"
    )
    reached = clumps.withColumn("step", F.explode(ahead)).withColumns(
        {f"to_{axis}": F.col(f"cell_{axis}") + F.col(f"step.{axis}") for axis in AXES}
    )
    same_cell = F.col("kind") == F.col("other_kind")
    for axis in AXES:
        same_cell &= F.col(f"to_{axis}") == F.col(f"other_cell_{axis}")
    pairs = checkpointed(reached.join(_others(clumps), same_cell).where(_near(limits)))
    # Cells apart along one axis only are near along the others, so their outlines decide.
    plain = (F.abs("step.y") + F.abs("step.x") + F.abs("step.t")) == 1
    pairs = pairs.withColumnsRenamed({"node": "a", "other_node": "b"})
    links = pairs.where(plain).select("a", "b")
    joined = connected_components(links)
    open_pairs = (
        pairs.where(~plain)
        .join(joined.toDF("a", "one"), "a", "left")
        .join(joined.toDF("b", "two"), "b", "left")
        .where("coalesce(one, a) != coalesce(two, b)")
    )
    # Of both clumps, only positions within reach of the other's outline can decide.
    spots = spots.select(*cell, *edges)
    outline, other_cell = [f"other_{name}" for name in edges], [f"other_{name}" for name in cell]
    mine = open_pairs.select("a", "b", *cell, *other_cell, *outline).join(spots, cell).where(_near(limits))
    met = mine.drop(*outline).join(_others(spots), other_cell).where(_near(limits))
    links = links.union(met.select("a", "b").distinct())

    # A clump goes by its smallest record id, and so does a report without a known type.
    members = checkpointed(
        places.join(clumps.select(*cell, "node"), cell, "left")
        .select("record_id", F.coalesce("node", "record_id").alias("node"))
        .distinct()
    )
    several = members.groupBy("record_id").agg(F.min("node").alias("a"), F.count("*").alias("nodes")).where("nodes > 1")
    repeated = members.join(several, "record_id").select("a", F.col("node").alias("b"))
    joined = connected_components(links.union(repeated))
    grouped = checkpointed(
        members.join(joined, "node", "left")
        .groupBy("record_id")
        .agg(F.min(F.coalesce("component", "node")).alias("incident_id"))
    )
    sizes = grouped.groupBy("incident_id").agg(F.count("*").alias("incident_size"))
    return grouped.join(sizes, "incident_id").select("record_id", "incident_id", "incident_size")
