"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotag_analytics.session import checkpointed


def _lower_first(links: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct ``high`` and ``low`` ends of links between different nodes."""
    pair = links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
    return pair.where("high != low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for every node with a link.

    ``links`` has the ends ``a`` and ``b`` in any order; repeated links, links of a
    node to itself and nulls change nothing.  Two steps alternate until nothing moves.  In a
    large star, a node ties its larger neighbours to the smallest node it knows;
    in a small star, it ties its smaller ones to it.  What remains is one star
    around the smallest node of each component.  Both steps are a grouped minimum
    and a join, so a node with very many links isn't gathered in one place.
    """
    edges = checkpointed(_lower_first(links, "a", "b"))
    last = None
    while True:
        # The edges are equal to the last ones if their number and combined hash are.
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == last or not state[0]:
            break
        last = state
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.first("node"), F.min("near")).alias("least"))
        large = _lower_first(both.where("near > node").join(least, "node"), "near", "least")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.explode(F.array("high", "low")).alias("node"), "least")
        edges = checkpointed(_lower_first(small, "node", "least"))
    stars = edges.toDF("node", "component")
    return stars.union(stars.select("component", "component").distinct())
