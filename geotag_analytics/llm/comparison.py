"""Groups of texts whose shingle sets overlap enough, among texts that meet.

A search by signatures says which texts may be alike: those with a signature in
common meet at a place, that of the first of them in a fixed random order.  This
module compares them on their whole sets.  It finds every group that comparing
all texts at each place would, with far less work:

* First, every text goes to one place only, the earliest of its places.  Versions
  of one text mostly come together there, in blocks of bounded size that each
  hold the place's own text as well.  That takes work in proportion to the texts.
* Then only places that still hold texts of different groups are left.  Their
  texts are dealt into blocks, a large group into blocks of its own, and all pairs
  of blocks are compared except those within one large group.
* In both steps small sketches travel first, and whole sets follow only for texts
  whose sketch leaves it open whether some other text is alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotag_analytics.graph.components import connected_components
from geotag_analytics.llm.columns import blocks
from geotag_analytics.llm.shingles import shingle_sets
from geotag_analytics.session import checkpointed

#: Most shingles and texts of a block.
BLOCK_SHINGLES, BLOCK_NODES = 1 << 20, 1024
#: Texts compared with all others of a tile one by one, before the rest is compared as a matrix product.
PIVOTS = 16
MATRIX_COLUMNS = 4096
#: Bytes kept of each hash to compare sets; by chance two differ in fewer than one of 10^14 cases.
SET_BYTES = 6
#: Rows of ids that may be broadcast: 16 MB of them.
SENT_IDS = 1_000_000

#: Of sketches and set sizes, which pairs may be alike; false only for pairs that are not.
MayLink = Callable[[list[bytes], np.ndarray], np.ndarray]


def sets(text: Column) -> Column:
    """Each text's shingles, sorted, packed into the upper ``SET_BYTES`` bytes of their hashes."""

    def make(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = (s for block in blocks(batch) for s in shingle_sets(block))
            yield pa.array((s.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :SET_BYTES].tobytes() for s in found), pa.binary())

    return F.arrow_udf(make, "binary")(text)


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    spread = np.zeros((len(packed.as_buffer()) // SET_BYTES, 8), np.uint8)
    spread[:, :SET_BYTES] = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, SET_BYTES)
    return spread.view(">u8").ravel().astype(np.uint64)


def picked(texts: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Semi or anti join of texts with stored ``ids``, which are sent to every executor if they are few enough.

    The texts then need no shuffle; beyond ``SENT_IDS`` they are joined by one.
    """
    return texts.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, key, how)


def meetings(signed: DataFrame) -> DataFrame:
    """``place`` and ``node``: any two nodes with a common signature meet at a place.

    ``signed`` has a row for each ``node`` and ``signature``.  The place of a
    signature is the first of its nodes in a fixed random order.  Versions of one
    text have many signatures in common but few places.
    """
    first = F.min(F.struct(F.xxhash64("node"), "node"))["node"]
    places = signed.groupBy("signature").agg(first.alias("place"), F.count("*").alias("nodes")).where("nodes > 1")
    return signed.join(places, "signature").select("place", "node").distinct()


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each left set with each right one."""
    sizes = np.array([len(s) for s in left + right])
    _, token, texts = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    several = texts > 1
    owner, token = owner[several[token]], (np.cumsum(several) - 1)[token[several[token]]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(several.sum()), MATRIX_COLUMNS):
        start, stop = np.searchsorted(token, [first, first + MATRIX_COLUMNS])
        holds = np.zeros((len(sizes), MATRIX_COLUMNS), np.float32)
        holds[owner[start:stop], token[start:stop] - first] = 1
        common += holds[: len(left)] @ holds[len(left) :].T
    return common.astype(np.int64)


def joined(found: list[np.ndarray], overlap: int) -> np.ndarray:
    """For each set, the first one of its group; sets that overlap enough are in one group."""
    sizes = np.array([len(s) for s in found])
    every, owner = np.concatenate(found), np.repeat(np.arange(len(found)), sizes)
    group = np.arange(len(found))

    def unite(one: int, common: np.ndarray) -> np.ndarray:
        alike = 100 * common >= overlap * (sizes[one] + sizes - common)
        groups = np.unique(group[alike])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
        return alike

    # Most sets are like one of the first few that are unlike each other, which makes large groups at once.
    turn, compared = np.ones(len(found), bool), np.zeros(len(found), bool)
    for _ in range(PIVOTS):
        if not turn.any():
            break
        one = int(turn.argmax())
        at = np.minimum(np.searchsorted(found[one], every), sizes[one] - 1)
        turn &= ~unite(one, np.bincount(owner[found[one][at] == every], minlength=len(found)))
        compared[one] = True
    # Any other link between two groups has an end outside the largest one.
    rest = np.flatnonzero(~compared & (group != np.bincount(group).argmax()))
    if len(rest):
        for one, common in zip(rest, overlaps([found[i] for i in rest], found)):
            unite(one, common)
    return group


def _by_tile(table: pa.Table) -> Iterator[pa.Table]:
    table = table.sort_by([("tile", "ascending"), ("node", "ascending")])
    edges = np.flatnonzero(np.diff(table["tile"].to_numpy())) + 1
    for start, stop in zip([0, *edges], [*edges, len(table)]):
        if stop - start > 1:
            yield table.slice(start, stop - start)


def _in_bins(tiles: DataFrame, extra: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of every tile, joined with ``extra``; many small tiles share a task's call."""
    bins = tiles.agg(F.ceil(F.sum(_weight()))).first()[0] or 1

    def each(table: pa.Table) -> pa.Table:
        done = [work(tile) for tile in _by_tile(table)]
        return pa.concat_tables(done) if done else work(table.slice(0, 0))

    rows = tiles.join(extra, "node").withColumn("bin", F.expr(f"pmod(tile, {bins})"))
    return rows.groupBy("bin").applyInArrow(each, schema)


def _weight() -> Column:
    """A text's part of a block."""
    return F.greatest(F.col("size") / BLOCK_SHINGLES, F.lit(1 / BLOCK_NODES))


def _links(tiles: DataFrame, nodes: DataFrame, texts: DataFrame, may_link: MayLink, overlap: int) -> DataFrame:
    """``a`` and ``b``: links that join the same nodes as all links within the tiles do.

    ``tiles`` has ``tile``, ``node``, ``size`` and ``known``, a group known to hold the node.
    """

    def likely(tile: pa.Table) -> pa.Table:
        if len(tile):
            sizes, known = tile["size"].to_numpy(), tile["known"].to_numpy()
            open_pairs = (known[:, None] != known) & (100 * np.minimum.outer(sizes, sizes) >= overlap * np.maximum.outer(sizes, sizes))
            if open_pairs.any():
                open_pairs &= may_link([s.as_py() for s in tile["sketch"]], sizes)
            tile = tile.filter(pa.array(open_pairs.any(axis=1)))
        return tile.select(["tile", "node", "size"])

    def linked(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        group = joined([_unpacked(s) for s in tile["shingles"]], overlap) if len(nodes) else np.zeros(0, int)
        tied = group != np.arange(len(nodes))
        return pa.table({"a": nodes[tied], "b": nodes[group[tied]]})

    left = checkpointed(_in_bins(checkpointed(tiles), nodes.select("node", "sketch"), likely, "tile long, node long, size long"))
    whole = picked(texts, checkpointed(left.select("node").distinct()), "node").select("node", sets(F.col("text")).alias("shingles"))
    return checkpointed(_in_bins(left, whole, linked, "a long, b long"))


def _blocks_left(met: DataFrame, homes: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Tiles of all pairs of blocks at places that hold texts of different groups."""
    placed = checkpointed(
        met.join(nodes.select("node", "size"), "node")
        .join(homes.select("node", F.col("place").alias("home")), "node")
        .join(groups, "node", "left")
        .select("place", "node", "size", F.coalesce("component", "node").alias("known"), (F.col("home") == F.col("place")).alias("at_home"))
    )
    shares = placed.groupBy("place", "known").agg(F.sum(_weight()).alias("weight"), F.every("at_home").alias("at_home"))
    small = F.col("weight") <= 0.5
    places = (
        shares.groupBy("place")
        .agg(
            F.count("*").alias("groups"),
            F.sum("weight").alias("total"),
            F.every("at_home").alias("compared"),
            F.ceil(2 * F.sum(F.when(small, F.col("weight")))).alias("pool"),
        )
        .where("groups > 1 AND NOT (compared AND total <= 1)")
    )
    # A large group has blocks of its own, and small ones share the pool's.
    dealt = checkpointed(
        shares.join(places, "place").select(
            "place",
            "known",
            F.when(~small, F.col("known")).alias("large"),
            F.when(small, F.col("pool")).otherwise(F.ceil("weight")).alias("parts"),
        )
    )
    every = dealt.select("place", "large", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part")).distinct()
    every = every.select("place", "large", F.xxhash64("large", "part").alias("block"))
    pairs = (
        every.join(every.toDF("place", "other_large", "other"), "place")
        .where("block <= other AND NOT coalesce(large = other_large, false)")
        .select("place", F.explode(F.array_distinct(F.array("block", "other"))).alias("block"), F.xxhash64("place", "block", "other").alias("tile"))
    )
    return (
        placed.join(dealt, ["place", "known"])
        .withColumn("part", F.when(F.col("large").isNull(), F.expr("pmod(xxhash64(known), parts)")).otherwise(F.expr("pmod(xxhash64(node), parts)")))
        .withColumn("block", F.xxhash64("large", "part"))
        .join(pairs, ["place", "block"])
        .select("tile", "node", "size", "known")
    )


def groups_among(met: DataFrame, nodes: DataFrame, texts: DataFrame, may_link: MayLink, overlap: int) -> DataFrame:
    """``node`` and ``component`` of every node in a group of several.

    ``met`` has the places and nodes of :func:`meetings`; ``nodes`` has ``node``,
    ``size`` (of its set) and ``sketch``; ``texts`` has ``node`` and ``text``.  Two
    nodes are linked if their sets overlap by ``overlap`` percent of the union.
    """
    homes = checkpointed(
        met.groupBy("node").agg(F.min(F.struct(F.xxhash64("place"), "place"))["place"].alias("place")).join(nodes.select("node", "size"), "node")
    )
    places = homes.groupBy("place").agg(F.ceil(F.sum(_weight())).alias("parts"), F.count("*").alias("texts")).where("texts > 1")
    tile = F.expr("xxhash64(place, pmod(xxhash64(node), parts))")
    own = homes.join(places, "place").select(tile.alias("tile"), "node", "size")
    hosts = places.where("parts > 1").select(
        F.col("place").alias("node"), F.explode(F.expr("transform(sequence(0L, parts - 1), part -> xxhash64(place, part))")).alias("tile")
    )
    first = own.unionByName(hosts.join(nodes.select("node", "size"), "node")).distinct().withColumn("known", F.col("node"))
    links = _links(first, nodes, texts, may_link, overlap)
    rest = _blocks_left(met, homes, nodes, connected_components(links))
    return connected_components(links.union(_links(rest, nodes, texts, may_link, overlap)))
