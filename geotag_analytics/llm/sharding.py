"""Shards of near-equal size by k-d tree partitioning.

The tree's space is the documents' metadata: size, language and a hash of the
text.  From one cell that holds everything, cells are split along their widest
dimension at the weighted median, until each holds its share of the bytes.  A
shard's documents are thus alike, and copies of a text share a shard unless
they alone would upset its size.

Medians come from histograms of at most 65,536 bins a cell, refined until the
bin around the median is light; only cell bounds and medians reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotag_analytics.session import checkpointed

SHARDS = 24
OVERHEAD = 8
#: A median is good enough once the bin around it holds this share of a shard.
TOLERANCE = 0.005
SLOT_ROWS = 100_000
DIMENSIONS = ("size_key", "lang_key", "text_key")
#: Keys are unsigned 64-bit numbers less the top bit: 15 bits of position, 32 of the text's hash, 16 of the row's.
SHIFTS = (47, 31, 15, 0)


def _located(docs: DataFrame) -> DataFrame:
    """Size, checksum and one sort key for each dimension; ties are in order of text, then row."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + OVERHEAD).cast("long")
    crc = F.crc32(text)
    lang = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    # The row's number tells repeated rows apart, so that they need not share a shard.
    row = F.shiftrightunsigned(F.xxhash64("doc_id", F.monotonically_increasing_id()), 48)

    def key(position: Column) -> Column:
        return F.shiftleft(position.cast("long"), 48) + F.shiftleft(crc, 16) + row

    return docs.select(
        "doc_id",
        size.alias("size"),
        crc.alias("text_crc32"),
        key(F.least(F.log2(size) * 1000, F.lit(32767))).alias("size_key"),
        key(F.shiftrightunsigned(F.xxhash64(lang), 49)).alias("lang_key"),
        key(F.shiftrightunsigned(crc, 17)).alias("text_key"),
    )


def _by_cell(values: dict[int, int | float]) -> Column:
    """The value of the row's present cell; null where there is none."""
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return F.try_element_at(F.create_map(*pairs), F.col("shard"))


def _widest_key(widest: dict[int, str]) -> Column:
    """The row's key along the dimension that its cell is split on."""
    return F.get(F.array(*DIMENSIONS), _by_cell({c: DIMENSIONS.index(d) for c, d in widest.items()}))


def _medians(rows: DataFrame, goals: dict[int, float], slack: float) -> dict[int, int]:
    """For each cell, the key below which about ``goals[cell]`` bytes lie."""
    prefix: dict[int, int] = {}
    cuts: dict[int, int] = {}
    before = dict.fromkeys(goals, 0)
    width = 0
    for shift in SHIFTS:
        left = [cell for cell in goals if cell not in cuts]
        if not left:
            break
        inside = rows.where(F.col("shard").isin(left))
        if prefix:
            inside = inside.where(F.shiftright("key", width) == _by_cell({c: prefix[c] for c in left}))
        bins = inside.groupBy("shard", F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("bytes"))
        reached = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bin"))
        goal = _by_cell({c: float(goals[c] - before[c]) for c in left})
        crossing = (
            bins.withColumn("reached", reached)
            .where((F.col("reached") >= goal) & (F.col("reached") - F.col("bytes") < goal))
            .collect()
        )
        for found in crossing:
            cell = found["shard"]
            below = found["reached"] - found["bytes"]
            if found["bytes"] <= slack or shift == SHIFTS[-1]:
                nearer = goals[cell] - before[cell] - below < found["bytes"] / 2
                cuts[cell] = (found["bin"] + (0 if nearer else 1)) << shift
            else:
                prefix[cell] = found["bin"]
                before[cell] += below
        width = shift
    return cuts


def shard_cells(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``shard`` of every row of ``docs``.

    A null text counts as empty, a missing or null language as one of its own.
    Repeated rows are all kept.  With fewer documents than shards some stay empty.
    """
    rows = checkpointed(_located(docs)).withColumn("shard", F.lit(0))
    leaves = {0: shards}
    spans: dict[str, int] = {}
    while any(n > 1 for n in leaves.values()):
        edges = [f(d).alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max)]
        cells = {r["shard"]: r for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes"), *edges).collect()}
        split = [cell for cell, n in leaves.items() if n > 1 and cell in cells]
        if not split:
            break
        width = {c: {d: cells[c][f"max_{d}"] - cells[c][f"min_{d}"] for d in DIMENSIONS} for c in split}
        spans = spans or {d: max(w, 1) for d, w in width[split[0]].items()}
        widest = {c: max(DIMENSIONS, key=lambda d: width[c][d] / spans[d]) for c in split}
        goals = {c: cells[c]["bytes"] * (leaves[c] // 2) / leaves[c] for c in split}
        slack = TOLERANCE * min(cells[c]["bytes"] / leaves[c] for c in split)
        cuts = _medians(rows.withColumn("key", _widest_key(widest)), goals, slack)
        moved = F.when(_widest_key(widest) >= _by_cell(cuts), _by_cell({c: leaves[c] // 2 for c in cuts}))
        rows = rows.withColumn("shard", F.col("shard") + F.coalesce(moved, F.lit(0)))
        for c in split:
            half = leaves[c] // 2
            leaves[c + half], leaves[c] = leaves[c] - half, half
    return rows.select("doc_id", "size", "text_crc32", "shard")


def with_slots(placed: DataFrame) -> DataFrame:
    """Number each shard's rows without gaps, in pieces small enough for one task each."""
    pieces = placed.count() // SLOT_ROWS + 1
    placed = placed.withColumn("piece", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(pieces)))
    counted = placed.groupBy("shard", "piece").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("piece")) - F.col("count")
    nth = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32"))
    return (
        placed.withColumn("nth", nth)
        .join(counted.select("shard", "piece", before.alias("before")), ["shard", "piece"])
        .withColumn("slot", (F.col("before") + F.col("nth") - 1).cast("long"))
        .drop("piece", "nth", "before")
    )


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, with near-equal bytes a shard."""
    return with_slots(checkpointed(shard_cells(docs, shards))).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
