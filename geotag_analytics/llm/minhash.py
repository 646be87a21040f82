"""Near-duplicate documents by MinHash.

Each text has the least value of its word shingles under many universal hash
functions.  Two sets agree on each of these minima with a chance equal to their
Jaccard similarity.

* Banding: the minima are dealt into bands, and texts that agree on a whole band
  meet.  Two texts at the least similarity miss each other in all bands in fewer
  than one of a million cases.
* Signature verification: of texts that meet, only those whose minima agree often
  enough go on, and a link counts only if their full shingle sets confirm it.
* Links make groups by alternating large-star and small-star steps.

Texts with equal sets are one node, so exact copies cost next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotag_analytics.llm.columns import blocks
from geotag_analytics.llm.comparison import groups_among, meetings
from geotag_analytics.llm.shingles import mix, shingle_sets
from geotag_analytics.session import checkpointed

#: Least overlap, as a percentage of the union.
OVERLAP = 85
BANDS, BAND_MINIMA = 30, 6
MINIMA = BANDS * BAND_MINIMA
#: Agreeing minima below which two sets can't overlap enough, six standard deviations off.
AGREEING = MINIMA * OVERLAP / 100 - 6 * (MINIMA * OVERLAP * (100 - OVERLAP)) ** 0.5 / 100
#: Shingles hashed at once, so that their hashes stay in the processor's cache.
HASHED = 1 << 17

# Multiplier and shift of each hash function ``a * x + b``, over 32-bit numbers.
_DRAWN = np.random.default_rng(11).integers(0, 1 << 32, (2, MINIMA), dtype=np.uint64).astype(np.uint32)
FACTORS, SHIFTS = _DRAWN[0] | np.uint32(1), _DRAWN[1]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The least hash of each set, a row, under each function, a column; an empty set has the highest number."""
    least = np.full((len(sets), MINIMA), np.iinfo(np.uint32).max, np.uint32)
    filled = [i for i, s in enumerate(sets) if len(s)]
    while filled:
        ends = np.cumsum([len(sets[i]) for i in filled])
        some = filled[: max(1, int(np.searchsorted(ends, HASHED, side="right")))]
        filled = filled[len(some) :]
        every = np.concatenate([sets[i] for i in some])
        starts = np.append(0, ends[: len(some) - 1])
        # Shingles are 64-bit hashes; both halves go into the number that is hashed again.
        numbers = (every ^ (every >> np.uint64(32))).astype(np.uint32)
        hashed = np.empty_like(numbers)
        for k in range(MINIMA):
            np.multiply(numbers, FACTORS[k], out=hashed)
            np.add(hashed, SHIFTS[k], out=hashed)
            least[some, k] = np.minimum.reduceat(hashed, starts)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One number for each band of each row, equal where all minima of the band are."""
    place = mix(np.arange(1, MINIMA + 1, dtype=np.uint64))
    return mix(least.astype(np.uint64) + place).reshape(-1, BANDS, BAND_MINIMA).sum(axis=2, dtype=np.uint64)


def _marked(text: Column) -> Column:
    """Set size, a 128-bit sum that equal sets share, band keys and the last byte of all minima."""

    def mark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sums, least = [], [np.zeros((0, MINIMA), np.uint32)]
            for block in blocks(batch):
                sets = shingle_sets(block)
                sums += [(len(s), mix(s).sum(dtype=np.uint64), s.sum(dtype=np.uint64)) for s in sets]
                least.append(minima(sets))
            least = np.concatenate(least)
            columns = [pa.array(c.copy()) for c in np.array(sums, np.uint64).reshape(-1, 3).view(np.int64).T]
            offsets = np.arange(0, len(least) * BANDS + 1, BANDS, dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(offsets, band_keys(least).ravel().view(np.int64)))
            columns.append(pa.array([row.tobytes() for row in least.astype(np.uint8)], pa.binary()))
            yield pa.StructArray.from_arrays(columns, ["size", "high", "low", "bands", "sketch"])

    return F.arrow_udf(mark, "struct<size:bigint,high:bigint,low:bigint,bands:array<bigint>,sketch:binary>")(text)


def may_agree(sketches: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Which pairs of signatures agree often enough."""
    columns = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, MINIMA).T
    agreeing = np.zeros((len(sizes), len(sizes)), np.uint8)
    for column in columns:
        agreeing += column[:, None] == column
    return agreeing >= AGREEING


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included, and ``kept`` marks the rows that have it.  Null texts and texts
    without words have no shingles and are linked with nothing, not even each
    other.  Repeated rows are all returned.  Rows without a ``doc_id`` belong to
    the group of their exact copies that have one, else to none, and are not kept.
    Other columns are not read.
    """
    texts = docs.select("doc_id", "text")
    marked = checkpointed(texts.select("doc_id", _marked(F.col("text")).alias("marks")).select("doc_id", "marks.*"))
    same = ["high", "low", "size"]
    nodes = checkpointed(
        marked.where("size > 0 AND doc_id IS NOT NULL")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("node"), F.min_by(F.struct("bands", "sketch"), "doc_id").alias("marks"))
        .select(*same, "node", "marks.*")
    )
    met = checkpointed(meetings(nodes.select("node", F.explode("bands").alias("signature"))))
    found = groups_among(met, nodes.select("node", "size", "sketch"), texts.toDF("node", "text"), may_agree, OVERLAP)
    groups = nodes.join(found, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return (
        marked.select("doc_id", *same)
        .join(groups, same, "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )
