"""Groups of similar texts by an exact Jaccard join on word shingles.

Two texts are linked when their shingle sets overlap by at least four fifths of
their union.  The join finds every such pair without comparing all texts:

* Shingles have one global order, rare ones first.  A text that misses few of
  another's shingles must share a signature of its first ones (its prefix).
* A rare shingle is a signature by itself.  The most frequent shingles are dealt
  into small classes, and only pairs within a class are signatures; for that the
  prefix is extended by one shingle a class.
* Texts with a common signature are candidates, and their sets are compared.

Copies with equal sets are one node.  Candidates are not paired row by row: they
are compared in blocks of bounded size, by :mod:`~geotag_analytics.llm.comparison`.
What is wanted is the groups, not all pairs within them.  No link between groups
is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotag_analytics.llm.columns import blocks
from geotag_analytics.llm.comparison import groups_among, meetings, picked
from geotag_analytics.llm.shingles import mix, shingle_sets
from geotag_analytics.session import checkpointed

#: Least overlap, as a percentage of the union.
OVERLAP = 80
#: Size of the class of frequent shingles, and repeats within one batch to be considered for it.
FREQUENT, REPEATS = 1_000_000, 2
CLASS_SHINGLES = 4
#: Two linked sets' sizes differ by at most a quarter, so they lie in the same band or in neighbouring ones.
BAND = 1.26


def _shared_by_many(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for block in blocks(batch["text"]) for s in shingle_sets(block)]
        found, texts = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64), return_counts=True)
        many = texts >= REPEATS
        yield pa.RecordBatch.from_pydict({"shingle": found[many].view(np.int64), "texts": texts[many].astype(np.int64)})


def frequent_shingles(docs: DataFrame, most: int = FREQUENT) -> np.ndarray:
    """The ``most`` shingles that occur in most texts, sorted; at most that many reach the driver."""
    counted = docs.select("text").mapInArrow(_shared_by_many, "shingle long, texts long")
    top = counted.groupBy("shingle").agg(F.sum("texts").alias("texts")).orderBy(F.desc("texts"), "shingle").limit(most)
    return np.sort(top.toArrow()["shingle"].to_numpy().view(np.uint64))


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Signatures of one sorted shingle set: any two sets that overlap enough have one in common."""
    size = len(shingles)
    if not size:
        return shingles
    needed = size - -(-size * OVERLAP // 100) + 1
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    common = frequent[at] == shingles if len(frequent) else np.zeros(size, bool)
    rare = shingles[~common]
    if len(rare) >= needed:
        return rare[:needed]
    often, found = shingles[common], [rare]
    band = int(np.log(size) / np.log(BAND))
    for context in (band, band - 1):
        classes = mix(often + np.uint64(1)) % np.uint64(max(1, round(BAND**context / CLASS_SHINGLES)))
        # A class with c shingles can hide one shared shingle, so it counts as c - 1 signatures.
        counted = np.ones(len(often), np.int64)
        counted[np.unique(classes, return_index=True)[1]] = 0
        prefix = int(np.searchsorted(np.cumsum(counted), needed - len(rare))) + 1
        order = np.argsort(classes[:prefix], kind="stable")
        members, own = often[:prefix][order], classes[:prefix][order]
        gap = 1
        while gap < len(own) and (same := own[gap:] == own[:-gap]).any():
            pair = members[:-gap][same] * np.uint64(0x9E3779B97F4A7C15) + mix(members[gap:][same])
            found.append(mix(pair + np.uint64(context % 2**32)))
            gap += 1
    return np.unique(np.concatenate(found))


SKETCH = pa.struct([("size", pa.int64()), ("high", pa.int64()), ("low", pa.int64())])


def _sketched(text: Column) -> Column:
    """Set size and a 128-bit sum that equal sets share."""

    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = [s for block in blocks(batch) for s in shingle_sets(block)]
            sums = [(len(s), mix(s).sum(dtype=np.uint64), s.sum(dtype=np.uint64)) for s in sets]
            columns = np.array(sums, np.uint64).reshape(-1, 3).view(np.int64).T
            yield pa.StructArray.from_arrays([pa.array(c.copy()) for c in columns], fields=list(SKETCH))

    return F.arrow_udf(sketch, "struct<size:bigint,high:bigint,low:bigint>")(text)


def bitmap(shingles: np.ndarray) -> bytes:
    """A set as a bitmap of two to four bits a shingle; its length is a power of two."""
    bits = np.zeros(8 << max(0, int(2 * len(shingles) - 1).bit_length() - 3), np.uint8)
    bits[(shingles % np.uint64(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def _signed(frequent: np.ndarray, text: Column) -> Column:
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, found, sketches = [], [], []
            for block in blocks(batch):
                for shingles in shingle_sets(block):
                    sizes.append(len(shingles))
                    found.append(signatures(shingles, frequent).view(np.int64))
                    sketches.append(bitmap(shingles))
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.concatenate(found) if found else np.zeros(0, np.int64))
            columns = [pa.array(sizes, pa.int64()), lists, pa.array(sketches, pa.binary())]
            yield pa.StructArray.from_arrays(columns, ["size", "signatures", "sketch"])

    return F.arrow_udf(sign, "struct<size:bigint,signatures:array<bigint>,sketch:binary>")(text)


def may_overlap(sketches: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Which pairs of sets may overlap enough, by their bitmaps.

    Every bit set in only one of two bitmaps stands for a shingle that is in only
    one of the sets, so no pair that does overlap enough is ruled out.
    """
    lengths = np.array([len(s) for s in sketches])
    allowed = np.zeros((len(sizes), len(sizes)), bool)
    for length in np.unique(lengths):
        # Bitmaps twice as long are folded; sets that can overlap enough have no other lengths.
        rows = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        folded = [np.frombuffer(sketches[i], np.uint8) for i in rows]
        bits = np.array([s if len(s) == length else s[:length] | s[length:] for s in folded])
        bits = np.unpackbits(bits, axis=1).astype(np.float32)
        alone = bits.sum(axis=1)[:, None] - bits @ bits.T
        both = np.minimum(sizes[rows][:, None] - alone, sizes[rows] - alone.T)
        allowed[np.ix_(rows, rows)] = 100 * both >= OVERLAP * (sizes[rows][:, None] + sizes[rows] - both)
    return allowed


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included.  Null texts and texts without words have no shingles and are
    linked with nothing, not even each other.  Repeated rows are all kept, and
    other columns are not read.
    """
    texts = docs.select("doc_id", "text")
    sketches = checkpointed(texts.select("doc_id", _sketched(F.col("text")).alias("sketch")).select("doc_id", "sketch.*"))
    nodes = checkpointed(
        sketches.where("size > 0").groupBy("high", "low", "size").agg(F.min("doc_id").alias("node"))
    )
    copies = checkpointed(
        sketches.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_anti").select(F.col("doc_id").alias("node"))
    )
    different = picked(texts.toDF("node", "text"), copies, "node", "left_anti")
    signed = checkpointed(
        different.select("node", _signed(frequent_shingles(texts), F.col("text")).alias("signed")).select("node", "signed.*")
    )
    met = checkpointed(meetings(signed.select("node", F.explode("signatures").alias("signature"))))
    found = groups_among(met, signed.select("node", "size", "sketch"), different, may_overlap, OVERLAP)
    groups = nodes.join(found, "node", "left").select(
        "high", "low", "size", F.coalesce("component", "node").alias("component_id")
    )
    return sketches.join(groups, ["high", "low", "size"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of similar documents, that with the smallest ``doc_id``, with all its columns.

    Rows with the same id and text are one document.  Documents without an id
    are told apart by their text, and kept if they are like no other.
    """
    told = docs.dropDuplicates(["doc_id", "text"])
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    # Stored, so that the numbers given to the documents stay the same.
    different = checkpointed(told.select(row.alias("row"), F.monotonically_increasing_id().alias("key")))
    groups = similar_groups(different.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    firsts = (
        different.select("key", "row.doc_id")
        .join(groups.select(F.col("doc_id").alias("key"), "component_id"), "key")
        .groupBy("component_id")
        .agg(first["key"].alias("key"))
        .select("key")
    )
    return different.join(firsts, "key", "left_semi").select("row.*")
