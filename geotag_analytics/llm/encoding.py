"""Byte-level BPE encoding and decoding of whole texts, however long.

A text over ``CHUNK_CHARS`` characters is cut into chunks that overlap.  The
chunks are pre-tokenised in parallel; where the pre-token boundaries of two
neighbours meet inside their overlap, the text can be parted without changing
any pre-token.  The pieces between these points are encoded in parallel and
their ids joined.  Chunks whose boundaries never meet stay one piece, so the
ids always equal those of the whole text encoded at once.  Short texts are one
piece and need no shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The vocabularies' split pattern; each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 100_000
OVERLAP_CHARS = 2_000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Texts handed to Python at once; Spark's usual 10,000 take hundreds of megabytes a task.
BATCH_TEXTS = 500

Ranks = dict[bytes, int]


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> Ranks:
    """Read a rank file, a token in base64 and its id on each line.

    ``folder`` defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def encoder(ranks: Ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _shared_encoder(ranks: Ranks) -> Broadcast[tiktoken.Encoding]:
    """The encoder, sent once to each executor and built once by each Python worker instead of once a task."""
    return SparkSession.active().sparkContext.broadcast(encoder(ranks))


def encode_texts(ranks: Ranks, text: Column) -> Column:
    """Token ids of each text; null counts as empty."""
    shared = _shared_encoder(ranks)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Earlier jobs leave memory with the worker that this one does not need.
        pa.default_memory_pool().release_unused()
        codec = shared.value
        for batch in batches:
            ids = [codec.encode_to_numpy(x.as_py() or "", disallowed_special=()) for x in batch]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
            del ids
            yield pa.ListArray.from_arrays(offsets, flat.view(np.int32))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_ids(ranks: Ranks, ids: Column) -> Column:
    """The tokens' bytes, joined; these are the text's UTF-8 bytes."""
    shared = _shared_encoder(ranks)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = shared.value
        for batch in batches:
            rows = (() if x.values is None else x.values.to_numpy().tolist() for x in batch)
            yield pa.array((codec.decode_bytes(row) for row in rows), pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def boundaries(text: Column) -> Column:
    """Where the pre-tokens of each text start, and its end."""

    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pattern = regex.compile(PATTERN)
        for batch in batches:
            yield pa.array(
                ([*(m.start() for m in pattern.finditer(x.as_py())), len(x.as_py())] for x in batch),
                pa.list_(pa.int32()),
            )

    return F.arrow_udf(split, "array<int>")(text)


def stitched_pieces(texts: DataFrame, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Part each row's ``text`` at true pre-token boundaries: ``row``, ``piece`` and ``text``.

    ``texts`` has a ``row`` key, unique, and a ``text`` of more than ``chunk`` characters.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                text = text.as_py()
                for nth, start in enumerate(range(0, max(len(text) - overlap, 1), chunk)):
                    yield pa.RecordBatch.from_pydict(
                        {"row": [row.as_py()], "nth": [nth], "text": [text[start : start + chunk + overlap]]},
                        pa.schema([("row", pa.int64()), ("nth", pa.int64()), ("text", pa.string())]),
                    )

    chunks = texts.select("row", "text").mapInArrow(cut, "row long, nth long, text string").repartition("row", "nth")
    cuts = F.col("cuts")
    # The last boundary of a chunk may be its mere end, and one before a space may
    # depend on what follows; both lie past the last that is taken.
    found = chunks.withColumn("cuts", boundaries(F.col("text"))).select(
        "row", "nth", "text",
        F.filter(cuts, lambda c: (c > 0) & (c < overlap)).alias("head"),
        F.transform(
            F.filter(F.slice(cuts, 1, F.greatest(F.size(cuts) - 2, F.lit(0))), lambda c: c > chunk),
            lambda c: c - chunk,
        ).alias("tail"),
    )
    order = Window.partitionBy("row").orderBy("nth")
    meeting = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    met = found.withColumn("begin", F.when(F.col("nth") == 0, 0).otherwise(meeting)).drop("head", "tail")
    runs = met.withColumn("piece", F.count("begin").over(order)).withColumn("next", F.lead("begin").over(order))
    last = F.col("next").isNotNull() | (F.lead("nth").over(order).isNull())
    parts = runs.withColumn("last", last).select(
        "row", "piece", "nth",
        F.expr(
            f"substring(text, coalesce(begin, 0) + 1, "
            f"CASE WHEN next IS NOT NULL THEN {chunk} + next WHEN last THEN length(text) ELSE {chunk} END"
            f" - coalesce(begin, 0))"
        ).alias("text"),
    )
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("nth", "text"))), lambda x: x["text"]), "")
    return parts.groupBy("row", "piece").agg(joined.alias("text"))


def encode(docs: DataFrame, ranks: Ranks, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id`` and token ``ids`` of every row of ``docs``.

    A null or empty text has no tokens; repeated rows are encoded each; other
    columns are not read.  The session's Arrow batches are set to at most
    ``BATCH_TEXTS`` rows, so that long texts and their ids fit in memory.
    """
    settings = docs.sparkSession.conf
    if not 0 < int(settings.get(BATCH_SETTING)) <= BATCH_TEXTS:
        settings.set(BATCH_SETTING, BATCH_TEXTS)
    texts = docs.select("doc_id", "text")
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = texts.where(~long).select("doc_id", encode_texts(ranks, F.col("text")).alias("ids"))
    keyed = texts.where(long).groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    keyed = keyed.withColumn("row", F.xxhash64("doc_id", "text"))
    ids = stitched_pieces(keyed, chunk, overlap).withColumn("ids", encode_texts(ranks, F.col("text")))
    whole = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("piece", "ids"))), lambda x: x["ids"]))
    return short.unionByName(
        keyed.select("doc_id", "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
        .join(ids.groupBy("row").agg(whole.alias("ids")), "row")
        .select("doc_id", "ids")
    )


def encoding_digests(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded bytes, per row."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_ids(ranks, F.col("ids")), 256).alias("decoded_sha256"),
    )
