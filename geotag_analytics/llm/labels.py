"""Labelled rows for the text classifiers: who may be learned from, and a bounded sample."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
PIECE_CHARS = 2_000
PIECES = 16


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no classifier learns from."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pa.Table:
    """Up to ``per_class`` documents of label 0 and as many of label 1, as ``text`` and ``label``.

    Rows are chosen by a hash of their id, so that a rerun learns from the same
    ones; held-out documents and null labels are left out.  Of a text over
    ``PIECES * PIECE_CHARS`` characters, that many evenly spread pieces are
    taken, which bounds what reaches the driver.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    chosen = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for value in (0, 1)
    ]
    size = F.length("text")
    step = (size - PIECE_CHARS) / (PIECES - 1)
    spread = F.array_join(
        F.transform(
            F.sequence(F.lit(0), F.lit(PIECES - 1)),
            lambda i: F.substring(F.col("text"), (i * step).cast("int") + 1, F.lit(PIECE_CHARS)),
        ),
        " ",
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .select(
            "doc_id",
            F.when(size > PIECES * PIECE_CHARS, spread).otherwise(F.coalesce("text", F.lit(""))).alias("text"),
            "label",
        )
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .select("text", "label")
        .toArrow()
    )
