"""Benchmark passages inside training documents.

Every passage of ``WINDOW`` consecutive words of a benchmark item (all words of
a shorter item) goes into one Aho-Corasick automaton, which finds all of them
in a single pass over each document.  Matching compares normalised words; the
hits are mapped back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
CONTAMINATED_SHARE = 20
AUTOMATON_BYTES = 8 << 20

#: Lower-case letters, digits and bytes beyond ASCII make up words; all else parts them.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")

FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,stop:int>>>"
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
])
Passages = dict[str, list[str]]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def item_passages(item: list[bytes]) -> set[str]:
    """The item's windows, each with a space around every word, as one character a byte."""
    last = max(len(item) - WINDOW, 0)
    return {(b" " + b" ".join(item[k : k + WINDOW]) + b" ").decode("latin-1") for k in range(last + 1) if item}


def benchmark_parts(benchmark: DataFrame, part_bytes: int = AUTOMATON_BYTES) -> Iterator[Passages]:
    """Passages with the ids of their items, in parts whose passages hold about ``part_bytes``.

    Items arrive at the driver one partition at a time, so that a benchmark of
    any size can be searched for, part by part.
    """
    part: Passages = {}
    size = 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        for passage in item_passages(words(item["text"])):
            if passage not in part:
                size += len(passage)
            part.setdefault(passage, []).append(item["item_id"])
        if size >= part_bytes:
            yield part
            part, size = {}, 0
    yield part


def automaton(passages: Passages) -> ahocorasick.Automaton | None:
    if not passages:
        return None
    built = ahocorasick.Automaton()
    for passage, items in passages.items():
        built.add_word(passage, (passage.count(" ") - 1, items))
    built.make_automaton()
    return built


def find_passages(finder: ahocorasick.Automaton | None, text: str | None, before: dict | None = None) -> dict:
    """Word count, hit words, items found and the hit stretches of the original text.

    ``before`` is the result of a search for other passages, which this one adds to.
    """
    own = words(text)
    result = before or {"n_words": len(own), "n_hit": 0, "items": [], "spans": []}
    if finder is None or not own:
        return result
    hits = [(end, *found) for end, found in finder.iter((b" " + b" ".join(own) + b" ").decode("latin-1"))]
    if not hits:
        return result
    places = np.array([m.span() for m in _WORD.finditer(text)])
    ends = np.cumsum([len(w) + 1 for w in own])
    change = np.zeros(len(own) + 1, np.int64)
    items = set(result["items"])
    for end, count, found in hits:
        last = int(np.searchsorted(ends, end))
        change[last - count + 1] += 1
        change[last + 1] -= 1
        items.update(x for x in found if x is not None)
    for span in result["spans"]:
        change[np.searchsorted(places[:, 0], span["start"])] += 1
        change[np.searchsorted(places[:, 0], span["stop"])] -= 1
    covered = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0))
    spans = [{"start": int(places[a, 0]), "stop": int(places[b - 1, 1])} for a, b in zip(edges[::2], edges[1::2])]
    return {"n_words": len(own), "n_hit": int(covered.sum()), "items": sorted(items), "spans": spans}


def _search(passages: Passages, *columns: Column) -> Column:
    """Search each text for ``passages``; a second column holds the result of an earlier search."""

    def scan(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        finder = automaton(passages)
        for text, *before in batches:
            earlier = before[0] if before else [None] * len(text)
            yield pa.array(
                (find_passages(finder, x.as_py(), b and b.as_py()) for x, b in zip(text, earlier)), FOUND_ARROW
            )

    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from scan((batch,) for batch in batches)

    return F.arrow_udf(scan if len(columns) > 1 else scan_texts, FOUND)(*columns)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, column: str = "found") -> DataFrame:
    """``docs`` with a struct ``column`` of word count, hit words, items and hit spans.

    Spans are character offsets into the original text, ``stop`` past the end.
    A null or empty text has no words; repeated rows are searched alike; an
    empty benchmark finds nothing.  A benchmark item without an id still marks
    words but is not listed.
    """
    parts = benchmark_parts(benchmark)
    docs = docs.withColumn(column, _search(next(parts), F.col("text")))
    for part in parts:
        docs = docs.withColumn(column, _search(part, F.col("text"), F.col(column)))
    return docs


def is_contaminated(found: Column) -> Column:
    """At least one word in ``CONTAMINATED_SHARE`` lies inside a benchmark passage."""
    return (found["n_hit"] > 0) & (CONTAMINATED_SHARE * found["n_hit"] >= found["n_words"])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, hit words, items found with a digest of their ids, and the verdict."""
    found = F.col("found")
    return find_benchmark(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = "benchmark_passages_found"
    return find_benchmark(docs, benchmark, found).where(~is_contaminated(F.col(found))).drop(found)
