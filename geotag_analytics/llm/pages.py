"""The main text of web pages, by comparing each page with its nearest neighbour.

Pages of a site share their template.  Pages are sorted by host and URL path
and paired with the neighbour whose path is most alike; their text blocks are
aligned by longest common subsequence, and what both have is deleted as part of
the template.

Comparison alone cannot tell everything: an article may be published twice, and
menus or adverts can differ on every page.  So blocks inside an ``article`` or
``main`` element are never deleted for being shared, and elements that by their
name or class hold menus, adverts, notices, forms or comments never count as text.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKIPPED = frozenset(
    "head title script style noscript template nav header footer aside form button select textarea iframe svg menu dialog".split()
)
BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 div section article main ul ol li dl dt dd table tr td th pre blockquote figure figcaption "
    "hr body address details summary".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_PART = (
    r"(ads?|advert\w*|banner|sponsor\w*|promo\w*|cookie\w*|consent|notice|popup|modal|newsletter|subscribe|"
    r"nav\w*|menu|breadcrumbs?|sidebar|share|sharing|social|related|recommended|comments?|replies|disqus|footer|header)"
)
_PLACE = r"(site|main|top|bottom|left|right|box|bar|list|links?|buttons?|posts?|items?|area|section|slot|unit|widget|wrapper|container|\d+)"
#: Whole class names and ids of furniture, such as ``menu``, ``site-header`` or ``cookie_notice``, but not ``has-sidebar``.
FURNITURE = re.compile(rf"({_PLACE}[_-]+)*{_PART}([_-]+({_PART}|{_PLACE}))*", re.I)
#: Roles that mark a part of the page other than its text.
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())


class _Blocks(HTMLParser):
    """Collects the text blocks of a page, each with the article it lies in and the elements named like furniture around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        #: Tag, whether skipped, number of the article and numbers of the elements named like furniture.
        self.open: list[tuple[str, bool, int, tuple[int, ...]]] = []
        self.text: list[tuple[str, tuple[int, ...]]] = []
        self.blocks: list[tuple[list[tuple[str, tuple[int, ...]]], int]] = []
        #: For each outermost article or main element, the elements named like furniture around it.
        self.articles: list[tuple[int, ...]] = []
        self.named = 0

    def _end_block(self) -> None:
        if self.text:
            self.blocks.append((self.text, self._state()[1]))
            self.text = []

    def _state(self) -> tuple[bool, int, tuple[int, ...]]:
        return self.open[-1][1:] if self.open else (False, 0, ())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        skipped, article, around = self._state()
        if tag in VOID:
            if not skipped:
                self._end_block() if tag == "hr" else self.text.append((" ", around))
            return
        if tag in BLOCKS or tag in SKIPPED:
            self._end_block()
            if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
                self.open.pop()
                skipped, article, around = self._state()
        named = dict(attrs)
        skipped = skipped or tag in SKIPPED or named.get("role") in ROLES or "hidden" in named
        if tag in ("article", "main"):
            if not article and not skipped:
                self.articles.append(around)
                article = len(self.articles)
        elif tag not in ("body", "html"):
            names = f"{named.get('class') or ''} {named.get('id') or ''}".split()
            if any(FURNITURE.fullmatch(name) for name in names):
                self.named += 1
                around = (*around, self.named)
        self.open.append((tag, skipped, article, around))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in SKIPPED:
            self._end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        skipped, _, around = self._state()
        if not skipped:
            self.text.append((data, around))

    def close(self) -> None:
        super().close()
        self._end_block()

    def wrappers(self) -> set[int]:
        """Elements named like furniture that hold the page's longest article or, without any article, most of its text."""
        articles, elements = Counter(), Counter()
        for pieces, article in self.blocks:
            for text, around in pieces:
                size = len(text.strip())
                articles[article] += size
                elements.update(dict.fromkeys(around, size))
        if self.articles:
            return set(self.articles[max(range(len(self.articles)), key=lambda k: articles[k + 1])])
        return {k for k, size in elements.items() if 2 * size > articles.total()}


def text_blocks(html: str | None) -> list[tuple[str, bool]]:
    """Text blocks in page order, each with whether it lies inside an article or main element."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    wrappers = parser.wrappers() if parser.named else set()
    found = []
    for pieces, article in parser.blocks:
        block = " ".join("".join(text for text, around in pieces if wrappers.issuperset(around)).split())
        if block:
            found.append((block, article > 0))
    return found


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Positions of ``own`` on a longest common subsequence with ``other``."""
    common = set(own) & set(other)
    left = [k for k, line in enumerate(own) if line in common]
    right = [line for line in other if line in common]
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for a in range(len(left) - 1, -1, -1):
        for b in range(len(right) - 1, -1, -1):
            lengths[a][b] = (
                lengths[a + 1][b + 1] + 1 if own[left[a]] == right[b] else max(lengths[a + 1][b], lengths[a][b + 1])
            )
    shared, a, b = set(), 0, 0
    while a < len(left) and b < len(right):
        if own[left[a]] == right[b]:
            shared.add(left[a])
            a, b = a + 1, b + 1
        elif lengths[a + 1][b] >= lengths[a][b + 1]:
            a += 1
        else:
            b += 1
    return shared


def main_text(blocks: list[tuple[str, bool]], neighbour: list[tuple[str, bool]] | None) -> str:
    """The page's blocks, without those outside an article that its neighbour shares."""
    loose = [k for k, (_, inside) in enumerate(blocks) if not inside]
    shared = shared_lines([blocks[k][0] for k in loose], [text for text, inside in neighbour or () if not inside])
    dropped = {loose[k] for k in shared}
    return "\n\n".join(text for k, (text, _) in enumerate(blocks) if k not in dropped)


def likeness(one: str, other: str) -> int:
    """Characters that two URL paths have in common from the start."""
    return next((k for k, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


BLOCK = pa.struct([("text", pa.string()), ("inside", pa.bool_())])
PARSED = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("host", pa.string()), ("path", pa.string()),
    ("digest", pa.binary()), ("text", pa.string()), ("blocks", pa.list_(BLOCK)),
])
COMPARED = pa.schema([("host", pa.string()), ("digest", pa.binary()), ("main", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of pages that have it all in an article, the blocks of others."""
    for batch in batches:
        rows = []
        for columns in zip(*(batch[name] for name in ("page_id", "url", "host", "path", "html"))):
            *place, html = (value.as_py() for value in columns)
            blocks = text_blocks(html)
            loose = not all(inside for _, inside in blocks)
            digest = hashlib.blake2b(repr(blocks).encode("utf-8", "surrogatepass"), digest_size=16).digest()
            rows.append((
                *place, digest, None if loose else main_text(blocks, None),
                [{"text": text, "inside": inside} for text, inside in blocks] if loose else None,
            ))
        yield _batch(rows, PARSED)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main text of different pages sorted by host and path, each compared with the more alike of its two neighbours."""
    before = page = None
    for batch in batches:
        rows = []
        for columns in zip(*(batch[name] for name in ("host", "digest", "path", "copies", "blocks"))):
            *place, blocks = (value.as_py() for value in columns)
            after = (*place, [(block["text"], block["inside"]) for block in blocks])
            if page:
                rows.append(_finished(before, page, after))
            before, page = page, after
        yield _batch(rows, COMPARED)
    if page:
        yield _batch([_finished(before, page, None)], COMPARED)


def _loose(blocks: list[tuple[str, bool]]) -> list[str]:
    return [text for text, inside in blocks if not inside]


def _finished(before: tuple | None, page: tuple, after: tuple | None) -> tuple:
    host, digest, path, copies, blocks = page
    near = [other for other in (before, after) if other and other[0] == host]
    if len(_loose(blocks)) == len(blocks):
        # All text of this page is loose: a page with the same cannot tell what is template.
        near = [other for other in near if _loose(other[4]) != _loose(blocks)]
    elif not near and copies > 1:
        near = [page]
    neighbour = max(near, key=lambda other: likeness(other[2], path), default=None)
    return host, digest, main_text(blocks, neighbour and neighbour[4])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page.

    Copies within a host are compared with other pages as one, so that they do
    not delete each other's text.  Pages are sorted over all tasks by host and
    path, so a host with most of the pages is spread like any other.  A null
    html gives an empty text, pages without a URL are compared with each other;
    repeated rows are all kept, and other columns are not read.
    """
    url = F.coalesce("url", F.lit(""))
    located = pages.select(
        "page_id",
        "url",
        "html",
        F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:(?:[A-Za-z][\w+.-]*:)?//[^/?#]*)?([^?#]*)", 1).alias("path"),
    )
    parsed = located.mapInArrow(
        _parse,
        "page_id long, url string, host string, path string, digest binary, text string, "
        "blocks array<struct<text:string,inside:boolean>>",
    )
    different = (
        parsed.where("blocks IS NOT NULL")
        .groupBy("host", "digest")
        .agg(F.min("path").alias("path"), F.count("*").alias("copies"), F.first("blocks").alias("blocks"))
    )
    ordered = different.repartitionByRange("host", "path", "digest").sortWithinPartitions("host", "path", "digest")
    compared = ordered.mapInArrow(_compare, "host string, digest binary, main string")
    text = parsed.drop("blocks").join(compared, ["host", "digest"], "left").select(
        "page_id", "url", F.coalesce("main", "text").alias("text")
    )
    return text.withColumn("n_chars", F.length("text").cast("long"))
