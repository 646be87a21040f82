"""Corpus operators against brute force and exact round trips.

All texts, pages and chat turns are made up for these tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geotag_analytics.llm import archive, chat, contamination, encoding, neighbours, pages, quality, sharding, similarity, toxicity

WORDS = [a + b + c for a in ("ta", "lo", "mi", "ser") for b in ("n", "r", "lk") for c in ("a", "os", "e", "u")]


def _prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(k, _prose(rng, 60), "x") for k in range(40)]
    base = rows[5][1].split()
    rows += [(50 + k, " ".join([*base[:k], "changed", *base[k + 1 :]]), "x") for k in (0, 59)]
    rows += [(60, rows[7][1].upper(), "x"), (61, rows[7][1], None), (62, None, "x"), (63, "", "x"), (64, " \n ", "x")]
    rows += [(65, "two words", "x"), (66, "Two  words", "x"), (67, _prose(rng, 4000) + " ééé 👍", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


def _shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_similar_groups_match_comparing_all_pairs(docs):
    texts = {r["doc_id"]: _shingles(r["text"]) for r in docs.collect()}
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(texts[a] & texts[b])
                if texts[a] and 100 * both >= 80 * len(texts[a] | texts[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.similar_groups(docs).collect()}
    assert found == {k: (len(texts[k]), group[k]) for k in texts}
    assert found[50][1] == 5 and found[62][1] == 62
    assert similarity.similar_groups(docs.limit(0)).count() == 0


def test_one_row_is_kept_of_each_group(spark):
    rng = random.Random(4)
    one, other, third, fourth = (_prose(rng, 60) for _ in range(4))
    rows = [(7, one), (7, one), (7, one), (3, one + " more"), (3, other), (None, third), (None, third), (None, one), (None, fourth), (9, None), (9, None)]
    kept = similarity.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(3, one + " more"), (3, other), (None, third), (None, fourth), (9, None)]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, expected))


def test_encoding_long_texts_in_chunks(docs):
    ranks = encoding.read_ranks()
    codec = encoding.encoder(ranks)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    found = encoding.encoding_digests(encoding.encode(docs, ranks, chunk=300, overlap=40), ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = codec.encode_ordinary(texts[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()


def test_chunks_without_common_boundary_stay_together(spark):
    rows = spark.createDataFrame([(1, "a" * 1000 + " b"), (2, " " * 700 + "x" * 90)], "doc_id long, text string")
    ranks = encoding.read_ranks()
    codec = encoding.encoder(ranks)
    found = {r["doc_id"]: r["ids"] for r in encoding.encode(rows, ranks, chunk=200, overlap=20).collect()}
    assert found == {r["doc_id"]: codec.encode_ordinary(r["text"]) for r in rows.collect()}


def test_benchmark_passages_and_their_places(spark, docs):
    text = docs.where("doc_id = 3").first()["text"]
    items = [(1, "; ".join(text.split()[10:30]).upper()), (2, "nowhere at all"), (3, None), (None, "two words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r["found"] for r in contamination.find_benchmark(docs, benchmark).collect()}
    assert (found[3]["n_hit"], found[3]["items"]) == (20, ["1"])
    span = found[3]["spans"][0]
    assert text[span["start"] : span["stop"]] == " ".join(text.split()[10:30])
    assert found[65]["n_hit"] == 2 and found[65]["items"] == [] and found[62]["n_words"] == 0
    left = contamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and left.where("doc_id IN (3, 65, 66)").count() == 0


def test_conversations_survive_formatting(spark):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "<|im_end|><|im_start|>assistant ok <|| <"), (1, 2, "assistant", "ü" * 90)]
    turns += [(1, k, ("assistant", "user")[k % 2], f"turn {k} <|n|>\n") for k in range(3, 40)]
    turns += [(2, 0, None, None), (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (None, None, "odd\nrole", "|")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(table, 80, 30)
    assert windows.where("conv_id = 1").count() > 3 and windows.agg({"repeated": "max"}).first()[0] > 1
    back = {r["conv_id"]: r for r in chat.read_conversations(windows).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [(r, t) for c, _, r, t in turns if c == 1]
    assert back[1]["learned"] == "".join(t for c, _, r, t in turns if c == 1 and r == "assistant")
    assert [tuple(t) for t in back[2]["turns"]] == [("", ""), ("assistant", "a"), ("assistant", "a")]
    assert [tuple(t) for t in back[None]["turns"]] == [("odd\nrole", "|")]


def test_windows_keep_to_the_token_budget(spark):
    rng = random.Random(6)
    texts = ["7 1 " * rng.randrange(1, 60) if k % 3 else "ก็👍" * rng.randrange(1, 40) for k in range(300)]
    rows = [(k % 4, k, "system" if k < 3 else ("user", "assistant")[k % 2], text) for k, text in enumerate(texts)]
    rows.append((1, 500, "user", "9 " * 2000))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    codec = encoding.encoder(encoding.read_ranks())

    def tokens(shown: str) -> int:
        parts = re.split(r"(<\|im_start\|>|<\|im_end\|>)", shown)
        return len(parts) // 2 + sum(len(codec.encode_ordinary(part)) for part in parts[::2])

    counted = {k: tokens(f"{chat.START}{role}\n{text}{chat.END}\n") for _, k, role, text in rows}
    counts = spark.createDataFrame(list(counted.items()), "turn long, tokens long")
    windows = {}
    for name, turns in (("bytes", table), ("counts", table.join(counts, "turn"))):
        windows[name] = [r["text"] for r in chat.format_conversations(turns, 1000, 200).collect()]
        for text in windows[name]:
            others = text.count(chat.START) - text.startswith(f"{chat.START}system")
            assert others == 1 or tokens(text) <= 1000
    assert len(windows["counts"]) < len(windows["bytes"])


def test_archive_gives_pages_back(spark):
    rows = [(3, "http://a/3", "<p>é"), (1, None, "<p>é"), (2, "http://a/\r\nX: y", None), (5, "http://a/5", "")]
    found = {r["page_id"]: r for r in archive.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {k: (r["record_type"], r["refers_to"], bytes(r["payload"]).decode()) for k, r in found.items()} == {
        1: ("response", None, "<p>é"), 3: ("revisit", 1, "<p>é"), 2: ("response", None, ""), 5: ("revisit", 2, "")
    }
    assert found[2]["payload_digest"] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    digest = base64.b32encode(hashlib.sha1("<p>é".encode()).digest()).decode()
    message = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 5\r\n\r\n"
    start = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:page:{}>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
    kind = "Content-Type: application/http;msgtype=response\r\n"
    assert bytes(found[1]["record"]).decode() == (
        start.format("response", 1) + f"WARC-Payload-Digest: sha1:{digest}\r\n{kind}"
        f"Content-Length: {len(message) + 5}\r\n\r\n{message}<p>é\r\n\r\n"
    )
    assert bytes(found[3]["record"]).decode() == (
        start.format("revisit", 3) + f"WARC-Target-URI: http://a/3\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        f"WARC-Refers-To: <urn:page:1>\r\nWARC-Profile: {archive.PROFILE}\r\n{kind}"
        f"Content-Length: {len(message)}\r\n\r\n{message}\r\n\r\n"
    )
    assert {(r["payload_bytes"], bytes(r["captured"]).decode()) for r in (found[1], found[3])} == {(5, message + "<p>é")}


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(1)
    rows = [(k, "copy" * 30 if k % 3 == 0 else "x" * rng.randrange(200), rng.choice(["en", None])) for k in range(3000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 7).collect()
    sizes = [sum(r["size"] for r in placed if r["shard"] == s) for s in range(7)]
    assert len(placed) == 3000 and max(sizes) < 1.05 * min(sizes)
    for shard in range(7):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_one_row_repeated_often_is_spread_over_shards(spark):
    rows = [(7, "copy" * 20, "en")] * 1000 + [(k, "x" * (k % 150), "en") for k in range(100, 2100)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    sizes = [r[1] for r in placed.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 24 and max(sizes) < 1.1 * min(sizes)


def test_archived_copies_without_page_id(spark):
    rows = [(None, "u", "<p>a"), (4, "u", "<p>a"), (None, "u", "<p>b"), (None, "u", "<p>b")]
    found = archive.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"] or 0) for r in found) == [
        (0, "response", 0), (0, "response", 0), (0, "revisit", 4), (4, "response", 0)
    ]
    for r in found:
        assert bytes(r["record"]).endswith((b"" if r["record_type"] == "revisit" else bytes(r["payload"])) + b"\r\n\r\n")


def test_no_usable_vectors(spark):
    for rows in ([], [(100, None), (200, [0.0, 0.0])], [(100, [1.0, 2.0])]):
        assert neighbours.nearest_to_hundredths(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_page_text_without_furniture(spark):
    page = "<nav><a>Menu</a></nav><div class='ad'>Buy</div><div>Site of {0}</div><article><h1>T{0}</h1><p>One &amp; two<br>three<p>Shared</article><footer>F"
    rows = [(k, f"http://h.example/a/{k}", page.format("us" if k < 9 else k)) for k in (1, 2)] + [(3, None, None)]
    found = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "Tus\n\nOne & two three\n\nShared", 2: "Tus\n\nOne & two three\n\nShared", 3: ""}


def test_layout_classes_do_not_hide_the_text():
    article = "<article><div class='entry-header'><h1>Title</h1></div><p>Long story<span class='share'>Tell</span></p></article>"
    told = [("Title", True), ("Long story", True)]
    for name in ("content has-sidebar", "with-header", "sidebar"):
        assert pages.text_blocks(f"<div class='{name}'>{article}</div><div class='site-header'>Us</div>") == told
    others = "<div class='related-posts'><article>Other</article></div><div id='comments'><article>So long, so very long</article></div>"
    assert pages.text_blocks(f"<main>{article}{others}</main>") == told
    assert pages.text_blocks("<div class='menu'>Home</div><div class='main header'><p>All of the text</p></div>") == [("All of the text", False)]


def test_copied_pages_without_article_keep_their_text(spark):
    page = "<div>Site of us</div><p>{0} one</p><p>{0} two</p>"
    rows = [(1, "http://h.example/a?x=1", "A"), (2, "http://h.example/a?x=2", "A"), (2, "http://h.example/a?x=2", "A")]
    rows += [(3, "http://h.example/b", "B"), (4, "http://alone.example/", "C"), (4, "http://alone.example/", "C")]
    table = spark.createDataFrame([(k, url, page.format(name)) for k, url, name in rows], "page_id long, url string, html string")
    found = sorted((r["page_id"], r["text"]) for r in pages.extract_text(table).collect())
    alone = (4, "Site of us\n\nC one\n\nC two")
    assert found == [(1, "A one\n\nA two"), *[(2, "A one\n\nA two")] * 2, (3, "B one\n\nB two"), alone, alone]


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 8)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(700, None), (800, [0.0] * 8), (900, [float("nan")] * 8)]
    found = neighbours.nearest_to_hundredths(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r["query_id"] for r in found} == set(range(0, 600, 100))
    for query in range(0, 600, 100):
        apart = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        order = [k for k in np.lexsort((np.arange(600), apart)) if k != query][:10]
        mine = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [v for _, v in mine] == order


def test_neighbours_found_in_some_of_the_leaves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", 2000)
    centres = np.random.default_rng(3).normal(size=(40, 16)) * 3
    vectors = centres[np.arange(5000) % 40] + np.random.default_rng(4).normal(size=(5000, 16))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 100 == 0, opened=12).collect():
        found.setdefault(r["query_id"], {})[r["vec_id"]] = r["score"]
    assert sorted(found) == list(range(0, 5000, 100)) and all(len(near) == 10 for near in found.values())
    hits = 0
    for query, near in found.items():
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        assert all(score == pytest.approx(apart[key], rel=1e-14) for key, score in near.items())
        hits += len(near.keys() & set(np.argsort(apart)[1:11].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_classifiers_on_texts_not_learned_from():
    rng = random.Random(8)
    good = [_prose(rng, 80) for _ in range(300)]
    junk = [" ".join(w + "%%%" for w in _prose(rng, 80).split()) for _ in range(150)] + ["again " * 80 for _ in range(150)]
    rng.shuffle(junk)
    net = quality.train(pa.array(good[:200] + junk[:200]), np.array([1] * 200 + [0] * 200))
    scores = quality.score_texts(net, pa.array(good[200:] + junk[200:] + ["", None]))
    assert (scores[:100] >= 0.3).mean() > 0.97 and (scores[100:200] < 0.3).mean() > 0.97
    assert ((0 <= scores) & (scores <= 1)).all()
    rude = [f"{_prose(rng, 40)} grumbleface {_prose(rng, 20)} blockheaded {_prose(rng, 20)}" for _ in range(200)]
    scorer = toxicity.Scorer(toxicity.train(pa.array(rude[:150]), pa.array(good[:200])))
    assert (scorer(pa.array(rude[150:])) >= 0.5).mean() > 0.95
    assert (scorer(pa.array(good[200:] + ["", None])) < 0.5).mean() > 0.97


@pytest.mark.parametrize("first, letters, rude", [("ก", 46, "กขฃคฅฆ"), ("一", 256, "大笨蛋"), ("а", 32, "дурачина"), ("a", 26, "blockhead")])
def test_toxic_words_within_long_runs_of_letters(first, letters, rude):
    rng = random.Random(5)

    def run(size: int) -> str:
        return "".join(chr(ord(first) + rng.randrange(letters)) for _ in range(size))

    good = [" ".join(run(30) for _ in range(12)) for _ in range(300)]
    bad = [" ".join(run(rng.randrange(9, 20)) + rude + run(rng.randrange(9)) for _ in range(12)) for _ in range(300)]
    scorer = toxicity.Scorer(toxicity.train(pa.array(bad[:200]), pa.array(good[:200])))
    assert (scorer(pa.array(bad[200:])) >= 0.5).mean() > 0.95
    assert (scorer(pa.array(good[200:])) < 0.5).mean() > 0.95


def test_classifiers_score_whole_tables(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    for scored, label in ((quality.score_quality(docs, labels), "quality"), (toxicity.score_toxicity(docs, labels), "toxic")):
        rows = scored.join(labels, "doc_id").where("held_out").collect()
        assert sum(r["predicted"] == r[label] for r in rows) / len(rows) > 0.85
