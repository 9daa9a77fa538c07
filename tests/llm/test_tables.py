"""Shards, fingerprints and revisits of small made-up tables."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np

from reelmart.llm import sharding
from reelmart.llm.minhash import compare_edited
from reelmart.llm.revisits import resolve_revisits


def test_difference_keeps_every_item_and_a_small_spread():
    rng = np.random.default_rng(1)
    sums = np.zeros((500, 8), np.int64)
    sums[:, 0] = rng.integers(1, 10_000, 500)
    target, total = sharding.difference(sums)
    again = np.zeros(8, np.int64)
    np.add.at(again, target, sums)
    assert (again == total).all() and total.sum() == sums.sum()
    assert total.max() - total.min() <= 20
    assert all(sorted(row) == list(range(8)) for row in target)


def test_shards_are_even_and_keep_equal_texts(spark, monkeypatch):
    rng = random.Random(1)
    docs = [(i, "x" * rng.randrange(400), 1) for i in range(600)] + [(900, None, 2), (901, "", 2), (901, "", 2)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, shard int")
    for items in (50_000, 60):  # in one block, and in levels
        monkeypatch.setattr(sharding, "BLOCK_ITEMS", items)
        rows = sharding.shard_documents(frame).collect()
        assert len(rows) == len(docs)
        texts = {i: t or "" for i, t, _ in docs}
        home, bytes_of = {}, [0] * 8
        for r in rows:
            assert home.setdefault(texts[r.doc_id], r.shard) == r.shard
            assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id].encode()))
            bytes_of[r.shard] += r.size
        assert max(bytes_of) - min(bytes_of) < 400
        for shard in range(8):
            slots = sorted(r.slot for r in rows if r.shard == shard)
            assert slots == list(range(len(slots)))
    assert sharding.shard_documents(frame.where("false")).count() == 0


def test_fingerprints_follow_similarity(spark):
    rng = random.Random(2)
    docs = [(i * 700, " ".join(f"w{rng.randrange(10**6)}" for _ in range(n)))
            for i, n in enumerate([400, 300, 800, 60, 7, 3, 500])]
    docs += [(9000, None), (9001, ""), (9002, docs[0][1]), (9003, "é" * 9)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, packed string")
    got = {r.doc_id: r for r in compare_edited(frame).collect()}
    order = sorted(docs, key=lambda d: -d[0])

    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, got[i].near_edited), (after, got[i].near_next)):
            a, b = shingles(text), shingles(other)
            exact = len(a & b) / len(a | b) if a | b else 1.0
            assert abs(near - exact) < 0.15, (i, near, exact)
    assert got[9002].fingerprint == got[0].fingerprint
    assert compare_edited(frame.where("false")).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    day = 86_400
    page = {"Content-Type": "text/html", "X-Age": "1"}
    rows = [
        (1, "http://www.Site.test/a/", 10, 200, '"v1"', None, page, "one"),
        (2, "https://site.test/a#top", 5 * day, 200, '"v2"', None, page, "two"),
        (3, "https://site.test/a", 5 * day, 304, 'W/"v1"', None, {"x-age": "2", "content-type": "none"}, None),
        (4, "https://site.test/a?utm_source=x", 9 * day, 304, '"v2"', None, None, None),
        (5, "https://site.test/a", 9 * day, 304, '"v1"', None, None, None),
        (6, "https://site.test/A", 9 * day, 304, None, None, None, None),
        (7, None, 9 * day, 304, None, None, None, None),
        (8, "https://site.test/a", None, 304, None, None, None, None)]
    frame = spark.createDataFrame(rows, "record_id long, url string, fetched_at long, status int, etag string, "
                                        "last_modified string, headers map<string,string>, body string")
    got = {r.record_id: r for r in resolve_revisits(frame).collect()}
    assert {i: (r.outcome, r.response_id, r.body) for i, r in got.items()} == {
        3: ("resolved", 1, "one"), 4: ("resolved", 2, "two"), 5: ("changed", 2, None), 6: ("missing", None, None),
        7: ("missing", None, None), 8: ("missing", None, None)}
    assert got[3].headers == {"content-type": "text/html", "x-age": "2"}
    assert resolve_revisits(frame.where("false")).count() == 0
