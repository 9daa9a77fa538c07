"""The Jaccard join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from reelmart.llm import jaccard_join
from reelmart.llm.jaccard_join import Likeness, jaccard_components, keep_one_per_group, search_block, signatures


def brute_force(docs, like):
    def shingles(text):
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        n = like.words
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and sets[y] and \
                    like.low * len(sets[x] & sets[y]) >= like.high * len(sets[x] | sets[y]):
                a, b = sorted((find(x), find(y)))
                root[b] = a
    return {(i, len(sets[i]), find(i)) for i in ids}


def made_up_texts(seed):
    """Random word sequences with edited copies, made up for the test."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    line = " ".join(rng.choices(vocabulary, k=12))
    docs = [None, "", " \n\t", "one", "One", "one two", "ONE two", "Été one two", "x " * 500]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([5, 11, 12, 14, 40, 90, 300]))
        docs.append(" ".join(words))
        for _ in range(rng.randrange(5)):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append(" ".join(copy[rng.randrange(2):]) + rng.choice(["", " " + line]))
    return list(enumerate(docs))


@pytest.mark.parametrize("like", [Likeness(3, 90, 100), Likeness(5, 80, 100)])
def test_equals_brute_force(spark, like):
    docs = made_up_texts(like.words)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = {tuple(r) for r in jaccard_components(frame, like).collect()}
    expected = brute_force(docs, like)
    assert len({c for _, _, c in expected}) < len(docs) - 20
    assert got == expected


def test_large_blocks_are_searched_in_pieces(spark, monkeypatch):
    monkeypatch.setattr("reelmart.llm.jaccard_join.BLOCK_DOCUMENTS", 3)
    docs = made_up_texts(1)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    like = Likeness(3, 90, 100)
    assert {tuple(r) for r in jaccard_components(frame, like).collect()} == brute_force(docs, like)


def test_texts_that_only_chain_are_searched_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr("reelmart.llm.jaccard_join.BLOCK_DOCUMENTS", 8)
    written = {}
    monkeypatch.setattr(jaccard_join, "stored", lambda df, label, store=jaccard_join.stored: written.setdefault(label, store(df, label)))
    # Each text has half of its words in common with the next one, which is too little for a link.
    docs = [(i, " ".join(f"w{n}" for n in range(100 * i, 100 * i + 200))) for i in range(40)]
    got = jaccard_components(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in got) and len(got) == 40
    rows = written["blocks"].groupBy("block").count().collect()
    assert len(rows) > 10 and sum(r["count"] for r in rows) <= 4 * len(docs)


@pytest.mark.parametrize("most", [3, 4000])
def test_counts_every_link(spark, monkeypatch, most):
    monkeypatch.setattr("reelmart.llm.jaccard_join.BLOCK_DOCUMENTS", most)
    like, docs = Likeness(3, 90, 100), made_up_texts(2)
    words = [f"v{i}" for i in range(100)]
    docs += [(1000 + i, " ".join(words[i // 2:])) for i in range(40)]
    got = {r.doc_id: r.n_links for r in jaccard_components(
        spark.createDataFrame(docs, "doc_id long, text string"), like, count_links=True).collect()}
    expected = {i: 0 for i, _ in docs}
    for k, a in enumerate(docs):
        for b in docs[:k]:
            if len({c for _, _, c in brute_force([a, b], like)}) == 1:
                expected[a[0]] += 1
                expected[b[0]] += 1
    assert max(expected.values()) > 10 and got == expected


def test_keeps_one_of_each_group_and_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    frame = spark.createDataFrame(
        [(1, text, 5), (1, text, 5), (2, text, 6), (None, text, 7), (3, None, 8)],
        "doc_id long, text string, component_id long")
    assert sorted(r.component_id for r in keep_one_per_group(frame).collect()) == [5, 5, 7, 8]
    assert keep_one_per_group(frame.where("false")).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_search_finds_every_link_among_copies_near_the_limit(seed):
    rng = np.random.default_rng(seed)
    like, base = Likeness(5, 80, 100), np.arange(100)
    sets = []
    for i in range(150):
        own = rng.integers(0, 24)
        sets.append(np.sort(np.append(rng.permutation(base)[own:], 1000 * (i + 1) + np.arange(own))).astype(np.uint64))
    root = list(range(len(sets)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in search_block(list(range(len(sets))), sets, like):
        assert find(a) != find(b)
        root[find(a)] = find(b)
    for a in range(len(sets)):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if common >= like.needed(len(sets[a]), len(sets[b])):
                assert find(a) == find(b)
    assert 1 < len({find(i) for i in range(len(sets))}) < len(sets)


def test_unrelated_short_texts_share_no_signature():
    rng = np.random.default_rng(3)
    like, seen = Likeness(5, 80, 100), set()
    for size in [*range(1, 20)] * 200:
        keys = set(signatures(np.unique(rng.integers(0, 1 << 64, size, np.uint64)), like).tolist())
        assert not keys & seen
        seen |= keys


@pytest.mark.parametrize("like", [Likeness(3, 90, 100), Likeness(5, 80, 100)])
def test_linked_short_sets_share_a_signature(like):
    rng = np.random.default_rng(4)
    for _ in range(20_000):
        shared = rng.integers(0, 1 << 64, rng.integers(4, 30), np.uint64)
        a, b = (np.unique(np.append(shared, rng.integers(0, 1 << 64, rng.integers(0, 4), np.uint64))) for _ in "ab")
        either = len(a) + len(b) - len(shared)
        if either > len(shared) and like.low * len(shared) >= like.high * either:
            assert set(signatures(a, like).tolist()) & set(signatures(b, like).tolist())
