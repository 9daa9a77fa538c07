"""Removal of repeated strings against a brute-force count of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from reelmart.llm.suffix_dedup import cut_repeats, suffix_order
from reelmart.llm.textbytes import prefix_hashes


def brute_force(docs, length):
    texts = [(i, (t or "").encode()) for i, t in docs]
    counts = Counter(t[s:s + length] for _, t in texts for s in range(len(t) - length + 1))
    out = set()
    for i, t in texts:
        gone = bytearray(len(t) + 1)
        for s in range(len(t) - length + 1):
            if counts[t[s:s + length]] > 1:
                gone[s:s + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(t)))
        out.add((i, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    pool = ["".join(rng.choices("abcdé fg", k=rng.choice([40, 150, 199, 230, 500]))) for _ in range(12)]
    docs = [None, "", "é", "a" * 700, "ab" * 300, "x" * 199, pool[3], pool[3]]
    for _ in range(50):
        docs.append("".join(rng.choice([
            rng.choice(pool), "".join(rng.choices("abcd efg", k=rng.randrange(120))),
            rng.choice(pool)[rng.randrange(30):]]) for _ in range(rng.randrange(1, 7))))
    docs = list(enumerate(docs))
    frame = spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, anchor long")
    assert {tuple(r) for r in cut_repeats(frame).collect()} == brute_force(docs, 200)


def test_suffix_order_sorts_each_group():
    rng = np.random.default_rng(3)
    data = rng.choice(np.frombuffer(b"ab", np.uint8), 3000)
    starts = rng.integers(0, 2900, 500)
    groups = np.sort(rng.integers(0, 20, 500))
    order = suffix_order(data, prefix_hashes(data), starts, starts + 60, groups)
    keys = [(groups[i], bytes(data[starts[i]:starts[i] + 60])) for i in order]
    assert keys == sorted(keys)


def test_empty_table_and_missing_ids(spark):
    frame = spark.createDataFrame([(None, "a" * 300), (1, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in cut_repeats(frame).collect()) == [0, 0]
    assert cut_repeats(frame.where("false")).count() == 0
