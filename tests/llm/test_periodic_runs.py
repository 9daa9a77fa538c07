"""Runs against a search of every period; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from reelmart.llm.periodic_runs import collapse_runs, find_runs, run_figures


def every_run(words):
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        for i in range(n - period + 1):
            if i == n - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng):
    words = []
    while len(words) < rng.choice([5, 40, 300]):
        part = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 6, 7, 12, 17, 33]))]
        words += part * rng.choice([1, 1, 3, 4, 5, 9]) + part[:rng.randrange(len(part) + 1)]
    return words


def test_runs_of_many_texts_equal_a_search_of_every_period():
    rng = random.Random(3)
    texts = [repetitive(rng) for _ in range(400)] + [[], ["a"], ["a"] * 6, ["a"] * 5, ["a", "b"] * 500]
    codes = np.array([ord(w) * 10**15 for t in texts for w in t], np.uint64)
    runs = find_runs(codes, np.array([len(t) for t in texts]))
    for i, text in enumerate(texts):
        assert [tuple(r) for r in runs[runs[:, 0] == i][:, 1:].tolist()] == every_run(text), " ".join(text)
    assert len(find_runs(codes[:0], np.zeros(0, np.int64))) == 0


def test_collapsed_text_keeps_each_first_period(spark):
    rows = [(1, "so  it goes\tit goes it goes it goes on", "x"), (2, None, "x"), (3, "", "x"), (4, " \n ", "x"),
            (5, "no\u00a0no " * 6 + "yes", "x"), (5, "no\u00a0no " * 6 + "yes", "x"), (6, "one two one two one two", "x"),
            (7, "word " * 300_000, "x"), (None, "é é é é é é", "x")]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(got) == len(rows)
    of = {r.doc_id: (r.collapsed, [tuple(x) for x in r.runs]) for r in got}
    assert of == {1: ("so it goes on", [(1, 8, 2)]), 2: ("", []), 3: ("", []), 4: ("", []),
                  5: ("no\u00a0no yes", [(0, 6, 1)]), 6: ("one two one two one two", []),
                  7: ("word", [(0, 300_000, 1)]), None: ("é", [(0, 6, 1)])}


def test_figures_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c b d d d d d d d d d"), (2, None)],
                                 "doc_id long, text string")
    one, none = sorted(run_figures(collapse_runs(docs)).collect())
    assert one[:6] == (1, 3, 6, 9, 2, 4500)
    assert none[:6] == (2, 0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 != one.runs_sha256
    assert run_figures(collapse_runs(docs.where("false"))).count() == 0
