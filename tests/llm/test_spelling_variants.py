"""Spelling variants against a comparison of all pairs; all words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from reelmart.llm import spelling_variants
from reelmart.llm.spelling_variants import group_variants, one_edit_apart, word_counts


def edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in letters)


def expected(counts):
    out = {}
    letters = sorted(set("".join(counts)))
    near = {w: {e for e in edits(w, letters) if e in counts and e != w} for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def test_one_edit():
    rng = random.Random(1)
    words = ["".join(rng.choices("ab", k=rng.randrange(6))) for _ in range(200)]
    for a in words:
        reach = set(edits(a, "ab")) - {a}
        assert all(one_edit_apart(a, b) == (b in reach) for b in words)


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    counts = {"".join(rng.choices("abcé", k=rng.choice([5, 5, 6, 6, 7, 8, 9]))): rng.choice([3, 3, 4, 8, 20, 50, 400])
              for _ in range(1500)}
    counts |= {"same" + x: n for x, n in zip("abcdefgh", [3, 7, 15, 31, 63, 127, 255, 511])}  # a chain of forms
    counts |= {"x" * 2_000: 5, "x" * 1_999: 90}
    frame = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    for most in (2000, 20):  # whole blocks, and blocks in pieces
        monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", most)
        got = group_variants(frame).collect()
        assert len(got) == len(counts)
        assert {r.word: tuple(r)[1:] for r in got} == expected(counts)
    assert group_variants(frame.where("false")).count() == 0


def test_words_are_counted_over_all_texts(spark):
    texts = ["Lantern, LANTERN lanterN2lantern ÉTUDES", None, "", "études études études tiny tiny tiny", "études"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    assert {r.word: r.n for r in word_counts(docs).collect()} == Counter({"lantern": 4, "études": 4})
