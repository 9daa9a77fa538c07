"""Benchmark overlaps against a comparison of all alignments; all texts are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa

from reelmart.llm.decontamination import LEAST_EQUAL, LEAST_WORDS, BenchmarkIndex, benchmark_overlaps, drop_contaminated


def overlapping(doc: list[str], item: list[str]) -> bool:
    """Whether any alignment has enough equal words side by side."""
    need = min(LEAST_WORDS, len(item))
    for shift in range(-len(item), len(doc)):
        equal = [0 <= i + shift < len(doc) and doc[i + shift] == w for i, w in enumerate(item)]
        for i in range(len(item) - need + 1):
            if 0 <= i + shift and i + shift + need <= len(doc) and sum(equal[i:i + need]) >= LEAST_EQUAL * need:
                return True
    return False


def test_copies_with_a_substitution_are_found_and_nothing_else(spark):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(300)]
    items = [rng.choices(words, k=k) for k in (8, 9, 14, 25, 60, 200)]
    docs = []
    for n in range(90):
        doc = rng.choices(words, k=rng.randrange(60))
        if n % 3:
            item = list(rng.choice(items))
            if n % 3 == 2 and len(item) > 13:
                item[rng.randrange(len(item))] = "other"
            start = rng.randrange(max(1, len(item) - 20))
            doc[rng.randrange(len(doc) + 1):0] = item[start:start + rng.randrange(14, 70)]
        docs.append(doc)
    texts = [(i, ", ".join(d).upper(), i) for i, d in enumerate(docs)] + [(900, None, 0), (901, "", 0), (3, ", ".join(docs[3]), 0)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (70, None), (None, "a")], "item_id long, text string")
    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if overlapping(doc, item)}
    got = benchmark_overlaps(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(expected) > 40
    whole = {i: t for i, t, _ in texts[:90]}
    for r in got:
        span = whole[r.doc_id].lower()[r.start:r.stop].split(", ")
        assert len(span) >= min(LEAST_WORDS, len(items[r.item_id])) and all(w in words or w == "other" for w in span)
    clean = drop_contaminated(frame, benchmark)
    assert clean.columns == frame.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, _, _ in texts if i not in {d for d, _ in expected})
    assert benchmark_overlaps(frame, benchmark.limit(0)).count() == 0 == benchmark_overlaps(frame.limit(0), benchmark).count()


def test_repetitive_texts_need_little_memory():
    index = BenchmarkIndex.build([5], ["ha " * 200])
    tracemalloc.start()
    found = index.overlaps(pa.array(["ha " * 20_000, "ho " * 100]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(row, item, share) for row, item, _, _, share in found] == [(0, 0, 1.0)]
    assert peak < 60 << 20
