"""Stretches of a text that repeat a few words over and over, found by catching squares.

A square is a piece of text followed at once by the same piece.  For every
power of two L, catchers are set on blocks of L words, one at every L / 2
words.  Each later word completes a suffix of L words, which is compared
with the block of the catcher whose range of distances it has reached.  An
equal suffix at distance q is a square of period q.  Squares of one period
that follow each other merge into a run, which is then extended word by
word to its full length.  The words of a whole batch of texts advance
together, as array operations, so no step of Python is taken per word.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.textbytes import SPACED_WORDS, mix, prefix_hashes, slices, span_hashes, utf8, word_spans

LEAST_WORDS = 6
LEAST_REPEATS = 4
_RUNS = "runs array<struct<start:long,length:long,period:long>>"


def _catches(suffixes: np.ndarray, ends: np.ndarray, size: int, low: int, stride: int):
    """Blocks that occur again ``low + 1`` to ``low + stride`` words later, and their least distance.

    ``suffixes[i]`` names the ``size`` words from i on; ``ends[i]`` is where the text of word i ends.
    """
    blocks = max(0, (len(suffixes) - low - 1) // stride)
    later = suffixes[low + 1:low + 1 + blocks * stride].reshape(blocks, stride)
    same = later == suffixes[:blocks * stride:stride, None]
    found = np.flatnonzero(same.any(axis=1))
    begin, period = found * stride, same[found].argmax(axis=1) + low + 1
    inside = begin + period + size <= ends[begin]
    return begin[inside], period[inside]


def _full_runs(words, firsts, ends, begin, period, size, stride):
    """Merge neighbouring catches of one period and extend them: start and end of each run, and its period."""
    new = np.ones(len(begin), bool)
    new[1:] = (np.diff(begin) != stride) | (np.diff(period) != 0) | (firsts[begin[1:]] != firsts[begin[:-1]])
    head = np.flatnonzero(new)
    anchor, q = begin[head], period[head]
    last = begin[np.append(head[1:], len(begin)) - 1]
    low = np.maximum(firsts[anchor], anchor - stride)
    high = np.minimum(ends[anchor], last + size + q + stride) - q
    sizes = high - low
    stops = np.cumsum(sizes)
    place = np.arange(stops[-1]) + np.repeat(low - stops + sizes, sizes)
    differ = np.append(np.flatnonzero(words[place] != words[place + np.repeat(q, sizes)]), stops[-1])
    at = stops - sizes + anchor - low
    k = np.searchsorted(differ, at)
    before = np.where(k > 0, differ[k - 1], -1)
    start = np.maximum(low, low + before + 1 - (stops - sizes))
    end = np.minimum(high, low + differ[k] - (stops - sizes)) + q
    return start, end, q


def find_runs(words: np.ndarray, counts: np.ndarray, least_words: int = LEAST_WORDS,
              least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """All runs of texts given as word codes end to end, ``counts`` words each.

    A run has the smallest possible period, at least ``least_words`` words
    and ``least_repeats`` (four or more) periods, and no neighbouring word
    continues it.  Returns rows of text number, start, length and period,
    ordered by text, start and period.
    """
    if least_repeats < 4:
        raise ValueError("catchers see every run only from four repeats on")
    offsets = np.cumsum(counts) - counts
    text = np.arange(len(counts))
    suffixes, size, low, stride = words, 1, 0, 1
    found = []
    while True:
        long = counts >= max(least_words, least_repeats * (low + 1))
        if not long.all():  # texts that are too short for the periods to come leave
            stay = np.repeat(long, counts)
            words, suffixes = words[stay], suffixes[stay]
            text, counts, offsets = text[long], counts[long], offsets[long]
        if not len(counts):
            break
        ends = np.cumsum(counts)
        firsts, ends = np.repeat(ends - counts, counts), np.repeat(ends, counts)
        if size < 2 * stride or size == 1:
            ahead = np.zeros_like(suffixes)
            ahead[:len(words) - size] = suffixes[size:]
            suffixes, size = mix(suffixes + mix(ahead, size)), size * 2
        begin, period = _catches(suffixes, ends, size, low, stride)
        if len(begin):
            start, end, q = _full_runs(words, firsts, ends, begin, period, size, stride)
            owner = np.searchsorted(np.cumsum(counts), start, side="right")
            good = end - start >= np.maximum(least_words, least_repeats * q)
            found.append(np.stack([text[owner], start - firsts[start], end - start, q], axis=1)[good])
        low, stride = (1, 1) if low == 0 else (2 * low, 2 * low)
    runs = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    # A text of period q also has the periods 2q, 3q, ...: of equal stretches the least period stays.
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :3], axis=0) != 0).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _run_rows(least_words: int, least_repeats: int):
    def run(batches):
        for batch in slices(batches):
            column = batch.column("text")
            data, offsets = utf8(column)
            starts, ends, rows = word_spans(data, offsets, SPACED_WORDS)
            counts = np.bincount(rows, minlength=len(column))
            runs = find_runs(mix(span_hashes(prefix_hashes(data), starts, ends)), counts, least_words, least_repeats)
            cuts = np.searchsorted(runs[:, 0], np.arange(len(column) + 1))
            whole, collapsed = data.tobytes(), []
            for i, (low, high) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                words = whole[offsets[i]:offsets[i + 1]].split()
                if high > low:
                    kept = np.ones(len(words), bool)
                    for _, start, length, period in runs[low:high].tolist():
                        kept[start + period:start + length] = False
                    words = compress(words, kept.tolist())
                collapsed.append(b" ".join(words))
            spans = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)],
                                               names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), spans),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])
    return run


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Find what every text repeats at once, and keep it once only.

    Returns ``doc_id, runs, collapsed`` for every row.  Words are what ASCII
    white space separates, numbered from 0.  ``runs`` lists ``start, length,
    period`` of each run of at least ``least_words`` words and
    ``least_repeats`` periods, by start and period.  ``collapsed`` has the
    words joined by one space, without those of a run after its first period.
    NULL, empty and blank texts have no runs and collapse to ''.  Repeated
    rows are treated alike, other columns are ignored.  A batch holds about a
    megabyte of text, or a single longer one.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _run_rows(least_words, least_repeats), f"doc_id long, {_RUNS}, collapsed string")


def run_figures(collapsed: DataFrame) -> DataFrame:
    """Per row of :func:`collapse_runs` the number of runs, the longest one, and digests of runs and text.

    Of equally long runs the first counts, then the one of least period.
    """
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as size, r.start as start, r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.size")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-longest.size * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
