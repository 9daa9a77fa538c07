"""Documents that repeat benchmark texts, found by spaced seeds.

A seed is a mask over neighbouring words, some of which are ignored, so a
copy with substituted words still shares seeds with the original.  Where a
seed of a document equals one of a benchmark text, the words along that
alignment are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.textbytes import (LOWER_ASCII, mix, prefix_hashes, slices, span_hashes, utf8, word_spans)

MASKS = ("11011011", "1110100111", "110010100011")
# Words that must lie side by side, and the share of them that must be equal.
LEAST_WORDS = 13
LEAST_EQUAL = 0.8
# Bytes of benchmark text that every task holds at once; a larger benchmark is searched in blocks.
BLOCK_BYTES = 16 << 20
# Seed hits that are looked at together.
_HITS = 1 << 18
_WORD = np.zeros(256, bool)
_WORD[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")] = True
_WORD[128:] = True


def word_hashes(column: pa.Array):
    """Hash, byte span and row of every word; case (also of Latin letters with accents) and signs are ignored."""
    data, offsets = utf8(column)
    lower = LOWER_ASCII[data]
    accented = np.flatnonzero((lower[:-1] == 0xC3) & (lower[1:] >= 0x80) & (lower[1:] <= 0x9E) & (lower[1:] != 0x97)) + 1
    lower[accented] += 0x20
    starts, ends, rows = word_spans(lower, offsets, _WORD)
    return span_hashes(prefix_hashes(lower), starts, ends), starts, ends, rows, data, offsets


def seeds(words: np.ndarray, rows: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """The mask's hash at every word where it fits into the row, and those places."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, int(mask, 2), np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total = (total ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
            total ^= total >> np.uint64(29)
    at = np.flatnonzero(rows[:n] == rows[len(mask) - 1:])
    return total[at], at


@dataclass
class BenchmarkIndex:
    """Seeds and words of a block of benchmark texts."""

    items: list[int]
    words: np.ndarray
    stops: np.ndarray
    seeds: np.ndarray
    places: np.ndarray

    @classmethod
    def build(cls, items: list[int], texts: list[str]) -> BenchmarkIndex:
        words, _, _, rows, _, _ = word_hashes(pa.array(texts, pa.string()))
        found = [seeds(words, rows, m) for m in MASKS]
        hashes, places = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        order = np.argsort(hashes, kind="stable")
        return cls(items, words, np.searchsorted(rows, np.arange(len(items) + 1)), hashes[order], places[order])

    def __post_init__(self):
        self.present = np.zeros(1 << 20, bool)
        self.present[(self.seeds >> np.uint64(44)).astype(np.int64)] = True

    def overlaps(self, column: pa.Array) -> list[tuple[int, int, int, int, float]]:
        """Row, item number, first and last code point, and share of equal words of every overlap."""
        words, starts, ends, rows, data, _ = word_hashes(column)
        row_stops = np.searchsorted(rows, np.arange(len(column) + 1))
        pairs = set()
        for mask in MASKS:
            found, at = seeds(words, rows, mask)
            maybe = np.flatnonzero(self.present[(found >> np.uint64(44)).astype(np.int64)])
            low = np.searchsorted(self.seeds, found[maybe])
            count = np.searchsorted(self.seeds, found[maybe], side="right") - low
            # Repetitive texts hit many places each; hits are expanded some at a time.
            part = np.cumsum(count) // _HITS
            for hits in np.split(np.arange(len(maybe)), np.flatnonzero(np.diff(part)) + 1):
                begin, size = low[hits], count[hits]
                where = np.repeat(at[maybe[hits]], size)
                place = self.places[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]
                item = np.searchsorted(self.stops, place, side="right") - 1
                alignment = np.unique(((where - place + len(self.words)) * len(self.items) + item) * len(column) + rows[where])
                alignment, row = np.divmod(alignment, len(column))
                shift, item = np.divmod(alignment, len(self.items))
                pairs.update(zip(row.tolist(), item.tolist(), (shift - len(self.words)).tolist()))
        best: dict[tuple[int, int], tuple] = {}
        for row, item, shift in pairs:
            low = max(self.stops[item], row_stops[row] - shift)
            high = min(self.stops[item + 1], row_stops[row + 1] - shift)
            need = min(LEAST_WORDS, self.stops[item + 1] - self.stops[item])
            if high - low < need:
                continue
            equal = np.concatenate([[0], np.cumsum(self.words[low:high] == words[low + shift:high + shift])])
            good = np.flatnonzero(equal[need:] - equal[:-need] >= LEAST_EQUAL * need)
            if len(good):
                a, b = good[0], good[-1] + need
                value = (int(b - a), int(low + shift + a), int(low + shift + b - 1), float((equal[b] - equal[a]) / (b - a)))
                best[row, item] = max(best.get((row, item), value), value)
        return [(row, item, int(starts[a]), int(ends[b]), share)
                for (row, item), (_, a, b, share) in sorted(best.items())]


def benchmark_blocks(benchmark: DataFrame):
    """Index ``item_id, text`` rows in blocks of bounded size."""
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        yield BenchmarkIndex.build([r["item_id"] for r in rows], [r["text"] for r in rows])


def _overlap_rows(index: BenchmarkIndex):
    def run(batches):
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            found = index.overlaps(batch.column("text"))
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if found else None
            rows = [(batch.column("doc_id")[r].as_py(), index.items[i], int(points[a] - points[offsets[r]]),
                     int(points[b] - points[offsets[r]]), share) for r, i, a, b, share in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)] + [pa.array([r[4] for r in rows], pa.float64())],
                names=["doc_id", "item_id", "start", "stop", "equal"])
    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id, item_id, start, stop, equal`` for every document that repeats a benchmark text.

    An overlap has at least 13 words side by side (or the whole benchmark
    text) of which at least 80 % are equal; ``start:stop`` is its place in
    code points and ``equal`` the share of equal words.  The longest counts
    for each document and text.  Benchmark texts of fewer than 8 words are
    phrases that anybody may write, so they are not looked for.  NULL and
    empty texts overlap nothing; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, start long, stop long, equal double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in benchmark_blocks(benchmark):
        found = found.union(texts.mapInArrow(_overlap_rows(index), schema))
    return found


def _clean_rows(index: BenchmarkIndex):
    def run(batches):
        for batch in slices(batches):
            clean = np.ones(batch.num_rows, bool)
            clean[[f[0] for f in index.overlaps(batch.column("text"))]] = False
            yield batch.filter(pa.array(clean))
    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the rows that repeat no benchmark text, with all columns as they are."""
    for index in benchmark_blocks(benchmark):
        docs = docs.mapInArrow(_clean_rows(index), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark text, and where."""
    return benchmark_overlaps(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
