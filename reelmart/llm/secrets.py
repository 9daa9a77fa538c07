"""Secrets in text: known forms, and strings that read as random.

Besides the patterns, long tokens and stretches of them are judged by two character models, one
of random strings and one of ordinary identifiers and words, trained from
labelled samples and compared by log-likelihood ratio.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.textbytes import slices, utf8, word_spans

KINDS = ("assign", "access", "hex", "random")
# Words whose assignment marks a secret; the search looks for them before it runs the pattern.
_NAMES = (b"passw", b"secret", b"token", b"api_key", b"apikey")
_ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# Length from which a token or a stretch of it is judged, and the mean log-likelihood ratio per character that it needs.
LEAST_LENGTH = 20
LEAST_RATIO = 0.6
_CLASSES = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_TOKEN = np.zeros(256, bool)
_TOKEN[list(_CLASSES.encode())] = True
_CODE = np.zeros(256, np.int64)
_CODE[list(_CLASSES.encode())] = np.arange(len(_CLASSES)) + 1
_SIGN = np.zeros(256, bool)
_SIGN[list(b"+/_=-")] = True
_HEX_BYTE = np.zeros(256, bool)
_HEX_BYTE[list(b"0123456789abcdef")] = True
# Parts of the identifiers that the ordinary model learns from, besides words of the corpus.
_PARTS = ("get set user name file path index value count list data type time date page next last first item key id "
          "http www com org html main test load save read write open close start stop error code config default "
          "message request response client server buffer string number length width height color image").split()


def labelled_samples(spark: SparkSession, docs: DataFrame, words: int = 20_000) -> DataFrame:
    """A table ``token, is_random`` to train from: made-up keys, made-up identifiers, and words of ``docs``.

    Keys come from hashes in three alphabets and identifiers from joined
    parts, so the table is the same each time.  Up to about ``words``
    documents give their first long word of letters each.
    """
    keys, plain = [], []
    for i in range(3000):
        digest = hashlib.sha512(f"key {i}".encode()).digest()
        alphabet = (_CLASSES[:62], "0123456789abcdef", _CLASSES[:64])[i % 3]
        keys.append("".join(alphabet[b % len(alphabet)] for b in digest[:20 + i % 24]))
        names = [_PARTS[b % len(_PARTS)] for b in digest[:3 + i % 3]]
        plain.append(("_".join(names), "-".join(names), "".join(n.title() for n in names),
                      "/".join(names), f"{'_'.join(names)}_{i % 100}")[i % 5])
    made = spark.createDataFrame([(k, True) for k in keys] + [(p, False) for p in plain],
                                 "token string, is_random boolean")
    share = min(1.0, words / max(1, docs.count()))
    found = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)) \
        .select(F.regexp_extract("text", r"([A-Za-z]{8,})", 1).alias("token"), F.lit(False).alias("is_random"))
    return made.union(found.where("token <> ''"))


@dataclass
class RandomnessModel:
    """Log-likelihood ratios, random against ordinary, of each character after another."""

    ratios: np.ndarray

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Fit both models from ``token, is_random``; the counts are bounded by the alphabet squared."""
        counts = np.full((2, len(_CLASSES) + 1, len(_CLASSES) + 1), 0.5)
        pairs = samples.select("is_random", F.explode(F.expr(
            "transform(sequence(0, char_length(token) - 1), i -> substring(concat(' ', token), i + 1, 2))"))
            .alias("pair")).groupBy("is_random", "pair").count().collect()
        for row in pairs:
            first, second = (_CODE[ord(c)] if ord(c) < 256 else 0 for c in row["pair"])
            counts[int(row["is_random"]), first, second] += row["count"]
        models = np.log(counts / counts.sum(axis=2, keepdims=True))
        return cls(models[1] - models[0])

    def random_stretches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
        """Start, end and token number of what reads as random in the tokens ``starts:ends``.

        That is a whole token, or within it every stretch of enough length
        and mean ratio, so a key is found whatever text is joined to it.
        """
        codes = _CODE[data]
        before = np.concatenate([[0], codes[:-1]])
        before[starts] = 0
        total = np.concatenate([[0.0], np.cumsum(self.ratios[before, codes])])
        found = []
        for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            if total[end] - total[start] >= LEAST_RATIO * (end - start):
                found.append((start, end, i))
                continue
            left = [(start, end)]
            while left:
                low, high = left.pop()
                stretch = _best_stretch(total[low:high + 1])
                if stretch:
                    s, e = _whole_parts(data, total, low, high, low + stretch[0], low + stretch[1])
                    found.append((s, e, i))
                    left += [(low, s), (e, high)]
        return tuple(np.array(sorted(found), np.int64).reshape(-1, 3).T)


def _best_stretch(total: np.ndarray) -> tuple[int, int] | None:
    """The stretch of at least LEAST_LENGTH characters that exceeds LEAST_RATIO by the largest sum, if any does."""
    if len(total) <= LEAST_LENGTH:
        return None
    excess = total - LEAST_RATIO * np.arange(len(total))
    gains = excess[LEAST_LENGTH:] - np.minimum.accumulate(excess[:-LEAST_LENGTH])
    last = int(gains.argmax())
    return (int(excess[:last + 1].argmin()), last + LEAST_LENGTH) if gains[last] >= 0 else None


def _whole_parts(data: np.ndarray, total: np.ndarray, low: int, high: int, start: int, end: int) -> tuple[int, int]:
    """Widen a stretch to the signs around it, and over neighbouring parts that read as random rather than ordinary."""
    start += bool(start > low and _SIGN[data[start]])
    end -= bool(end < high and _SIGN[data[end - 1]])
    while start > low:
        s = start - 1
        while s > low and not _SIGN[data[s - 1]]:
            s -= 1
        if _SIGN[data[start - 1]] and total[start - 1] <= total[s]:
            break
        start = s
    while end < high:
        e = end + 1
        while e < high and not _SIGN[data[e]]:
            e += 1
        if _SIGN[data[end]] and total[e] <= total[end + 1]:
            break
        end = e
    return start, end


def base_spans(text: str, may_have_hex: bool = True) -> list[tuple[int, int, int]]:
    """Start, kind and end of every string of a known form, in code points, in order."""
    found = []
    lowered = text.encode().lower()
    if any(n in lowered for n in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    if may_have_hex:
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def joined(spans: list[tuple[int, int, int]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kinds[k]}:{s}:{e}" for s, k, e in spans)


def _secret_rows(model: RandomnessModel):
    def run(batches):
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            starts, ends, rows = word_spans(data, offsets, _HEX_BYTE)
            with_hex = set(rows[ends - starts >= 32].tolist())
            starts, ends, rows = word_spans(data, offsets, _TOKEN)
            long = ends - starts >= LEAST_LENGTH
            starts, ends, tokens = model.random_stretches(data, starts[long], ends[long])
            rows = rows[long][tokens]
            first = points[offsets[rows]]
            added: dict[int, list] = {}
            for row, s, e in zip(rows.tolist(), (points[starts] - first).tolist(), (points[ends] - first).tolist()):
                added.setdefault(row, []).append((s, 3, e))
            out = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                base = base_spans(text, i in with_hex) if text else []
                more = [a for a in added.get(i, ()) if not any(s < a[2] and a[0] < e for s, _, e in base)]
                counts = [sum(k == kind for _, k, _ in base) for kind in range(3)]
                out.append((*counts, hashlib.sha256(joined(base, KINDS).encode()).hexdigest(),
                            joined(sorted(base + more), KINDS)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[i] for r in out], pa.int64() if i < 3 else pa.string())
                                           for i in range(5))],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    return run


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``, one row for each row of ``docs``.

    ``spans`` lists ``kind:start:end`` in code points: assignments of
    passwords and tokens, access keys, long hexadecimal strings, and
    ``random`` strings that overlap none of these.  The counts and the hash
    cover the first three.  NULL counts as empty text; other columns are
    ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _secret_rows(model), "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_secrets(docs, RandomnessModel.train(labelled_samples(spark, docs)))
