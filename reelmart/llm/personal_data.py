"""Personal data in text: known forms, and a conditional random field for forms the patterns miss.

The field labels the tokens around digits and the signs or words for "at"
and "dot" by the shapes of neighbouring words.  It is trained from a small labelled table and decoded
by Viterbi in numpy, many windows at once.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.textbytes import mix, slices

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of every string of a known form, in code points, by kind and place.

    Each search is linear in the text: an address is read to both sides of
    its at-sign, and numbers are entered only where they begin.
    """
    found = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        free = at + 1  # no address that begins further left can reach past this sign
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    if _DIGIT.search(text):
        found += [(1, m.start(), m.end()) for m in _IP.finditer(text)
                  if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, m.start(), m.end()))
        if "+" in text:
            found += [(3, m.start(), m.end()) for m in _PHONE.finditer(text)
                      if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


# Characters around a digit or a sign or word for "at" or "dot" that the field looks at.
_REACH = 40
_AT = r"[Aa][Tt](?<![^\W\d_]..)(?![^\W\d_])"
_DOT = r"[Dd][Oo][Tt](?<![^\W\d_]...)(?![^\W\d_])"
_MARK = rf"(?:[0-9@]|{_AT}|{_DOT}|\.(?<=[^\W\d_]\.)(?=[^\W\d_]))"
_CLUSTER = re.compile(rf"{_MARK}(?:.{{0,40}}?{_MARK}){{0,400}}", re.DOTALL)
# What every address has: the sign, or the word, then a name and a dot that ends no sentence.
_ADDRESS = re.compile(rf"@|{_AT}[\s()\[\]{{}}<>_-]*[^\W_][\w-]*[\s()\[\]{{}}<>_-]*(?:{_DOT}|(?<=\s)\.(?=\s)|\.(?!\s))")
# Tokens of a window at most, and of the longest span; neighbouring windows share twice as many.
_WINDOW = 2048
_LONGEST = 512
_TOKENS = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_")
# Words that stand for signs or announce personal data; all other words count by shape.
_CUES = frozenset("at dot com net org tel phone call fax mobile mail email ext".split())
LABELS = ("other", "email", "email-inside", "phone", "phone-inside")


def windows(text: str) -> list[tuple[list[re.Match], int, int]]:
    """Tokens around digits and the signs and words for "at" and "dot".

    A phone number has digits and an address an "at", so no other text can
    hold what the field labels.  Long stretches are cut into windows that
    share tokens.  With each window comes the range of places whose spans
    count there: each place belongs to one window, which holds the spans
    that begin there whole.
    """
    areas: list[list[int]] = []
    for m in _CLUSTER.finditer(text):
        if areas and m.start() - _REACH <= areas[-1][1]:
            areas[-1][1] = m.end() + _REACH
        else:
            areas.append([max(0, m.start() - _REACH), m.end() + _REACH])
    out = []
    for start, end in areas:
        tokens = list(_TOKENS.finditer(text, start, end))
        for low in range(0, max(1, len(tokens) - 2 * _LONGEST), _WINDOW - 2 * _LONGEST):
            high = low + _WINDOW
            seam = tokens[high - _LONGEST].start() if high < len(tokens) else end
            out.append((tokens[low:high], start, seam))
            start = seam
    return out


def shape(token: str) -> str:
    """The form of a token: digits by number, cue words as they are, other words by case, signs as they are."""
    if token[0].isdigit():
        return f"d{min(len(token), 9)}"
    if token[0].isalpha():
        known = token.lower()
        return known if known in _CUES else "X" if token.isupper() else "Xx" if token[0].isupper() else "x"
    return token[0]


def features(tokens: list[str]) -> list[list[str]]:
    """Shapes of each token and its neighbours, alone and joined."""
    s = ["<", "<", *map(shape, tokens), ">", ">"]
    return [[f"{k}{s[i + k]}" for k in range(5)] + [f"a{s[i + 1]}|{s[i + 2]}", f"b{s[i + 2]}|{s[i + 3]}",
            f"c{s[i]}|{s[i + 1]}|{s[i + 2]}", f"d{s[i + 2]}|{s[i + 3]}|{s[i + 4]}"] for i in range(len(tokens))]


def labelled_examples(spark: SparkSession, count: int = 600) -> DataFrame:
    """A small table ``text, start, stop, kind`` of made-up sentences; ``kind`` is NULL without personal data.

    Sentences are drawn by hash from forms of addresses and phone numbers
    and from numbers that are neither, so the table is the same each time.
    """
    forms = [
        ("email", "{w} at {w} dot com"), ("email", "{w} at {w} dot org"), ("email", "{w} @ {w}.com"),
        ("email", "{w}(at){w}.net"), ("email", "{w}.{d2}@{w}{d1}.example.com"), ("email", "{w} [at] {w} [dot] com"),
        ("email", "{w} at {w}{d1} dot com"), ("email", "{w} at {w}.com"), ("email", "{w}.{w} at {w} dot {w} dot com"),
        ("phone", "({d3}) {d3}-{d4}"), ("phone", "{d3}-{d3}-{d4}"), ("phone", "{d3}.{d3}.{d4}"),
        ("phone", "+{d1} ({d3}) {d3}-{d4}"), ("phone", "{d3} {d3}-{d4}"), ("phone", "+{d2} {d3} {d4}{d2}"),
        (None, "{d4}"), (None, "{d4}{d3}"), (None, "{d4}{d4}{d4}{d4}"), (None, "{d4}-{d2}-{d2}"),
        (None, "{d2}:{d2}"), (None, "{d1}.{d1}.{d1}"), (None, "{d3}.{d3}.{d2}.{d1}"), (None, "{d4} {d4} {d4} {d4}"),
        (None, "{d4}-{d4}-{d4}-{d4}"), (None, "{d2}{w}{d3}{w}{d1}{w}"), (None, "{d1},{d3}.{d2}"), (None, "{d3}-{d3}"),
        (None, "@{w} {d2}"), (None, "{w} at {d2} com"), (None, "{w}={w}{d3}{w}{d4}"), (None, "{d3}###"),
        (None, "{w} at {w} {w}"), (None, "{w} at {w}. {w} {w}"), (None, "{w} {w} at {w}, {w}."), (None, "{w} dot {w} {w}"),
        (None, "{w}! {w}! at! {w}."), (None, "at {w} at {w}")]
    rows = []
    for i in range(count):
        draw = iter(mix(np.arange(4000, dtype=np.uint64) + np.uint64(i * 4000), 31).tolist())

        def word():
            if next(draw) % 12 == 0:  # words that announce an address also occur within one
                return ("mail", "email", "phone", "call", "net", "tel")[next(draw) % 6]
            letters = "".join("abcdefghiklmnoprstuvwé"[next(draw) % 22] for _ in range(2 + next(draw) % 8))
            return letters.title() if next(draw) % 6 == 0 else letters

        def filled(form):
            return re.sub(r"{(w|d(\d))}", lambda m: word() if m[1] == "w" else "".join(
                str(next(draw) % 10) for _ in range(int(m[2]))), form)

        kind, form = forms[i % len(forms)]
        before = " ".join(word() for _ in range(next(draw) % 7)) + (" " if next(draw) % 8 else "")
        inner = filled(form)
        after = (" ", ", ", ". ", "")[next(draw) % 4] + " ".join(word() for _ in range(next(draw) % 7))
        rows.append((before + inner + after, len(before), len(before) + len(inner), kind))
    return spark.createDataFrame(rows, "text string, start int, stop int, kind string")


@dataclass
class ShapeField:
    """A linear-chain conditional random field: feature weights per label, and label transitions."""

    known: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def _padded(self, batch: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers of each window, padded with the last, weightless feature; and window lengths."""
        sizes = np.array([len(t) for t in batch])
        numbers = np.full((len(batch), sizes.max(), 9), len(self.known), np.int64)
        for i, tokens in enumerate(batch):
            numbers[i, :len(tokens)] = [[self.known.get(f, len(self.known)) for f in row] for row in features(tokens)]
        return numbers, sizes

    @classmethod
    def train(cls, examples: DataFrame, rounds: int = 80, rate: float = 0.5) -> ShapeField:
        """Maximise the penalised likelihood of a small labelled table by gradient steps."""
        batch, gold = [], []
        for row in examples.select("text", "start", "stop", "kind").collect():
            for window, _, _ in windows(row["text"]):
                inside = [row["kind"] is not None and row["start"] <= m.start() < row["stop"] for m in window]
                first = LABELS.index(row["kind"]) if row["kind"] else 0
                batch.append([m[0] for m in window])
                gold.append([first + (k > 0 and inside[k - 1]) if x else 0 for k, x in enumerate(inside)])
        known = {f: i for i, f in enumerate(sorted({f for t in batch for row in features(t) for f in row}))}
        n = len(LABELS)
        model = cls(known, np.zeros((len(known) + 1, n)), np.zeros((n, n)))
        numbers, sizes = model._padded(batch)
        present = np.arange(numbers.shape[1]) < sizes[:, None]
        truth = np.zeros((*present.shape, n))
        for i, labels in enumerate(gold):
            truth[i, np.arange(len(labels)), labels] = 1
        seen = np.einsum("ita,itb->ab", truth[:, :-1], truth[:, 1:])
        squares = [np.full_like(model.weights, 1e-8), np.full_like(model.moves, 1e-8)]
        for _ in range(rounds):
            single, pairs = model._marginals(numbers, present)
            slope = np.zeros_like(model.weights)
            np.add.at(slope, numbers[present], (truth - single)[present][:, None, :])
            slope[-1] = 0
            for value, change, total in ((model.weights, slope - 0.1 * model.weights, squares[0]),
                                         (model.moves, seen - pairs - 0.1 * model.moves, squares[1])):
                total += change ** 2
                value += rate * change / np.sqrt(total)
        return model

    def _marginals(self, numbers, present):
        scores = self.weights[numbers].sum(axis=2)
        steps = scores.shape[1]
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, steps):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, axis=1)
        for t in range(steps - 2, -1, -1):
            more = np.logaddexp.reduce(self.moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(present[:, t + 1, None], more, 0)
        single = ahead + behind
        total = np.logaddexp.reduce(single, axis=2, keepdims=True)
        pairs = np.exp(ahead[:, :-1, :, None] + self.moves + (scores + behind)[:, 1:, None, :] - total[:, 1:, :, None])
        return np.exp(single - total), (pairs * present[:, 1:, None, None]).sum(axis=(0, 1))

    def decode(self, batch: list[list[str]]) -> list[np.ndarray]:
        """The most probable labels of every window (Viterbi)."""
        if not batch:
            return []
        numbers, sizes = self._padded(batch)
        scores = self.weights[numbers].sum(axis=2)
        back = np.zeros(scores.shape, np.int64)
        for t in range(1, scores.shape[1]):
            total = scores[:, t - 1, :, None] + self.moves
            back[:, t] = total.argmax(axis=1)
            scores[:, t] += total.max(axis=1)
        out, rows = np.zeros(scores.shape[:2], np.int64), np.arange(len(batch))
        label = scores[rows, sizes - 1].argmax(axis=1)
        for t in range(scores.shape[1] - 1, -1, -1):
            label = np.where(t == sizes - 1, scores[:, t].argmax(axis=1), label)
            out[:, t] = label
            label = np.where(t < sizes, back[rows, t, label], label)
        return [out[i, :n] for i, n in enumerate(sizes)]

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Labelled spans of each text as kind, start and end.

        A phone number needs 7 to 15 digits, an address an "at" and a second part.
        """
        found = [(i, w) for i, t in enumerate(texts) if _CLUSTER.search(t) for w in windows(t)]
        found.sort(key=lambda f: len(f[1][0]))
        out: list[list] = [[] for _ in texts]
        for low in range(0, len(found), 256):  # windows of like length share a batch
            part = found[low:low + 256]
            for (i, (window, first, last)), labels in zip(part, self.decode([[m[0] for m in w[0]] for _, w in part])):
                k = 0
                while k < len(labels):
                    end = k + 1
                    if labels[k] in (1, 3):
                        while end < len(labels) and labels[end] == labels[k] + 1:
                            end += 1
                        start, stop = window[k].start(), window[end - 1].end()
                        digits = sum(c.isdigit() for c in texts[i][start:stop])
                        if first <= start < last and (
                                (labels[k] == 1 and end - k >= 4 and _ADDRESS.search(texts[i], start, stop))
                                or (labels[k] == 3 and 7 <= digits <= 15)):
                            out[i].append((0 if labels[k] == 1 else 3, start, stop))
                    k = end
        return out


def all_spans(texts: list[str | None], field: ShapeField) -> list[tuple[list, list]]:
    """For each text the spans of known form, and all spans: those and labelled ones that overlap none."""
    out = []
    texts = [t or "" for t in texts]
    for text, extra in zip(texts, field.spans(texts)):
        base = base_spans(text)
        more = [x for x in extra if not any(s < x[2] and x[1] < e for _, s, e in base)]
        out.append((base, sorted(base + more)))
    return out


def _span_rows(field: ShapeField):
    def run(batches):
        for batch in slices(batches):
            found = all_spans(batch.column("text").to_pylist(), field)
            counts = [pa.array([sum(k == kind for k, _, _ in base) for base, _ in found], pa.int64())
                      for kind in range(4)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts,
                 pa.array([hashlib.sha256(joined(base).encode()).hexdigest() for base, _ in found], pa.string()),
                 pa.array([joined(spans) for _, spans in found], pa.string())],
                names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
    return run


def find_personal_data(docs: DataFrame, field: ShapeField) -> DataFrame:
    """Return ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``, a row for each row of ``docs``.

    ``spans`` lists ``kind:start:end`` in code points.  The counts and the
    hash cover the spans of known form.  NULL counts as empty text; other
    columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _span_rows(field), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                           "base_sha256 string, spans string")


def _masked_rows(field: ShapeField):
    def run(batches):
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            for i, (_, spans) in enumerate(all_spans(texts, field)):
                parts, at = [], 0
                for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                    if start >= at:
                        parts += [texts[i][at:start], f"<{KINDS[kind]}>"]
                    at = max(at, end)
                if spans:
                    texts[i] = "".join(parts) + texts[i][at:]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
    return run


def mask_personal_data(docs: DataFrame, field: ShapeField) -> DataFrame:
    """Replace every span of personal data in ``text`` by its kind, as in ``<email>``; all else stays."""
    return docs.mapInArrow(_masked_rows(field), docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    field = ShapeField.train(labelled_examples(spark))
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), field)
