"""A subword vocabulary: its pieces in a double-array trie, and lattices of all segmentations.

All lookups run in numpy over a batch of words at once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import chain

import numpy as np

SPACE = "▁"  # how model files write a space
UNKNOWN_PENALTY = 10.0


def default_model_path() -> str:
    """The 32,000-piece model in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Vocabulary:
    """Pieces as UTF-8 with plain spaces, and their log scores.

    ``byte_ids[b]`` is the piece that stands for byte ``b``.
    """

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file on the driver.

        Models trained as merges score a piece by its rank only; such ranks
        become log probabilities by Zipf's law, p proportional to 1 / (rank + 10).
        """
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        ordinary = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) for i in range(n)]
        scores = np.array([model.get_score(i) for i in range(n)])
        kept = scores[ordinary]
        if (kept == np.round(kept)).all():
            weights = 1 / (10 - kept)
            scores[ordinary] = np.log(weights / weights.sum())
        scores[~np.array(ordinary)] = scores[ordinary].min() - UNKNOWN_PENALTY
        bytes_at = np.array([names.index(f"<0x{b:02X}>") for b in range(256)])
        return cls([p.replace(SPACE, " ").encode() if o else b"" for p, o in zip(names, ordinary)], scores, bytes_at)


class PieceTrie:
    """Double-array trie: the child of state s by byte b is ``base[s] + b`` if ``check`` there is s."""

    def __init__(self, pieces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for number, piece in enumerate(pieces):
            node = 0
            for b in piece:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][b]
            if piece:
                values[node] = number
        size = len(children) * 2 + 1024
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        taken = bytearray(size)
        taken[0] = 1
        slots = [0] * len(children)
        start = 1
        for node, below in enumerate(children):
            if not below:
                continue
            keys = sorted(below)
            slot = taken.index(0, start)
            tries = 0
            while slot < keys[0] + 1 or any(taken[slot - keys[0] + k] for k in keys):
                slot = taken.index(0, slot + 1)
                tries += 1
            if tries > 200:  # the part before is nearly full
                start = slot - 100 if slot > 100 else 1
            base = slot - keys[0]
            self.base[slots[node]] = base
            for k in keys:
                taken[base + k] = 1
                self.check[base + k] = slots[node]
                self.value[base + k] = values[below[k]]
                slots[below[k]] = base + k
        end = size - taken[::-1].index(1) + 256
        self.base, self.check, self.value = (np.append(x[:end], np.full(max(0, end - size), -1, np.int32))
                                             for x in (self.base, self.check, self.value))

    def matches(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece found at every place: start, end, piece.  ``ends[i]`` limits matches from i."""
        out = []
        at = np.arange(len(data))
        state = np.zeros(len(data), np.int32)
        depth = 0
        while len(at):
            inside = at + depth < ends[at]
            at, state = at[inside], state[inside]
            following = self.base[state] + data[at + depth]
            ok = self.check[following] == state
            at, state = at[ok], following[ok]
            depth += 1
            hit = np.flatnonzero(self.value[state] >= 0)
            out.append((at[hit], at[hit] + depth, self.value[state[hit]]))
        return tuple(np.concatenate([o[i] for o in out]) if out else np.zeros(0, np.int64) for i in range(3))


class Lattice:
    """All segmentations of a batch of words, as edges ordered by where they end.

    A byte stands for itself only in characters that are no piece.
    """

    def __init__(self, words: list[bytes], trie: PieceTrie, byte_ids: np.ndarray):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        owner = np.repeat(np.arange(len(words)), sizes)
        stops = np.cumsum(sizes)
        start, end, piece = trie.matches(data, stops[owner])
        lead = data[start]
        single = start[end - start == 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)]
        plain = np.ones(len(data) + 3, bool)
        for k in range(4):
            plain[single[data[single] >= (0, 0xC0, 0xE0, 0xF0)[k]] + k] = False
        alone = np.flatnonzero(plain[:len(data)])
        start, end = np.concatenate([start, alone]), np.concatenate([end, alone + 1])
        piece = np.concatenate([piece, byte_ids[data[alone]]])
        word = owner[start]
        reach = end - (stops - sizes)[word]
        order = np.argsort(reach * (len(data) + 1) + end)
        self.source, self.target, self.piece = (start + word)[order], (end + word)[order], piece[order]
        self.steps = np.searchsorted(reach[order], np.arange(1, (sizes.max() if len(words) else 0) + 2))
        self.first_nodes = stops - sizes + np.arange(len(words))
        self.last_nodes = stops + np.arange(len(words))
        self.nodes = len(data) + len(words)

    def _levels(self):
        for low, high in zip(self.steps[:-1].tolist(), self.steps[1:].tolist()):
            if high > low:
                target = self.target[low:high]
                yield slice(low, high), target, np.flatnonzero(np.diff(target, prepend=-1))

    def best(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best-scored pieces of every word (Viterbi), end to end, and their number per word."""
        score, back = np.zeros(self.nodes), np.full(self.nodes, -1, np.int64)
        weight = scores[self.piece]
        for part, target, first in self._levels():
            total = score[self.source[part]] + weight[part]
            best = np.maximum.reduceat(total, first)
            spread = np.repeat(best, np.diff(first, append=len(target)))
            edge = np.where(total == spread, np.arange(part.start, part.stop), len(self.piece))
            score[target[first]], back[target[first]] = best, np.minimum.reduceat(edge, first)
        word, node, found = np.arange(len(self.last_nodes)), self.last_nodes, []
        while len(word):
            inside = node != self.first_nodes[word]
            word, node = word[inside], node[inside]
            found.append((word, self.piece[back[node]]))
            node = self.source[back[node]]
        words = np.concatenate([f[0] for f in found[::-1]]) if found else np.zeros(0, np.int64)
        pieces = np.concatenate([f[1] for f in found[::-1]]) if found else words
        return pieces[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(self.last_nodes))

    def total(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all segmentations, per word and column (forward algorithm)."""
        score = np.zeros((self.nodes, log_probabilities.shape[1]))
        for part, target, first in self._levels():
            score[target[first]] = np.logaddexp.reduceat(
                score[self.source[part]] + log_probabilities[self.piece[part]], first, axis=0)
        return score[self.last_nodes]


class WordIndex:
    """Numbers for the words seen so far; emptied at ``most`` words, so a task's memory stays bounded."""

    def __init__(self, most: int = 300_000):
        self.most, self.numbers = most, {}

    def __reduce__(self):
        return WordIndex, (self.most,)

    def new_words(self, texts: list[list[str]]) -> tuple[list[str], bool]:
        """Number the words of split texts; returns those not yet known and whether the index was emptied."""
        words = set().union(*texts)
        new = list(words.difference(self.numbers))
        emptied = len(self.numbers) + len(new) > self.most
        if emptied:
            self.numbers, new = {}, list(words)
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        return new, emptied

    def of(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words in order, and how many words each text has."""
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers = map(self.numbers.__getitem__, chain.from_iterable(texts))
        return np.fromiter(numbers, np.int64, counts.sum()), counts


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of ``counts`` rows; empty runs give 0."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    stops = np.cumsum(counts)
    return sums[stops] - sums[stops - counts]
