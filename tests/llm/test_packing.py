"""Packing against a plain first-fit search and the tokenizer itself; all texts are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from reelmart.llm.packing import WordTokenizer, default_tokenizer_path, first_fit_decreasing, pack, token_pieces

TEXTS = ["It's John's 12's 'twas can't%'s ''s 3'll", "ÉCOLE Straße, naïve... 3½ x² a 's \x1c%'s", "“Quoted” – ΟΔΥΣΣΕΥΣ İ J̌ é",
         "<|endoftext|> is text", "", None, "   ", "日本 語,", "don't!don't\n\ttabs\vand\x85more", "mots " * 9000]


def test_ids_are_those_of_the_tokenizer():
    with open(default_tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    rng = random.Random(4)
    signs = list("aZé'sStTlL.,!%12½ªΣσ") + ["'s", "'ll", " ", " ", "\n", " ", "́", "—"]
    texts = TEXTS + ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["".join(rng.choices(signs[:17] + signs[20:26], k=30)) for _ in range(3000)]
    ids, counts = WordTokenizer(definition, 500).encode(texts)
    stops = np.cumsum(counts)
    for text, low, high in zip(texts, stops - counts, stops):
        assert ids[low:high].tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_tree_finds_the_first_bin_with_room():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 300):
        lengths = rng.integers(1, 101, n)
        target, offset = first_fit_decreasing(lengths, 100)
        used = []
        for i in np.argsort(-lengths, kind="stable"):
            k = next((k for k, u in enumerate(used) if u + lengths[i] <= 100), len(used))
            used += [0] * (k == len(used))
            assert (target[i], offset[i]) == (k, used[k])
            used[k] += lengths[i]


def test_every_id_lies_in_one_sequence(spark):
    docs = spark.createDataFrame([(i // 2 if i else None, t, 7) for i, t in enumerate(TEXTS * 30)],
                                 "doc_id long, text string, length int")
    for group_tokens in (10**9, 50_000):
        rows = pack(token_pieces(docs, default_tokenizer_path()), group_tokens=group_tokens).collect()
        sequences, tokens = defaultdict(list), 0
        for r in rows:
            assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32
            assert (r.ids[-1] == 2) == (r.start + r.length == r.doc_tokens)
            sequences[r.sequence_id].append((r.offset, r.length))
            tokens += r.length
        for pieces in sequences.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= 4096
        assert sum(r.start == 0 for r in rows) == len(TEXTS) * 30
        assert len(sequences) * 4096 < tokens * 1.05 + 4096 * (1 + tokens // group_tokens)
    assert pack(token_pieces(docs.where("false"), default_tokenizer_path())).count() == 0
