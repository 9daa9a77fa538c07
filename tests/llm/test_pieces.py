"""Piece lattices, the codec and language identification against brute force over all segmentations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from reelmart.llm.language_id import keep_identified, predict_languages, train
from reelmart.llm.pieces import Lattice, PieceTrie, Vocabulary, default_model_path
from reelmart.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents


@pytest.fixture(scope="module")
def toy():
    pieces = [b""] * 256 + [p.encode() for p in (" ", "a", "b", "ab", "ba", "aba", " a", " ab", "bb", "é", "aab")]
    scores = np.log(np.linspace(0.02, 0.2, len(pieces)))
    scores[:256] = -20
    return Vocabulary(pieces, scores, np.arange(256))


def segmentations(word, vocabulary):
    if not word:
        yield []
    singles = [vocabulary.pieces.index(p) for p in vocabulary.pieces if p and word.startswith(p)]
    for number in singles:
        for rest in segmentations(word[len(vocabulary.pieces[number]):], vocabulary):
            yield [number, *rest]


def test_best_and_total_equal_all_segmentations(toy):
    rng = random.Random(1)
    words = [(" " + "".join(rng.choices("abé", k=rng.randrange(9)))).encode() for _ in range(60)]
    lattice = Lattice(words, PieceTrie(toy.pieces), toy.byte_ids)
    pieces, sizes = lattice.best(toy.scores)
    totals = lattice.total(np.stack([toy.scores, toy.scores * 2], axis=1))
    for word, found, total in zip(words, np.split(pieces, np.cumsum(sizes)[:-1]), totals):
        scores = [sum(toy.scores[p] for p in s) for s in segmentations(word, toy)]
        assert math.isclose(toy.scores[found].sum(), max(scores))
        assert math.isclose(total[0], np.logaddexp.reduce(scores))
        assert math.isclose(total[1], np.logaddexp.reduce([2 * s for s in scores]))


def test_text_survives_encoding(spark):
    texts = ["", None, " ", "\n", "  two  spaces \n\n x", "tab\tand ▁ mark", "Été 梦 \U0001F9FF", "a" * 30_000, " lead", "end "]
    vocabulary = Vocabulary.load(default_model_path())
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    back = decode_documents(encode_documents(frame, vocabulary), vocabulary, target="again")
    for row in back.collect():
        assert row.again == row.text
        assert (row.pieces is None) == (row.text is None)


def test_units_do_not_change_the_best_segmentation():
    codec = PieceCodec(Vocabulary.load(default_model_path()))
    text = "Hello, world... (see: \"x\") it's 3.5\n ok"
    pieces, _ = codec.encode([text])
    whole, _ = Lattice([(" " + text).encode()], codec.trie, codec.byte_ids).best(codec.scores)
    assert math.isclose(codec.scores[pieces].sum(), codec.scores[whole].sum())


def test_languages_of_held_out_text(spark):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "to", "mi", "shi"], "bb": ["str", "ung", "ein", "sch"]}

    def words(lang):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(12))

    labelled = spark.createDataFrame([(i, words(k), k) for i in range(40) for k in sounds] + [(99, "x", None)],
                                     "doc_id long, text string, lang string")
    vocabulary = Vocabulary.load(default_model_path())
    model = train(labelled, vocabulary)
    texts = [(words("aa"), "aa"), (words("bb").upper(), "bb"), ("123 !", "und"), (None, "und"), ("", "und")]
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in predict_languages(frame, model).collect()}
    assert [got[i].lang_pred for i in range(len(texts))] == [lang for _, lang in texts]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert keep_identified(frame, model).count() == 2
    nothing = train(labelled.where("false"), vocabulary)
    assert {r.lang_pred for r in predict_languages(frame, nothing).collect()} == {"und"}
