"""Rows that repeat ids, signs that are no letters, and models that were used before they were shipped."""

from __future__ import annotations

import pickle

import numpy as np

from reelmart.llm.jaccard_join import keep_one_per_group
from reelmart.llm.language_id import LanguageModel, letter_runs
from reelmart.llm.pieces import PieceTrie, Vocabulary, default_model_path
from reelmart.llm.revisits import resolve_revisits
from reelmart.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents


def test_numbers_and_signs_are_no_letters():
    assert letter_runs("½ ² ① _ 12") == letter_runs(None) == []
    assert letter_runs("Area: 5M² x½y É1") == ["area", "m", "x", "y", "é"]


def test_used_models_work_after_pickling():
    vocabulary = Vocabulary.load(default_model_path())
    codec = PieceCodec(vocabulary)
    first = codec.encode(["Hello there", "General"])
    shipped = pickle.loads(pickle.dumps(codec))
    assert [x.tolist() for x in shipped.encode(["Hello there", "General"])] == [x.tolist() for x in first]
    rng = np.random.default_rng(1)
    model = LanguageModel(["de", "en"], np.log(rng.random((len(vocabulary.pieces), 2))), PieceTrie(vocabulary.pieces),
                          vocabulary.byte_ids)
    before = model.scores(["words of a text", "other words"])[0]
    assert np.allclose(pickle.loads(pickle.dumps(model)).scores(["words of a text", "other words"])[0], before)


def test_unique_text_stays_when_its_id_is_repeated(spark):
    copy = "the same eight words stand in both rows"
    rows = [(1, copy), (2, copy), (2, "something else that no other row of this table says"), (3, copy), (3, copy)]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted(rows[:3])


def test_repeated_captures_give_one_result_each(spark):
    full = (1, "http://a.test/", 10, 200, None, None, {"A": "b"}, "body")
    again = (2, "http://a.test/", 99, 304, None, None, None, None)
    frame = spark.createDataFrame([full, full, again, again], "record_id long, url string, fetched_at long, status int, "
                                  "etag string, last_modified string, headers map<string,string>, body string")
    assert [(r.record_id, r.outcome, r.body) for r in resolve_revisits(frame).collect()] == [(2, "resolved", "body")] * 2


def test_encoding_gives_the_decoded_text_in_the_same_pass(spark):
    vocabulary = Vocabulary.load(default_model_path())
    rows = [(1, "x", "Hello  there,\n ½"), (2, None, None), (3, "y", ""), (3, "y", "")]
    docs = spark.createDataFrame(rows, "doc_id long, pieces string, text string")
    both = encode_documents(docs, vocabulary, decoded="again")
    assert both.columns == ["doc_id", "text", "pieces", "again"]
    found = both.collect()
    assert [(r.doc_id, r.text, r.again) for r in found] == [(i, t, t) for i, _, t in rows]
    apart = decode_documents(encode_documents(docs, vocabulary), vocabulary).collect()
    assert apart == encode_documents(docs, vocabulary, decoded="text").collect()
    assert encode_documents(docs.where("false"), vocabulary, decoded="text").count() == 0
