"""SentencePiece encoding and decoding with a unigram model."""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmart.llm.pieces import Lattice, PieceTrie, Vocabulary, WordIndex, default_model_path, row_sums
from reelmart.llm.textbytes import slices
from reelmart.llm.warm import reused


def unit_pattern(pieces: list[bytes]) -> re.Pattern:
    """A pattern that cuts text into units which no piece crosses.

    The best segmentation of a text is then that of its units.  A unit ends
    before a space, around line feeds, and where punctuation begins or ends,
    if pieces never mix that punctuation with other characters.
    """
    texts = {p.decode("utf-8", "replace").lstrip(" ") for p in pieces}
    if any(" " in t or ("\n" in t and t.strip("\n")) for t in texts):
        raise ValueError("pieces may hold spaces only at their start, and line feeds only alone")
    marks = set(string.punctuation)
    while mixed := {c for t in texts if not marks.issuperset(t) for c in marks.intersection(t)}:
        marks -= mixed
    apart = re.escape("".join(sorted(marks)))
    return re.compile(rf" *[^ \n{apart}]+| *[{apart}]+| *\n+| +" if marks else r" *[^ \n]+| *\n+| +")


class PieceCodec:
    """Encode text to piece ids by Viterbi over log scores, and back without loss."""

    def __init__(self, vocabulary: Vocabulary):
        self.units = unit_pattern(vocabulary.pieces)
        self.name = hash((tuple(vocabulary.pieces), vocabulary.scores.tobytes()))
        self.scores, self.byte_ids = vocabulary.scores, vocabulary.byte_ids
        self.trie = PieceTrie(vocabulary.pieces)
        self.texts = list(vocabulary.pieces)
        for b, number in enumerate(vocabulary.byte_ids):
            self.texts[number] = bytes([b])
        self._forget()

    def _forget(self):
        self.index = WordIndex()
        self.pieces, self.stops = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("index", "pieces", "stops")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._forget()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end, and their number per text.

        A text starts with an added space; NULL and empty text have no pieces.
        """
        units = [self.units.findall(" " + t) if t else [] for t in texts]
        new, emptied = self.index.new_words(units)
        if emptied:
            self.pieces, self.stops = np.zeros(0, np.int32), np.zeros(1, np.int64)
        if new:
            pieces, sizes = Lattice([w.encode() for w in new], self.trie, self.byte_ids).best(self.scores)
            self.pieces = np.concatenate([self.pieces, pieces.astype(np.int32)])
            self.stops = np.concatenate([self.stops, self.stops[-1] + np.cumsum(sizes)])
        words, counts = self.index.of(units)
        begins = self.stops[words]
        sizes = self.stops[words + 1] - begins
        places = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return self.pieces[places], row_sums(sizes, counts)

    def decode(self, ids: list[int] | None) -> str | None:
        """The text of piece ids; bytes that are no UTF-8 become U+FFFD."""
        if ids is None:
            return None
        return b"".join(map(self.texts.__getitem__, ids))[1:].decode("utf-8", "replace")


def _encode_rows(codec: PieceCodec, target: str, decoded: str | None, names: list[str]):
    def run(batches):
        warm = reused(codec.name, lambda: codec)
        for batch in slices(batches):
            text = batch.column("text")
            pieces, counts = warm.encode(text.to_pylist())
            stops = np.append(0, np.cumsum(counts))
            columns = dict(zip(batch.schema.names, batch.columns))
            columns[target] = pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(pieces),
                                                       mask=text.is_null())
            if decoded:
                columns[decoded] = pa.array(
                    [warm.decode(pieces[low:high].tolist()) if known else None for low, high, known in
                     zip(stops[:-1].tolist(), stops[1:].tolist(), text.is_valid().to_pylist())], pa.string())
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names=names)
    return run


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, target: str = "pieces",
                     decoded: str | None = None) -> DataFrame:
    """Add the piece ids of ``text`` as an array column ``target``.

    Empty text gives an empty array and NULL gives NULL.  ``decoded`` names a
    column for the text that the ids stand for, made in the same pass; it may
    be ``text`` itself.  All other columns stay; those with the names of the
    new ones are replaced.
    """
    fields = [f for f in docs.schema if f.name not in (target, decoded) or f.name == "text"]
    fields.append(T.StructField(target, T.ArrayType(T.IntegerType())))
    if decoded and decoded != "text":
        fields.append(T.StructField(decoded, T.StringType()))
    wanted = [f.name for f in docs.schema if f.name == "text" or f.name not in (target, decoded)]
    return docs.select(*wanted).mapInArrow(
        _encode_rows(PieceCodec(vocabulary), target, decoded, [f.name for f in fields]), T.StructType(fields))


def decode_documents(docs: DataFrame, vocabulary: Vocabulary, source: str = "pieces",
                     target: str = "text") -> DataFrame:
    """Add the text of the piece ids in ``source`` as ``target``, replacing a column of that name."""
    codec = PieceCodec(vocabulary)

    @F.pandas_udf("string")
    def decoded(ids):
        return ids.map(codec.decode, na_action="ignore")

    return docs.withColumn(target, decoded(F.col(source)))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, their number, and whether decoding gives the text back."""
    vocabulary = Vocabulary.load(default_model_path())
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(docs, vocabulary, decoded="decoded")
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                          F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))
