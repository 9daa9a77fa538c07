"""Language identification by piece probabilities, summed over all segmentations of the text."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.pieces import Lattice, PieceTrie, Vocabulary, WordIndex, default_model_path, row_sums
from reelmart.llm.textbytes import slices
from reelmart.llm.warm import reused

UNDETERMINED = "und"
# Labelled documents per language that training reads at most, on average over id hashes.
TRAINING_DOCUMENTS = 4000
_WORDS = re.compile(r"[^\W\d_]+")


def letter_runs(text: str | None) -> list[str]:
    """The runs of letters of a text, in lower case; signs such as ½ and ² are no letters."""
    text = (text or "").lower()
    runs = _WORDS.findall(text)
    if all(map(str.isalpha, runs)):
        return runs
    return "".join(c if c.isalpha() else " " for c in text).split()


@dataclass
class LanguageModel:
    """Log probabilities of every piece in every language."""

    languages: list[str]
    log_probabilities: np.ndarray
    trie: PieceTrie
    byte_ids: np.ndarray

    def __post_init__(self):
        self.name = hash((tuple(self.languages), self.log_probabilities.tobytes()))
        self.index, self.words = WordIndex(), np.zeros((0, len(self.languages)), np.float32)

    def __reduce__(self):
        return LanguageModel, (self.languages, self.log_probabilities, self.trie, self.byte_ids)

    def scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the log probability in each language, and its number of words.

        Only runs of letters count, in lower case and each after a space.
        """
        words = [letter_runs(t) for t in texts]
        new, emptied = self.index.new_words(words)
        if emptied:
            self.words = self.words[:0]
        if new:
            lattice = Lattice([(" " + w).encode() for w in new], self.trie, self.byte_ids)
            self.words = np.concatenate([self.words, lattice.total(self.log_probabilities).astype(np.float32)])
        numbers, counts = self.index.of(words)
        return row_sums(self.words[numbers].astype(np.float64), counts), counts

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its probability among the known ones.

        Text without a letter, and any text if no language is known, is
        undetermined with probability 0.  Ties go to the first language.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores, counts = self.scores(texts)
        best = scores.argmax(axis=1)
        certain = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[i] if n else UNDETERMINED for i, n in zip(best, counts)], \
            np.where(counts > 0, certain, 0.0)


def _piece_counts(vocabulary: Vocabulary, trie: PieceTrie, languages: list[str]):
    def run(batches):
        counts = np.zeros((len(languages), len(vocabulary.pieces)), np.int64)
        for batch in slices(batches):
            of_language = {name: {} for name in languages}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                seen = of_language[lang]
                for word in letter_runs(text):
                    seen[word] = seen.get(word, 0) + 1
            for number, seen in enumerate(of_language.values()):
                if seen:
                    pieces, sizes = Lattice([(" " + w).encode() for w in seen], trie, vocabulary.byte_ids) \
                        .best(vocabulary.scores)
                    np.add.at(counts[number], pieces, np.repeat(np.fromiter(seen.values(), np.int64), sizes))
        number, piece = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), pa.array(piece), pa.array(counts[number, piece])], names=["language", "piece", "n"])
    return run


def train(labelled: DataFrame, vocabulary: Vocabulary, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit the piece probabilities of each ``lang`` from labelled ``doc_id, text, lang`` rows.

    Of a language with more than ``per_language`` rows, rows are drawn by a
    hash of their id, about that many.  What reaches the driver is a count
    per language and piece, bounded by the vocabulary.  Rows without text
    or language are left out.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages, trie = sorted(sizes), PieceTrie(vocabulary.pieces)
    table = np.full((len(vocabulary.pieces), len(languages)), 0.1)
    if languages:
        share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))))
        drawn = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
        counts = labelled.where(drawn).select("text", "lang") \
            .mapInArrow(_piece_counts(vocabulary, trie, languages), "language long, piece long, n long") \
            .groupBy("language", "piece").agg(F.sum("n").alias("n")).toPandas()
        table[counts["piece"], counts["language"]] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)), trie, vocabulary.byte_ids)


def _predicted_rows(model: LanguageModel, keep: float | None = None):
    def run(batches):
        warm = reused(model.name, lambda: model)
        for batch in slices(batches):
            names, scores = warm.predict(batch.column("text").to_pylist())
            if keep is None:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                                 names=[*batch.schema.names, "lang_pred", "score"])
            else:
                yield batch.filter(pa.array([n != UNDETERMINED for n in names]) if not keep else
                                   pa.array([n != UNDETERMINED and s >= keep for n, s in zip(names, scores)]))
    return run


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row; only the text is looked at."""
    return docs.select("doc_id", "text").mapInArrow(
        _without_text(_predicted_rows(model)), "doc_id long, lang_pred string, score double")


def _without_text(rows):
    def run(batches):
        for batch in rows(batches):
            yield batch.drop_columns(["text"])
    return run


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """Keep the rows whose language is determined with at least ``least`` probability, all columns as they are."""
    return docs.mapInArrow(_predicted_rows(model, least), docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the ids that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model trained on labelled documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out()), Vocabulary.load(default_model_path()))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
