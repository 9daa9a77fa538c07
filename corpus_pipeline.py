"""Prepare a corpus of documents for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it
keeps, with their columns; the last one adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import decontamination, jaccard_join, language_id, personal_data, sentence_pieces
from reelmart.llm.pieces import Vocabulary, default_model_path
from reelmart.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or with no language that is more likely than all others together."""
    model = language_id.train(docs, Vocabulary.load(default_model_path()))
    return language_id.keep_identified(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents whose five-word shingles agree to at least 80 %."""
    return jaccard_join.keep_one_per_group(docs, jaccard_join.Likeness(5, 80, 100))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a text of the benchmark table."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and bring the number of characters up to date."""
    field = personal_data.ShapeField.train(personal_data.labelled_examples(spark))
    masked = personal_data.mask_personal_data(docs, field)
    if "n_chars" not in docs.columns:
        return masked
    kind = docs.schema["n_chars"].dataType
    return masked.withColumn("n_chars", F.char_length("text").cast(kind))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids as ``pieces``; ``text`` becomes what they decode to."""
    vocabulary = Vocabulary.load(default_model_path())
    return sentence_pieces.encode_documents(docs, vocabulary, decoded="text")


STAGES = [
    ("identify language", identify_language),
    ("drop near copies", drop_near_copies),
    ("drop benchmark copies", drop_benchmark_copies),
    ("mask personal data", mask_personal_data),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents table; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
