"""Spelling variants of frequent words, grouped under the form that is written most.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Such words have letter counts at a squared distance of two
at most, and their lengths differ by one at most.  The distances of a block
of words come from one matrix product (its Gram matrix); pairs that pass are
then compared letter by letter.

Blocks hold words of two adjacent lengths m and m + 1 that also share their
first m // 2 characters, or their last m - m // 2: one edit leaves one of
both unchanged, so every near pair meets in a block, and the work follows
the number of words and not its square.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import stored

LEAST_LENGTH = 5
LEAST_COUNT = 3
# Words that one task compares at once; larger blocks are searched piece by piece.
BLOCK_WORDS = 2000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FIELDS = ["block", "piece", "shorter", "at_end", "word", "n"]


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Return ``word, n`` of all runs of Latin letters (to U+00FF) in ``text``, with A-Z in lower case.

    Shorter and rarer words are left out.  NULL and empty texts have none.
    """
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).where(F.char_length("word") >= least_length) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def letter_distances(words: list[str]) -> np.ndarray:
    """Squared distances between the letter counts of all pairs of words."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    letters, column = np.unique(codes, return_inverse=True)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    counts = np.bincount(owner * len(letters) + column, minlength=len(words) * len(letters)) \
        .reshape(len(words), len(letters)).astype(np.float64)
    gram = counts @ counts.T
    size = np.diag(gram)
    return size[:, None] + size[None, :] - 2 * gram


def near_pairs(block, piece, shorter, at_end, words: list[str]):
    """Places of all near pairs of the same block that this block is to count."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    a, b = np.nonzero(np.triu(letter_distances(words) <= 2, 1))
    good = (block[a] == block[b]) & (np.minimum(length[a], length[b]) == shorter[a]) \
        & ((piece[a] != piece[b]) | (piece[a] >= 0))
    for i, j, half, last in zip(*(x[good].tolist() for x in (a, b, shorter[a] // 2, at_end[a]))):
        x, y = words[i], words[j]
        # Pairs that share both halves meet twice; the block of the first half counts them.
        if one_edit_apart(x, y) and not (last and x[:half] == y[:half]):
            yield i, j


def _near_words(batches):
    """Per word and group of blocks its near words and the most frequent of them; rows arrive sorted by block."""
    held = {name: [] for name in _FIELDS}

    def searched(stop):
        done = {name: values[:stop] for name, values in held.items()}
        for values in held.values():
            del values[:stop]
        words, n, best = done["word"], done["n"], {}
        columns = (np.array(done[name], np.int64) for name in _FIELDS[:4])
        for pair in near_pairs(*columns, words):
            for i, j in (pair, pair[::-1]):
                near = -n[j], words[j]
                count, form = best.get(words[i], (0, near))
                best[words[i]] = count + 1, min(form, near)
        return pa.RecordBatch.from_arrays(
            [pa.array(best, pa.string()), pa.array([c for c, _ in best.values()], pa.int64()),
             pa.array([-f[0] for _, f in best.values()], pa.int64()),
             pa.array([f[1] for _, f in best.values()], pa.string())], names=["word", "n_near", "form_n", "form"])

    for batch in batches:
        for name, column in zip(_FIELDS, batch.columns):
            held[name] += column.to_pylist()
        # Whole blocks are searched together while they have few words.
        blocks = np.array(held["block"], np.int64)
        stops = np.flatnonzero(np.diff(blocks)) + 1
        cuts = [0]
        for before, stop in pairwise([0, *stops.tolist()]):
            if stop - cuts[-1] > 512 and before > cuts[-1]:
                cuts.append(before)
        for low, high in pairwise(cuts):
            yield searched(high - low)
    if held["block"]:
        yield searched(len(held["block"]))


def _blocks(words: DataFrame, least_length: int) -> DataFrame:
    """Every word once for each block that it shares with others; large blocks in pairs of pieces."""
    keys = F.expr(f"""
        filter(flatten(transform(array(char_length(word), char_length(word) - 1), m -> array(
            struct(m as shorter, 0 as at_end, substring(word, 1, m div 2) as half),
            struct(m as shorter, 1 as at_end, right(word, m - m div 2) as half)))), k -> k.shorter >= {least_length})""")
    rows = words.select("word", "n", F.explode(keys).alias("k")).select(
        "word", "n", "k.shorter", "k.at_end", F.xxhash64("k.shorter", "k.at_end", "k.half").alias("key"))
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1").withColumn(
        "pieces", F.expr(f"if(members <= {BLOCK_WORDS}, 1, cast(ceil(2 * members / {BLOCK_WORDS}) as int))"))
    # Pairs within a piece count where it meets the next one; elsewhere the piece's number is negative.
    return rows.join(sizes, "key") \
        .withColumn("own", F.expr("cast(pmod(xxhash64(word), pieces) as int)")) \
        .withColumn("other", F.explode(F.expr("sequence(0, pieces - 1)"))).where("pieces = 1 or other <> own") \
        .select(F.expr("xxhash64(key, least(own, other), greatest(own, other))").alias("block"),
                F.expr("cast(if(other = (own + 1) % pieces, own, -1 - own) as long)").alias("piece"),
                F.col("shorter").cast("long").alias("shorter"), F.col("at_end").cast("long").alias("at_end"), "word", "n")


def follow_to_last(links: DataFrame) -> DataFrame:
    """Return ``word, root`` for ``word, form``: the end of the chain of forms that starts at each word.

    Chains have no circles, as counts grow along them.  Every pass doubles
    the steps that are taken at once.
    """
    reached = stored(links.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moving")), "forms")
        reached = moved.select("word", "root")
        if moved.where("moving").isEmpty():
            return reached


def group_variants(counts: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Group words with counts, ``word, n``, under the form that each is a variant of.

    ``form`` is the near word with the largest count (of equal ones the
    first by code point) if that is at least twice the word's own, else
    NULL; ``root`` is the last form of the chain, or the word itself.
    Returns ``word, form, root, n, n_near, form_n``.  Words must be distinct
    and have ``least_length`` characters or more; others are left out.
    """
    words = stored(counts.select("word", F.col("n").cast("long")).where(F.char_length("word") >= least_length), "words")
    near = _blocks(words, least_length).repartition("block").sortWithinPartitions("block") \
        .mapInArrow(_near_words, "word string, n_near long, form_n long, form string") \
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
    formed = stored(words.join(near.select("word", "n_near", F.col("best.form").alias("form"),
                                           (-F.col("best.col1")).alias("form_n")), "word", "left")
                    .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                            F.expr("if(form_n >= 2 * n, form, null)").alias("form"),
                            F.expr("if(form_n >= 2 * n, form_n, null)").alias("form_n")), "variants")
    roots = follow_to_last(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
