"""Document fingerprints by one-permutation MinHash, in DataFrame expressions only.

Each word shingle is hashed once; the top bits of the hash choose its bin
and the smallest hash of each bin is kept.  Empty bins borrow from bins in
a hashed order until one is filled (optimal densification, Shrivastava
2017).  Of every bin the eight lowest bits are stored, and the likeness of
two fingerprints is corrected for bins that agree by chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.textbytes import mix
from reelmart.session import stored

BINS = 256
SHINGLE_WORDS = 5
# Bits of a stored bin, and how many bins a long holds.
_BITS, _PER_LONG = 8, 8
# Documents whose ids differ only in this many low bits are put in order by one task.
_ID_BITS = 10
_ATTEMPTS = 6


def _tried(b: Column, attempt: int) -> Column:
    """The bin that empty bin ``b`` asks at an attempt: a universal hash, the same for all texts."""
    factor, start = (int(v) % 8_191 for v in mix(np.arange(2, dtype=np.uint64), 21 + attempt))
    return (b * factor + start) % 8_191 % BINS


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``; Spark would repeat it inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_fingerprint(df: DataFrame, text: str, target: str) -> DataFrame:
    """Add the fingerprint of column ``text``, as packed longs; text without words has an empty one.

    Words are split at white space and lower-cased.  Text with fewer words
    than a shingle is one shingle.
    """
    shift = 64 - (BINS.bit_length() - 1)
    last = (1 << shift) - 1
    words, hashes, lows = "__words", "__hashes", "__lows"
    following = ", ".join(f"get({words}, i + {k})" for k in range(1, SHINGLE_WORDS))
    # The largest hash of every bin is added, and stands for "empty" where it is the smallest.
    ends = F.array(*(F.lit((b << shift) + last) for b in range(-BINS // 2, BINS // 2)))
    df = (df.withColumn(words, F.transform(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""),
                                           lambda w: F.xxhash64(w)))
          .withColumn(hashes, F.sort_array(F.concat(ends, F.expr(f"""transform(
              slice({words}, 1, greatest(size({words}) - {SHINGLE_WORDS - 1}, 1)),
              (x, i) -> xxhash64(x, {following}))"""))))
          .withColumn(lows, F.expr(f"""filter({hashes}, (x, i) ->
              i = 0 or shiftright(x, {shift}) <> shiftright(get({hashes}, i - 1), {shift}))""")))

    def borrowed(filled, bins, value, b):
        tried = (F.get(filled, _tried(b, k)) for k in range(_ATTEMPTS))
        # Few bins are filled if these all fail; the one with the smallest hash lends.
        lender = F.array_min(F.transform(bins, lambda j: F.hash(b, j).bitwiseAND(F.lit(-BINS)) + j))
        return F.coalesce(value, *tried, F.get(filled, lender.bitwiseAND(F.lit(BINS - 1))))

    def packed(values):
        return F.transform(F.sequence(F.lit(1), F.lit(BINS), F.lit(_PER_LONG)), lambda start: F.aggregate(
            F.slice(values, start, F.lit(_PER_LONG)), F.lit(0).cast("long"),
            lambda whole, v: F.shiftleft(whole, _BITS).bitwiseOR(v.bitwiseAND(F.lit((1 << _BITS) - 1)))))

    def densified(filled):
        bins = F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.get(filled, b).isNotNull())
        return _let(bins, lambda bins: F.transform(filled, lambda value, b: borrowed(filled, bins, value, b)))

    marked = F.transform(lows, lambda v: F.when(v.bitwiseAND(F.lit(last)) != last, v))
    return df.withColumn(target, F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(
        _let(_let(marked, densified), packed))).drop(words, hashes, lows)


def fingerprint_text(packed: str) -> Column:
    """A fingerprint as hexadecimal digits, two per bin."""
    return F.lower(F.array_join(F.transform(packed, lambda v: F.lpad(F.hex(v), 16, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, from 0 to 1.

    Bins that agree by chance, one in 256 of those that differ, are taken
    off.  Two texts without words are alike, one without is like no other.
    """
    ones = F.lit(0x0101010101010101)

    def differing(x, y):
        z = x.bitwiseXOR(y)
        for step in (1, 2, 4):
            z = z.bitwiseOR(F.shiftright(z, step))
        return F.bit_count(z.bitwiseAND(ones))

    count = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    by_chance = 1 / (1 << _BITS)
    estimate = F.greatest(F.lit(0.0), (1 - count / BINS - by_chance) / (1 - by_chance))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(estimate)


def _range_followers(texts: DataFrame) -> DataFrame:
    """For each range of ids: the text and fingerprint of the first document after it, in descending order.

    After the last range comes the first again.  Only the largest id of each range is put in one order.
    """
    tops = stored(texts.groupBy("range").agg(F.max("doc_id").alias("top")), "ranges")
    down = Window.orderBy(F.desc("range"))
    everything = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = tops.select("range", F.coalesce(F.lead("top").over(down), F.max("top").over(everything)).alias("doc_id"))
    found = after.join(texts.select("doc_id", "text"), "doc_id").groupBy("range").agg(F.max("text").alias("after_text"))
    return with_fingerprint(found, "after_text", "after_packed")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare them.

    In the edited copy the last half of the text (rounded down) gives way to
    as much of the beginning of the next document, in descending order of
    ids; after the smallest id comes the largest.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    NULL counts as empty text; rows without an id are left out; rows that
    repeat an id follow each other in descending order of their texts; other
    columns are ignored.

    Ids are put in order in ranges of bounded size, all in one shuffle.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .where("doc_id is not null").withColumn("range", F.shiftright("doc_id", _ID_BITS))
    order = Window.partitionBy("range").orderBy(F.desc("doc_id"), F.desc("text"))
    own = with_fingerprint(texts.withColumn("next_text", F.lead("text").over(order)), "text", "packed")
    paired = own.withColumn("next_packed", F.lead("packed").over(order)).join(_range_followers(texts), "range")
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half),
                      F.substring(F.coalesce("next_text", "after_text"), F.lit(1), half))
    compared = with_fingerprint(paired.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), edited.alias("edited"), "packed",
        F.coalesce("next_packed", "after_packed").alias("next_packed")), "edited", "edited_packed")
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text("packed").alias("fingerprint"), fingerprint_text("edited_packed").alias("edited_fingerprint"),
        likeness("packed", "edited_packed").alias("near_edited"), likeness("packed", "next_packed").alias("near_next"))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return compare_edited(spark.read.parquet(f"{folder}/documents.parquet"))
