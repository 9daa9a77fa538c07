"""Token sequences of a fixed length, filled with documents by first-fit decreasing.

Documents are dealt at random into groups, each packed on its own.  In a
group the longest piece comes first, and every piece goes into the first
sequence with enough room.  A tournament tree over the free room of all
sequences finds that one in logarithmic time.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.pieces import WordIndex, row_sums
from reelmart.llm.textbytes import slices
from reelmart.llm.warm import reused
from reelmart.session import stored

CAPACITY = 4096
END_OF_DOCUMENT = 2
# Tokens of a group on average; more groups leave more half-empty last sequences.
GROUP_TOKENS = 8_000_000

_SPACES = " \t\n\v\f\r\x85\xa0"
_LETTERS, _DIGITS = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
# Parts of Latin text in lower case that the tokenizer never joins; an apostrophe belongs to the letters after it.
_LATIN_PARTS = re.compile(f"'?[{_LETTERS}]+|[{_DIGITS}]+|[^{_SPACES}{_LETTERS}{_DIGITS}]+")
_OTHER_PARTS = re.compile("[^ \t\n\v\f\r]+")
_BEYOND_LATIN = re.compile("[^\0-\xff]")


def default_tokenizer_path() -> str:
    """The word tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Token ids of texts by a tokenizer that ignores case and white space and never joins words.

    The ids of a word are remembered, as most words of a text have been seen before.
    """

    def __init__(self, definition: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer
        self.definition, self.most_words = definition, most_words
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.index = WordIndex(most_words)
        self.ids, self.stops = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __reduce__(self):
        return WordTokenizer, (self.definition, self.most_words)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and their number per text."""
        words = [[] if not t else _OTHER_PARTS.findall(t) if _BEYOND_LATIN.search(t) else
                 _LATIN_PARTS.findall(t.lower()) for t in texts]
        new, emptied = self.index.new_words(words)
        if emptied:
            self.ids, self.stops = np.zeros(0, np.int32), np.zeros(1, np.int64)
        if new:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.int32)])
            self.stops = np.concatenate([self.stops, self.stops[-1] + np.cumsum(sizes)])
        numbers, counts = self.index.of(words)
        begins = self.stops[numbers]
        sizes = self.stops[numbers + 1] - begins
        places = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return self.ids[places], row_sums(sizes, counts)


def _piece_rows(definition: str, end: int, capacity: int, with_ids: bool):
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = reused(("words", hash(definition)), lambda: WordTokenizer(definition))
        for batch in slices(batches):
            ids, counts = tokenizer.encode(batch.column("text").to_pylist())
            stops = np.cumsum(counts + 1)
            whole = np.full(stops[-1], end, "<u4")
            inside = np.ones(len(whole), bool)
            inside[stops - 1] = False
            whole[inside] = ids
            pieces = -(-(counts + 1) // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(capacity, counts[row] + 1 - start)
            low = (stops - counts - 1)[row] + start
            sums = [zlib.crc32(whole[a:b]) for a, b in zip(low.tolist(), (low + length).tolist())]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length),
                       pa.array(sums, pa.int64()), pa.array(counts[row] + 1)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)),
                                                        pa.array(whole.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, end: int = END_OF_DOCUMENT, capacity: int = CAPACITY,
                 with_ids: bool = True) -> DataFrame:
    """Token ids of every row's text, closed by ``end`` and cut every ``capacity`` ids.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens`` and, if wanted,
    ``ids``.  NULL counts as empty text, which is one piece of one id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(_piece_rows(definition, end, capacity, with_ids), schema)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every length and its offset there; no length may exceed ``capacity``.

    Lengths are placed from the largest on, each into the first bin with room.
    """
    # At most one bin stays half empty or more, so this many bins are enough.
    bins = max(1, 2 * int(lengths.sum()) // capacity + 1)
    leaves = 1 << (bins - 1).bit_length()
    free = [capacity] * (2 * leaves)  # node i has the most room of the nodes 2i and 2i + 1
    target, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        target[item], offset[item] = node - leaves, capacity - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            room = max(free[2 * node], free[2 * node + 1])
            if free[node] == room:
                break
            free[node] = room
    return target, offset


def _packed_group(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        target, offset = first_fit_decreasing(table["length"].to_numpy(), capacity)
        group = table["group"].to_numpy() << 32
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(group + target)) \
            .append_column("offset", pa.array(offset))
    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Place pieces of ``length`` tokens into sequences of at most ``capacity``; adds ``sequence_id, offset``.

    The pieces of a sequence follow each other without gaps from offset 0.
    All other columns stay.  Groups are drawn by row, so rows that repeat an
    id are spread as well.
    """
    pieces = stored(pieces.withColumn("group", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-(pieces.agg(F.sum("length")).first()[0] or 0) // group_tokens))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.drop("group").dtypes)
    return pieces.withColumn("group", F.pmod(F.xxhash64("group"), F.lit(groups)).cast("long")).groupBy("group") \
        .applyInArrow(_packed_group(capacity), f"{fields}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4,096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(token_pieces(docs, default_tokenizer_path(), with_ids=False)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
