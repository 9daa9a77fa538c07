"""Documents joined by the Jaccard similarity of their word shingles.

The join is exact.  Candidates come from signatures: the hash space is cut
into ranges, and two sets that differ in at most d shingles agree on all but
d ranges, so of their first d + 1 non-empty ranges (fullest first) at least
one is the same in both.  Sets with fewer non-empty ranges also meet in the
shingles that come first in hash order, of which two linked sets share at
least one.  Documents with a common signature, directly or through others,
form a block, and each block is searched for the pairs that reach the
required overlap with DivideSkip (Li, Lu and Lu, 2008): the short inverted
lists are heap-merged, the long ones probed by binary search.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.components import broadcast_if_small
from reelmart.llm.textbytes import (LOWER_ASCII, SPACED_WORDS, mix, prefix_hashes, shingle_hashes,
                                    slices, span_hashes, utf8, word_spans)
from reelmart.llm.warm import release
from reelmart.operators.components import connected_components
from reelmart.session import stored

# Documents one task may hold at once; larger blocks are searched piece by piece.
BLOCK_DOCUMENTS = 4000
_BAND_GROWTH = 1.3


@dataclass(frozen=True)
class Likeness:
    """Link documents whose ``words``-word shingle sets have Jaccard >= high / low."""

    words: int = 5
    high: int = 80
    low: int = 100

    def needed(self, a: int, b: int) -> int:
        """The overlap at which sets of sizes ``a`` and ``b`` are linked."""
        return -(-self.high * (a + b) // (self.high + self.low))


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    data, offsets = utf8(column)
    data = LOWER_ASCII[data]
    starts, ends, rows = word_spans(data, offsets, SPACED_WORDS)
    hashes, rows = shingle_hashes(span_hashes(prefix_hashes(data), starts, ends), rows, words)
    cuts = np.searchsorted(rows, np.arange(len(column) + 1))
    return [np.unique(hashes[cuts[i]:cuts[i + 1]]) for i in range(len(column))]


def _bands(size: int, like: Likeness):
    """Size bands in which a set of ``size`` can meet a set of another size."""
    low = like.high // (like.low - like.high)
    smallest = -(-size * like.high // like.low)
    while low <= size:
        above = max(low + 1, int(low * _BAND_GROWTH))
        if above > smallest:
            yield low, above - 1
        low = above


def signatures(shingles: np.ndarray, like: Likeness) -> np.ndarray:
    """Hashes of which any linked, different set has at least one in common."""
    keys = []
    per_range = 2 * like.high / (3 * (like.low - like.high))
    for low, high in _bands(len(shingles), like):
        differ = high * (like.low - like.high) // like.high
        ranges = max(differ + 1, int(high / per_range))
        place = ((shingles >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(place, prepend=place[0] + np.uint64(1)))
        marks = mix(np.add.reduceat(mix(shingles, 3), first) + place[first], low)
        if len(first) > differ:
            counts = np.diff(first, append=len(shingles))
            marks = marks[np.lexsort((marks, -counts))[:differ + 1]]
        else:  # too few non-empty ranges to promise a common one: such sets meet in their first shingles
            size = len(shingles)
            overlap = like.needed(size, max(low, -(-like.high * size // like.low)))
            marks = np.append(marks, mix(mix(shingles[:size - overlap + 1], 5), low))
        keys.append(marks)
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _name(shingles: np.ndarray, seed: int = 1) -> int:
    """A 64-bit name of the whole set."""
    return int(mix(shingles, seed).sum(dtype=np.uint64).view(np.int64))


def _profiles(like: Likeness):
    def run(batches):
        release()
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), like.words)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array([_name(s, seed) for s in sets], pa.int64()) for seed in (1, 2))],
                names=["doc_id", "n_shingles", "set_a", "set_b"])
    return run


def _signature_rows(like: Likeness):
    def run(batches):
        for batch in slices(batches):
            keys, owners = [], []
            seen = set()
            for s in shingle_sets(batch.column("text"), like.words):
                name = _name(s)
                if not len(s) or name in seen:
                    continue
                seen.add(name)
                keys.append(signatures(s, like))
                owners.append(np.full(len(keys[-1]), name, np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners))],
                    names=["signature", "set_a"])
    return run


def _edges_of_runs(batches):
    """Link every set of a signature to the first one; rows arrive sorted by signature."""
    last = None
    for batch in batches:
        keys, sets = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(keys):
            continue
        first = np.diff(keys, prepend=keys[0]) != 0
        heads = np.flatnonzero(np.concatenate([[True], first[1:]]))
        lead = np.repeat(sets[heads], np.diff(heads, append=len(keys)))
        if last is not None and last[0] == keys[0]:
            lead[:heads[1] if len(heads) > 1 else len(keys)] = last[1]
        last = keys[-1], lead[-1]
        pairs = np.unique(np.stack([lead, sets])[:, lead != sets], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def _with_partners(sets: list[np.ndarray], like: Likeness) -> list[int]:
    """Numbers of the sets that may have a partner, those with the fewest shingles of their own first.

    A set that shares too few shingles with all others together can reach
    the overlap with none of them, so nothing is lost without it.
    """
    sizes, left = np.array([len(s) for s in sets]), np.arange(len(sets))
    while len(left):
        _, number, counts = np.unique(np.concatenate([sets[i] for i in left]), return_inverse=True, return_counts=True)
        size = sizes[left]
        shared = np.bincount(np.repeat(np.arange(len(left)), size), weights=counts[number] > 1, minlength=len(left))
        good = shared >= like.needed(size, np.maximum(-(-like.high * size // like.low), size.min()))
        if good.all():
            return left[np.argsort(size - shared, kind="stable")].tolist()
        left = left[good]
    return []


def _overlapping(tokens: list[int], lists: dict[int, list[int]], sizes: list[int], like: Likeness, wanted):
    """Places in the inverted lists whose sets reach the overlap with ``tokens``, found by DivideSkip.

    Only places for which ``wanted`` is true when they are reached are looked at.
    """
    least = -(-like.high * len(tokens) // like.low)
    found = sorted((lists[t] for t in tokens if t in lists), key=len)
    if len(found) < least:
        return
    keep = min(least - 1, int(least / (0.1 * log2(len(found[-1]) + 1) + 1)))
    short, long = found[:len(found) - keep], found[len(found) - keep:]
    merged = heapq.merge(*short)
    current = next(merged, None)
    while current is not None:
        count, following = 1, next(merged, None)
        while following == current:
            count, following = count + 1, next(merged, None)
        need = like.needed(len(tokens), sizes[current])
        if count >= need - keep and wanted(current):
            for at, entries in enumerate(long):
                if count >= need or count + len(long) - at < need:
                    break
                k = bisect_left(entries, current)
                count += k < len(entries) and entries[k] == current
            if count >= need:
                yield current
        current = following


def search_block(ids: list[int], sets: list[np.ndarray], like: Likeness):
    """Yield a link ``(id, earlier id)`` whenever it joins two components of the block.

    Each set is searched among the earlier ones.  Those in the component of
    the first set have inverted lists of their own: one link to any of them
    will do, so in a large group of copies most searches end at once.
    """
    order = _with_partners(sets, like)
    sizes = [len(sets[i]) for i in order]
    root = list(range(len(order)))
    first_lists: dict[int, list[int]] = {}
    other_lists: dict[int, list[int]] = {}
    apart = 0

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for n, q in enumerate(order):
        tokens = sets[q].tolist()
        apart += 1
        for lists in (first_lists, other_lists):
            if apart == 1:
                break
            for other in _overlapping(tokens, lists, sizes, like, lambda i: find(i) != find(n)):
                root[find(other)] = find(n)
                apart -= 1
                yield ids[q], ids[order[other]]
                if apart == 1 or lists is first_lists:
                    break
        lists = first_lists if find(n) == find(0) else other_lists
        for t in tokens:
            lists.setdefault(t, []).append(n)


def count_partners(sets: list[np.ndarray], copies: list[int], pieces: list[int], like: Likeness) -> np.ndarray:
    """For each set the number of texts whose different sets reach the overlap with it; ``copies`` has the texts of each.

    Sets with the same negative piece are not compared with each other.
    Shingles that many sets have are counted by a matrix product, the others
    along their inverted lists.
    """
    out = np.zeros(len(sets), np.int64)
    order = np.array(_with_partners(sets, like), np.int64)
    n = len(order)
    if n < 2:
        return out
    sizes = np.array([len(sets[i]) for i in order])
    weights, piece = np.array(copies)[order], np.array(pieces)[order]
    _, number, lengths = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    common = np.zeros((n, n), np.float32)
    frequent = lengths > max(16, n // 16)
    column = np.cumsum(frequent) - 1
    many = frequent[number]
    columns, owners = column[number[many]], owner[many]
    by_column = np.argsort(columns, kind="stable")
    columns, owners = columns[by_column], owners[by_column]
    for low in range(0, int(frequent.sum()), 1024):
        a, b = np.searchsorted(columns, (low, low + 1024))
        has = np.zeros((n, 1024), np.float32)
        has[owners[a:b], columns[a:b] - low] = 1
        common += has @ has.T
    lists = owner[np.argsort(number, kind="stable")]
    begins = np.cumsum(lengths) - lengths
    cuts = np.cumsum(sizes) - sizes
    for q in range(n):
        rare = number[cuts[q]:cuts[q] + sizes[q]]
        rare = rare[~frequent[rare] & (lengths[rare] > 1)]
        ends = np.cumsum(lengths[rare])
        if len(rare):
            places = np.arange(ends[-1]) + np.repeat(begins[rare] - ends + lengths[rare], lengths[rare])
            common[q] += np.bincount(lists[places], minlength=n)
        linked = common[q] >= like.needed(sizes[q], sizes)
        linked[q] = False
        if piece[q] < 0:
            linked &= piece != piece[q]
        out[order[q]] = weights[linked].sum()
    return out


def _search(like: Likeness, count_links: bool):
    """Links between components and, as links of sets to themselves, the number of partners of each set."""
    def run(batches):
        block, ids, sets, copies, pieces = None, [], [], [], []

        def links():
            pairs = [(a, b, 0) for a, b in search_block(ids, sets, like)] if len(ids) > 1 else []
            if pairs and count_links:
                pairs += [(i, i, n) for i, n in zip(ids, count_partners(sets, copies, pieces, like).tolist()) if n]
            return pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in pairs], pa.int64()) for i in range(3)], names=["a", "b", "partners"])

        for batch in batches:
            for key, doc, packed, same, piece in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if key != block:
                    yield links()
                    block, ids, sets, copies, pieces = key, [], [], [], []
                ids.append(doc)
                sets.append(np.frombuffer(packed, np.uint64))
                copies.append(same)
                pieces.append(piece)
        yield links()
    return run


def _packed_sets(like: Likeness):
    def run(batches):
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), like.words)
            wanted = [len(s) > 0 and _name(s) == name
                      for s, name in zip(sets, batch.column("set_a").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("block"),
                 pa.array([s.tobytes() for s in sets], pa.binary()), batch.column("copies"), batch.column("piece")],
                names=["doc_id", "block", "shingles", "copies", "piece"]).filter(pa.array(wanted, pa.bool_()))
    return run


def _without_chains(blocks: DataFrame, near: DataFrame) -> DataFrame:
    """Replace each large block by smaller ones, which overlap: a set of ``near`` with all that it leads.

    Texts that have only passages in common chain up to blocks that grow with
    the corpus.  Sets with a common signature have the same leading set for
    it, so every pair of them is still in one block.
    """
    large = blocks.groupBy("component").count().where(F.col("count") > BLOCK_DOCUMENTS).select("component")
    chained = blocks.join(large, "component", "left_semi").select("node")
    led = near.union(near.select("a", F.col("a").alias("b"))).distinct().toDF("component", "node")
    return blocks.join(large, "component", "left_anti").unionByName(led.join(chained, "node", "left_semi"))


def jaccard_components(docs: DataFrame, like: Likeness = Likeness(), count_links: bool = False,
                       tell_repeated: bool = False) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every distinct document id.

    Texts are lower-cased (A-Z) and split at white space.  A text with fewer
    words than a shingle is one shingle; NULL, empty and blank texts have
    none and are linked with nothing.  Equal sets are always linked.  Rows
    without an id are left out; of rows that repeat an id one text counts.
    Other columns are ignored.  ``count_links`` adds ``n_links``, the number
    of other documents that each one is linked with directly.
    ``tell_repeated`` adds ``one_text``, false for ids that rows with
    different texts share.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    profile = stored(texts.mapInArrow(
        _profiles(like), "doc_id long, n_shingles long, set_a long, set_b long"), "sets") \
        .groupBy("doc_id").agg(
            F.min(F.struct("n_shingles", "set_a", "set_b")).alias("s"),
            F.max(F.struct("n_shingles", "set_a", "set_b")).alias("t")) \
        .select("doc_id", "s.*", (F.col("s") == F.col("t")).alias("one_text"))
    same = ["n_shingles", "set_a", "set_b"]
    groups = stored(profile.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
                    "groups")
    near = stored(texts.mapInArrow(_signature_rows(like), "signature long, set_a long")
                  .repartition("signature").sortWithinPartitions("signature", "set_a")
                  .mapInArrow(_edges_of_runs, "a long, b long"), "near")
    blocks = connected_components(near)
    if not count_links:
        blocks = _without_chains(blocks, near)
    sizes = blocks.groupBy("component").agg(F.count("*").alias("n")).withColumn(
        "pieces", F.when(F.col("n") <= BLOCK_DOCUMENTS, 1).otherwise(F.ceil(2 * F.col("n") / BLOCK_DOCUMENTS)))
    # A large block is cut into pieces; every pair of pieces is searched together.  Partners within a piece
    # count where it meets the next one; elsewhere its number is negative.
    members = stored(
        groups.join(blocks, F.col("set_a") == F.col("node")).join(sizes, "component")
        .withColumn("piece", F.pmod(F.xxhash64("first_id"), F.col("pieces")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces").cast("long") - 1)))
        .where("pieces = 1 or other <> piece")
        .select(F.col("first_id").alias("doc_id"), "set_a", "copies", F.xxhash64(
            "component", F.least("piece", "other"), F.greatest("piece", "other")).alias("block"),
            F.expr("if(other = (piece + 1) % pieces, piece, -1 - piece)").cast("long").alias("piece")), "blocks")
    links = texts.join(broadcast_if_small(members, 32), "doc_id") \
        .mapInArrow(_packed_sets(like), "doc_id long, block long, shingles binary, copies long, piece long") \
        .select("block", "doc_id", "shingles", "copies", "piece").repartition("block").sortWithinPartitions("block", "doc_id") \
        .mapInArrow(_search(like, count_links), "a long, b long, partners long")
    if count_links:
        links = stored(links, "links")
    joined = connected_components(links)
    classes = groups.join(joined, F.col("first_id") == F.col("node"), "left") \
        .select(*same, "first_id", "copies", F.coalesce("component", "first_id").alias("component_id"))
    columns = ["doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")]
    if count_links:
        partners = links.where("a = b").groupBy(F.col("a").alias("first_id")).agg(F.sum("partners").alias("partners"))
        classes = classes.join(partners, "first_id", "left")
        columns.append(F.expr("coalesce(copies - 1 + coalesce(partners, 0), 0)").alias("n_links"))
    return profile.join(classes, same, "left").select(*columns, *["one_text"] * tell_repeated)


def keep_one_per_group(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """Keep of every group of linked documents the one with the smallest id.

    All columns are kept as they are.  Rows without an id stay, and so do
    rows with different texts that share an id, as one of them may be unique.
    """
    removed = stored(jaccard_components(docs, like, tell_repeated=True).where("component_id <> doc_id and one_text")
                     .select(F.col("doc_id").alias("__removed_id")), "removed")
    removed = broadcast_if_small(removed, 0)  # so that the texts stay where they are
    return docs.join(removed, docs["doc_id"] == removed["__removed_id"], "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to at least 90 %, and the links of each document."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"), Likeness(3, 90, 100), count_links=True)
