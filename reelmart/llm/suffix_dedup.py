"""Removal of long byte strings that occur more than once anywhere in a corpus.

Every ``length``-byte string contains a byte n-gram with the smallest hash,
its anchor, and equal strings have equal anchors at equal places.  So only
text around anchors that occur more than once is compared.  The suffixes
that start at equal anchors are put in order by a merge sort whose
comparisons find the common extension by binary search over prefix
polynomial hashes, forwards and backwards from the anchor; neighbours in
those orders give the longest common strings, whose bytes are compared.
Text around an anchor that repeats as a whole is recognised by two equal
64-bit hashes, of the anchor and of all of it.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.textbytes import mix, powers, prefix_hashes, slices, span_hashes, utf8
from reelmart.session import stored

LENGTH = 200
_NGRAM = 50


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, ngram: int):
    """For every anchor: its hash, place, row, and the text ``low:high`` whose strings it stands for."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none, none, none, none, prefix_hashes(data)
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - ngram + 1)
    hashes = mix(span_hashes(prefix, at, at + ngram))
    bits = np.uint64(len(data).bit_length())
    low = hashes >> bits << bits | at.astype(np.uint64)
    width, covered = length - ngram + 1, 1
    while covered * 2 <= width:
        low = np.minimum(low[:-covered], low[covered:])
        covered *= 2
    if covered < width:
        low = np.minimum(low[:covered - width], low[width - covered:])
    place = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    sizes = np.diff(offsets)
    long = sizes >= length
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, offsets[:-1][long], 1)
    np.add.at(change, offsets[1:][long] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(change)[:len(place)])
    place = place[starts]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    place = place[first]
    rows = np.searchsorted(offsets, place, side="right") - 1
    return hashes[place], place, rows, starts[first], starts[last] + length, prefix


def _anchor_rows(length: int, ngram: int):
    def run(batches):
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            found, place, rows, low, high, prefix = anchors(data, offsets, length, ngram)
            context = mix(span_hashes(prefix, low, high) + (place - low).astype(np.uint64), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(context.view(np.int64)),
                 batch.column("doc_id").take(pa.array(rows)), pa.array((low - offsets[rows])),
                 pa.array((place - low).astype(np.int32)), pa.array((high - low).astype(np.int32))],
                names=["anchor", "context", "doc_id", "start", "at", "size"])
    return run


def _shared_rows(batches):
    """Of rows sorted by anchor and context keep those whose anchor occurs again.

    ``first`` marks one row of each context, ``again`` contexts that repeat.
    """
    held = None
    last_key = None

    def judged(table, before, after):
        keys = np.stack([table.column(i).to_numpy() for i in (0, 1)])
        full = np.concatenate([before, keys, after], axis=1)
        edge = len(before[0]), len(after[0])
        same = full[:, 1:] == full[:, :-1]
        same[1] &= same[0]
        pad = np.zeros((2, 1), bool)
        ahead = np.concatenate([same, pad], axis=1)[:, edge[0]:full.shape[1] - edge[1]]
        behind = np.concatenate([pad, same], axis=1)[:, edge[0]:full.shape[1] - edge[1]]
        columns = [*table.columns, pa.array(~behind[1]), pa.array(ahead[1] | behind[1])]
        return pa.RecordBatch.from_arrays(columns, names=[*table.schema.names, "first", "again"]) \
            .filter(pa.array(ahead[0] | behind[0]))

    none = np.zeros((2, 0), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            yield judged(held, none if last_key is None else last_key,
                         np.array([[batch.column(i)[0].as_py()] for i in (0, 1)]))
            last_key = np.array([[held.column(i)[-1].as_py()] for i in (0, 1)])
        held = batch
    if held is not None:
        yield judged(held, none if last_key is None else last_key, none)


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common text from places ``a`` and ``b``, up to ``most``, by binary search."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    inverse = powers(len(prefix))[1]
    while len(a) and (low < high).any():
        middle = (low + high + 1) >> 1
        same = (prefix[a + middle] - prefix[a]) * inverse[a] == (prefix[b + middle] - prefix[b]) * inverse[b]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def suffix_order(data: np.ndarray, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 groups: np.ndarray) -> np.ndarray:
    """Merge-sort the suffixes ``starts:ends`` inside each group; all merges of a level run at once.

    ``groups`` is sorted; the result lists suffix numbers, group by group.
    """
    order = np.arange(len(starts))
    first = np.searchsorted(groups, groups)
    size = np.searchsorted(groups, groups, side="right") - first
    inner = order - first

    def before(a, b, ties):
        most = np.minimum(ends[a] - starts[a], ends[b] - starts[b])
        common = common_extension(prefix, starts[a], starts[b], most)
        short = common == most
        less = np.zeros(len(a), bool)
        cut = np.flatnonzero(~short)
        less[cut] = data[starts[a][cut] + common[cut]] < data[starts[b][cut] + common[cut]]
        sizes = ends[a] - starts[a], ends[b] - starts[b]
        less[short] = (sizes[0] < sizes[1])[short] | ((sizes[0] == sizes[1]) & ties)[short]
        return less

    run = 1
    while run < (size.max() if len(size) else 0):
        mine = inner // run
        low = np.minimum((mine ^ 1) * run, size)
        high = np.minimum(low + run, size)
        begin = low.copy()
        left = mine % 2 == 0
        while True:
            active = np.flatnonzero(low < high)
            if not len(active):
                break
            middle = (low[active] + high[active]) >> 1
            other = order[first[active] + middle]
            after = before(other, order[active], ~left[active])  # equal: the left run comes first
            low[active] = np.where(after, middle + 1, low[active])
            high[active] = np.where(after, high[active], middle)
        target = first + (mine // 2) * 2 * run + inner % run + low - begin
        merged = np.empty_like(order)
        merged[target] = order
        order = merged
        run *= 2
    return order


def _neighbour_pairs(left_order, left_common, rank):
    """Pairs that decide every common string of a group, as (a, b, common text on the left).

    Contexts are joined from the longest common left text to the shortest;
    whenever two joined sets are merged, only contexts that become
    neighbours in the right-hand order can gain a longer common string.
    """
    n = len(left_order)
    by_rank = dict(zip(rank, left_order))
    home = list(range(n))
    sets = [[rank[i]] for i in range(n)]

    def find(i):
        while home[i] != i:
            home[i] = home[home[i]]
            i = home[i]
        return i

    for i in sorted(range(n - 1), key=lambda i: -left_common[i]):
        a, b = find(i), find(i + 1)
        if len(sets[a]) < len(sets[b]):
            a, b = b, a
        for r in sets[b]:
            k = bisect_left(sets[a], r)
            for other in sets[a][max(0, k - 1):k + 1]:
                yield by_rank[r], by_rank[other], left_common[i]
            sets[a].insert(k, r)
        home[b], sets[b] = a, []


def shared_extents(contexts: list[bytes], at: np.ndarray, groups: np.ndarray, length: int):
    """For each context: how far text of ``length`` bytes shared with its group reaches around its anchor."""
    text = b"".join(contexts)
    data = np.frombuffer(text, np.uint8)
    sizes = np.array([len(c) for c in contexts], np.int64)
    starts = np.cumsum(sizes) - sizes
    ends, place = starts + sizes, starts + at
    total = len(data)
    back = data[::-1]
    prefix, back_prefix = prefix_hashes(data), prefix_hashes(back)
    right = suffix_order(data, prefix, place, ends, groups)
    left = suffix_order(back, back_prefix, total - place, total - starts, groups)
    rank = np.empty_like(right)
    rank[right] = np.arange(len(right))
    a, b = left[:-1], left[1:]
    common = np.zeros(max(0, len(left) - 1), np.int64)
    near = groups[a] == groups[b] if len(left) > 1 else np.zeros(0, bool)
    common[near] = common_extension(back_prefix, total - place[a[near]], total - place[b[near]],
                                    np.minimum(at[a[near]], at[b[near]]))
    cuts = np.append(np.flatnonzero(np.diff(groups, prepend=groups[0] - 1)), len(groups)).tolist()
    left_list, common_list, ranks = left.tolist(), common.tolist(), rank[left].tolist()
    pairs = [p for i, j in zip(cuts, cuts[1:]) if j - i > 1
             for p in _neighbour_pairs(left_list[i:j], common_list[i:j - 1], ranks[i:j])]
    reach = np.zeros((2, len(contexts)), np.int64)
    if pairs:
        a, b, behind = np.array(pairs, np.int64).T
        ahead = common_extension(prefix, place[a], place[b], np.minimum(ends[a] - place[a], ends[b] - place[b]))
        for i in np.flatnonzero(behind + ahead >= length).tolist():
            x, y, lead, follow = a[i], b[i], behind[i], ahead[i]
            p, q = place[x], place[y]
            if text[p - lead:p + follow] != text[q - lead:q + follow]:
                continue
            for z in (x, y):
                reach[0, z], reach[1, z] = max(reach[0, z], lead), max(reach[1, z], follow)
    return reach


def _context_rows(batches):
    for batch in slices(batches):
        columns = {k: batch.column(k).to_pylist() for k in ("text", "wanted")}
        rows = [(w["anchor"], w["context"], w["at"], text[w["start"]:w["start"] + w["size"]])
                for text, wanted in zip(((t or "").encode() for t in columns["text"]), columns["wanted"])
                for w in wanted or ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in
             enumerate((pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
            names=["anchor", "context", "at", "piece"])


def _extent_rows(length: int, batch_bytes: int = 1 << 20):
    """Compare the contexts of each anchor; rows arrive sorted by anchor, many anchors are done at once."""
    def run(batches):
        rows, waiting = [], 0

        def extents(done):
            groups = np.array([r[0] for r in done], np.int64)
            reach = shared_extents([r[3] for r in done], np.array([r[2] for r in done], np.int64), groups, length)
            keep = np.flatnonzero(reach[0] + reach[1]).tolist()
            return pa.RecordBatch.from_arrays(
                [pa.array([done[i][0] for i in keep], pa.int64()), pa.array([done[i][1] for i in keep], pa.int64()),
                 *(pa.array(r[keep]) for r in reach)], names=["anchor", "context", "behind", "ahead"])

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if waiting >= batch_bytes and row[0] != rows[-1][0]:
                    yield extents(rows)
                    rows, waiting = [], 0
                rows.append(row)
                waiting += len(row[3])
        if rows:
            yield extents(rows)
    return run


def _cut_rows(batches):
    for batch in slices(batches):
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            text = (text or "").encode()
            kept, end, removed, runs, open_to = hashlib.sha256(), 0, 0, 0, -1
            for start, stop in sorted((s["start"], min(s["stop"], len(text))) for s in spans or ()):
                if stop <= start:
                    continue
                runs += start > open_to
                if start > end:
                    kept.update(text[end:start])
                removed += max(0, stop - max(start, end))
                end = open_to = max(end, stop)
            kept.update(text[end:])
            out.append((len(text), removed, runs, kept.hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array([r[i] for r in out], pa.int64()) for i in range(3)),
             pa.array([r[3] for r in out], pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(texts: DataFrame, by_id: DataFrame, length: int = LENGTH) -> DataFrame:
    """Return ``doc_id, spans``: byte spans covered by strings of ``length`` bytes that also start elsewhere.

    Spans of a document may overlap.  Documents without any are left out,
    as are rows without an id or text.  ``by_id`` are the same ``doc_id,
    text`` rows as ``texts``, partitioned by id.
    """
    schema = "anchor long, context long, doc_id long, start long, at int, size int"
    shared = stored(texts.where("doc_id is not null and text is not null")
                    .mapInArrow(_anchor_rows(length, min(_NGRAM, length)), schema)
                    .repartition("anchor").sortWithinPartitions("anchor", "context")
                    .mapInArrow(_shared_rows, schema + ", first boolean, again boolean"), "anchors")
    wanted = shared.where("first").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "context", "at", "start", "size")).alias("wanted"))
    # A left join keeps the texts' partitioning as it is, so that cutting the spans can use it again.
    extents = (by_id.join(wanted, "doc_id", "left")
               .mapInArrow(_context_rows, "anchor long, context long, at int, piece binary")
               .repartition("anchor").sortWithinPartitions("anchor", "context")
               .mapInArrow(_extent_rows(length), "anchor long, context long, behind long, ahead long"))
    whole = shared.where("again").select("doc_id", "start", (F.col("start") + F.col("size")).alias("stop"))
    place = F.col("start") + F.col("at")
    partly = shared.where("not again").join(extents, ["anchor", "context"]) \
        .select("doc_id", (place - F.col("behind")).alias("start"), (place + F.col("ahead")).alias("stop"))
    return whole.union(partly).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, one row for
    each row of ``docs``.  NULL counts as empty text; texts shorter than
    ``length`` stay whole.  Rows that repeat an id are each other's copies:
    spans found in one are cut from all.  Rows without an id are compared
    with nothing and stay whole.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    by_id = texts.repartition("doc_id")
    return by_id.join(repeated_spans(texts, by_id, length), "doc_id", "left") \
        .mapInArrow(_cut_rows, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document after 200-byte strings that occur twice are removed."""
    return cut_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
