"""Shards of nearly equal bytes by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.session import stored

# Partial partitions that one task combines; more are combined in levels.
BLOCK_ITEMS = 50_000


def difference(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions, the rows of ``sums``, into one with a small spread.

    The two with the largest spread are added, one in descending and one in
    ascending order, until one is left.  Returns the bin that each entry of
    ``sums`` goes to, and the bins' sums.
    """
    n, bins = sums.shape
    order = np.argsort(-sums, axis=1, kind="stable")
    values = np.take_along_axis(sums, order, axis=1).tolist()
    heap = [(v[-1] - v[0], i) for i, v in enumerate(values)]
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        total = [x + y for x, y in zip(values[a], reversed(values[b]))]
        places = sorted(range(bins), key=total.__getitem__, reverse=True)
        joined.append((a, b, places))
        values[a] = values[b] = None
        values.append([total[p] for p in places])
        heapq.heappush(heap, (values[-1][-1] - values[-1][0], len(values) - 1))
    # From the last combination back to the rows: the bin of each sorted place.
    at = [None] * len(values)
    at[-1] = list(range(bins))
    for number in range(len(joined) - 1, -1, -1):
        a, b, places = joined[number]
        mine = [0] * bins
        for target, place in zip(at[n + number], places):
            mine[place] = target
        at[a], at[b], at[n + number] = mine, mine[::-1], None
    out = np.empty((n, bins), np.int64)
    np.put_along_axis(out, order, np.array(at[:n], np.int64).reshape(n, bins), axis=1)
    return out, np.array(values[-1], np.int64)


def _combined(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("item")
    target, total = difference(np.stack(frame["sums"].to_numpy()))
    return pd.DataFrame({"item": frame["item"].to_numpy(), "block": frame["block"].to_numpy(),
                         "target": list(target), "total": [total] + [None] * (len(frame) - 1)})


def balance(items: DataFrame, bins: int) -> DataFrame:
    """Assign ``item, bytes`` rows to ``bins`` bins of nearly equal bytes; returns ``item, bin``.

    Items are never split.  Blocks of items are combined in parallel to one
    partial partition each, and those again, until one is left.
    """
    zeros = [F.lit(0).cast("long")] * (bins - 1)
    level = items.select("item", F.array(F.col("bytes").cast("long"), *zeros).alias("sums"))
    count, levels = items.count(), []
    while True:
        blocks = -(-count // BLOCK_ITEMS)
        done = stored(level.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(max(1, blocks))).cast("string"))
                      .groupBy("block").applyInPandas(
                          _combined, "item string, block string, target array<long>, total array<long>"), "bins")
        levels.append(done)
        if blocks <= 1:
            break
        level = done.where("total is not null").select(F.col("block").alias("item"), F.col("total").alias("sums"))
        count = blocks
    found = levels[0].select("item", "block", F.col("target")[0].alias("bin"))
    for above in levels[1:]:
        found = found.join(above.select(F.col("item").alias("block"), F.col("block").alias("outer"), "target"),
                           "block").select("item", F.col("outer").alias("block"), F.expr("target[bin]").alias("bin"))
    return found.select("item", F.col("bin").cast("int").alias("bin"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes; equal texts stay together.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``:
    ``size`` is the text's UTF-8 bytes plus 1, ``slot`` counts the rows of a
    shard from 0 without gaps, and ``law`` says that bytes are balanced, so
    no shard is promised for another number of shards.  NULL counts as empty
    text.  Repeated rows are all placed; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.md5(text).alias("item")), "sizes")
    groups = stored(rows.groupBy("item").agg(F.sum("size").alias("bytes")), "texts")
    parts = max(1, rows.count() // 20_000)
    placed = stored(rows.join(balance(groups, shards), "item")
                    .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))), "placed")
    before = placed.groupBy("bin", "part").count().withColumn("before", F.coalesce(F.sum("count").over(
        Window.partitionBy("bin").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("bin", "part").orderBy("doc_id")) - 1
    return placed.withColumn("place", place).join(before, ["bin", "part"]) \
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("bin").alias("shard"),
                (F.col("before") + F.col("place")).cast("long").alias("slot"),
                F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
