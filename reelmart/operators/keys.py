"""Surrogate keys and insert-if-missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.session import fresh_folder

_ROW_ID = "__row_id"
_PART = "__part"
_OFFSET = "__offset"
_LOW_BITS = (1 << 33) - 1


def in_ranges(df: DataFrame, order_by: list[str], num_partitions: int | None = None) -> DataFrame:
    """Deal the rows to tasks by ranges of ``order_by``, NULLs first."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_by])


def with_surrogate_key(df: DataFrame, key: str, order_by: list[str],
                       num_partitions: int | None = None, ranged: bool = False) -> DataFrame:
    """Add ``key``: distinct integers 1..n, equal to the row's rank by ``order_by``.

    The rows are range-partitioned and sorted by ``order_by`` (NULLs first)
    and written once, with a row id, as a Parquet table under the shared
    checkpoint folder; the id holds the partition number and the position
    in it, so recomputation after a lost executor cannot change any key.
    A small table of per-partition counts (one row per partition, read from
    the id column alone) gives each partition its offset.  No step moves all
    rows into one task.  Rows that tie on ``order_by`` get consecutive keys
    in an unspecified order.  ``ranged`` rows lie :func:`in_ranges` of the
    first column already and are not moved again.
    """
    spark = df.sparkSession
    ordered = [F.col(c).asc_nulls_first() for c in order_by]
    path = fresh_folder(spark, "keys")
    ((df if ranged else in_ranges(df, order_by, num_partitions))
     .sortWithinPartitions(*ordered)
     .withColumn(_ROW_ID, F.monotonically_increasing_id())
     .write.parquet(path, compression="zstd"))
    stored = spark.read.parquet(path)
    part = F.shiftright(F.col(_ROW_ID), 33)
    offsets = (stored.select(part.alias(_PART)).groupBy(_PART).count()
               .withColumn(_OFFSET, F.coalesce(
                   F.sum("count").over(Window.orderBy(_PART).rowsBetween(
                       Window.unboundedPreceding, -1)), F.lit(0)))
               .select(_PART, _OFFSET))
    # One row per partition: its size is bounded by the partition count.
    keyed = stored.withColumn(_PART, part).join(F.broadcast(offsets), _PART)
    value = F.col(_OFFSET) + F.col(_ROW_ID).bitwiseAND(F.lit(_LOW_BITS)) + 1
    return keyed.select(value.cast("bigint").alias(key), *df.columns)


def null_safe_match(left: DataFrame, right: DataFrame, cols: list[str],
                    right_cols: list[str] | None = None) -> Column:
    """Join condition that treats NULL as equal to NULL on every column pair."""
    cond = None
    for c, rc in zip(cols, right_cols or cols):
        term = left[c].eqNullSafe(right[rc])
        cond = term if cond is None else cond & term
    return cond


def new_rows(existing: DataFrame, candidates: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct ``cols`` of ``candidates`` that ``existing`` does not hold.

    NULL equals NULL, so repeating an insert never duplicates a row that
    contains NULLs.  Still planned as an equi-join.  The existing side is
    renamed, so both inputs may derive from the same table.
    """
    distinct = candidates.select(*cols).dropDuplicates(cols)
    renamed = [f"__present_{c}" for c in cols]
    present = existing.select(*[F.col(c).alias(r) for c, r in zip(cols, renamed)])
    return distinct.join(present, null_safe_match(distinct, present, cols, renamed), "left_anti")
