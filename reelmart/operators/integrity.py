"""Constraint checks as jobs that return their violations as rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.tasks import dealt, tasks_for


def duplicate_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values held by more than one row, with ``occurrences``.

    NULLs group together.  Keys are expected to be nearly unique, so a large
    table is dealt to tasks by key before it is counted.
    """
    return (dealt(df.select(*cols), tasks_for(df), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
              .filter(F.col("occurrences") > 1))


def orphans(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL ``child[col]`` values absent from ``parent[parent_col]``.

    Returns ``value`` and ``referencing_rows``.  Only rows without a parent
    are counted, so a sound table leaves nothing to group.
    """
    values = child.select(F.col(col).alias("value")).filter(F.col("value").isNotNull())
    keys = parent.select(F.col(parent_col).alias("value")).filter(F.col("value").isNotNull())
    return values.join(keys, "value", "left_anti").groupBy("value").agg(F.count(F.lit(1)).alias("referencing_rows"))


def broken_references(references: dict[str, tuple[DataFrame, str, DataFrame, str]]) -> set[str]:
    """Names of the references (child, column, parent, column) in which a non-NULL whole number has no parent row.

    Each 64 neighbouring numbers are the bits of one word, and words are
    combined before the shuffle: far less is moved than by joining the rows.
    """
    sides = []
    for name, (child, col, parent, parent_col) in references.items():
        for df, column, held in ((child, col, False), (parent, parent_col, True)):
            sides.append(df.select(F.lit(name).alias("name"), F.col(column).cast("bigint").alias("value"), F.lit(held).alias("held")))
    bit = F.expr("shiftleft(1L, cast(value & 63 as int))")
    words = reduce(DataFrame.unionByName, sides).filter(F.col("value").isNotNull()) \
        .groupBy("name", F.shiftright("value", 6).alias("word")) \
        .agg(F.bit_or(bit).alias("all"), F.bit_or(F.when(F.col("held"), bit)).alias("known"))
    return {r["name"] for r in words.filter(~F.col("all").eqNullSafe(F.col("known"))).select("name").distinct().collect()}


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: ``column_name``, ``null_count``, from a single scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _unpivot(counts, cols, "null_count")


def width_counts(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """One row per column: ``column_name``, ``max_length``, ``violations``.

    Length is in characters (code points); NULL never violates.
    """
    cols = list(widths)
    counts = df.agg(*[F.count_if(F.char_length(F.col(c)) > widths[c]).alias(c) for c in cols])
    limits = df.sparkSession.createDataFrame(
        [(c, widths[c]) for c in cols], "column_name string, max_length int")
    return _unpivot(counts, cols, "violations").join(F.broadcast(limits), "column_name") \
        .select("column_name", "max_length", "violations")


def _unpivot(one_row: DataFrame, cols: list[str], value_name: str) -> DataFrame:
    return one_row.unpivot([], cols, "column_name", value_name) \
        .withColumn(value_name, F.col(value_name).cast("bigint"))
