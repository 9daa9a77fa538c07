"""Raw files and databases: dump files on disk, bulk-load text and JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.text import quote_tsv_field
from reelmart.session import fresh_folder


def read_dump_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw dump files as lines: file_name, line_number (1 = header), line.

    Files are split and read in parallel.  Within a task the lines of each
    split arrive in file order, so the rows are stored once, with a row id,
    as a Parquet table under the shared checkpoint folder, and a table with
    one row per split gives each split its first line number.  Storing first
    keeps the numbering fixed if a task is re-run.
    """
    stored = fresh_folder(spark, "dump-lines")
    (spark.read.text(paths)
     .select(F.col("_metadata.file_name").alias("file_name"),
             F.col("_metadata.file_path").alias("__path"),
             F.col("_metadata.file_block_start").alias("__start"),
             F.col("value").alias("line"))
     .withColumn("__row", F.monotonically_increasing_id())
     .write.parquet(stored))
    raw = spark.read.parquet(stored)
    splits = raw.groupBy("__path", "__start").agg(F.min("__row").alias("__first_row"),
                                                  F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("__path").orderBy("__start")
                               .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("__offset", F.coalesce(before, F.lit(0)))
    numbered = raw.join(splits, ["__path", "__start"])
    line_number = F.col("__offset") + (F.col("__row") - F.col("__first_row")) + 1
    return numbered.select("file_name", line_number.cast("bigint").alias("line_number"), "line")


def to_tsv_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: the columns in order, tab-joined, NULL as empty.

    Values holding a tab, a line break or a double quote are quoted, inner
    quotes doubled, so the text reads back with a CSV reader set to tab,
    quote and escape ``"`` and multi-line records.
    """
    return df.select(F.concat_ws("\t", *[quote_tsv_field(F.col(c)) for c in df.columns])
                     .alias("line"))


def write_tsv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headerless tab-separated text files under ``path``."""
    lines = to_tsv_lines(df)
    lines.write.mode("errorifexists").text(path)
    return lines


def read_tsv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read text written by :func:`write_tsv` back with ``schema``."""
    return (spark.read.schema(schema)
            .option("sep", "\t").option("quote", '"').option("escape", '"')
            .option("multiLine", "true").option("header", "false")
            .csv(path))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Extract a table or ``(query) alias`` from a database, optionally in ranges."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               batch_size: int = 10000) -> None:
    """Bulk-append ``df`` to a database table in batches, one writer per partition."""
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append",
                                                       properties=properties)
