"""Stream sources and snapshot sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def snapshot_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending each batch's updated rows under ``batch_id=N``.

    A batch replayed after a restart carries the same rows again, so
    readers take the newest batch per key and copies do not matter.
    """
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{root}/batch_id={batch_id}")

    return write


def latest_snapshot(spark: SparkSession, path: str, keys: list[str],
                    values: list[str]) -> DataFrame:
    """The newest snapshot row of each key written by :func:`snapshot_writer`."""
    snaps = spark.read.parquet(path)
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return snaps.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c)
                                                            for c in values])


def run(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination(timeout_seconds)
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
