"""Running title counts by broad type and title type over a stream of titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.catalogue import broad_type
from reelmart.streaming.common import latest_snapshot, run, snapshot_writer

KEYS = ["broad_type", "title_type"]


def running_counts(titles: DataFrame) -> DataFrame:
    """The streaming aggregation: counts per (broad_type, title_type)."""
    return titles.groupBy(broad_type("titleType").alias("broad_type"),
                          F.col("titleType").alias("title_type")) \
        .agg(F.count(F.lit(1)).alias("number_of_titles"))


def start(titles: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Keep the counts in the state store; append updated counts per batch to ``path``."""
    writer = (running_counts(titles).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(snapshot_writer(path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counts(spark: SparkSession, path: str) -> DataFrame:
    """The latest count of every (broad_type, title_type)."""
    out = latest_snapshot(spark, path, KEYS, ["number_of_titles"])
    return out.select(*KEYS, F.col("number_of_titles").cast("bigint").alias("number_of_titles"))


def stream_title_type_counts(titles: DataFrame, path: str, checkpoint: str,
                             timeout_seconds: float | None = None) -> DataFrame:
    """Process every title available now and return the current counts."""
    run(start(titles, path, checkpoint), timeout_seconds)
    return current_counts(titles.sparkSession, path)
