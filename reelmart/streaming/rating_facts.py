"""Resolve ratings into rating facts as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.warehouse import fact_title_ratings
from reelmart.streaming.common import run


def start(ratings: DataFrame, dim_title: DataFrame, path: str, checkpoint: str,
          available_now: bool = True):
    """Append the facts of streamed ``ratings`` to the Parquet sink ``path``.

    The same resolution as the batch fact (a stream-static join to the
    stored title dimension); the file sink commits each batch exactly once,
    so a restart neither loses nor repeats a fact.
    """
    facts = fact_title_ratings(ratings, dim_title)
    writer = (facts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def stream_rating_facts(ratings: DataFrame, dim_title: DataFrame, path: str, checkpoint: str,
                        timeout_seconds: float | None = None) -> DataFrame:
    """Process every rating available now and return the stored facts."""
    run(start(ratings, dim_title, path, checkpoint), timeout_seconds)
    return read_facts(ratings.sparkSession, path)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The committed facts of the sink (its log hides uncommitted files)."""
    return spark.read.parquet(path)
