"""A size check before a table is sent to every executor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, row_bytes: Column | int, most: int = 32 << 20) -> DataFrame:
    """Mark a stored table for broadcast if its measured size is at most ``most`` bytes.

    ``row_bytes`` gives the size of a row besides its key.  Larger tables
    are left to Spark, which shuffles them.
    """
    size = df.agg(F.sum(F.lit(row_bytes) + 16 if isinstance(row_bytes, int) else row_bytes + 16)).first()[0]
    return F.broadcast(df) if (size or 0) <= most else df
