"""Comma-separated lists as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_list(text: Column | str) -> Column:
    """Split comma-separated text into an array.

    NULL stays NULL and '' becomes an empty array (a bare ``split`` gives
    ``['']``).  Every comma splits, so empty elements and white space are kept
    and nothing is re-ordered.
    """
    col = F.col(text) if isinstance(text, str) else text
    return (F.when(col.isNull(), F.lit(None).cast("array<string>"))
            .when(col == "", F.array().cast("array<string>"))
            .otherwise(F.split(col, ",", -1)))


def nth_item(items: Column, n: int) -> Column:
    """The n-th element (1-based), NULL past the end of the list or for NULL."""
    return F.try_element_at(items, F.lit(n))
