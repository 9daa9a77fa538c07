"""Per-group moments and two-sample t statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.stats import sample_variance, welch_t


def group_moments(df: DataFrame, group: str, value: Column) -> DataFrame:
    """Per group: ``n`` non-NULL values, their ``mean`` and sample ``variance``."""
    x = value.cast("double")
    return df.groupBy(group).agg(F.count(x).alias("n"), F.avg(x).alias("mean"),
                                 sample_variance(x).alias("variance"))


def two_sample_t(df: DataFrame, value: Column, in_a: Column, in_b: Column) -> DataFrame:
    """Welch's t of ``value`` between rows matching ``in_a`` and ``in_b``.

    One pass of conditional aggregates gives both groups' moments; the result
    is one row ``t, n_a, n_b`` when both groups hold a value, else no row.
    """
    x = value.cast("double")
    a = F.when(in_a, x)
    b = F.when(in_b, x)
    m = df.agg(F.count(a).alias("n_a"), F.avg(a).alias("mean_a"), sample_variance(a).alias("var_a"),
               F.count(b).alias("n_b"), F.avg(b).alias("mean_b"), sample_variance(b).alias("var_b"))
    t = welch_t(F.col("mean_a"), F.col("var_a"), F.col("n_a"),
                F.col("mean_b"), F.col("var_b"), F.col("n_b"))
    return (m.filter((F.col("n_a") > 0) & (F.col("n_b") > 0))
             .select(t.alias("t"), F.col("n_a"), F.col("n_b")))
