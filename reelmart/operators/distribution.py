"""Distribution summaries: exact box-plot figures and approximate percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, linearly interpolated quartiles, whiskers and outlier count.

    The rows are first reduced to (group, value, frequency), which is small
    when values repeat (ratings have at most a thousand distinct values), and
    the exact percentiles are taken with the frequency as weight.  Whiskers
    are the furthest values within 1.5 IQR of the box, never inside it.
    """
    freq = (df.filter(F.col(value).isNotNull())
              .groupBy(group, F.col(value).cast("double").alias("v"))
              .agg(F.count(F.lit(1)).alias("f")))
    quart = (freq.groupBy(group)
                 .agg(F.sum("f").alias("n"),
                      F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                                   F.col("f")).alias("q"))
                 .select(group, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    # Rounding gives back the decimal bound, so that a value exactly on it is inside.
    bounded = quart.withColumn("lo", F.round(F.col("q1") - 1.5 * iqr, 9)) \
        .withColumn("hi", F.round(F.col("q3") + 1.5 * iqr, 9))
    v, f = F.col("v"), F.col("f")
    # A value lies below the low whisker exactly when it lies below q1 - 1.5 IQR
    # (no value sits between that bound and the whisker), so one pass counts
    # the outliers too.
    figures = (freq.join(bounded, group)
                   .groupBy(group, "n", "q1", "median", "q3")
                   .agg(F.min(F.when(v >= F.col("lo"), v)).alias("low"),
                        F.max(F.when(v <= F.col("hi"), v)).alias("high"),
                        F.sum(F.when((v < F.col("lo")) | (v > F.col("hi")), f).otherwise(0))
                         .alias("n_outliers")))
    return figures.select(
        group, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
        F.least(F.col("low"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("high"), F.col("q3")).alias("whisker_high"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"))


def approx_percentiles(df: DataFrame, group: str, value: str, ps: list[float],
                       names: list[str], accuracy: int = 10000) -> DataFrame:
    """Per group: exact count ``n`` and approximate percentiles of ``value``.

    ``percentile_approx`` keeps a fixed-size sketch per group, merged across
    tasks, so memory does not grow with the group.  Each result is a value
    of the group whose rank is within n / accuracy of the requested one.
    """
    col = F.col(value)
    agg = (df.filter(col.isNotNull()).groupBy(group)
             .agg(F.count(col).alias("n"),
                  F.percentile_approx(col, F.array(*[F.lit(p) for p in ps]), accuracy).alias("p")))
    return agg.select(group, "n", *[F.col("p")[i].alias(nm) for i, nm in enumerate(names)])
