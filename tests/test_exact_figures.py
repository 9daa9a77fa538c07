"""Means, t statistics and box plots where rounding of doubles would show; all rows are made up."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from reelmart.functions.catalogue import exact_mean_of_parts
from reelmart.operators.distribution import box_stats
from reelmart.operators.moments import two_sample_t
from reelmart.plans import olap
from tests.helpers import credit, person, title, warehouse_from


def test_mean_of_many_credits_is_rounded_once(spark):
    rows = spark.range(10_001).select(
        F.when(F.col("id") < 500, 7.1).otherwise(7.0).cast("decimal(3,1)").alias("r"), (F.col("id") % 97).alias("g"))
    once = rows.groupBy("g").agg(F.sum("r").alias("s"), F.count("r").alias("n"))
    twice = once.groupBy(F.col("g") % 7).agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    assert twice.agg(exact_mean_of_parts("s", "n").alias("m")).first().m == Decimal("7.00")


def test_constant_groups_have_no_t(spark):
    rows = spark.range(0, 700, 1, 7).withColumn("a", F.col("id") % 3 == 0)
    for low, high in ((7.1, 6.3), (6000.0, 7001.0)):
        value = F.when(F.col("a"), low).otherwise(high)
        assert two_sample_t(rows, value, F.col("a"), ~F.col("a")).first().t is None


def test_values_on_the_whisker_bound_are_inside(spark):
    high = [1.0, 1.0, 1.2, 1.4, 2.0]
    rows = [("high", v) for v in high] + [("low", round(3.0 - v, 1)) for v in high]
    got = {r.g: r for r in box_stats(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    assert (got["high"].whisker_high, got["high"].n_outliers) == (2.0, 0)
    assert (got["low"].whisker_low, got["low"].n_outliers) == (1.0, 0)


def test_seasons_and_filmography_of_one_name(spark):
    wh = warehouse_from(
        spark,
        title_basics_import=[title("tt1", "tvSeries", primary="Show"), title("tt2", "tvSeries", primary="Other"),
                             *(title(f"tt1{i}", "tvEpisode") for i in range(3)), title("tt20", "tvEpisode")],
        episode=[("tt10", "tt1", 1, 1), ("tt11", "tt1", 1, 2), ("tt12", "tt1", 2, 1), ("tt20", "tt2", 1, 1)],
        ratings=[("tt10", Decimal("7.0"), 10), ("tt11", Decimal("8.0"), 10), ("tt12", Decimal("6.5"), 10),
                 ("tt20", Decimal("1.0"), 10)],
        name_basics_import=[person("nm1", "Ann"), person("nm2", "Bob")],
        principals=[credit("tt10", 1, "nm1", "director"), credit("tt11", 1, "nm1", "actor"),
                    credit("tt12", 1, "nm2", "director")])
    seasons = [tuple(r) for r in olap.season_ratings(wh, "Show").collect()]
    assert seasons == [(1, 2, Decimal("7.50")), (2, 1, Decimal("6.50"))]
    films = olap.person_filmography(wh, "director", "Ann").collect()
    assert [r.primary_title for r in films] == ["Title tt10"]
