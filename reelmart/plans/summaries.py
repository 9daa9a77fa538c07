"""Summaries of all ratings: a cube for dashboards, a regression, and the turning point of each series."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.catalogue import broad_type, decade_of, exact_mean_of_parts
from reelmart.functions.stats import p_value
from reelmart.plans.warehouse import Warehouse
from reelmart.sources.tables import ImportTables

CUBE_COLUMNS = ["broad_type", "decade", "genre"]
REGRESSION_TERMS = ["is_adult", "start_year", "has_parent", "log10_votes"]


def rating_cube(wh: Warehouse) -> DataFrame:
    """Titles, votes and mean rating by broad type, decade and first genre, in all eight combinations.

    ``grouped_by`` names the columns of a row's combination, so a NULL genre
    differs from one that was not grouped.  All combinations are rolled up
    from one aggregate over the facts.
    """
    titles = wh.dim_title.select("title_key", broad_type("title_type").alias("broad_type"), F.col("genre_1").alias("genre"))
    rating = F.col("average_rating")
    finest = wh.fact_title_ratings.join(titles, "title_key") \
        .groupBy("broad_type", decade_of(F.col("date_key")).alias("decade"), "genre").agg(
            F.count(F.lit(1)).alias("n"), F.sum("num_votes").alias("votes"), F.sum(rating).alias("rating_sum"),
            F.count(rating).alias("rated"))
    totals = [F.coalesce(F.sum("n"), F.lit(0)).alias("number_of_titles"), F.sum("votes").alias("total_votes"),
              exact_mean_of_parts("rating_sum", "rated").alias("average_rating")]
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_COLUMNS])
    parts = finest.cube(*CUBE_COLUMNS).agg(named.alias("grouped_by"), *totals).where("grouped_by <> ''")
    # A cube of no rows has no total, a plain aggregate has one.
    total = finest.agg(*totals).select(F.lit("").alias("grouped_by"), *[
        F.lit(None).cast(parts.schema[c].dataType).alias(c) for c in CUBE_COLUMNS],
        "number_of_titles", "total_votes", "average_rating")
    return parts.select(total.columns).unionByName(total)


def _least_squares(n: int, means: np.ndarray, covariances: np.ndarray, constant: list[bool]):
    """Coefficients and standard errors, intercept first, or None if they are not unique.

    The last of ``means`` and ``covariances`` (of the population) is the explained value.
    """
    spread = np.sqrt(np.diag(covariances))
    terms = len(means) - 1
    if n <= terms + 1 or any(constant[:terms]) or (spread[:terms] == 0).any():
        return None
    scale = np.where(constant[terms], 1.0, spread[terms])
    correlations = covariances[:terms, :terms] / np.outer(spread[:terms], spread[:terms])
    if np.linalg.eigvalsh(correlations)[0] < 1e-11:  # one factor follows from the others
        return None
    toward = np.zeros(terms) if constant[terms] else covariances[:terms, terms] / (spread[:terms] * scale)
    inverse = np.linalg.inv(correlations)
    standard = inverse @ toward
    unexplained = 0.0 if constant[terms] else 1 - toward @ standard
    unexplained = 0.0 if unexplained < 1e-13 else unexplained  # what rounding leaves of an exact fit
    slopes = standard * scale / spread[:terms]
    variance = unexplained * scale ** 2 * n / (n - terms - 1)
    unscaled = inverse / np.outer(spread[:terms], spread[:terms]) / n
    errors = np.sqrt(np.append(variance * (1 / n + means[:terms] @ unscaled @ means[:terms]), variance * np.diag(unscaled)))
    return np.append(means[terms] - slopes @ means[:terms], slopes), errors


def rating_regression(wh: Warehouse) -> DataFrame:
    """Ordinary least squares of ratings on adult flag, start year, parent series and the logarithm of votes.

    One pass gathers means and covariances, whose parts merge in any order;
    one row of them reaches the driver.  Too few rows, a factor that never
    varies or one that follows from the others leave only ``term, df``.
    """
    titles = wh.dim_title.select("title_key", F.col("is_adult").cast("double").alias("is_adult"), "parent_tconst")
    rows = wh.fact_title_ratings.where("average_rating is not null and num_votes >= 1").join(titles, "title_key") \
        .where("is_adult is not null").select(
            "is_adult", F.col("date_key").cast("double").alias("start_year"),
            F.col("parent_tconst").isNotNull().cast("double").alias("has_parent"),
            F.log10(F.col("num_votes").cast("double")).alias("log10_votes"),
            F.col("average_rating").cast("double").alias("rating"))
    names = [*REGRESSION_TERMS, "rating"]
    pairs = [(i, j) for i in range(5) for j in range(i + 1)]
    sums = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in names], *[F.min(c) == F.max(c) for c in names],
                    *[F.covar_pop(names[i], names[j]) for i, j in pairs]).first()
    n, found = sums[0], None
    if n:
        covariances = np.zeros((5, 5))
        for (i, j), value in zip(pairs, sums[11:]):
            covariances[i, j] = covariances[j, i] = value
        found = _least_squares(n, np.array(sums[1:6]), covariances, list(sums[6:11]))
    values = [(None, None)] * 5 if found is None else zip(*(x.tolist() for x in found))
    out = wh.dim_title.sparkSession.createDataFrame(
        [(term, *value, n - 5) for term, value in zip(["intercept", *REGRESSION_TERMS], values)],
        "term string, coefficient double, std_error double, df long")
    t = F.expr("case when std_error > 0 then coefficient / std_error end")
    return out.withColumn("t_statistic", t).withColumn("p_value", p_value(F.col("t_statistic"), F.col("df"))) \
        .select("term", "coefficient", "std_error", "t_statistic", "df", "p_value", (F.col("p_value") < 0.05).alias("significant"))


def series_turning_points(imports: ImportTables) -> DataFrame:
    """The episode at which each series turned better or worse, with the mean rating before and after it.

    The cut between two episodes that weighs most is the turning point: the
    squared difference of both sides' means times both numbers of episodes.
    Running sums are taken within a season and carried over by one row per
    season, so a long series is spread over tasks.
    """
    titles = imports.title_basics_import
    rated = imports.episode.where("season_number is not null and episode_number is not null") \
        .join(imports.ratings.where("averageRating is not null")
              .select("tconst", (F.col("averageRating") * 10).cast("long").alias("tenths")), "tconst") \
        .join(titles.select("tconst"), "tconst", "left_semi")
    season = ["parent_tconst", "season_number"]
    seasons = rated.groupBy(*season).agg(F.count(F.lit(1)).alias("n"), F.sum("tenths").alias("total"))
    earlier = Window.partitionBy("parent_tconst").orderBy("season_number").rowsBetween(Window.unboundedPreceding, -1)
    series = Window.partitionBy("parent_tconst")
    seasons = seasons.select(*season, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                             F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("total_before"),
                             F.sum("n").over(series).alias("n"), F.sum("total").over(series).alias("total"))
    inside = Window.partitionBy(*season).orderBy("episode_number", "tconst").rowsBetween(Window.unboundedPreceding, -1)
    cuts = rated.withColumn("a_in", F.count(F.lit(1)).over(inside)) \
        .withColumn("total_in", F.coalesce(F.sum("tenths").over(inside), F.lit(0))).join(seasons, season) \
        .withColumn("a", F.col("n_before") + F.col("a_in")).withColumn("sum_a", F.col("total_before") + F.col("total_in")) \
        .where("a > 0")
    # Weight = (sum_a * n - total * a)^2 / (a * (n - a)): whole part, then enough decimals to tell any two apart.
    gap = "cast(sum_a * n - total * a as decimal(19,0))"
    ends = "cast(a * (n - a) as decimal(14,0))"
    def decimals(rest: str) -> F.Column:
        return F.expr(f"cast({rest} as decimal(14,0)) * cast(1e18 as decimal(19,0))")

    weighed = cuts.withColumn("square", F.expr(f"cast({gap} * {gap} as decimal(38,0))")).withColumn("ends", F.expr(ends)) \
        .withColumn("rest", decimals("square % ends")).withColumn("more", decimals("rest % ends")) \
        .withColumn("weight", F.expr("struct(-(square div ends) as whole, -(rest div ends) as part, -(more div ends) as last)"))
    best = weighed.where("square > 0").groupBy("parent_tconst").agg(F.min(F.struct(
        "weight", "a", "tconst", "season_number", "episode_number",
        "n", "sum_a", "total")).alias("c"))

    def mean(total: str, count: str) -> F.Column:
        return F.expr(f"cast(round(cast({total} as decimal(19,0)) / cast(10 * ({count}) as decimal(15,0)), 2) as decimal(4,2))")

    return best.select("parent_tconst", "c.*").join(
        titles.select(F.col("tconst").alias("parent_tconst"), F.col("primaryTitle").alias("series_title")), "parent_tconst") \
        .select(F.col("parent_tconst").alias("series_tconst"), "series_title", F.col("n").alias("number_of_episodes"),
                F.col("tconst").alias("turning_tconst"), "season_number", "episode_number",
                mean("sum_a", "a").alias("rating_before"), mean("total - sum_a", "n - a").alias("rating_after"))
