"""Expected ratings of titles that nobody has rated yet."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import stored
from reelmart.sources.tables import ImportTables

# Traits are hashed into this many coefficients, so the model's size does not grow with the catalogue.
COEFFICIENTS = 1 << 18
# A person or series needs this many rated titles to have a coefficient.
LEAST_TITLES = 10
# Candidates for how strongly coefficients are drawn to zero, as a number of titles with an average rating.
STRENGTHS = (3.0, 30.0, 300.0)
# With fewer ratings, a tenth of them cannot tell which strength is best, and the largest is taken.
LEAST_RATINGS = 500


def title_traits(imports: ImportTables) -> DataFrame:
    """``tconst, primary_title, rating, traits``: what a title's rating may depend on, as ``name=value`` texts.

    Traits are type, decade, adult flag, genres, first genre, and the series
    and people that have enough rated titles.  Missing values are traits of
    their own.
    """
    basics = imports.title_basics_import
    ratings = imports.ratings.where("averageRating is not null").groupBy("tconst") \
        .agg(F.avg("averageRating").cast("double").alias("rating"))
    rated = ratings.join(basics.select("tconst"), "tconst", "left_semi")
    links = imports.principals.select("tconst", F.concat(F.lit("person="), "nconst").alias("trait")) \
        .union(imports.episode.select("tconst", F.concat(F.lit("series="), "parent_tconst"))) \
        .where("trait is not null").distinct()
    known = links.join(rated, "tconst", "left_semi").groupBy("trait").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= LEAST_TITLES).select("trait")
    linked = links.join(known, "trait", "left_semi").groupBy("tconst").agg(F.collect_list("trait").alias("linked"))
    genres = F.split(F.coalesce("genres", F.lit("")), ",")
    own = [F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit(""))) for name, value in (
        ("type", F.col("titleType")), ("decade", F.floor(F.col("startYear") / 10)), ("adult", F.col("isAdult")),
        ("first_genre", genres[0]))]
    traits = F.concat(F.array(*own), F.transform(genres, lambda g: F.concat(F.lit("genre="), g)),
                      F.coalesce("linked", F.array().cast("array<string>")))
    return basics.select("tconst", "primaryTitle", "titleType", "startYear", "isAdult", "genres").distinct() \
        .join(rated, "tconst", "left").join(linked, "tconst", "left") \
        .select("tconst", F.col("primaryTitle").alias("primary_title"), "rating", traits.alias("traits"))


def predict_ratings(imports: ImportTables) -> DataFrame:
    """Return ``tconst, primary_title, predicted_rating`` for every title without a rating.

    A ridge regression adds up one coefficient for each trait of a title.
    How strongly coefficients are drawn to zero is decided on a tenth of the
    ratings, chosen by id, that the compared models have not seen.  Without
    any rating the prediction is NULL.
    """
    hashed = HashingTF(numFeatures=COEFFICIENTS, binary=True, inputCol="traits", outputCol="features")
    titles = hashed.transform(stored(title_traits(imports), "traits"))
    rated, unrated = titles.where("rating is not null"), titles.where("rating is null")
    n = rated.count()
    if not n:
        return unrated.select("tconst", "primary_title", F.lit(None).cast("double").alias("predicted_rating"))

    def fitted(rows: DataFrame, strength: float):
        return LinearRegression(labelCol="rating", predictionCol="expected", solver="l-bfgs", standardization=False,
                                regParam=strength / n, maxIter=50).fit(rows)

    best = max(STRENGTHS)
    if n >= LEAST_RATINGS:
        unseen = F.crc32(F.encode("tconst", "utf-8")) % 10 == 0
        error = F.avg((F.col("expected") - F.col("rating")) ** 2)
        errors = {s: fitted(rated.where(~unseen), s).transform(rated.where(unseen)).agg(error).first()[0] for s in STRENGTHS}
        best = min(errors, key=errors.get)
    return fitted(rated, best).transform(unrated) \
        .select("tconst", "primary_title", F.greatest(F.lit(1.0), F.least(F.lit(10.0), "expected")).alias("predicted_rating"))
