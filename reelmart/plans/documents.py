"""Complete title documents, with names in place of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.plans.staging import stage_crew, stage_title_basics
from reelmart.sources.tables import ImportTables


def title_documents(imports: ImportTables) -> DataFrame:
    """One document per title with its rating, series, other titles and people, for a search index or an export.

    Directors and writers follow the crew lists, ``credited`` the order of
    the credits; each person stands at the first place only.  People without
    a name are left out.  Lists other than ``genres`` are empty, never NULL.
    All credits look up their names in one join, and all parts are then
    brought together by title id.
    """
    crew = stage_crew(imports.crew_import)
    listed = [crew.select("tconst", F.lit(role).alias("role"), F.posexplode(role).alias("place", "nconst"))
              for role in ("directors", "writers")]
    credited = imports.principals.select("tconst", F.lit("credited").alias("role"), F.col("ordering").alias("place"), "nconst")
    people = listed[0].union(listed[1]).union(credited).where("nconst is not null") \
        .groupBy("tconst", "role", "nconst").agg(F.min("place").alias("place")) \
        .join(imports.name_basics_import.where("primaryName is not null").select("nconst", "primaryName"), "nconst")
    entry = F.struct("place", "nconst", "primaryName")
    by_title = people.groupBy("tconst").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("role") == role, entry)))["primaryName"].alias(role)
        for role in ("directors", "writers", "credited")])
    names = imports.akas.where("title is not null").groupBy(F.col("title_id").alias("tconst")) \
        .agg(F.array_sort(F.collect_set("title")).alias("names"))
    series = imports.episode.select("tconst", "parent_tconst").join(imports.title_basics_import.select(
        F.col("tconst").alias("parent_tconst"), F.col("primaryTitle").alias("series_title")), "parent_tconst") \
        .select("tconst", "series_title")
    none = F.array().cast("array<string>")
    return stage_title_basics(imports.title_basics_import) \
        .join(imports.ratings.select("tconst", F.col("averageRating").alias("average_rating"),
                                     F.col("numVotes").alias("num_votes")), "tconst", "left") \
        .join(series, "tconst", "left").join(names, "tconst", "left").join(by_title, "tconst", "left").select(
            "tconst", "title_type", "primary_title", "start_year", "genres", "average_rating", "num_votes", "series_title",
            F.coalesce(F.expr("filter(names, n -> not n <=> primary_title)"), none).alias("other_titles"),
            *[F.coalesce(role, none).alias(role) for role in ("directors", "writers", "credited")])
