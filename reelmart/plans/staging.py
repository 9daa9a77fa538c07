"""Staging: snake_case names, comma lists as arrays, widened runtime."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.lists import split_list


def stage_title_basics(titles: DataFrame) -> DataFrame:
    """Titles with snake_case names, genres as a list, runtime as bigint."""
    return titles.select(
        "tconst", F.col("titleType").alias("title_type"),
        F.col("primaryTitle").alias("primary_title"),
        F.col("originalTitle").alias("original_title"), F.col("isAdult").alias("is_adult"),
        F.col("startYear").alias("start_year"), F.col("endYear").alias("end_year"),
        F.col("runtimeMinutes").cast("bigint").alias("runtime_minutes"),
        split_list("genres").alias("genres"))


def stage_crew(crew: DataFrame) -> DataFrame:
    """Crew with director and writer id lists as arrays."""
    return crew.select("tconst", split_list("directors").alias("directors"),
                       split_list("writers").alias("writers"))


def stage_name_basics(people: DataFrame) -> DataFrame:
    """People with snake_case names and professions and known-for titles as arrays.

    Columns are matched by name: the staged table lists known-for titles
    before professions, unlike the import table.
    """
    return people.select(
        "nconst", F.col("primaryName").alias("primary_name"),
        F.col("birthYear").alias("birth_year"), F.col("deathYear").alias("death_year"),
        split_list("knownForTitles").alias("known_for_titles"),
        split_list("primaryProfession").alias("primary_profession"))


def stage_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with snake_case names, values unchanged."""
    return ratings.select("tconst", F.col("averageRating").alias("average_rating"),
                          F.col("numVotes").alias("num_votes"))


_LENIENT_INT = r"^ *[+-]?[0-9]+ *\z"


def lenient_int(text: F.Column) -> F.Column:
    """An int when the text is an optionally signed integer within int32, with spaces around it or none, else NULL."""
    return F.when(text.rlike(_LENIENT_INT), F.trim(text).try_cast("int"))


def lenient_flag(text: F.Column) -> F.Column:
    """True only for the text '1'; anything else, NULL included, is false."""
    return F.coalesce(text == F.lit("1"), F.lit(False))


def normalize_values(df: DataFrame, int_columns: list[str], flag_columns: list[str]) -> DataFrame:
    """Leniently type an untyped table: lower-case names, lenient ints and flags.

    Other columns are copied as text.
    """
    out = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        if c in int_columns:
            col = lenient_int(col)
        elif c in flag_columns:
            col = lenient_flag(col)
        out.append(col.alias(c.lower()))
    return df.select(*out)
