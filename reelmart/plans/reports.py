"""Dashboard tables: top-15 panels, title hierarchy, box plots, percentiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.catalogue import broad_type
from reelmart.operators.distribution import approx_percentiles, box_stats
from reelmart.operators.ranking import top_k
from reelmart.plans import olap, stats
from reelmart.plans.warehouse import Warehouse
from reelmart.session import run_concurrently

PANEL_SIZE = 15


def top15_rated_titles(wh: Warehouse, min_votes: int = 5000, start_year: int = 2019,
                       title_type: str = "movie") -> DataFrame:
    """The first 15 rows of :func:`olap.top_rated_titles`, ranked."""
    return top_k(olap.top_rated_titles(wh, min_votes, start_year, title_type),
                 olap.rated_order(), PANEL_SIZE)


def top15_person_leaderboard(wh: Warehouse, min_votes: int = 5000,
                             min_titles: int = 5) -> DataFrame:
    """The first 15 rows of :func:`olap.person_leaderboard`, ranked."""
    return top_k(olap.person_leaderboard(wh, min_votes, min_titles), olap.leaderboard_order(),
                 PANEL_SIZE)


def top15_leaderboard_by_role(wh: Warehouse, min_votes: int = 5000, role: str = "director",
                              min_titles: int = 5) -> DataFrame:
    """The first 15 rows of :func:`olap.person_leaderboard_by_role`, ranked."""
    return top_k(olap.person_leaderboard_by_role(wh, min_votes, role, min_titles),
                 olap.leaderboard_order(), PANEL_SIZE)


def top15_filmography(wh: Warehouse, role: str = "director",
                      name: str = "Hayao Miyazaki") -> DataFrame:
    """The first 15 rows of :func:`olap.person_filmography`, ranked."""
    return top_k(olap.person_filmography(wh, role, name), olap.rated_order(), PANEL_SIZE)


def title_hierarchy(wh: Warehouse) -> DataFrame:
    """Sunburst nodes All Titles > broad type > title type, untyped titles left out.

    node, parent, level (0 root, 1 broad type, 2 type), number_of_titles.
    """
    leaves = (wh.dim_title.filter(F.col("title_type").isNotNull())
              .groupBy(broad_type("title_type").alias("broad_type"), "title_type")
              .agg(F.count(F.lit(1)).alias("n")))
    types = leaves.select(F.col("title_type").alias("node"), F.col("broad_type").alias("parent"),
                          F.lit(2).alias("level"), "n")
    broads = leaves.groupBy("broad_type").agg(F.sum("n").alias("n")).select(
        F.col("broad_type").alias("node"), F.lit("All Titles").alias("parent"),
        F.lit(1).alias("level"), "n")
    root = leaves.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(
        F.lit("All Titles").alias("node"), F.lit(None).cast("string").alias("parent"),
        F.lit(0).alias("level"), "n")
    return (root.unionByName(broads).unionByName(types)
            .select("node", "parent", F.col("level").cast("int").alias("level"),
                    F.col("n").cast("bigint").alias("number_of_titles"))
            .orderBy("level", "parent", "node"))


def genre_rating_box(wh: Warehouse, min_votes: int = 5000) -> DataFrame:
    """Box-plot figures of movie ratings per first genre."""
    return box_stats(olap.movie_genres(wh, min_votes), "genre", "rating").orderBy("genre")


def approx_genre_rating_quartiles(wh: Warehouse, min_votes: int = 5000) -> DataFrame:
    """Approximate rating quartiles of movies per first genre, for very large inputs."""
    return approx_percentiles(olap.movie_genres(wh, min_votes), "genre", "rating",
                              [0.25, 0.5, 0.75], ["q1", "median", "q3"]).orderBy("genre")


def approx_votes_percentiles(wh: Warehouse) -> DataFrame:
    """Approximate 50th, 90th and 99th vote percentiles per title type of rated titles."""
    rated = wh.fact_title_ratings.select("title_key", "num_votes") \
        .join(wh.dim_title.select("title_key", "title_type"), "title_key")
    return approx_percentiles(rated, "title_type", "num_votes", [0.5, 0.9, 0.99],
                              ["p50", "p90", "p99"]).orderBy("title_type")


def approx_person_title_counts(wh: Warehouse, min_votes: int = 5000) -> DataFrame:
    """Distinct well-voted titles per name.

    Counting distinct pairs is exact and moves less than a sketch per name,
    since most names have few titles.  Repeated credits collapse before the
    shuffle on person.
    """
    pairs = olap.rated_credits(wh, min_votes).select("person_key", "title_key").distinct()
    people = wh.dim_person.select("person_key", "primary_name")
    return pairs.join(people, "person_key").select("primary_name", "title_key").distinct() \
        .groupBy("primary_name").agg(F.count(F.lit(1)).cast("bigint").alias("approx_titles"))


def dashboard_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """Every dashboard table with default parameters, by report name."""
    return {
        "top15_rated_titles": top15_rated_titles(wh),
        "title_type_rollup": olap.title_type_rollup(wh),
        "title_hierarchy": title_hierarchy(wh),
        "tv_vs_film": olap.tv_vs_film(wh),
        "top15_person_leaderboard": top15_person_leaderboard(wh),
        "top15_leaderboard_by_role": top15_leaderboard_by_role(wh),
        "films_per_decade": olap.films_per_decade(wh),
        "genre_ratings": olap.genre_ratings(wh),
        "genre_rating_box": genre_rating_box(wh),
        "significance_report": stats.significance_report(wh),
    }


def refresh_reports(wh: Warehouse, path: str) -> DataFrame:
    """Store every dashboard table under the new folder ``path``; report, row_count.

    All tables read the same warehouse build ``wh``.  The counts are read
    from the stored tables.
    """
    spark = wh.dim_date.sparkSession
    root = path.rstrip("/")

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        return (spark.read.parquet(f"{root}/{name}")
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("report"), "row_count"))

    counts = run_concurrently({name: (lambda n=name, df=df: store(n, df))
                               for name, df in dashboard_tables(wh).items()})
    return reduce(lambda a, b: a.unionByName(b), counts.values())
