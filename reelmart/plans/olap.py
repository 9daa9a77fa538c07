"""Slice, dice, roll-up and drill-down questions over the warehouse.

Vote and rating bounds are strict; only ``min_titles`` is inclusive.  Means
of ratings are exact decimal means rounded once to 2 places.  Filters are
applied to each table before its join, so they reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.catalogue import broad_type, decade_of, exact_mean, exact_mean_of_parts
from reelmart.operators.ranking import top_k_per_group
from reelmart.plans.warehouse import PERSON_RANGE, Warehouse, person_range
from reelmart.schemas import FILM_TYPES, TELEVISION_TYPES

# The vote floors the dashboard slider offers: 0, 500, ..., 50000.
VOTE_FLOOR_STEP = 500
VOTE_FLOOR_MAX = 50000


def _bound(value: float) -> Column:
    # Parameters compare with the exact ratings as decimals, not doubles.
    return F.lit(str(value)).cast("decimal(12,6)")


def rated_order() -> list[Column]:
    """Best rated first: rating (NULLs first), then votes, then title."""
    return [F.col("average_rating").desc_nulls_first(), F.col("num_votes").desc_nulls_first(),
            F.col("primary_title").asc_nulls_last()]


def leaderboard_order() -> list[Column]:
    """Most titles first, then the mean (NULLs first), then the name (NULLs last)."""
    return [F.col("number_of_titles").desc(), F.col("average_ratings_of_titles").desc_nulls_first(),
            F.col("primary_name").asc_nulls_last()]


def top_rated_titles(wh: Warehouse, min_votes: int = 5000, start_year: int = 2019,
                     title_type: str = "movie") -> DataFrame:
    """Titles of one type and start year with more than ``min_votes`` votes, best first."""
    # date_key is the title's start year, so the year filter also prunes the fact.
    facts = wh.fact_title_ratings.filter((F.col("num_votes") > min_votes)
                                         & (F.col("date_key") == start_year))
    titles = wh.dim_title.filter((F.col("title_type") == title_type)
                                 & (F.col("start_year") == start_year)) \
        .select("title_key", "primary_title")
    return facts.join(titles, "title_key") \
        .select("primary_title", "average_rating", "num_votes").orderBy(*rated_order())


def _leaves(wh: Warehouse) -> DataFrame:
    return wh.dim_title.groupBy(broad_type("title_type").alias("broad_type"), "title_type") \
        .agg(F.count(F.lit(1)).alias("n"))


def title_type_rollup(wh: Warehouse) -> DataFrame:
    """Title counts by broad type and type, with subtotals and a grand total.

    The titles are counted once per (broad type, type); subtotals and the
    total are summed from those few rows.  The total comes from a global
    aggregate, so an empty table still gives (NULL, NULL, 0).  An untyped
    leaf ('Other', NULL) sorts before the 'Other' subtotal.
    """
    leaves = _leaves(wh)
    rolled = leaves.rollup("broad_type", "title_type") \
        .agg(F.sum("n").alias("number_of_titles"), F.grouping_id().alias("level")) \
        .filter(F.col("level") < 3)
    total = leaves.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("number_of_titles")) \
        .select(F.lit(None).cast("string").alias("broad_type"),
                F.lit(None).cast("string").alias("title_type"), "number_of_titles",
                F.lit(3).cast("int").alias("level"))
    return (rolled.unionByName(total.select(*rolled.columns))
            .orderBy(F.col("broad_type").asc_nulls_last(), F.col("title_type").asc_nulls_last(),
                     F.col("level"))
            .select("broad_type", "title_type",
                    F.col("number_of_titles").cast("bigint").alias("number_of_titles")))


def _tv_film_titles(wh: Warehouse) -> DataFrame:
    return wh.dim_title.filter(F.col("title_type").isin(TELEVISION_TYPES + FILM_TYPES)) \
        .select("title_key", broad_type("title_type").alias("broad_type"))


def tv_vs_film(wh: Warehouse, min_votes: int = 5000) -> DataFrame:
    """Number and exact mean rating of Television and Film titles above the vote floor."""
    facts = wh.fact_title_ratings.filter(F.col("num_votes") > min_votes)
    return (facts.join(_tv_film_titles(wh), "title_key")
            .groupBy("broad_type")
            .agg(F.count(F.lit(1)).alias("number_of_titles"),
                 exact_mean("average_rating").alias("overall_average_rating"))
            .orderBy(F.col("overall_average_rating").desc_nulls_first(),
                     F.col("broad_type").asc()))


def rated_credits(wh: Warehouse, min_votes: int = 5000, role: str | None = None,
                  with_category: bool = False) -> DataFrame:
    """Credits of titles above the vote floor with the rating: title_key, person_key,
    (category,) average_rating.

    The vote floor removes most credits before the roles, a skewed key, are joined.
    """
    ratings = wh.fact_title_ratings.filter(F.col("num_votes") > min_votes) \
        .select("title_key", "average_rating")
    credits = wh.fact_title_principals.select("title_key", "person_key", "role_key") \
        .join(ratings, "title_key")
    if role is not None or with_category:
        roles = wh.dim_role.select("role_key", "category")
        if role is not None:
            roles = roles.filter(F.col("category") == role)
        credits = credits.join(roles, "role_key")
    extra = ["category"] if with_category else []
    return credits.select("title_key", "person_key", *extra, "average_rating")


def _leaderboard(wh: Warehouse, min_votes: int, role: str | None, groups: list[str],
                 min_titles: int) -> DataFrame:
    """Distinct titles and exact mean rating per name (and category).

    The pairs are first summed per (person, title): the rows are already
    partitioned by title after the ratings join, so this needs no shuffle,
    and a person credited many times on one title leaves one row.  Only
    then are names joined and the per-(name, title) partial sums merged, so
    namesakes sharing a title count it once.
    """
    keys = [g for g in groups if g != "primary_name"]
    credits = rated_credits(wh, min_votes, role, with_category="category" in keys)
    per_title = credits.groupBy(*keys, "person_key", "title_key").agg(
        F.sum("average_rating").alias("rating_sum"),
        F.count("average_rating").alias("rating_count"))
    people = wh.dim_person.select("person_key", "primary_name")
    per_name_title = per_title.join(people, "person_key").groupBy(*groups, "title_key").agg(
        F.sum("rating_sum").alias("rating_sum"), F.sum("rating_count").alias("rating_count"))
    return (per_name_title.groupBy(*groups)
            .agg(F.count(F.lit(1)).alias("number_of_titles"),
                 exact_mean_of_parts("rating_sum", "rating_count")
                 .alias("average_ratings_of_titles"))
            .filter(F.col("number_of_titles") >= min_titles))


def person_leaderboard(wh: Warehouse, min_votes: int = 5000, min_titles: int = 5) -> DataFrame:
    """Names ranked by distinct well-voted titles, with the mean rating per credit."""
    return _leaderboard(wh, min_votes, None, ["primary_name"], min_titles) \
        .orderBy(*leaderboard_order())


def person_leaderboard_by_role(wh: Warehouse, min_votes: int = 5000, role: str = "director",
                               min_titles: int = 5) -> DataFrame:
    """The person leaderboard over credits of one role category only."""
    return _leaderboard(wh, min_votes, role, ["primary_name"], min_titles) \
        .orderBy(*leaderboard_order())


def leaderboard_all_roles(wh: Warehouse, min_votes: int = 5000, min_titles: int = 5) -> DataFrame:
    """The by-role leaderboard for every non-NULL category at once."""
    return _leaderboard(wh, min_votes, None, ["category", "primary_name"], min_titles) \
        .filter(F.col("category").isNotNull()) \
        .orderBy(F.col("category"), *leaderboard_order())


def person_filmography(wh: Warehouse, role: str = "director",
                       name: str = "Hayao Miyazaki") -> DataFrame:
    """Every rated title credited to ``name`` in ``role``, best rated first.

    Starts from the few person keys of that name, so every later join is
    selective.  No vote floor and no de-duplication.
    """
    people = wh.dim_person.filter(F.col("primary_name") == name).select("person_key")
    facts = wh.fact_title_principals
    if PERSON_RANGE in facts.columns:
        # At most one number per folder of the fact; all other folders are left unread.
        ranges = people.select(person_range(F.col("person_key"))).distinct().collect()
        facts = facts.filter(F.col(PERSON_RANGE).isin([r[0] for r in ranges]))
    roles = wh.dim_role.filter(F.col("category") == role).select("role_key")
    credits = facts.select("title_key", "person_key", "role_key") \
        .join(people, "person_key").join(roles, "role_key")
    ratings = wh.fact_title_ratings.select("title_key", "average_rating", "num_votes")
    titles = wh.dim_title.select("title_key", "primary_title")
    return (credits.join(ratings, "title_key").join(titles, "title_key")
            .select("primary_title", "average_rating", "num_votes").orderBy(*rated_order()))


def _movie_band(wh: Warehouse, min_rating: float, max_rating: float) -> DataFrame:
    rating = F.col("average_rating")
    facts = wh.fact_title_ratings.filter((rating > _bound(min_rating)) & (rating < _bound(max_rating)))
    movies = wh.dim_title.filter(F.col("title_type") == "movie").select("title_key")
    return facts.join(movies, "title_key")


def films_per_decade(wh: Warehouse, min_votes: int = 5000, min_rating: float = 6.0,
                     max_rating: float = 10.0) -> DataFrame:
    """Movies above the vote floor rated strictly inside the band, per decade."""
    rows = _movie_band(wh, min_rating, max_rating).filter(F.col("num_votes") > min_votes)
    return (rows.groupBy(decade_of(F.col("date_key")).alias("decade"))
            .agg(F.count(F.lit(1)).alias("number_of_films")).orderBy("decade"))


def _season_parts(wh: Warehouse, series: DataFrame | None) -> DataFrame:
    """Rated episodes summed per (parent series id, season): count, rating sum and count.

    Summing before the join to the series means a series with a very large
    share of all episodes reaches the join as one row per season.  Given
    ``series``, only their episodes are read on.
    """
    episodes = wh.dim_title.filter(F.col("parent_tconst").isNotNull()
                                   & F.col("season_number").isNotNull()) \
        .select("title_key", "parent_tconst", "season_number")
    if series is not None:
        wanted = series.select(F.col("series_id").alias("parent_tconst"))
        episodes = episodes.join(wanted, "parent_tconst", "left_semi")
    rated = wh.fact_title_ratings.select("title_key", "average_rating").join(episodes, "title_key")
    return rated.groupBy("parent_tconst", "season_number").agg(
        F.count(F.lit(1)).alias("episodes"), F.sum("average_rating").alias("rating_sum"),
        F.count("average_rating").alias("rating_count"))


def _season_ratings(wh: Warehouse, series: DataFrame, groups: list[str], few: bool = False) -> DataFrame:
    parts = _season_parts(wh, series if few else None)
    joined = parts.join(series, parts.parent_tconst == series.series_id)
    return joined.groupBy(*groups).agg(
        F.sum("episodes").cast("bigint").alias("number_of_episodes"),
        exact_mean_of_parts("rating_sum", "rating_count").alias("season_rating"))


def season_ratings(wh: Warehouse, series_name: str = "Steins;Gate") -> DataFrame:
    """Rated episodes and exact mean rating per season of the series with that title.

    Same-titled series merge; a series with two title rows counts its
    episodes twice.
    """
    series = wh.dim_title.filter(F.col("primary_title") == series_name) \
        .select(F.col("tconstid").alias("series_id"))
    return _season_ratings(wh, series, ["season_number"], few=True).orderBy("season_number")


def season_ratings_all_series(wh: Warehouse) -> DataFrame:
    """Per-season episode counts and mean ratings for every series title at once."""
    series = wh.dim_title.filter(F.col("primary_title").isNotNull()) \
        .select(F.col("tconstid").alias("series_id"), F.col("primary_title").alias("series_title"))
    return _season_ratings(wh, series, ["series_title", "season_number"]) \
        .orderBy("series_title", "season_number")


def movie_genres(wh: Warehouse, min_votes: int = 5000) -> DataFrame:
    """title_key, genre, rating and votes of each movie above the vote floor, in no order."""
    facts = wh.fact_title_ratings.filter(F.col("num_votes") > min_votes)
    movies = wh.dim_title.filter((F.col("title_type") == "movie") & F.col("genre_1").isNotNull()) \
        .select("title_key", "genre_1")
    return facts.join(movies, "title_key").select(
        "title_key", F.col("genre_1").alias("genre"), F.col("average_rating").alias("rating"),
        F.col("num_votes").alias("votes"))


def genre_ratings(wh: Warehouse, min_votes: int = 5000) -> DataFrame:
    """Rating and votes of each movie above the vote floor, under its first genre.

    Sorted by genre, then title, so that a large genre is spread over tasks.
    """
    return movie_genres(wh, min_votes).orderBy("genre", "title_key").select("genre", "rating", "votes")


def top_rated_by_type_year(wh: Warehouse, min_votes: int = 5000, k: int = 15) -> DataFrame:
    """The top ``k`` of :func:`top_rated_titles` for every title type and start year."""
    facts = wh.fact_title_ratings.filter(F.col("num_votes") > min_votes)
    titles = wh.dim_title.filter(F.col("title_type").isNotNull() & F.col("start_year").isNotNull()) \
        .select("title_key", "title_type", "start_year", "primary_title")
    rows = facts.join(titles, "title_key").select(
        "title_type", "start_year", "primary_title", "average_rating", "num_votes")
    return top_k_per_group(rows, ["title_type", "start_year"], rated_order(), k) \
        .orderBy("title_type", "start_year", "rank")


def _floors_passed(votes: Column) -> Column:
    """Index of the highest vote floor that ``votes`` exceeds, -1 for none.

    Floor i is i * 500; votes v exceed floors 0 .. ceil(v / 500) - 1.
    """
    top = F.ceil(votes / VOTE_FLOOR_STEP).cast("int") - 1
    return F.least(top, F.lit(VOTE_FLOOR_MAX // VOTE_FLOOR_STEP))


def _sweep(rows: DataFrame, groups: list[str], measures: dict[str, Column]) -> DataFrame:
    """Aggregate ``rows`` at every vote floor without copying rows per floor.

    Rows are summed per (groups, highest floor passed), which leaves at most
    101 rows per group; each of those is then expanded to the floors it
    passes and summed again.  Work on the input is one aggregation.
    """
    top = _floors_passed(F.col("num_votes"))
    per_top = rows.filter(top >= 0).groupBy(*groups, top.alias("top")) \
        .agg(*[m.alias(n) for n, m in measures.items()])
    expanded = per_top.select(*groups, *measures,
                              F.explode(F.sequence(F.lit(0), F.col("top"))).alias("floor"))
    return expanded.groupBy((F.col("floor") * VOTE_FLOOR_STEP).cast("int").alias("min_votes"),
                            *groups).agg(*[F.sum(n).alias(n) for n in measures])


def tv_vs_film_vote_sweep(wh: Warehouse) -> DataFrame:
    """:func:`tv_vs_film` at every vote floor 0, 500, ..., 50000."""
    rows = wh.fact_title_ratings.filter(F.col("num_votes").isNotNull()) \
        .join(_tv_film_titles(wh), "title_key")
    swept = _sweep(rows, ["broad_type"], {
        "number_of_titles": F.count(F.lit(1)),
        "rating_sum": F.sum("average_rating"),
        "rating_count": F.count("average_rating")})
    mean = F.round(F.try_divide(F.col("rating_sum"), F.col("rating_count")), 2).cast("decimal(4,2)")
    return swept.select("min_votes", "broad_type",
                        F.col("number_of_titles").cast("bigint").alias("number_of_titles"),
                        mean.alias("overall_average_rating")) \
        .orderBy("min_votes", F.col("overall_average_rating").desc_nulls_first())


def films_per_decade_vote_sweep(wh: Warehouse, min_rating: float = 6.0,
                                max_rating: float = 10.0) -> DataFrame:
    """:func:`films_per_decade` at every vote floor 0, 500, ..., 50000."""
    rows = _movie_band(wh, min_rating, max_rating).filter(F.col("num_votes").isNotNull()) \
        .withColumn("decade", decade_of(F.col("date_key")))
    swept = _sweep(rows, ["decade"], {"number_of_films": F.count(F.lit(1))})
    return swept.select("min_votes", "decade",
                        F.col("number_of_films").cast("bigint").alias("number_of_films")) \
        .orderBy("min_votes", "decade")


def season_gaps(wh: Warehouse) -> DataFrame:
    """Seasons whose episode numbers have holes: a data-quality view of series.

    Per (series id, season) over episode rows with both numbers set:
    episodes (distinct episode numbers present), last_episode (the highest
    number) and missing_episodes = numbers from 1 to the highest that no
    episode holds.  Only seasons with missing numbers are returned.  The
    distinct count is first taken per episode number across many tasks, so
    one series owning many episodes does not land in one task.
    """
    episodes = wh.dim_title.filter(F.col("parent_tconst").isNotNull()
                                   & F.col("season_number").isNotNull()
                                   & F.col("episode_number").isNotNull()
                                   & (F.col("episode_number") >= 1))
    per_season = episodes.groupBy(F.col("parent_tconst").alias("series_tconst"), "season_number") \
        .agg(F.count_distinct("episode_number").alias("episodes"),
             F.max("episode_number").alias("last_episode"))
    return (per_season.withColumn("missing_episodes",
                                  (F.col("last_episode") - F.col("episodes")).cast("bigint"))
            .filter(F.col("missing_episodes") > 0)
            .select("series_tconst", "season_number", F.col("episodes").cast("bigint"),
                    "last_episode", "missing_episodes")
            .orderBy("series_tconst", "season_number"))


def rating_vote_histogram(wh: Warehouse) -> DataFrame:
    """Rated titles per broad type and order of magnitude of their votes.

    broad_type, votes_from and votes_to (a bucket holds votes in
    [10^k, 10^(k+1)), k >= 0), titles (fact rows) and the exact mean rating.
    Rows with NULL or non-positive votes are left out.  The data behind
    choosing a vote floor; a handful of groups, so partial aggregation
    leaves one row per group and task before the shuffle.
    """
    votes = F.col("num_votes")
    magnitude = (F.length(votes.cast("string")) - 1).cast("int")
    rows = wh.fact_title_ratings.filter(votes > 0).join(
        wh.dim_title.select("title_key", broad_type("title_type").alias("broad_type")), "title_key")
    return (rows.groupBy("broad_type", magnitude.alias("k"))
            .agg(F.count(F.lit(1)).alias("titles"), exact_mean("average_rating").alias("mean_rating"))
            .select("broad_type", F.pow(F.lit(10), F.col("k")).cast("bigint").alias("votes_from"),
                    F.pow(F.lit(10), F.col("k") + 1).cast("bigint").alias("votes_to"),
                    "titles", "mean_rating")
            .orderBy("broad_type", "votes_from"))
