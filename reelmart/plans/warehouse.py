"""The star-schema warehouse: four dimensions and two facts.

Dimensions get surrogate keys equal to their rank by natural key; facts
resolve their rows to those keys with equi-joins (NULL-safe for roles).  All
joins are left to the adaptive planner: it broadcasts a side only once it
has measured it as small, and splits skewed partitions of the credit fact,
where one person can own a large share of all credits.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmart.functions.catalogue import century_of, decade_of
from reelmart.functions.lists import nth_item
from reelmart.operators.keys import in_ranges, null_safe_match, with_surrogate_key
from reelmart.plans.staging import stage_name_basics, stage_ratings, stage_title_basics
from reelmart.schemas import WAREHOUSE_TABLES
from reelmart.session import run_concurrently, stored, working_folders
from reelmart.sources.tables import ImportTables

ROLE_COLUMNS = ["category", "job", "character_name"]


@dataclass(frozen=True)
class Warehouse:
    """The six warehouse tables."""

    dim_date: DataFrame
    dim_person: DataFrame
    dim_role: DataFrame
    dim_title: DataFrame
    fact_title_ratings: DataFrame
    fact_title_principals: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def dim_date(titles: DataFrame) -> DataFrame:
    """Every year from the earliest to the latest start year, with decade and century.

    A global min/max (partial aggregates, one row) expanded by ``sequence``;
    no rows when no title has a start year.
    """
    bounds = titles.agg(F.min("startYear").alias("lo"), F.max("startYear").alias("hi"))
    years = bounds.filter(F.col("lo").isNotNull()) \
        .select(F.explode(F.sequence("lo", "hi")).alias("year"))
    return years.select(F.col("year").cast("int").alias("date_key"),
                        F.col("year").cast("int").alias("year"),
                        decade_of(F.col("year")).alias("decade"),
                        century_of(F.col("year")).alias("century"))


def person_rows(people: DataFrame) -> DataFrame:
    """The person dimension without its key: first three professions as columns."""
    staged = stage_name_basics(people)
    prof = F.col("primary_profession")
    return staged.select(F.col("nconst").alias("nconstid"), "primary_name", "birth_year",
                         "death_year", nth_item(prof, 1).alias("profession_1"),
                         nth_item(prof, 2).alias("profession_2"),
                         nth_item(prof, 3).alias("profession_3"))


def dim_person(people: DataFrame) -> DataFrame:
    """One row per person, keyed by rank of nconst."""
    return with_surrogate_key(person_rows(people), "person_key", ["nconstid"])


def role_rows(principals: DataFrame) -> DataFrame:
    """Distinct (category, job, characters) of all credits, NULL equal to NULL."""
    return principals.select("category", "job", F.col("characters").alias("character_name")) \
        .distinct()


def dim_role(principals: DataFrame) -> DataFrame:
    """The roles of all credits, keyed by their rank."""
    return with_surrogate_key(role_rows(principals), "role_key", ROLE_COLUMNS)


def original_titles(akas: DataFrame) -> DataFrame:
    """Alternative-title rows flagged as the original title: title_id, language."""
    return akas.filter(F.col("is_original_title")).select("title_id", "language")


def _title_parts(titles: DataFrame, episode: DataFrame, akas: DataFrame) -> DataFrame:
    """Titles, episode positions and original languages in one table, so that they are moved together."""
    position = F.struct("parent_tconst", "season_number", "episode_number")
    e = episode.filter(F.col("tconst").isNotNull()).select("tconst", position.alias("position"))
    o = original_titles(akas).filter(F.col("title_id").isNotNull()) \
        .select(F.col("title_id").alias("tconst"), F.struct("language").alias("original"))
    return stage_title_basics(titles).withColumn("is_title", F.lit(True)) \
        .unionByName(e, allowMissingColumns=True).unionByName(o, allowMissingColumns=True)


def _joined_titles(parts: DataFrame) -> DataFrame:
    same_title = Window.partitionBy("tconst")
    genres = F.col("genres")
    return (parts.withColumn("positions", F.collect_list("position").over(same_title))
            .withColumn("originals", F.collect_list("original").over(same_title))
            .filter("is_title")
            .withColumn("position", F.explode_outer("positions"))
            .withColumn("original", F.explode_outer("originals"))
            .select(F.col("tconst").alias("tconstid"), "title_type", "position.parent_tconst",
                    "primary_title", "original_title", F.col("original.language").alias("title_language"), "is_adult",
                    "start_year", "end_year", "position.episode_number", "position.season_number",
                    nth_item(genres, 1).alias("genre_1"), nth_item(genres, 2).alias("genre_2"),
                    nth_item(genres, 3).alias("genre_3")))


def title_rows(titles: DataFrame, episode: DataFrame, akas: DataFrame) -> DataFrame:
    """Every title with its episode position, original language and first genres, without a key.

    A title with two original-title rows appears twice.
    """
    return _joined_titles(_title_parts(titles, episode, akas))


def dim_title(titles: DataFrame, episode: DataFrame, akas: DataFrame) -> DataFrame:
    """The titles, keyed by rank of tconst.

    Everything about a title is dealt by ranges of its id, which serve both
    to put it together and to number the titles: the wide rows move once.
    """
    parts = in_ranges(_title_parts(titles, episode, akas), ["tconst"])
    return with_surrogate_key(_joined_titles(parts), "title_key", ["tconstid", "title_language"], ranged=True)


def fact_title_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Ratings resolved to title and year keys; unknown or undated titles drop out.

    The year key is the start year itself: the year dimension spans every
    start year, so a join to it would only confirm the match.
    """
    r = stage_ratings(ratings)
    d = titles.filter(F.col("start_year").isNotNull()) \
        .select("title_key", F.col("tconstid"), "start_year")
    return r.join(d, r.tconst == d.tconstid).select(
        "title_key", F.col("start_year").alias("date_key"), "average_rating", "num_votes")


COMMON_ROLES = 10_000


def common_roles(credits: DataFrame, roles: DataFrame) -> DataFrame:
    """At most ``COMMON_ROLES`` rows of ``roles``, those most often met in a hundredth of the credits."""
    met = credits.sample(0.01, seed=1).groupBy(*ROLE_COLUMNS).count().filter("count > 1") \
        .orderBy(F.desc("count")).limit(COMMON_ROLES).toDF(*[f"m_{k}" for k in ROLE_COLUMNS], "count")
    matches = null_safe_match(roles, met, [f"r_{k}" for k in ROLE_COLUMNS], [f"m_{k}" for k in ROLE_COLUMNS])
    return roles.join(F.broadcast(met), matches, "left_semi")


def keyed_credits(principals: DataFrame, titles: DataFrame, people: DataFrame, roles: DataFrame) -> DataFrame:
    """Credits with their title, person and role keys; no title key where the title or the person is unknown.

    The role join runs first, comparing values NULL-safely, so the wide text
    columns leave the rows before the person and title shuffles.  Most
    credits have one of a few common roles, which are sent to every task, so
    only the other credits are moved to find theirs.  The ids ``tconst`` and
    ``nconst`` are kept only where they found no row.
    """
    c = principals.select("tconst", "ordering", "nconst", "category", "job",
                          F.col("characters").alias("character_name"))
    # Renamed, as the roles may derive from the same credits in one plan.
    r = roles.select("role_key", *[F.col(k).alias(f"r_{k}") for k in ROLE_COLUMNS])
    # Stored, so that both halves of the credits are split by the same roles.
    common = stored(common_roles(c, r), "common-roles")
    matches = null_safe_match(c, common, ROLE_COLUMNS, [f"r_{k}" for k in ROLE_COLUMNS])
    rare = c.join(F.broadcast(common), matches, "left_anti")
    with_role = c.join(F.broadcast(common), matches).select("tconst", "ordering", "nconst", "role_key").unionByName(
        rare.join(r, null_safe_match(rare, r, ROLE_COLUMNS, [f"r_{k}" for k in ROLE_COLUMNS]))
        .select("tconst", "ordering", "nconst", "role_key"))
    p = people.select(F.col("nconstid"), "person_key")
    with_person = with_role.join(p, with_role.nconst == p.nconstid, "left") \
        .select("tconst", "ordering", "role_key", "person_key",
                F.when(F.col("person_key").isNull(), F.col("nconst")).alias("nconst"))
    t = titles.select("tconstid", "title_key")
    return with_person.join(t, (with_person.tconst == t.tconstid) & with_person.person_key.isNotNull(), "left").select(
        "title_key", "person_key", "role_key", F.col("ordering").alias("principal_ordering"),
        F.when(F.col("title_key").isNull(), F.col("tconst")).alias("tconst"), "nconst")


def resolved_credits(credits: DataFrame) -> DataFrame:
    """The rows of the credit fact among :func:`keyed_credits`."""
    return credits.filter(F.col("title_key").isNotNull()) \
        .select("title_key", "person_key", "role_key", "principal_ordering")


def fact_title_principals(principals: DataFrame, titles: DataFrame, people: DataFrame,
                          roles: DataFrame) -> DataFrame:
    """Credits resolved to title, person and role keys; unknown titles or people drop out."""
    return resolved_credits(keyed_credits(principals, titles, people, roles))


REJECTS_TABLE = "_rejects"


def fact_load_rejects(imports: ImportTables, credits: DataFrame, people: DataFrame) -> DataFrame:
    """Rating and credit rows the fact build drops, each with its first reason.

    Ratings: 'unknown_title', else 'no_start_year'.  Credits: 'unknown_title',
    else 'null_person', else 'unknown_person'.  Repeated rows are kept.
    source_table, tconst, ordering, nconst, reason.  Of the
    :func:`keyed_credits` only those that found no title or person are joined.
    """
    titles = imports.title_basics_import.select(F.col("tconst").alias("t_id"),
                                                F.col("startYear").alias("t_year"))
    r = imports.ratings.join(titles, F.col("tconst") == F.col("t_id"), "left")
    rated = r.select(
        F.lit("ratings").alias("source_table"), "tconst", F.lit(None).cast("int").alias("ordering"),
        F.lit(None).cast("string").alias("nconst"),
        F.when(F.col("t_id").isNull(), F.lit("unknown_title"))
         .when(F.col("t_year").isNull(), F.lit("no_start_year")).alias("reason"))
    lost = credits.filter(F.col("title_key").isNull()) \
        .select("tconst", F.col("principal_ordering").alias("ordering"), "nconst", "person_key")
    # A known person was looked for among the titles in vain; the key leads back to the id.
    untitled = lost.drop("nconst").join(people.select("person_key", F.col("nconstid").alias("nconst")), "person_key") \
        .withColumn("reason", F.lit("unknown_title"))
    unnamed = lost.filter(F.col("person_key").isNull()) \
        .join(titles.select("t_id"), F.col("tconst") == F.col("t_id"), "left") \
        .withColumn("reason", F.when(F.col("t_id").isNull(), F.lit("unknown_title"))
                    .when(F.col("nconst").isNull(), F.lit("null_person")).otherwise(F.lit("unknown_person")))
    columns = [F.lit("principals").alias("source_table"), "tconst", "ordering", "nconst", "reason"]
    return rated.filter(F.col("reason").isNotNull()) \
        .unionByName(untitled.select(*columns)).unionByName(unnamed.select(*columns))


def build_frames(imports: ImportTables) -> Warehouse:
    """All six tables from the import tables; dimensions are keyed and stored first."""
    d_date = dim_date(imports.title_basics_import)
    d_person = dim_person(imports.name_basics_import)
    d_role = dim_role(imports.principals)
    d_title = dim_title(imports.title_basics_import, imports.episode, imports.akas)
    return Warehouse(
        dim_date=d_date, dim_person=d_person, dim_role=d_role, dim_title=d_title,
        fact_title_ratings=fact_title_ratings(imports.ratings, d_title),
        fact_title_principals=fact_title_principals(imports.principals, d_title, d_person,
                                                    d_role))


# Physical layout of the stored tables, for the filters the queries use most:
# sorted by their most selective filter column, so Parquet min/max statistics
# skip row groups.  Credits lie in one folder per range of person keys, so a
# reader of one person's credits opens that folder only.
PEOPLE_PER_FOLDER = 100_000
PERSON_RANGE = "person_range"
LAYOUT = f"{PERSON_RANGE} of {PEOPLE_PER_FOLDER}"
_SORT_WITHIN = {
    "fact_title_ratings": ["num_votes"],
    "dim_title": ["title_type", "start_year"],
}


COUNTS_TABLE = "_row_counts"
CREDIT_FACT = "title_key long, person_key long, role_key long, principal_ordering int"


class IncompleteBuild(RuntimeError):
    """Raised when a build folder lacks its completion marker."""


def read_warehouse(spark: SparkSession, path: str, require_complete: bool = True) -> Warehouse:
    """The six tables of a stored build.

    A build writes its row counts last; a folder without them is a stopped
    run and is refused unless ``require_complete`` is false.
    """
    root = path.rstrip("/")
    if require_complete:
        try:
            spark.read.parquet(f"{root}/{COUNTS_TABLE}").schema
        except Exception as error:
            raise IncompleteBuild(f"{root} has no {COUNTS_TABLE}: not a finished build") from error
    tables = {t: spark.read.parquet(f"{root}/{t}") for t in WAREHOUSE_TABLES if t != "fact_title_principals"}
    credits = spark.read.schema(f"{CREDIT_FACT}, {PERSON_RANGE} long").parquet(f"{root}/fact_title_principals")
    return Warehouse(**tables, fact_title_principals=credits)


def read_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """table_name, row_count of a stored build."""
    return spark.read.parquet(f"{path.rstrip('/')}/{COUNTS_TABLE}") \
        .select("table_name", F.col("row_count").cast("bigint"))


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rows the facts of a stored build dropped."""
    return spark.read.parquet(f"{path.rstrip('/')}/{REJECTS_TABLE}")


def write_table(df: DataFrame, path: str, name: str) -> DataFrame:
    """Store one table under ``path/name`` and return it read back."""
    target = f"{path.rstrip('/')}/{name}"
    if name == "fact_title_principals":
        # By title as well, so that the many credits of one person are spread over tasks.
        df.withColumn(PERSON_RANGE, person_range(F.col("person_key"))) \
            .repartitionByRange(PERSON_RANGE, "person_key", "title_key").sortWithinPartitions(PERSON_RANGE, "person_key") \
            .write.mode("errorifexists").partitionBy(PERSON_RANGE).parquet(target)
        # Given, not inferred, so that an empty table can be read as well.
        schema = T.StructType([*df.schema, T.StructField(PERSON_RANGE, T.LongType())])
        return df.sparkSession.read.schema(schema).parquet(target)
    out = df.sortWithinPartitions(*_SORT_WITHIN[name]) if name in _SORT_WITHIN else df
    out.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def person_range(person_key: Column) -> Column:
    """The folder of the credit fact that holds a person's credits."""
    return F.floor((person_key - 1) / PEOPLE_PER_FOLDER).cast("long")


def write_warehouse(imports: ImportTables, path: str) -> Warehouse:
    """Build and store the warehouse in the new folder ``path``.

    The four dimensions are written (concurrently) and read back first; the
    facts are then resolved against the stored dimensions, so they use the
    keys of the same run.  The row counts are written last and mark the
    folder as a finished build.
    """
    with working_folders(imports.principals.sparkSession):  # the keyed copies go once the dimensions are stored
        dims = run_concurrently({
            "dim_date": lambda: write_table(dim_date(imports.title_basics_import), path, "dim_date"),
            "dim_person": lambda: write_table(dim_person(imports.name_basics_import), path,
                                              "dim_person"),
            "dim_role": lambda: write_table(dim_role(imports.principals), path, "dim_role"),
            "dim_title": lambda: write_table(dim_title(imports.title_basics_import, imports.episode,
                                                       imports.akas), path, "dim_title"),
        })
    d_title, d_person, d_role = dims["dim_title"], dims["dim_person"], dims["dim_role"]

    def write_credits() -> DataFrame:
        # Resolved once, for the fact and for the rows it drops.
        credits = stored(keyed_credits(imports.principals, d_title, d_person, d_role), "credits")
        # The dropped rows are kept beside the facts, so nothing vanishes silently.
        write_table(fact_load_rejects(imports, credits, d_person), path, REJECTS_TABLE)
        return write_table(resolved_credits(credits), path, "fact_title_principals")

    with working_folders(imports.principals.sparkSession):
        facts = run_concurrently({
            "fact_title_ratings": lambda: write_table(fact_title_ratings(imports.ratings, d_title),
                                                      path, "fact_title_ratings"),
            "fact_title_principals": write_credits,
        })
    wh = Warehouse(dims["dim_date"], d_person, d_role, d_title, facts["fact_title_ratings"],
                   facts["fact_title_principals"])
    # The completion marker, written last.
    row_counts(wh).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{COUNTS_TABLE}")
    return wh


def row_counts(wh: Warehouse) -> DataFrame:
    """table_name, row_count for the six tables (one small job per table)."""
    parts = [wh.table(t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
