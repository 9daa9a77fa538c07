"""Incremental refresh: a new version of the warehouse from the rows that newer dump files send.

Only titles, people and credits that the dump files touch are resolved
again; all other rows are copied as they are.  Titles, people and roles that
remain keep their surrogate keys, so links from outside stay valid.  The
earlier version is left untouched for its readers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.keys import null_safe_match, with_surrogate_key
from reelmart.plans import warehouse as plans
from reelmart.plans.build import check_build
from reelmart.plans.changes import key_columns, sent_rows, with_sent_rows
from reelmart.plans.warehouse import ROLE_COLUMNS, Warehouse, write_table
from reelmart.schemas import WAREHOUSE_TABLES
from reelmart.session import run_concurrently, working_folders
from reelmart.session import stored as working_table
from reelmart.sources import dump
from reelmart.sources.tables import ImportTables

REPORT_TABLE = "_changes"


@dataclass(frozen=True)
class UpdateResult:
    """A stored version: its tables, the import tables it stands for, and the change of each table."""

    path: str
    warehouse: Warehouse
    imports: ImportTables
    report: DataFrame


def _only(rows: DataFrame, column: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` is (or, with ``left_anti``, is not) in the one column of ``keys``."""
    keys = keys.toDF("__key")
    return rows.join(keys, rows[column] == keys["__key"], how)


def with_kept_keys(new: DataFrame, old: DataFrame, key: str, natural: str, top: int) -> DataFrame:
    """Give ``new`` rows the keys that ``old`` rows with the same ``natural`` value have, others keys above ``top``.

    Where a natural value is repeated, its rows take over the old keys in order.
    """
    order = [F.col(c).asc_nulls_first() for c in new.columns if c != natural]
    ranked = new.withColumn("__place", F.row_number().over(Window.partitionBy(natural).orderBy(*order)))
    held = old.select(F.col(natural).alias("__natural"), F.col(key).alias("__kept"), F.row_number().over(
        Window.partitionBy(natural).orderBy(key)).alias("__old_place"))
    matched = ranked.join(held, (F.col(natural) == F.col("__natural")) & (F.col("__place") == F.col("__old_place")), "left")
    kept = matched.where("__kept is not null").select(F.col("__kept").alias(key), *new.columns)
    added = with_surrogate_key(matched.where("__kept is null").select(*new.columns), key, [natural])
    return kept.unionByName(added.withColumn(key, F.col(key) + top))


def _differences(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """Rows found only before, and only after; repeats count."""
    sides = before.withColumn("__n", F.lit(-1)).unionByName(after.withColumn("__n", F.lit(1)))
    net = sides.groupBy(*before.columns).agg(F.sum("__n").alias("n"))
    row = net.agg(F.sum(F.greatest(-F.col("n"), F.lit(0))), F.sum(F.greatest("n", F.lit(0)))).first()
    return row[0] or 0, row[1] or 0


def update_warehouse(imports: ImportTables, before: Warehouse, lines: DataFrame, path: str) -> UpdateResult:
    """Bring ``before``, the warehouse of ``imports``, up to date with dump ``lines``; stored in the new folder ``path``.

    Returns per warehouse table rows_before, rows_after, rows_removed and
    rows_added.  Beside the tables lie the outcome of every dump file
    (``_dump_files``), the sent rows (``_sent``), the results of the
    integrity checks (``_checks``) and the report (``_changes``).  Applying
    the same lines to the result changes no row and no key.
    """
    spark, root = lines.sparkSession, path.rstrip("/")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    with working_folders(spark):
        parsed = working_table(dump.parse_lines(lines).drop("line"), "parsed-lines")
        stored(dump.file_outcomes(parsed), "_dump_files")
        sent = {t: stored(df, f"_sent/{t}") for t, df in sent_rows(lines, parsed).items()}
    after = with_sent_rows(imports, sent)
    with working_folders(spark):
        wh, counts = _merged(imports, before, after, sent, root, stored)
    check_build(ImportTables(**sent), wh, root)  # the other import rows were checked by the build before
    totals = {r["table_name"]: r["row_count"] for r in plans.row_counts(before).collect()}
    now = {r["table_name"]: r["row_count"] for r in plans.read_row_counts(spark, root).collect()}
    report = spark.createDataFrame(
        [(t, totals[t], now[t], *counts[t]) for t in WAREHOUSE_TABLES],
        "table_name string, rows_before long, rows_after long, rows_removed long, rows_added long")
    stored(report.coalesce(1), REPORT_TABLE)
    spark.range(1).write.mode("errorifexists").parquet(f"{root}/_ready")
    return UpdateResult(root, wh, after, spark.read.parquet(f"{root}/{REPORT_TABLE}"))


def _merged(imports, before, after, sent, root, stored):
    """Write the six tables; returns them and per table the numbers of removed and added rows."""
    def largest(table: str, key: str) -> int:
        return before.table(table).agg(F.max(key)).first()[0] or 0

    # Titles whose own data, position, languages, rating or credits were sent.
    touched = stored(reduce(DataFrame.union, (sent[t].select(key_columns(t)[0]) for t in (
        "title_basics_import", "akas", "episode", "ratings", "principals"))).toDF("tconst").distinct(), "_touched_titles")
    people = sent["name_basics_import"].select("nconst")

    old_titles = _only(before.dim_title, "tconstid", touched)
    new_titles = stored(with_kept_keys(
        plans.title_rows(_only(after.title_basics_import, "tconst", touched), after.episode, after.akas),
        old_titles, "title_key", "tconstid", largest("dim_title", "title_key")), "_touched/dim_title")
    old_people = _only(before.dim_person, "nconstid", people)
    new_people = stored(with_kept_keys(
        plans.person_rows(_only(after.name_basics_import, "nconst", people)),
        old_people, "person_key", "nconstid", largest("dim_person", "person_key")), "_touched/dim_person")

    # Roles of replaced credits go if no other credit has them.
    replaced = imports.principals.join(sent["principals"].select("tconst", "ordering"), ["tconst", "ordering"], "left_semi")
    doubtful = stored(plans.role_rows(replaced), "_touched/roles").toDF(*[f"__{c}" for c in ROLE_COLUMNS])
    all_roles = after.principals.select("category", "job", F.col("characters").alias("character_name"))
    theirs = [f"__{c}" for c in ROLE_COLUMNS]
    used = all_roles.join(doubtful, null_safe_match(all_roles, doubtful, ROLE_COLUMNS, theirs), "left_semi").distinct()
    gone = stored(doubtful.join(used, null_safe_match(used, doubtful, ROLE_COLUMNS, theirs), "left_anti"), "_touched/gone_roles")
    known = before.dim_role.toDF("role_key", *theirs)
    sent_roles = plans.role_rows(sent["principals"])
    fresh = sent_roles.join(known, null_safe_match(sent_roles, known, ROLE_COLUMNS, theirs), "left_anti")
    new_roles = stored(with_surrogate_key(fresh, "role_key", ROLE_COLUMNS).withColumn(
        "role_key", F.col("role_key") + largest("dim_role", "role_key")), "_touched/dim_role")
    kept_roles = before.dim_role.join(gone, null_safe_match(before.dim_role, gone, ROLE_COLUMNS, theirs), "left_anti")

    dims = run_concurrently({
        "dim_date": lambda: write_table(plans.dim_date(after.title_basics_import), root, "dim_date"),
        "dim_person": lambda: write_table(
            _only(before.dim_person, "nconstid", people, "left_anti").unionByName(new_people), root, "dim_person"),
        "dim_role": lambda: write_table(kept_roles.unionByName(new_roles), root, "dim_role"),
        "dim_title": lambda: write_table(
            _only(before.dim_title, "tconstid", touched, "left_anti").unionByName(new_titles), root, "dim_title"),
    })

    # Credits of other titles change only where a person appears, or was listed more than once before.
    count = F.count(F.lit(1))
    moved = stored(old_people.groupBy("nconstid").agg(count.alias("n")).join(
        new_people.groupBy("nconstid").agg(count.alias("m")), "nconstid", "full")
        .where("not n <=> m").select("nconstid"), "_touched/people")
    credits = _only(after.principals, "tconst", touched).unionByName(
        _only(_only(after.principals, "tconst", touched, "left_anti"), "nconst", moved))
    facts = before.fact_title_principals.select("title_key", "person_key", "role_key", "principal_ordering")
    moved_keys = _only(before.dim_person, "nconstid", moved).select("person_key")
    same_titles = _only(facts, "title_key", old_titles.select("title_key"), "left_anti")
    old_credits = _only(facts, "title_key", old_titles.select("title_key")).unionByName(
        _only(same_titles, "person_key", moved_keys))
    new_credits = stored(plans.fact_title_principals(credits, dims["dim_title"], dims["dim_person"], dims["dim_role"]),
                         "_touched/fact_title_principals")
    old_ratings = _only(before.fact_title_ratings, "title_key", old_titles.select("title_key"))
    new_ratings = stored(plans.fact_title_ratings(_only(after.ratings, "tconst", touched), new_titles),
                         "_touched/fact_title_ratings")
    written = run_concurrently({
        "fact_title_ratings": lambda: write_table(
            _only(before.fact_title_ratings, "title_key", old_titles.select("title_key"), "left_anti")
            .unionByName(new_ratings), root, "fact_title_ratings"),
        "fact_title_principals": lambda: write_table(
            _only(same_titles, "person_key", moved_keys, "left_anti").unionByName(new_credits), root,
            "fact_title_principals"),
    })
    wh = Warehouse(**dims, **written)
    plans.row_counts(wh).write.mode("errorifexists").parquet(f"{root}/{plans.COUNTS_TABLE}")

    def by_id(rows: DataFrame, titles: DataFrame, persons: DataFrame | None = None) -> DataFrame:
        """Rows with ids in place of title and person keys; role keys stand for the same values before and after."""
        rows = rows.join(titles.select("title_key", "tconstid"), "title_key").drop("title_key")
        return rows if persons is None else rows.join(persons.select("person_key", "nconstid"), "person_key").drop("person_key")

    return wh, run_concurrently({
        "dim_date": lambda: _differences(before.dim_date, wh.dim_date),
        "dim_person": lambda: _differences(old_people.drop("person_key"), new_people.drop("person_key")),
        "dim_role": lambda: (gone.count(), new_roles.count()),
        "dim_title": lambda: _differences(old_titles.drop("title_key"), new_titles.drop("title_key")),
        "fact_title_ratings": lambda: _differences(by_id(old_ratings, old_titles), by_id(new_ratings, new_titles)),
        "fact_title_principals": lambda: _differences(
            by_id(old_credits, before.dim_title, before.dim_person), by_id(new_credits, wh.dim_title, wh.dim_person)),
    }, 2)
