"""Ready-to-run jobs: each takes a session and the folder of catalogue tables.

The folder holds ``<table>.parquet`` for the seven import tables and the
dump lines.  Inputs are opened anew by every job, so rows added to them are
seen.  The warehouse is stored once for each state of its inputs and found
again by later sessions; when an input changes, the next job builds anew.
Jobs with choices, such as a vote floor or a name, take them as keywords.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans import (build, changes, documents, imports, likeness, olap, people, predictions, quality, reports, stats,
                            staging, summaries, update)
from reelmart.plans import warehouse as wh_plans
from reelmart.plans.warehouse import Warehouse
from reelmart.schemas import IMPORT_SCHEMAS
from reelmart.session import fresh_folder, working_folders
from reelmart.sources import store
from reelmart.sources.tables import ImportTables, cast_to_schema, read_dump_lines, read_imports, read_table
from reelmart.streaming import dump_import, rating_facts, type_counts
from reelmart.streaming.common import parquet_stream

_lock = threading.RLock()
_opened: dict[tuple[str, str], Warehouse] = {}


def _builds(spark: SparkSession, folder: str, kind: str = "warehouse", more: tuple[str, ...] = ()) -> str:
    tables = [f"{folder.rstrip('/')}/{name}.parquet" for name in (*IMPORT_SCHEMAS, *more)]
    return store.builds_folder(spark, folder, tables, kind, wh_plans.LAYOUT)


def _build_path(spark: SparkSession, folder: str) -> str:
    """The newest finished build of the folder's present tables; built and checked if there is none."""
    with _lock:
        builds = _builds(spark, folder)
        found = store.newest_finished(spark, builds, "_ready")
        return found or build.build_warehouse(_imports(spark, folder), store.next_run(builds)).path


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The stored warehouse of ``folder`` (built on first use and after its tables change).

    A finished build never changes, so a session opens it once.
    """
    path = _build_path(spark, folder)
    key = (spark.sparkContext.applicationId, path)
    with _lock:
        if key not in _opened:
            _opened[key] = wh_plans.read_warehouse(spark, path)
        return _opened[key]


def _dimension(spark: SparkSession, folder: str, name: str, table: str, make: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One dimension of the stored warehouse; without a warehouse, it alone is made from its ``table`` and stored."""
    with _lock:
        if store.newest_finished(spark, _builds(spark, folder), "_ready"):
            return warehouse(spark, folder).table(name)
        builds = store.builds_folder(spark, folder, [f"{folder.rstrip('/')}/{table}.parquet"], name)
        path = store.newest_finished(spark, builds, name)
        if path is None:
            path = store.next_run(builds)
            with working_folders(spark):
                wh_plans.write_table(make(read_table(spark, folder, table)), path, name)
        return spark.read.parquet(f"{path}/{name}")


def _imports(spark: SparkSession, folder: str) -> ImportTables:
    return read_imports(spark, folder)


def _dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_dump_lines(spark, folder)


# Staging and warehouse tables

def stage_title_basics(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_title_basics(read_table(spark, folder, "title_basics_import"))


def stage_crew(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_crew(read_table(spark, folder, "crew_import"))


def stage_name_basics(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_name_basics(read_table(spark, folder, "name_basics_import"))


def stage_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_ratings(read_table(spark, folder, "ratings"))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The year dimension, straight from the titles: it needs no other table."""
    return wh_plans.dim_date(read_table(spark, folder, "title_basics_import"))


def dim_person(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_person", "name_basics_import", wh_plans.dim_person)


def dim_role(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_role", "principals", wh_plans.dim_role)


def dim_title(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_title


def original_titles(spark: SparkSession, folder: str) -> DataFrame:
    return wh_plans.original_titles(read_table(spark, folder, "akas"))


def fact_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact_title_ratings


def fact_title_principals(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact_title_principals.drop(wh_plans.PERSON_RANGE)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh with all checks; returns table_name, row_count.

    Once finished, the new build takes the place of the earlier one for
    every job and session that follows.
    """
    builds = _builds(spark, folder)
    return build.build_warehouse(_imports(spark, folder), store.next_run(builds)).row_counts


def _update_path(spark: SparkSession, folder: str) -> str:
    """The newest finished update of the folder's warehouse with its dump lines; made if there is none."""
    with _lock:
        updates = _builds(spark, folder, "update", ("dump_lines",))
        found = store.newest_finished(spark, updates, "_ready")
        return found or update.update_warehouse(_imports(spark, folder), warehouse(spark, folder),
                                                _dump_lines(spark, folder), store.next_run(updates)).path


def update_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the warehouse up to date with the dump lines; returns what changed in each table.

    Later sessions find it through :func:`updated_warehouse`.  The same dump
    lines are applied once: a repeated run changes nothing and returns the
    same report.
    """
    return spark.read.parquet(f"{_update_path(spark, folder)}/{update.REPORT_TABLE}")


def updated_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The stored warehouse with the dump lines applied, for every query that takes a warehouse."""
    return wh_plans.read_warehouse(spark, _update_path(spark, folder))


def catalogue_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.catalogue_changes(_imports(spark, folder), changes.sent_rows(_dump_lines(spark, folder)))


# Integrity checks

def source_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_key_duplicates(_imports(spark, folder))


def source_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_orphans(_imports(spark, folder))


def warehouse_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.warehouse_key_duplicates(warehouse(spark, folder))


def warehouse_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.warehouse_orphans(warehouse(spark, folder))


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_violations(_imports(spark, folder), warehouse(spark, folder))


def width_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.width_violations(warehouse(spark, folder))


def fact_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the build dropped, as stored beside its facts."""
    return wh_plans.read_rejects(spark, _build_path(spark, folder))


def crew_without_credit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.crew_without_credit(_imports(spark, folder))


def known_for_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.known_for_orphans(_imports(spark, folder))


# OLAP queries

def top_rated_titles(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return olap.top_rated_titles(warehouse(spark, folder), **choices)


def title_type_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return olap.title_type_rollup(warehouse(spark, folder))


def tv_vs_film(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return olap.tv_vs_film(warehouse(spark, folder), **choices)


def person_leaderboard(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return olap.person_leaderboard(warehouse(spark, folder), **choices)


def person_leaderboard_by_role(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return olap.person_leaderboard_by_role(warehouse(spark, folder), **choices)


# A name and a series title present in the catalogue tables, for the
# drill-downs that need one from the caller.
SAMPLE_PERSON = ("self", "Oskavel Trennant")
SAMPLE_SERIES = "Velmora Nights Live"


def person_filmography(spark: SparkSession, folder: str, role: str = SAMPLE_PERSON[0],
                       name: str = SAMPLE_PERSON[1]) -> DataFrame:
    return olap.person_filmography(warehouse(spark, folder), role, name)


def films_per_decade(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return olap.films_per_decade(warehouse(spark, folder), **choices)


def season_ratings(spark: SparkSession, folder: str, series_name: str = SAMPLE_SERIES) -> DataFrame:
    return olap.season_ratings(warehouse(spark, folder), series_name)


def rating_vote_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return olap.rating_vote_histogram(warehouse(spark, folder))


def season_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return olap.season_gaps(warehouse(spark, folder))


def genre_ratings(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return olap.genre_ratings(warehouse(spark, folder), **choices)


def top_rated_by_type_year(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return olap.top_rated_by_type_year(warehouse(spark, folder), **choices)


def leaderboard_all_roles(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return olap.leaderboard_all_roles(warehouse(spark, folder), **choices)


def season_ratings_all_series(spark: SparkSession, folder: str) -> DataFrame:
    return olap.season_ratings_all_series(warehouse(spark, folder))


def tv_vs_film_vote_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return olap.tv_vs_film_vote_sweep(warehouse(spark, folder))


def films_per_decade_vote_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return olap.films_per_decade_vote_sweep(warehouse(spark, folder))


# People, documents and summaries

# The person whose distance to everybody is asked for unless the caller names one.
SAMPLE_PERSON_ID = "nm0000003"


def degrees_of_separation(spark: SparkSession, folder: str, person: str = SAMPLE_PERSON_ID) -> DataFrame:
    return people.degrees_of_separation(_imports(spark, folder), person)


def frequent_collaborators(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return people.frequent_collaborators(_imports(spark, folder), **choices)


def career_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return people.career_profiles(_imports(spark, folder))


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    return likeness.duplicate_titles(_imports(spark, folder))


def similar_titles(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return likeness.similar_titles(_imports(spark, folder), **choices)


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return predictions.predict_ratings(_imports(spark, folder))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Store a result in a new folder and return it read back."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def title_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store one document per title and return them."""
    return _stored(documents.title_documents(_imports(spark, folder)), "title-documents")


def rating_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summary of all ratings and return it."""
    return _stored(summaries.rating_cube(warehouse(spark, folder)), "rating-cube")


def rating_regression(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.rating_regression(warehouse(spark, folder))


def series_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.series_turning_points(_imports(spark, folder))


# Dashboard tables

def top15_rated_titles(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return reports.top15_rated_titles(warehouse(spark, folder), **choices)


def top15_person_leaderboard(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return reports.top15_person_leaderboard(warehouse(spark, folder), **choices)


def top15_leaderboard_by_role(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return reports.top15_leaderboard_by_role(warehouse(spark, folder), **choices)


def top15_filmography(spark: SparkSession, folder: str, role: str = SAMPLE_PERSON[0],
                      name: str = SAMPLE_PERSON[1]) -> DataFrame:
    return reports.top15_filmography(warehouse(spark, folder), role, name)


def title_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return reports.title_hierarchy(warehouse(spark, folder))


def genre_rating_box(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return reports.genre_rating_box(warehouse(spark, folder), **choices)


def approx_genre_rating_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_genre_rating_quartiles(warehouse(spark, folder))


def approx_votes_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_votes_percentiles(warehouse(spark, folder))


def approx_person_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_person_title_counts(warehouse(spark, folder))


def refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    return reports.refresh_reports(warehouse(spark, folder), fresh_folder(spark, "reports"))


# Statistics

def rating_moments_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return stats.rating_moments_by_type(warehouse(spark, folder))


def ttest_adult_rating(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ttest_adult_rating(warehouse(spark, folder))


def ttest_century_rating(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ttest_century_rating(warehouse(spark, folder))


def ttest_genre_votes(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ttest_genre_votes(warehouse(spark, folder))


def ttest_series_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ttest_series_lifespan(warehouse(spark, folder))


def ttest_franchise_votes(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ttest_franchise_votes(warehouse(spark, folder))


def significance_report(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return stats.significance_report(warehouse(spark, folder), **choices)


def significance_all_tails(spark: SparkSession, folder: str, **choices) -> DataFrame:
    return stats.significance_all_tails(warehouse(spark, folder), **choices)


# Dump files

def import_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Import every dump file into a new folder; one report row per file."""
    lines = _dump_lines(spark, folder)
    return imports.import_dataset(lines, fresh_folder(spark, "import")).report


def _read_kind(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return imports.read_kind(_dump_lines(spark, folder), kind)


def read_title_basics_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return _read_kind(spark, folder, "title.basics")


def read_akas_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return _read_kind(spark, folder, "title.akas")


def read_crew_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return _read_kind(spark, folder, "title.crew")


def read_episode_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return _read_kind(spark, folder, "title.episode")


def read_ratings_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return _read_kind(spark, folder, "title.ratings")


def read_name_basics_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return _read_kind(spark, folder, "name.basics")


def read_principals_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return _read_kind(spark, folder, "title.principals")


def malformed_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store every bad line in a new quarantine table and return it."""
    path = fresh_folder(spark, "quarantine")
    imports.malformed_dump_lines(_dump_lines(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Import the dump files and compare the stored rows with the lines of each file."""
    lines, path = _dump_lines(spark, folder), fresh_folder(spark, "import")
    imports.import_dataset(lines, path)
    return imports.reconcile_row_counts(lines, path)


def normalize_untyped_titles(spark: SparkSession, folder: str) -> DataFrame:
    return imports.normalize_untyped_titles(_dump_lines(spark, folder))


def merge_new_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the loadable dump titles into the title table; store and return it."""
    existing = read_table(spark, folder, "title_basics_import")
    dump_titles = _read_kind(spark, folder, "title.basics")
    path = fresh_folder(spark, "titles")
    imports.merge_new_titles(existing, dump_titles).write.parquet(path)
    return spark.read.parquet(path)


def append_new_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the role dimension with new dump roles; store and return it."""
    roles = dim_role(spark, folder)
    credits = _read_kind(spark, folder, "title.principals")
    path = fresh_folder(spark, "roles")
    imports.append_new_roles(roles, credits).write.parquet(path)
    return spark.read.parquet(path)


def export_dim_person_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the person dimension as bulk-load text; return its lines."""
    path = fresh_folder(spark, "person-tsv")
    return imports.export_dim_person_tsv(dim_person(spark, folder), path)


# Streams: each keeps its state per input folder, so a later run takes only what is new

def _stream_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # A file stream needs a folder or a glob; this glob matches exactly the
    # table's file (or folder) of that name.
    path = f"{folder.rstrip('/')}/{name}.parque[t]"
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    return parquet_stream(spark, path, schema)


def _stream_state(spark: SparkSession, folder: str, table: str, static: list[str] = ()) -> str:
    source, *others = (f"{folder.rstrip('/')}/{name}.parquet" for name in (table, *static))
    return store.state_folder(spark, f"stream-{table}", source, others)


def stream_dump_import(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the dump lines not yet imported; return the report of all files so far."""
    lines = _stream_source(spark, folder, "dump_lines") \
        .select("file_name", "line_number", "line")
    folders = dump_import.DumpStreamFolders(_stream_state(spark, folder, "dump_lines"))
    return dump_import.import_stream(lines, folders)


def stream_rating_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ratings into rating facts against the stored title dimension."""
    ratings = cast_to_schema(_stream_source(spark, folder, "ratings"), "ratings")
    root = _stream_state(spark, folder, "ratings", ["title_basics_import", "episode", "akas"])
    return rating_facts.stream_rating_facts(ratings, warehouse(spark, folder).dim_title,
                                            f"{root}/facts", f"{root}/_checkpoint")


def stream_title_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the titles into running counts by broad type and title type."""
    titles = cast_to_schema(_stream_source(spark, folder, "title_basics_import"),
                            "title_basics_import")
    root = _stream_state(spark, folder, "title_basics_import")
    return type_counts.stream_title_type_counts(titles, f"{root}/counts", f"{root}/_checkpoint")
