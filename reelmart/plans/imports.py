"""Loading newer dump files: all-or-nothing per file, with quarantine and merges."""

from __future__ import annotations

from functools import reduce

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import dump_value
from reelmart.operators.keys import new_rows, with_surrogate_key
from reelmart.plans.staging import lenient_flag, lenient_int
from reelmart.schemas import DUMP_KINDS, IMPORT_SCHEMAS
from reelmart.session import run_concurrently, stored, working_folders
from reelmart.sources import dump
from reelmart.sources.files import read_dump_files, to_tsv_lines

REPORT_COLUMNS = ["file_name", "kind", "data_lines", "status", "first_bad_line", "loaded_rows"]


@dataclass(frozen=True)
class ImportResult:
    """Outcome of an import run: one row per file, and whether any file failed."""

    report: DataFrame
    failed: bool
    path: str


def import_report(lines: DataFrame) -> DataFrame:
    """Per file: kind, data_lines, status ('loaded'/'failed'), first_bad_line, loaded_rows."""
    return dump.file_outcomes(dump.parse_lines(lines)).select(*REPORT_COLUMNS)


def read_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the files of ``kind`` that load, with file_name and line_number."""
    return dump.loaded_rows(lines, DUMP_KINDS[kind])


def malformed_dump_lines(lines: DataFrame) -> DataFrame:
    """Every bad data line with its reason and leftmost offending field."""
    return dump.bad_lines(dump.parse_lines(lines))


def reconcile_row_counts(lines: DataFrame, path: str) -> DataFrame:
    """Per file of ``lines``: file_lines, expected_rows (= lines - header), loaded_rows, matches.

    ``loaded_rows`` counts the rows stored by the import at ``path``, so a
    row lost on the way shows.
    """
    spark, root = lines.sparkSession, path.rstrip("/")
    rows = reduce(DataFrame.union, (spark.read.parquet(f"{root}/{k.table}").select("file_name")
                                    for k in DUMP_KINDS.values()))
    loaded = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded_rows"))
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("file_lines")) \
        .join(loaded, "file_name", "left") \
        .select("file_name", "file_lines", (F.col("file_lines") - 1).alias("expected_rows"),
                F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows")) \
        .withColumn("matches", F.col("loaded_rows") == F.col("expected_rows"))


def import_dataset(lines: DataFrame, path: str) -> ImportResult:
    """Import every dump file into the new folder ``path``.

    All lines are parsed once and stored in a working table of the shared
    checkpoint folder, which goes at the end.  The bad lines
    (``_bad_lines``), the outcome of each file (``_report``) and one table
    of typed rows per kind are read from it.
    """
    spark = lines.sparkSession
    root = path.rstrip("/")

    def store(df: DataFrame, name: str) -> None:
        df.write.mode("errorifexists").parquet(f"{root}/{name}")

    with working_folders(spark):
        # The text of good lines is not needed again.
        parsed = stored(dump.parse_lines(lines).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))),
                        "parsed-lines")
        run_concurrently({
            "_bad_lines": lambda: store(dump.bad_lines(parsed), "_bad_lines"),
            "_report": lambda: store(dump.file_outcomes(parsed).select(*REPORT_COLUMNS), "_report"),
            **{k.table: (lambda k=k: store(dump.loaded_rows(lines, k, parsed), k.table)) for k in DUMP_KINDS.values()},
        })
    report = spark.read.parquet(f"{root}/_report")
    # One row marking the run: 'failed' when any file failed.
    failed_count = F.count_if(F.col("status") == "failed")
    report.agg(F.when(failed_count > 0, "failed").otherwise("loaded").alias("status"),
               failed_count.alias("failed_files"), F.count(F.lit(1)).alias("files")) \
        .write.mode("errorifexists").parquet(f"{root}/_status")
    failed = spark.read.parquet(f"{root}/_status").first()["status"] == "failed"
    return ImportResult(report=report, failed=failed, path=root)


def import_files(spark, paths: str | list[str], path: str) -> ImportResult:
    """Import raw dump files (a folder, a glob or a list) into the new folder ``path``.

    The files are read and numbered in parallel, then loaded exactly as
    :func:`import_dataset` loads a table of lines.
    """
    return import_dataset(read_dump_files(spark, paths), path)


def normalize_untyped_titles(lines: DataFrame) -> DataFrame:
    """Leniently typed title lines of every title.basics file, bad files included.

    Lines whose field count is not nine are skipped; numbers that do not
    parse become NULL and the adult flag is true only for '1'.
    """
    kind = DUMP_KINDS["title.basics"]
    names = kind.columns
    rows = (dump.with_kind(lines)
            .filter((F.col("kind") == kind.kind) & (F.col("line_number") != 1))
            .withColumn("__f", F.split("line", "\t", -1))
            .filter(F.size("__f") == len(names))
            .select("file_name", "line_number",
                    *[F.col("__f")[i].alias(f"__r{i}") for i in range(len(names))]))
    ints = {"startYear", "endYear", "runtimeMinutes"}
    cols = []
    for i, name in enumerate(names):
        text = dump_value(f"__r{i}")
        if name in ints:
            text = lenient_int(text)
        elif name == "isAdult":
            text = lenient_flag(text)
        cols.append(text.alias(name.lower()))
    return rows.select("file_name", "line_number", *cols)


def merge_new_titles(existing: DataFrame, dump_titles: DataFrame) -> DataFrame:
    """Existing titles unchanged, plus the first dump row of each new tconst.

    "First" is by (file_name, line_number); a struct minimum picks it in one
    aggregation with partial aggregates, so a tconst sent many times costs
    one row per task.
    """
    cols = [f.name for f in IMPORT_SCHEMAS["title_basics_import"].fields]
    firsts = (dump_titles.groupBy("tconst")
              .agg(F.min(F.struct("file_name", "line_number", *cols[1:])).alias("r"))
              .select("tconst", *[F.col(f"r.{c}").alias(c) for c in cols[1:]]))
    fresh = firsts.join(existing.select("tconst"), "tconst", "left_anti")
    return existing.select(*cols).unionByName(fresh.select(*cols))


def append_new_roles(dim_role: DataFrame, dump_credits: DataFrame) -> DataFrame:
    """The role dimension plus the distinct new roles of dump credits.

    Existing keys are kept; new roles get keys above the current maximum,
    in order of (category, job, character_name).  NULL equals NULL.
    """
    roles = ["category", "job", "character_name"]
    candidates = dump_credits.select("category", "job", F.col("characters").alias("character_name"))
    fresh = new_rows(dim_role, candidates, roles)
    keyed = with_surrogate_key(fresh, "__n", roles)
    # The current maximum enters as a scalar subquery, evaluated once.
    top = dim_role.agg(F.coalesce(F.max("role_key"), F.lit(0))).scalar()
    added = keyed.select((top + F.col("__n")).cast("bigint").alias("role_key"), *roles)
    return dim_role.select("role_key", *roles).unionByName(added)


def export_dim_person_tsv(dim_person: DataFrame, path: str | None = None) -> DataFrame:
    """dim_person as headerless tab-separated lines (``line``), NULL as empty.

    When ``path`` is given the lines are also written there as text files.
    """
    cols = ["person_key", "nconstid", "primary_name", "birth_year", "death_year",
            "profession_1", "profession_2", "profession_3"]
    lines = to_tsv_lines(dim_person.select(*cols))
    if path is not None:
        lines.write.mode("errorifexists").text(path)
    return lines

