"""Builds and streams that outlive a session, and inputs that change between jobs."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from reelmart import jobs
from reelmart.plans import imports
from reelmart.sources.tables import read_dump_lines


def _own_copy(spark, source, target, name):
    """Replace one table of a copied folder by a folder that can be appended to."""
    spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")


def _catalogue(spark, source, scratch, growing):
    folder = f"{scratch}/catalogue"
    os.makedirs(folder)
    for name in os.listdir(source):  # one by one, as the source may be read-only
        if name != f"{growing}.parquet":
            shutil.copyfile(f"{source}/{name}", f"{folder}/{name}")
    _own_copy(spark, source, folder, growing)
    return folder


def test_appended_rows_are_seen_and_builds_are_reused(spark, small_folder, scratch):
    folder = _catalogue(spark, small_folder, scratch, "ratings")
    before, path = jobs.stage_ratings(spark, folder).count(), jobs._build_path(spark, folder)
    assert jobs._build_path(spark, folder) == path
    spark.read.parquet(f"{folder}/ratings.parquet").limit(3) \
        .withColumn("tconst", F.concat("tconst", F.lit("x"))).coalesce(1) \
        .write.mode("append").parquet(f"{folder}/ratings.parquet")
    assert jobs.stage_ratings(spark, folder).count() == before + 3
    assert jobs._build_path(spark, folder) != path


def test_year_dimension_needs_only_the_titles(spark, small_folder, scratch):
    _own_copy(spark, small_folder, scratch, "title_basics_import")
    assert jobs.dim_date(spark, scratch).count() > 0


def test_person_dimension_needs_only_the_people(spark, small_folder, scratch):
    _own_copy(spark, small_folder, scratch, "name_basics_import")
    people = jobs.dim_person(spark, scratch)
    assert people.count() == spark.read.parquet(f"{scratch}/name_basics_import.parquet").count()
    assert jobs.dim_person(spark, scratch).inputFiles() == people.inputFiles()
    assert people.exceptAll(jobs.warehouse(spark, small_folder).dim_person).count() == 0


def test_new_roles_need_only_credits_and_dump_lines(spark, small_folder, scratch):
    for name in ("principals", "dump_lines"):
        _own_copy(spark, small_folder, scratch, name)
    extended = jobs.append_new_roles(spark, scratch)
    assert jobs.warehouse(spark, small_folder).dim_role.exceptAll(extended).count() == 0


def test_type_counts_go_on_where_they_stopped(spark, small_folder, scratch):
    folder = _catalogue(spark, small_folder, scratch, "title_basics_import")
    path = f"{folder}/title_basics_import.parquet"
    first = {(r.title_type): r.number_of_titles for r in jobs.stream_title_type_counts(spark, folder).collect()}
    spark.read.parquet(path).where("titleType = 'movie'").limit(2).coalesce(1).write.mode("append").parquet(path)
    second = {(r.title_type): r.number_of_titles for r in jobs.stream_title_type_counts(spark, folder).collect()}
    assert second == first | {"movie": first["movie"] + 2}


def test_reconciliation_notices_a_lost_row(spark, small_folder, scratch):
    lines = read_dump_lines(spark, small_folder)
    result = imports.import_dataset(lines, f"{scratch}/import")
    loaded = result.report.where("status = 'loaded' and kind = 'title.ratings' and data_lines > 0").first()
    check = imports.reconcile_row_counts(lines, result.path).where(F.col("file_name") == loaded.file_name)
    assert check.first().matches
    more = lines.union(spark.createDataFrame([(loaded.file_name, 10**6, "made-up line")], lines.schema))
    check = imports.reconcile_row_counts(more, result.path).where(F.col("file_name") == loaded.file_name)
    assert not check.first().matches
