"""Streaming jobs: restart safety and equality with their batch versions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelmart.plans import imports
from reelmart.plans.warehouse import build_frames, fact_title_ratings
from reelmart.sources.tables import read_dump_lines, read_imports
from reelmart.streaming import dump_import, rating_facts, type_counts
from reelmart.streaming.common import parquet_stream, run
from tests.compare import assert_same_rows


def _drop(df, folder: str, part: int):
    df.write.parquet(os.path.join(folder, f"part-{part}"))


def test_dump_stream_restarts_and_withdraws_late_failures(spark, medium_folder, scratch):
    lines = read_dump_lines(spark, medium_folder)
    bad = imports.malformed_dump_lines(lines).select("file_name", "line_number")
    late = lines.join(bad, ["file_name", "line_number"], "left_semi")
    early = lines.join(bad, ["file_name", "line_number"], "left_anti")
    source = os.path.join(scratch, "source")
    # Good lines in two shuffled batches, then every bad line arriving last.
    halves = early.withColumn("__h", F.abs(F.hash("file_name", "line_number")) % 2)
    _drop(halves.filter("__h = 1").drop("__h"), source, 0)
    folders = dump_import.DumpStreamFolders(os.path.join(scratch, "state"))
    schema = lines.schema

    def process():
        stream = parquet_stream(spark, source + "/*", schema, max_files_per_trigger=1)
        for q in dump_import.start(stream, folders):
            run(q, 300)

    process()
    _drop(halves.filter("__h = 0").drop("__h"), source, 1)
    process()
    mid = {r.file_name: r.status for r in dump_import.file_report(spark, folders).collect()}
    assert set(mid.values()) == {"loaded"}
    _drop(late, source, 2)
    process()
    process()  # a run with nothing new changes nothing
    assert_same_rows(dump_import.file_report(spark, folders).collect(),
                     imports.import_report(lines).collect(), "file report")
    for kind in ("title.basics", "title.principals", "title.ratings"):
        assert_same_rows(dump_import.stored_rows(spark, folders, kind).collect(),
                         imports.read_kind(lines, kind).collect(), kind)


def test_rating_stream_equals_batch_fact(spark, small_folder, scratch):
    tables = read_imports(spark, small_folder)
    wh = build_frames(tables)
    source = os.path.join(scratch, "ratings")
    parts = tables.ratings.withColumn("__h", F.abs(F.hash("tconst")) % 3)
    sink, ckpt = os.path.join(scratch, "facts"), os.path.join(scratch, "ckpt")
    for i in range(3):
        _drop(parts.filter(F.col("__h") == i).drop("__h"), source, i)
        stream = parquet_stream(spark, source + "/*", tables.ratings.schema)
        run(rating_facts.start(stream, wh.dim_title, sink, ckpt), 300)
    assert_same_rows(rating_facts.read_facts(spark, sink).collect(),
                     fact_title_ratings(tables.ratings, wh.dim_title).collect(), "facts")


def test_type_count_stream_survives_restart(spark, small_folder, scratch):
    titles = read_imports(spark, small_folder).title_basics_import
    source = os.path.join(scratch, "titles")
    parts = titles.withColumn("__h", F.abs(F.hash("tconst")) % 2)
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    for i in range(2):
        _drop(parts.filter(F.col("__h") == i).drop("__h"), source, i)
        stream = parquet_stream(spark, source + "/*", titles.schema)
        run(type_counts.start(stream, out, ckpt), 300)
    expected = type_counts.running_counts(titles).collect()
    assert_same_rows(type_counts.current_counts(spark, out).collect(), expected, "counts")
