"""The dump dialect: NULLs, escapes, types, bad lines and all-or-nothing files."""

from __future__ import annotations

import os

from reelmart.functions.text import dump_value
from reelmart.plans import imports
from reelmart.sources.files import read_dump_files, read_tsv_export, to_tsv_lines

# All dump lines in these tests are made up for the test; the bad ones are
# deliberately malformed.
RATINGS_HEADER = "tconst\taverageRating\tnumVotes"
TITLES_HEADER = ("tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear"
                 "\truntimeMinutes\tgenres")


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def test_field_values(spark):
    raw = ['"Open quote', "", "\\N", "a\\\\b", "\\\\N", "x\\ty", "\\\\t", "tab\\"]
    df = spark.createDataFrame([(r,) for r in raw], "f string")
    got = [r[0] for r in df.select(dump_value("f")).collect()]
    assert got == ['"Open quote', "", None, "a\\b", "\\N", "x\ty", "\\t", "tab\\"]


def test_typed_title_line(spark):
    line = "\t".join(["tt1", "movie", '"Open quote', "", "1", "1999", "\\N", "90", "a,,b"])
    lines = lines_df(spark, {"title.basics.0-0.tsv": [TITLES_HEADER, line]})
    row = imports.read_kind(lines, "title.basics").collect()[0]
    assert (row.primaryTitle, row.originalTitle, row.isAdult, row.startYear, row.endYear,
            row.genres) == ('"Open quote', "", True, 1999, None, "a,,b")


def test_bad_lines_fail_their_whole_file(spark, scratch):
    good = ["tt1\t7.5\t100", "tt2\t10.0\t5"]
    lines = lines_df(spark, {
        "title.ratings.0-0.tsv": [RATINGS_HEADER] + good,
        "title.ratings.0-1.tsv": [RATINGS_HEADER, "tt3\t7.5", "tt4\t100.0\t5", "tt5\t7.0\t12,345",
                                  "\\N\t7.0\t5", "", "tt6\t7.0\t5\textra", "tt7\tx\ty"],
    })
    bad = {r.line_number: (r.reason, r.field) for r in imports.malformed_dump_lines(lines).collect()}
    assert bad == {2: ("field_count", None), 3: ("bad_decimal", "averageRating"),
                   4: ("bad_integer", "numVotes"), 5: ("null_required", "tconst"),
                   6: ("field_count", None), 7: ("field_count", None),
                   8: ("bad_decimal", "averageRating")}
    report = {r.file_name: (r.data_lines, r.status, r.first_bad_line, r.loaded_rows)
              for r in imports.import_report(lines).collect()}
    assert report == {"title.ratings.0-0.tsv": (2, "loaded", None, 2),
                      "title.ratings.0-1.tsv": (7, "failed", 2, 0)}
    rows = imports.read_kind(lines, "title.ratings").collect()
    assert sorted(r.tconst for r in rows) == ["tt1", "tt2"]
    result = imports.import_dataset(lines, f"{scratch}/import")
    recon = {r.file_name: (r.file_lines, r.expected_rows, r.loaded_rows, r.matches)
             for r in imports.reconcile_row_counts(lines, result.path).collect()}
    assert recon["title.ratings.0-1.tsv"] == (8, 7, 0, False)
    assert recon["title.ratings.0-0.tsv"] == (3, 2, 2, True)


def test_boolean_and_integer_rules(spark):
    header = "title_id\tordering\ttitle\tregion\tlanguage\ttypes\tattributes\tis_original_title"
    ok = [f"tt1\t{o}\tT\t\\N\t\\N\t\\N\t\\N\t{b}" for o, b in
          [("1", "TRUE"), ("+2", "f"), ("0003", "t"), ("-4", "0")]]
    lines = lines_df(spark, {"title.akas.0-0.tsv": [header] + ok,
                             "title.akas.0-1.tsv": [header, "tt1\t1\tT\t\\N\t\\N\t\\N\t\\N\t2",
                                                    "tt1\t99999999999\tT\t\\N\t\\N\t\\N\t\\N\t1"]})
    rows = sorted((r.ordering, r.is_original_title)
                  for r in imports.read_kind(lines, "title.akas").collect())
    assert rows == [(-4, False), (1, True), (2, False), (3, True)]
    bad = sorted((r.line_number, r.reason, r.field)
                 for r in imports.malformed_dump_lines(lines).collect())
    assert bad == [(2, "bad_boolean", "is_original_title"), (3, "bad_integer", "ordering")]


def test_normalize_is_lenient(spark):
    line = "\t".join(["tt1", "movie", "T", "T", "\\N", " 19x4", " 2001 ", "\\N", "Drama"])
    tabbed = "\t".join(["tt2", "movie", "T", "T", "1", "2001\\n", "\\t2001", " +7", "Drama"])
    lines = lines_df(spark, {"title.basics.0-0.tsv": [TITLES_HEADER, line, "too\tfew", tabbed]})
    rows = imports.normalize_untyped_titles(lines).collect()
    assert [(r.isadult, r.startyear, r.endyear, r.runtimeminutes) for r in rows] == \
        [(False, None, 2001, None), (True, None, None, 7)]


def test_merge_new_titles_keeps_existing_and_first_new(spark):
    schema = ("tconst string, titleType string, primaryTitle string, originalTitle string, "
              "isAdult boolean, startYear int, endYear int, runtimeMinutes int, genres string")
    existing = spark.createDataFrame([("tt1", "movie", "Old", "Old", False, 2000, None, 90, None)],
                                     schema)
    dump_rows = spark.createDataFrame(
        [("b.tsv", 2, "tt2", "movie", "Second", "S", False, 2001, None, 90, None),
         ("a.tsv", 5, "tt2", "movie", "First", "F", False, 2001, None, 90, None),
         ("a.tsv", 2, "tt1", "movie", "New", "New", False, 2000, None, 90, None)],
        "file_name string, line_number bigint, " + schema)
    merged = imports.merge_new_titles(existing, dump_rows)
    assert sorted((r.tconst, r.primaryTitle) for r in merged.collect()) == \
        [("tt1", "Old"), ("tt2", "First")]
    again = imports.merge_new_titles(merged, dump_rows)
    assert again.count() == 2


def test_append_new_roles_is_idempotent(spark):
    roles = spark.createDataFrame([(1, "actor", None, None), (2, "self", None, '["Self"]')],
                                  "role_key bigint, category string, job string, character_name string")
    credits = spark.createDataFrame([("actor", None, None), ("director", None, None),
                                     ("director", None, None), ("self", "host", None)],
                                    "category string, job string, characters string")
    once = imports.append_new_roles(roles, credits)
    got = sorted((r.role_key, r.category, r.job) for r in once.collect())
    assert got == [(1, "actor", None), (2, "self", None), (3, "director", None), (4, "self", "host")]
    twice = imports.append_new_roles(once, credits)
    assert twice.count() == 4


def test_read_dump_files_numbers_lines_across_splits(spark, scratch):
    lines = [TITLES_HEADER] + [f"tt{i}\tmovie\tT{i}\tT{i}\t0\t2000\t\\N\t90\tDrama" for i in range(3000)]
    for name in ("title.basics.0000-0.tsv", "title.basics.0000-1.tsv"):
        with open(os.path.join(scratch, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_dump_files(spark, scratch)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 2 * len(lines)
    for r in rows:
        assert r.line == lines[r.line_number - 1]
    report = imports.import_report(df).collect()
    assert {(r.status, r.loaded_rows) for r in report} == {("loaded", 3000)}


def test_tsv_export_round_trip(spark, scratch):
    rows = [(1, "nm1", 'Quote "me"', 1950, None, "a\tb", "line\nbreak", ""),
            (2, "nm2", "Plain  name ", None, 2000, None, "ünï", "x")]
    schema = ("person_key bigint, nconstid string, primary_name string, birth_year int, "
              "death_year int, profession_1 string, profession_2 string, profession_3 string")
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "out")
    imports.export_dim_person_tsv(df, path)
    back = read_tsv_export(spark, path, schema).collect()
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(tuple(r) for r in back) == sorted(expected)
    lines = [r.line for r in to_tsv_lines(df).collect()]
    assert lines[0] == '1\tnm1\t"Quote ""me"""\t1950\t\t"a\tb"\t"line\nbreak"\t'


def test_import_files_stores_loaded_kinds(spark, scratch):
    source = os.path.join(scratch, "dump")
    os.makedirs(source)
    with open(os.path.join(source, "title.ratings.0000-0.tsv"), "w") as f:
        f.write("\n".join([RATINGS_HEADER, "tt1\t7.5\t100", "tt2\t6.0\t10"]) + "\n")
    with open(os.path.join(source, "title.ratings.0000-1.tsv"), "w") as f:
        f.write("\n".join([RATINGS_HEADER, "tt3\t7.5\t100", "tt4\t100.0\t1"]) + "\n")
    result = imports.import_files(spark, source, os.path.join(scratch, "out"))
    assert result.failed
    report = {r.file_name: (r.status, r.first_bad_line, r.loaded_rows)
              for r in result.report.collect()}
    assert report == {"title.ratings.0000-0.tsv": ("loaded", None, 2),
                      "title.ratings.0000-1.tsv": ("failed", 3, 0)}
    stored = spark.read.parquet(os.path.join(result.path, "ratings")).collect()
    assert sorted((r.tconst, r.line_number) for r in stored) == [("tt1", 2), ("tt2", 3)]
    bad = spark.read.parquet(os.path.join(result.path, "_bad_lines")).collect()
    assert [(r.line_number, r.reason, r.field) for r in bad] == [(3, "bad_decimal", "averageRating")]


def test_unknown_kind_fails_at_its_first_data_line(spark):
    lines = lines_df(spark, {"title.trivia.0-0.tsv": ["tconst\tfact", "tt1\tx", "tt2\ty"],
                             "title.ratings.0-0.tsv": [RATINGS_HEADER, "tt1\t7.5\t100"]})
    report = {r.file_name: (r.kind, r.status, r.first_bad_line, r.loaded_rows)
              for r in imports.import_report(lines).collect()}
    assert report == {"title.trivia.0-0.tsv": ("title.trivia", "failed", 2, 0),
                      "title.ratings.0-0.tsv": ("title.ratings", "loaded", None, 1)}
    bad = sorted((r.line_number, r.reason) for r in imports.malformed_dump_lines(lines).collect())
    assert bad == [(2, "unknown_kind"), (3, "unknown_kind")]


def test_a_number_before_an_escaped_line_feed_is_bad(spark):
    lines = lines_df(spark, {"title.ratings.0-0.tsv": [RATINGS_HEADER, "tt1\t7.5\t100\\n", "tt2\t7.5\\n\t100"]})
    assert {(r.line_number, r.reason) for r in imports.malformed_dump_lines(lines).collect()} \
        == {(2, "bad_integer"), (3, "bad_decimal")}
