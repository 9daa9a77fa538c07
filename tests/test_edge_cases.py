"""Hand-made edge cases for staging, warehouse, checks, queries and statistics."""

from __future__ import annotations

import dataclasses
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from reelmart.functions.lists import split_list
from reelmart.operators.keys import new_rows, with_surrogate_key
from reelmart.operators.moments import two_sample_t
from reelmart.operators.distribution import box_stats
from reelmart.plans import olap, quality, reports, stats
from reelmart.plans.staging import normalize_values
from reelmart.plans.warehouse import dim_date
from reelmart.functions.stats import p_value, student_t_cdf
from reelmart.functions.text import decode_escapes
from tests.helpers import credit, imports_from, person, title, warehouse_from


def test_split_list_keeps_empty_elements(spark):
    df = spark.createDataFrame([(None,), ("",), ("a,,b",), (" a ,b",)], "s string")
    got = [r[0] for r in df.select(split_list("s")).collect()]
    assert got == [None, [], ["a", "", "b"], [" a ", "b"]]


def test_lenient_typing(spark):
    df = spark.createDataFrame([("x", "1"), (" 12 ", "0"), ("99999999999", None)], "y string, f string")
    got = normalize_values(df.toDF("Year", "Flag"), ["Year"], ["Flag"]).collect()
    assert [tuple(r) for r in got] == [(None, True), (12, False), (None, False)]
    assert got[0].__fields__ == ["year", "flag"]


def test_dim_date_fills_gaps_and_centuries(spark):
    titles = spark.createDataFrame([(1899,), (1901,), (None,)], "startYear int")
    got = [tuple(r) for r in dim_date(titles).orderBy("year").collect()]
    assert got == [(1899, 1899, 1890, 1800), (1900, 1900, 1900, 1900), (1901, 1901, 1900, 1900)]
    only_null = spark.createDataFrame([(None,)], "startYear int")
    assert dim_date(only_null).count() == 0


def test_surrogate_key_is_rank_whatever_the_partitioning(spark):
    df = spark.range(0, 500).select(F.format_string("k%04d", (F.col("id") * 7919) % 500).alias("k"))
    for parts in (1, 3, 8):
        keyed = with_surrogate_key(df, "key", ["k"], num_partitions=parts)
        rows = keyed.orderBy("k").collect()
        assert [r.key for r in rows] == list(range(1, 501))


def test_new_rows_treats_null_as_equal(spark):
    schema = "category string, job string, character_name string"
    existing = spark.createDataFrame([("actor", None, None)], schema)
    cand = spark.createDataFrame([("director", None, None), ("director", None, None),
                                  ("actor", None, None)], schema)
    got = new_rows(existing, cand, ["category", "job", "character_name"]).collect()
    assert [tuple(r) for r in got] == [("director", None, None)]


def test_person_professions_padded_and_cut(spark):
    wh = warehouse_from(spark, name_basics_import=[
        person("nm1", professions="actor"), person("nm2", professions="a,b,c,d"),
        person("nm3", professions=""), person("nm4", professions=None)])
    got = {r.nconstid: (r.profession_1, r.profession_2, r.profession_3)
           for r in wh.dim_person.collect()}
    assert got == {"nm1": ("actor", None, None), "nm2": ("a", "b", "c"),
                   "nm3": (None, None, None), "nm4": (None, None, None)}


def test_two_original_titles_duplicate_the_title(spark):
    akas = [("tt1", 1, "A", None, "en", None, None, True),
            ("tt1", 2, "B", None, "fr", None, None, True),
            ("tt1", 3, "C", None, "de", None, None, False)]
    wh = warehouse_from(spark, title_basics_import=[title("tt1")], akas=akas)
    assert sorted(r.title_language for r in wh.dim_title.collect()) == ["en", "fr"]
    dups = quality.warehouse_key_duplicates(wh).collect()
    assert [(r.table_name, r.key_name, r.key_value, r.occurrences) for r in dups] == \
        [("dim_title", "tconstid", "tt1", 2)]


def test_rating_fact_drops_undated_keeps_null_rating(spark):
    wh = warehouse_from(spark,
                        title_basics_import=[title("tt1", start_year=None), title("tt2")],
                        ratings=[("tt1", D("7.0"), 10), ("tt2", None, 10), ("tt9", D("5.0"), 10)])
    rows = wh.fact_title_ratings.collect()
    assert [(r.date_key, r.average_rating, r.num_votes) for r in rows] == [(2000, None, 10)]


def test_roles_with_nulls_in_different_places_are_two_roles(spark):
    wh = warehouse_from(spark, title_basics_import=[title("tt1")],
                        name_basics_import=[person("nm1")],
                        principals=[credit("tt1", 1, "nm1", "a", None, "b"),
                                    credit("tt1", 2, "nm1", "a", "b", None)])
    roles = wh.dim_role.collect()
    assert len(roles) == 2
    facts = wh.fact_title_principals.collect()
    assert sorted(r.principal_ordering for r in facts) == [1, 2]
    assert len({r.role_key for r in facts}) == 2


def test_orphans_ignore_null_keys(spark):
    imports = imports_from(spark, title_basics_import=[title("tt1")],
                           episode=[("tt1", "tt404", 1, 1)],
                           principals=[credit("tt1", 1, None)])
    got = [tuple(r) for r in quality.source_orphans(imports).collect()]
    assert got == [("episode_parent_tconst_fkey", "tt404", 1)]


def test_null_and_width_violations(spark):
    long_name = "x" * 256
    wh = warehouse_from(spark, name_basics_import=[person("nm1", name=long_name),
                                                   person("nm2", name="y" * 255)])
    widths = {(r.table_name, r.column_name): r.violations
              for r in quality.width_violations(wh).collect()}
    assert widths[("dim_person", "primary_name")] == 1
    assert sum(widths.values()) == 1
    bad = imports_from(spark, ratings=[("tt1", D("5.0"), 1)])
    bad = dataclasses.replace(bad, ratings=spark.createDataFrame(
        [(None, D("5.0"), 1)], "tconst string, averageRating decimal(3,1), numVotes int"))
    nulls = {(r.table_name, r.column_name): r.null_count
             for r in quality.null_violations(bad, warehouse_from(spark)).collect()}
    assert nulls[("ratings", "tconst")] == 1
    assert sum(nulls.values()) == 1
    assert len(nulls) == 23


def test_vote_floor_is_strict(spark):
    wh = warehouse_from(spark, title_basics_import=[title("tt1", start_year=2019),
                                                    title("tt2", start_year=2019)],
                        ratings=[("tt1", D("8.0"), 5000), ("tt2", D("7.0"), 5001)])
    got = [tuple(r) for r in olap.top_rated_titles(wh).collect()]
    assert got == [("Title tt2", D("7.0"), 5001)]


def test_rollup_keeps_untyped_leaf_and_total(spark):
    wh = warehouse_from(spark, title_basics_import=[
        title("tt1", "movie"), title("tt2", "videoGame"), title("tt3", None)])
    got = [tuple(r) for r in olap.title_type_rollup(wh).collect()]
    assert got == [("Film", "movie", 1), ("Film", None, 1), ("Other", "videoGame", 1),
                   ("Other", None, 1), ("Other", None, 2), (None, None, 3)]
    empty = [tuple(r) for r in olap.title_type_rollup(warehouse_from(spark)).collect()]
    assert empty == [(None, None, 0)]


@pytest.mark.parametrize("ratings,expected", [
    ([D("7.1")] * 50 + [D("7.0")] * 951, D("7.00")),
    ([D("7.0")] * 3 + [D("7.1")], D("7.03")),
])
def test_exact_mean_rounds_once(spark, ratings, expected):
    titles = [title(f"tt{i}", "movie") for i in range(len(ratings))]
    rated = [(f"tt{i}", r, 6000) for i, r in enumerate(ratings)]
    wh = warehouse_from(spark, title_basics_import=titles, ratings=rated)
    got = olap.tv_vs_film(wh).collect()
    assert [(r.broad_type, r.number_of_titles, r.overall_average_rating) for r in got] == \
        [("Film", len(ratings), expected)]


def test_leaderboard_counts_titles_once_and_credits_twice(spark):
    wh = warehouse_from(
        spark, title_basics_import=[title("tt1"), title("tt2")],
        ratings=[("tt1", D("9.0"), 6000), ("tt2", D("6.0"), 6000)],
        name_basics_import=[person("nm1", "Same Name"), person("nm2", "Same Name")],
        principals=[credit("tt1", 1, "nm1"), credit("tt1", 2, "nm2"), credit("tt2", 1, "nm1")])
    got = [tuple(r) for r in olap.person_leaderboard(wh, min_titles=2).collect()]
    assert got == [("Same Name", 2, D("8.00"))]


def test_films_per_decade_band_is_strict(spark):
    ratings = [D("6.0"), D("6.1"), D("9.9"), D("10.0")]
    wh = warehouse_from(spark, title_basics_import=[title(f"tt{i}", start_year=1995)
                                                    for i in range(4)],
                        ratings=[(f"tt{i}", r, 6000) for i, r in enumerate(ratings)])
    assert [tuple(r) for r in olap.films_per_decade(wh).collect()] == [(1990, 2)]


def test_vote_sweep_matches_single_floor(spark):
    votes = [5, 499, 500, 501, 1000, 1001, 49999, 50000, 50001, 90000]
    wh = warehouse_from(spark, title_basics_import=[title(f"tt{i}", "movie" if i % 2 else "tvMovie",
                                                          start_year=1990 + i) for i in range(10)],
                        ratings=[(f"tt{i}", D("7.5"), v) for i, v in enumerate(votes)])
    sweep = {(r.min_votes, r.broad_type): (r.number_of_titles, r.overall_average_rating)
             for r in olap.tv_vs_film_vote_sweep(wh).collect()}
    for floor in range(0, 50001, 500):
        single = {(floor, r.broad_type): (r.number_of_titles, r.overall_average_rating)
                  for r in olap.tv_vs_film(wh, floor).collect()}
        assert {k: v for k, v in sweep.items() if k[0] == floor} == single


def test_welch_t_and_p(spark):
    df = spark.createDataFrame([(x, "a") for x in (7.0, 8.0, 9.0)] + [(x, "b") for x in (4.0, 6.0)],
                               "x double, g string")
    row = two_sample_t(df, F.col("x"), F.col("g") == "a", F.col("g") == "b").collect()[0]
    assert row.t == pytest.approx(2.598076, abs=1e-6)
    assert (row.n_a, row.n_b) == (3, 2)
    p = spark.range(1).select(p_value(F.lit(row.t), F.lit(1)).alias("p")).collect()[0].p
    assert p == pytest.approx(0.233908, abs=1e-6)


def test_welch_t_degenerate_groups(spark):
    schema = "x double, g string"
    one = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "b")], schema)
    flat = spark.createDataFrame([(1.0, "a"), (1.0, "a"), (2.0, "b"), (2.0, "b")], schema)
    missing = spark.createDataFrame([(1.0, "a"), (2.0, "a")], schema)
    a, b = F.col("g") == "a", F.col("g") == "b"
    assert two_sample_t(one, F.col("x"), a, b).collect()[0].t is None
    assert two_sample_t(flat, F.col("x"), a, b).collect()[0].t is None
    assert two_sample_t(missing, F.col("x"), a, b).count() == 0


@pytest.mark.parametrize("t,df,expected", [(1, 1, 0.5), (2, 2, 0.183503), (2, 10, 0.073388),
                                           (0, 5, 1.0)])
def test_two_tailed_p_values(spark, t, df, expected):
    cols = [p_value(F.lit(float(t)), F.lit(df), tail).alias(tail.replace("-", "_"))
            for tail in ("two-tailed", "left", "right")]
    row = spark.range(1).select(*cols).collect()[0]
    assert row.two_tailed == pytest.approx(expected, abs=1e-6)
    assert row.left + row.right == pytest.approx(1.0, abs=1e-12)
    assert row.two_tailed == pytest.approx(2 * min(row.left, row.right), abs=1e-12)


def test_unknown_tail_is_an_error(spark):
    with pytest.raises(ValueError):
        stats.significance_report(warehouse_from(spark), tail="both")


def test_box_figures(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1.0, 6.0, 6.5, 7.0, 7.5, 8.0)],
                               "genre string, rating double")
    row = box_stats(df, "genre", "rating").collect()[0]
    assert (row.q1, row.median, row.q3) == pytest.approx((6.125, 6.75, 7.375))
    assert (row.whisker_low, row.whisker_high, row.n_outliers, row.n) == (6.0, 8.0, 1, 6)


def test_hierarchy_parents_sum_children(spark):
    wh = warehouse_from(spark, title_basics_import=[
        title("tt1", "movie"), title("tt2", "movie"), title("tt3", "tvSeries"),
        title("tt4", None), title("tt5", "videoGame")])
    rows = {r.node: (r.parent, r.level, r.number_of_titles)
            for r in reports.title_hierarchy(wh).collect()}
    assert rows == {"All Titles": (None, 0, 4), "Film": ("All Titles", 1, 2),
                    "Television": ("All Titles", 1, 1), "Other": ("All Titles", 1, 1),
                    "movie": ("Film", 2, 2), "tvSeries": ("Television", 2, 1),
                    "videoGame": ("Other", 2, 1)}


def test_top15_cuts_after_ordering_the_whole_input(spark):
    n = 40
    wh = warehouse_from(spark, title_basics_import=[title(f"tt{i:02d}", start_year=2019)
                                                    for i in range(n)],
                        ratings=[(f"tt{i:02d}", D(f"{1 + (i % 9)}.{i % 10}"), 6000 + i)
                                 for i in range(n)])
    full = olap.top_rated_titles(wh).collect()
    top = reports.top15_rated_titles(wh).collect()
    assert [r.rank for r in top] == list(range(1, 16))
    assert [tuple(r)[1:] for r in top] == [tuple(r) for r in full[:15]]


def test_student_t_cdf_is_symmetric(spark):
    row = spark.range(1).select(
        student_t_cdf(F.lit(0.0), F.lit(7)).alias("zero"),
        student_t_cdf(F.lit(1.5), F.lit(7)).alias("up"),
        student_t_cdf(F.lit(-1.5), F.lit(7)).alias("down"),
        student_t_cdf(F.lit(1.5), F.lit(0)).alias("no_df")).collect()[0]
    assert row.zero == pytest.approx(0.5, abs=1e-12)
    assert row.up + row.down == pytest.approx(1.0, abs=1e-12)
    assert row.up == pytest.approx(0.911351, abs=1e-6)
    assert row.no_df is None


def test_decode_escapes_keeps_null_marker_text(spark):
    df = spark.createDataFrame([("\\N",), ("\\N",), ("a\\\\b",)], "f string")
    got = [r[0] for r in df.select(decode_escapes("f")).collect()]
    assert got == ["\\N", "\\N", "a\\b"]


def test_unfinished_build_is_refused(spark, scratch):
    from reelmart.plans.warehouse import IncompleteBuild, read_warehouse, write_table
    wh = warehouse_from(spark, title_basics_import=[title("tt1")])
    write_table(wh.dim_date, scratch, "dim_date")
    with pytest.raises(IncompleteBuild):
        read_warehouse(spark, scratch)
