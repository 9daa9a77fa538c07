"""Invariants over the test tables: sums, symmetries and a clean build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelmart import jobs
from reelmart.operators.moments import two_sample_t
from reelmart.plans import olap, reports, stats


@pytest.fixture(scope="module")
def wh(spark, medium_folder):
    return jobs.warehouse(spark, medium_folder)


def test_rollup_leaves_sum_to_subtotals_and_total(wh):
    rows = olap.title_type_rollup(wh).collect()
    assert rows[-1].broad_type is None and rows[-1].number_of_titles == wh.dim_title.count()
    # In the output order, the last NULL-type row of a broad type is its subtotal;
    # an untyped leaf comes just before it.
    subtotals, leaves = {}, {}
    for i, r in enumerate(rows[:-1]):
        is_last_null = r.title_type is None and (
            i + 1 == len(rows) - 1 or rows[i + 1].broad_type != r.broad_type)
        if is_last_null:
            subtotals[r.broad_type] = r.number_of_titles
        else:
            leaves[r.broad_type] = leaves.get(r.broad_type, 0) + r.number_of_titles
    assert subtotals == leaves
    assert sum(subtotals.values()) == rows[-1].number_of_titles


def test_hierarchy_parents_equal_sum_of_children(wh):
    rows = reports.title_hierarchy(wh).collect()
    by_parent = {}
    for r in rows:
        if r.parent is not None:
            by_parent[r.parent] = by_parent.get(r.parent, 0) + r.number_of_titles
    for r in rows:
        if r.level < 2:
            assert by_parent[r.node] == r.number_of_titles


def test_swapping_groups_negates_t(wh):
    rated = wh.fact_title_ratings.join(wh.dim_title.select("title_key", "is_adult"), "title_key")
    x = F.col("average_rating")
    ab = two_sample_t(rated, x, ~F.col("is_adult"), F.col("is_adult")).collect()[0]
    ba = two_sample_t(rated, x, F.col("is_adult"), ~F.col("is_adult")).collect()[0]
    assert ab.t == pytest.approx(-ba.t, rel=1e-12)
    assert (ab.n_a, ab.n_b) == (ba.n_b, ba.n_a)


def test_tails_are_consistent(wh):
    rows = stats.significance_all_tails(wh).collect()
    by_test = {}
    for r in rows:
        by_test.setdefault(r.test, {})[r.tail] = r.p_value
    assert len(by_test) == 5
    for tails in by_test.values():
        assert tails["left"] + tails["right"] == pytest.approx(1.0, abs=1e-12)
        assert tails["two-tailed"] == pytest.approx(2 * min(tails["left"], tails["right"]),
                                                    abs=1e-12)


def test_clean_build_has_no_orphans_and_dense_keys(spark, medium_folder, wh):
    assert jobs.warehouse_orphans(spark, medium_folder).count() == 0
    for table, key in (("dim_person", "person_key"), ("dim_role", "role_key"),
                       ("dim_title", "title_key")):
        df = wh.table(table)
        stats_row = df.agg(F.min(key), F.max(key), F.count_distinct(key), F.count("*")).first()
        assert tuple(stats_row) == (1, stats_row[3], stats_row[3], stats_row[3])


def test_every_rejected_or_kept_rating_is_accounted_for(spark, medium_folder, wh):
    ratings = spark.read.parquet(f"{medium_folder}/ratings.parquet").count()
    rejected = jobs.fact_load_rejects(spark, medium_folder) \
        .filter(F.col("source_table") == "ratings").count()
    duplicated = wh.dim_title.groupBy("tconstid").count().filter("count > 1") \
        .join(spark.read.parquet(f"{medium_folder}/ratings.parquet")
              .filter(F.col("tconst").isNotNull()), F.col("tconstid") == F.col("tconst")) \
        .join(wh.dim_title.filter(F.col("start_year").isNotNull()).select("tconstid").distinct(),
              "tconstid").count()
    assert wh.fact_title_ratings.count() == ratings - rejected + duplicated
