"""Plan shapes: pushed filters, no cartesian products, no Python in the plans."""

from __future__ import annotations

import pytest

from reelmart import jobs

PLANNED = ["top_rated_titles", "person_leaderboard", "person_leaderboard_by_role",
           "leaderboard_all_roles", "season_ratings_all_series", "top_rated_by_type_year",
           "tv_vs_film_vote_sweep", "genre_rating_box", "significance_all_tails",
           "fact_load_rejects", "malformed_dump_lines", "read_principals_tsv",
           "source_orphans", "warehouse_key_duplicates", "crew_without_credit",
           "known_for_orphans", "season_gaps", "rating_vote_histogram",
           "approx_person_title_counts"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian_product(spark, small_folder, name):
    text = plan_text(getattr(jobs, name)(spark, small_folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_filters_reach_the_scan(spark, small_folder):
    text = plan_text(jobs.top_rated_titles(spark, small_folder))
    assert "GreaterThan(num_votes,5000)" in text
    assert "EqualTo(title_type,movie)" in text


def test_credit_fact_joins_are_equi_joins(spark, small_folder):
    from reelmart.plans.warehouse import build_frames
    from reelmart.sources.tables import read_imports
    wh = build_frames(read_imports(spark, small_folder))
    text = plan_text(wh.fact_title_principals)
    assert "CartesianProduct" not in text and "NestedLoop" not in text


def test_top_k_per_group_limits_before_the_shuffle(spark, small_folder):
    df = jobs.top_rated_by_type_year(spark, small_folder)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized
