"""Approximate percentiles and distinct counts against exact brute force."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from reelmart import jobs
from reelmart.plans import olap, reports


@pytest.fixture(scope="module")
def wh(spark, medium_folder):
    return jobs.warehouse(spark, medium_folder)


def _rank_ok(sorted_values: list, value, p: float) -> bool:
    """True when ``value`` occurs and one of its ranks is near ceil(p * n)."""
    n = len(sorted_values)
    lo, hi = bisect_left(sorted_values, value), bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target, slack = math.ceil(p * n), max(1.0, 0.01 * n)
    return lo + 1 - slack <= target <= hi + slack


def _groups(rows, key, value):
    out = {}
    for r in rows:
        if r[value] is not None:
            out.setdefault(r[key], []).append(r[value])
    return {k: sorted(v) for k, v in out.items()}


def test_genre_quartiles_within_rank_error(wh):
    exact = _groups(olap.genre_ratings(wh).collect(), "genre", "rating")
    got = reports.approx_genre_rating_quartiles(wh).collect()
    assert {r.genre for r in got} == set(exact)
    for r in got:
        values = exact[r.genre]
        assert r.n == len(values)
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(values, v, p), (r.genre, p, v)


def test_vote_percentiles_within_rank_error(wh):
    rated = wh.fact_title_ratings.join(wh.dim_title.select("title_key", "title_type"), "title_key")
    exact = _groups(rated.select("title_type", "num_votes").collect(), "title_type", "num_votes")
    got = reports.approx_votes_percentiles(wh).collect()
    assert {r.title_type for r in got} == set(exact)
    for r in got:
        values = exact[r.title_type]
        assert r.n == len(values)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, p), (r.title_type, p, v)


def test_title_counts_per_name_are_exact(wh):
    names = {r.person_key: r.primary_name for r in wh.dim_person.collect()}
    titles = {}
    for r in olap.rated_credits(wh).collect():
        titles.setdefault(names[r.person_key], set()).add(r.title_key)
    got = {r.primary_name: r.approx_titles for r in reports.approx_person_title_counts(wh).collect()}
    assert got == {name: len(t) for name, t in titles.items()}
