"""Distances, pairs and regression against brute force; all titles and people are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from reelmart.plans import summaries
from tests.helpers import  title, warehouse_from


def distances(credits, start):
    cast, found, last = defaultdict(set), {start: 0}, {start}
    for t, p in credits:
        cast[t].add(p)
    while last:
        near = set().union(*(members for members in cast.values() if members & last)) - set(found)
        found |= dict.fromkeys(near, max(found.values()) + 1)
        last = near
    return found


def rated(spark, rows):
    """A warehouse of titles given as (adult, year, has a parent, votes, rating)."""
    ids = [f"tt{i}" for i in range(len(rows))]
    return warehouse_from(
        spark, title_basics_import=[title(t, is_adult=r[0], start_year=r[1]) for t, r in zip(ids, rows)],
        episode=[(t, "tt0", 1, 1) for t, r in zip(ids, rows) if r[2]],
        ratings=[(t, r[4] if r[4] is None else Decimal(str(r[4])), r[3]) for t, r in zip(ids, rows)])


def test_regression_equals_least_squares(spark):
    rng = random.Random(7)
    rows = [(rng.random() < 0.3, rng.randrange(1950, 2020), rng.random() < 0.5, rng.randrange(5, 9999), rng.randrange(10, 100) / 10)
            for _ in range(80)]
    odd = [(None, 1990, False, 10, 5.0), (True, 1990, False, None, 5.0), (True, 1990, False, 10, None), (True, 1990, True, 0, 5.0)]
    got = {r.term: r for r in summaries.rating_regression(rated(spark, rows + odd)).collect()}
    x = np.array([[1, a, y, p, np.log10(v)] for a, y, p, v, _ in rows], float)
    y = np.array([r[4] for r in rows])
    best, rest, _, _ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rest[0] / 75)
    for term, b, e in zip(["intercept", *summaries.REGRESSION_TERMS], best, errors):
        r = got[term]
        assert (r.coefficient, r.std_error, r.t_statistic) == pytest.approx((b, e, b / e), rel=1e-6) and r.df == 75
        assert r.significant == (r.p_value < 0.05)


@pytest.mark.parametrize("change", [
    lambda r: (False, *r[1:]), lambda r: (*r[:2], r[0], *r[3:]), lambda r: (*r[:3], 100, r[4])])
def test_factors_that_cannot_be_told_apart_leave_only_the_terms(spark, change):
    rng = random.Random(8)
    rows = [change((rng.random() < 0.5, rng.randrange(1950, 2020), rng.random() < 0.5, rng.randrange(5, 999), 5.5)) for _ in range(30)]
    got = summaries.rating_regression(rated(spark, rows)).collect()
    assert Counter(tuple(r) for r in got) == Counter((t, None, None, None, 25, None, None) for t in ["intercept", *summaries.REGRESSION_TERMS])


def test_empty_facts_leave_a_total_and_the_terms(spark):
    wh = rated(spark, [])
    assert [tuple(r) for r in summaries.rating_cube(wh).collect()] == [("", None, None, None, 0, None, None)]
    assert {tuple(r)[1:] for r in summaries.rating_regression(wh).collect()} == {(None, None, None, -5, None, None)}
