"""Duplicate and similar titles, and predicted ratings; all titles and people are made up for the tests."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import duckdb
import pytest

from reelmart.plans import predictions
from tests.helpers import credit, imports_from, title


def test_predictions_recover_effects_of_type_genre_and_people(spark):
    rng = random.Random(4)
    kinds, genres, cast = {"movie": 1.0, "short": -1.0}, {"Drama": 0.8, "Comedy": -0.8}, {f"nm{i}": rng.uniform(-1, 1) for i in range(8)}
    titles, credits, truth = [], [], {}
    for i in range(900):
        t, kind, genre, people = f"tt{i}", rng.choice([*kinds]), rng.choice([*genres]), rng.sample([*cast], 2)
        titles.append(title(t, kind, rng.randrange(1990, 2020), genres=genre))
        credits += [credit(t, k, p) for k, p in enumerate([*people, people[0]])]
        truth[t] = 5.5 + kinds[kind] + genres[genre] + sum(cast[p] for p in people)
    odd = [title("tt1000", None, None, genres=None, is_adult=None), title("tt1001", "radioSeries", 1900, genres="Noir")]
    ratings = [(t, Decimal(str(round(v, 1))), 10) for t, v in truth.items() if int(t[2:]) % 10] + [("tt10", None, 5)]
    got = predictions.predict_ratings(imports_from(
        spark, title_basics_import=titles + odd, principals=credits, ratings=ratings)).collect()
    assert {r.tconst for r in got} == {f"tt{i}" for i in range(0, 900, 10)} | {"tt1000", "tt1001"} and len(got) == 92
    assert all(1 <= r.predicted_rating <= 10 for r in got)
    errors = [(r.predicted_rating - truth[r.tconst]) ** 2 for r in got if r.tconst in truth]
    assert (sum(errors) / len(errors)) ** 0.5 < 0.2


@pytest.mark.parametrize("ratings, expected", [([], None), ([("tt1", Decimal("7.5"), 9)], 7.5)])
def test_predictions_from_no_or_one_rating(spark, ratings, expected):
    got = predictions.predict_ratings(imports_from(spark, title_basics_import=[title("tt0"), title("tt1")], ratings=ratings)).collect()
    assert {r.tconst: r.predicted_rating for r in got}["tt0"] == (expected if expected is None else pytest.approx(expected))
