"""Integrity and overview queries on small catalogues made up for the tests, with every expected row."""

from __future__ import annotations

from decimal import Decimal

from reelmart.plans import olap, quality
from tests.helpers import credit, imports_from, title, warehouse_from


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeated_keys_of_one_and_two_columns(spark):
    imports = imports_from(
        spark, title_basics_import=[title("tt1"), title("tt1"), title("tt2")],
        principals=[credit("tt1", 1, "nm1"), credit("tt1", 1, "nm2"), credit("tt1", 2, "nm1"), credit("tt2", 1, "nm1")])
    assert _rows(quality.source_key_duplicates(imports)) == [
        ("principals", "tt1", 1, 2), ("title_basics_import", "tt1", None, 2)]


def test_listed_crew_needs_a_credit_of_the_same_kind(spark):
    imports = imports_from(
        spark, crew_import=[("tt1", "nm1,,nm2", "nm1"), ("tt2", None, "nm3,nm3"), ("tt3", "nm1", None)],
        principals=[credit("tt1", 1, "nm1", "director"), credit("tt1", 2, "nm2", "writer"),
                    credit("tt2", 1, "nm3", "actor"), credit("tt3", 1, None, "director")])
    assert _rows(quality.crew_without_credit(imports)) == [
        ("tt1", "director", "nm2"), ("tt1", "writer", "nm1"), ("tt2", "writer", "nm3"), ("tt3", "director", "nm1")]


def test_known_for_ids_without_a_title(spark):
    people = [("nm1", "A", None, None, "actor", "tt1,tt8,,tt9"), ("nm2", "B", None, None, None, "tt9"),
              ("nm3", "C", None, None, None, None)]
    imports = imports_from(spark, title_basics_import=[title("tt1")], name_basics_import=people)
    assert _rows(quality.known_for_orphans(imports)) == [("tt8", 1), ("tt9", 2)]


def test_gaps_count_missing_numbers_per_season(spark):
    # Season 1 lacks 2 and 4 and holds 5 twice; season 2 is whole; season 3 has no usable number.
    places = [(1, 1), (1, 3), (1, 5), (1, 5), (2, 1), (2, 2), (3, 0), (3, None), (None, 7)]
    wh = warehouse_from(
        spark, title_basics_import=[title(f"tt1{i}", "tvEpisode") for i in range(len(places))],
        episode=[(f"tt1{i}", "tt1", season, number) for i, (season, number) in enumerate(places)])
    assert _rows(olap.season_gaps(wh)) == [("tt1", 1, 3, 5, 2)]


def test_vote_magnitudes_change_at_powers_of_ten(spark):
    votes = {"tt1": 9, "tt2": 10, "tt3": 99, "tt4": 100, "tt5": None}
    wh = warehouse_from(
        spark, title_basics_import=[title(t, "tvSeries" if t == "tt4" else "movie") for t in votes],
        ratings=[(t, Decimal("7.0") if t != "tt3" else Decimal("7.5"), n) for t, n in votes.items()])
    assert _rows(olap.rating_vote_histogram(wh)) == [
        ("Film", 1, 10, 1, Decimal("7.00")), ("Film", 10, 100, 2, Decimal("7.25")),
        ("Television", 100, 1000, 1, Decimal("7.00"))]
