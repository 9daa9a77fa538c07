"""Incremental refresh against a full rebuild, and the layout of the stored credits."""

from __future__ import annotations

from collections import Counter

import pytest

from reelmart import jobs
from reelmart.plans import olap, warehouse
from reelmart.plans.changes import sent_rows, with_sent_rows
from reelmart.plans.update import update_warehouse
from reelmart.plans.warehouse import build_frames, write_warehouse
from reelmart.sources.tables import read_dump_lines, read_imports
from tests.conftest import data_root
from tests.helpers import credit, imports_from, person, title

KEYS = {"dim_date": None, "dim_person": "person_key", "dim_role": "role_key", "dim_title": "title_key"}


def contents(wh):
    """Every table's rows as a multiset, with ids and role values in place of surrogate keys."""
    titles = wh.dim_title.select("title_key", "tconstid")
    facts = {
        "fact_title_ratings": wh.fact_title_ratings.join(titles, "title_key").drop("title_key"),
        "fact_title_principals": wh.fact_title_principals.join(titles, "title_key")
        .join(wh.dim_person.select("person_key", "nconstid"), "person_key").join(wh.dim_role, "role_key")
        .select("tconstid", "nconstid", "category", "job", "character_name", "principal_ordering")}
    dims = {t: wh.table(t).drop(k) if k else wh.table(t) for t, k in KEYS.items()}
    return {t: Counter(map(tuple, df.collect())) for t, df in (dims | facts).items()}


def keys_of(wh):
    """Every dimension row's key by its natural value; repeated titles have several."""
    found = {t: {} for t in ("dim_person", "dim_title", "dim_role")}
    for table, columns in (("dim_person", ["nconstid"]), ("dim_title", ["tconstid"]), ("dim_role", warehouse.ROLE_COLUMNS)):
        for row in wh.table(table).select(KEYS[table], *columns).collect():
            found[table].setdefault(tuple(row)[1:], set()).add(row[0])
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_update_equals_a_rebuild_and_keeps_keys(spark, scratch, folder):
    if not (data_root() / folder).is_dir():
        pytest.skip(f"no {folder} tables")
    imports = read_imports(spark, str(data_root() / folder))
    lines = read_dump_lines(spark, str(data_root() / folder))
    before = write_warehouse(imports, f"{scratch}/before")
    result = update_warehouse(imports, before, lines, f"{scratch}/after")

    rebuilt = contents(build_frames(with_sent_rows(imports, sent_rows(lines))))
    old, new = contents(before), contents(result.warehouse)
    assert new == rebuilt
    assert {r[0]: tuple(r)[1:] for r in result.report.collect()} == {
        t: (old[t].total(), new[t].total(), (old[t] - new[t]).total(), (new[t] - old[t]).total()) for t in new}
    assert any((old[t] - new[t]).total() for t in new)

    was, now = keys_of(before), keys_of(result.warehouse)
    for table, held in now.items():
        assert sum(map(len, held.values())) == len(set().union(*held.values())), "a key stands for two rows"
        for value, keys in held.items():
            kept = was[table].get(value, set())
            assert keys <= kept or keys >= kept, (table, value)

    again = update_warehouse(result.imports, result.warehouse, lines, f"{scratch}/again")
    assert all(r.rows_removed == r.rows_added == 0 for r in again.report.collect())
    assert keys_of(again.warehouse) == now
    for table in new:
        assert Counter(map(tuple, again.warehouse.table(table).collect())) \
            == Counter(map(tuple, result.warehouse.table(table).collect()))


def test_known_titles_bring_back_their_dropped_credits(spark, scratch):
    # A made-up dump names a title and a person that credits referred to in vain.
    imports = imports_from(spark, title_basics_import=[title("tt1")], name_basics_import=[person("nm1")],
                           principals=[credit("tt1", 1, "nm1"), credit("tt1", 2, "nm2"), credit("tt2", 1, "nm1")])
    lines = spark.createDataFrame([
        ("title.basics.1.tsv", 1, "header"), ("title.basics.1.tsv", 2, "tt2\tmovie\tB\tB\t0\t1999\t\\N\t\\N\tDrama"),
        ("name.basics.1.tsv", 1, "header"), ("name.basics.1.tsv", 2, "nm2\tNew\t\\N\t\\N\t\\N\t\\N")],
        "file_name string, line_number long, line string")
    result = update_warehouse(imports, write_warehouse(imports, f"{scratch}/before"), lines, f"{scratch}/after")
    assert {r[0]: tuple(r)[1:] for r in result.report.collect()} == {
        "dim_date": (1, 2, 0, 1), "dim_person": (1, 2, 0, 1), "dim_role": (1, 1, 0, 0), "dim_title": (1, 2, 0, 1),
        "fact_title_ratings": (0, 0, 0, 0), "fact_title_principals": (1, 3, 0, 2)}


def test_later_sessions_find_the_update(spark, small_folder):
    report = jobs.update_warehouse(spark, small_folder).collect()
    path = jobs._update_path(spark, small_folder)
    assert jobs.update_warehouse(spark, small_folder).collect() == report
    assert jobs._update_path(spark, small_folder) == path
    assert {r.table_name: r.rows_after for r in report} == {
        t: df.count() for t, df in jobs.updated_warehouse(spark, small_folder).tables().items()}


def test_one_persons_credits_lie_in_few_files(spark, scratch, small_folder, monkeypatch):
    monkeypatch.setattr(warehouse, "PEOPLE_PER_FOLDER", 20)
    wh = write_warehouse(read_imports(spark, small_folder), scratch)
    everyone = wh.fact_title_principals.select("_metadata.file_path").distinct().count()
    frame = olap.person_filmography(wh, *jobs.SAMPLE_PERSON)
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    ranges = wh.dim_person.where(f"primary_name = '{jobs.SAMPLE_PERSON[1]}'").select(
        warehouse.person_range(wh.dim_person.person_key)).distinct().collect()
    read = wh.fact_title_principals.where(wh.fact_title_principals.person_range.isin([r[0] for r in ranges])) \
        .select("_metadata.file_path").distinct().count()
    assert "person_range" in plan and 0 < read * 5 < everyone
    assert Counter(frame.collect()) == Counter(olap.person_filmography(
        build_frames(read_imports(spark, small_folder)), *jobs.SAMPLE_PERSON).collect())


def test_keyed_copies_are_removed_after_a_build(spark, scratch, small_folder):
    from reelmart.session import checkpoint_root
    place = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_root(spark))
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())

    def copies():
        return {s.getPath().getName() for s in system.listStatus(place) if s.getPath().getName().startswith("keys-")}
    before = copies()
    write_warehouse(read_imports(spark, small_folder), scratch)
    assert copies() == before
