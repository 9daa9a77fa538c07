"""A task's share of the rows stays the same when tables grow; all rows are made up for the tests."""

from __future__ import annotations

import re
from dataclasses import replace

from reelmart.operators import tasks
from reelmart.operators.integrity import duplicate_keys, orphans
from reelmart.plans import quality, warehouse
from tests.helpers import credit, imports_from, person, title, warehouse_from


def test_more_keys_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    rows = spark.createDataFrame([(str(i),) for i in range(200)] + [("7",), (None,), (None,)], "k string")
    found = duplicate_keys(rows, ["k"])
    assert {tuple(r) for r in found.collect()} == {("7", 2), (None, 2)}
    assert found.rdd.getNumPartitions() == 21


def test_warehouse_keys_are_dealt_too(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    found = quality.warehouse_key_duplicates(warehouse_from(spark, name_basics_import=[person(f"nm{i}") for i in range(45)]))
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 2
    assert found.count() == 0


def test_only_orphans_are_grouped(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "k long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = orphans(child, "k", spark.createDataFrame([(1,), (3,)], "p long"), "p")
        assert [tuple(r) for r in found.collect()] == [(2, 2)]
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Aggregate") < plan.index("LeftAnti")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_sound_references_join_no_rows(spark):
    wh = warehouse_from(spark, title_basics_import=[title(f"tt{i}") for i in range(70)], name_basics_import=[person("nm1")],
                        principals=[credit(f"tt{i}", 1, "nm1") for i in range(70)])
    found = quality.warehouse_orphans(wh)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString() and found.count() == 0
    broken = replace(wh, dim_title=wh.dim_title.where("title_key not in (3, 64)"), dim_role=wh.dim_role.limit(0))
    assert {tuple(r) for r in quality.warehouse_orphans(broken).collect()} == {
        ("fact_title_principals", "title_key", 3, 1), ("fact_title_principals", "title_key", 64, 1),
        ("fact_title_principals", "role_key", 1, 70)}


def test_credits_are_resolved_once_for_the_fact_and_its_rejects(spark, scratch, monkeypatch):
    written = {}
    write = warehouse.write_table
    monkeypatch.setattr(warehouse, "write_table", lambda df, path, name: written.update({name: df.inputFiles()}) or write(df, path, name))
    imports = imports_from(spark, title_basics_import=[title("tt1"), title("tt2"), title("tt2")],
                           name_basics_import=[person("nm1"), person("nm2"), person("nm2")],
                           principals=[credit("tt1", 1, "nm1"), credit("tt9", 1, "nm1"), credit("tt9", 1, "nm1"), credit("tt9", 2, "nm9"),
                                       credit("tt1", 2, None), credit("tt1", 3, "nm9", "self"), credit("tt9", 3, None)])
    wh = warehouse.write_warehouse(imports, f"{scratch}/build")
    assert any("/credits-" in f for f in written["_rejects"]) and any("/credits-" in f for f in written["fact_title_principals"])
    assert wh.fact_title_principals.count() == 1
    rejects = warehouse.read_rejects(spark, f"{scratch}/build").drop("source_table")
    assert sorted(map(str, (tuple(r) for r in rejects.collect()))) == sorted(map(str, [
        ("tt9", 1, "nm1", "unknown_title"), ("tt9", 1, "nm1", "unknown_title"), ("tt9", 2, "nm9", "unknown_title"),
        ("tt1", 2, None, "null_person"), ("tt1", 3, "nm9", "unknown_person"), ("tt9", 3, None, "unknown_title")]))


def test_titles_are_put_together_and_numbered_in_one_move(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "with_surrogate_key", lambda df, *args, **choices: df)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        imports = imports_from(spark, title_basics_import=[title("tt1"), title("tt2"), title("tt2")])
        found = warehouse.dim_title(imports.title_basics_import, imports.episode, imports.akas)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"Exchange \w+partitioning", plan)) == 1
        assert sorted(r.tconstid for r in found.collect()) == ["tt1", "tt2", "tt2"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_credits_with_a_common_role_are_not_moved_to_find_it(spark):
    imports = imports_from(spark, title_basics_import=[title("tt1")], name_basics_import=[person("nm1")],
                           principals=[credit("tt1", i, "nm1", "self" if i % 1000 == 0 else "director") for i in range(3000)])
    titles, people = imports.title_basics_import, imports.name_basics_import
    keys = (titles.selectExpr("tconst tconstid", "1L title_key"), people.selectExpr("nconst nconstid", "1L person_key"))
    roles = warehouse.role_rows(imports.principals).selectExpr("if(category = 'self', 1L, 2L) role_key", "*")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = warehouse.keyed_credits(imports.principals, *keys, roles)
        assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
        assert {r.role_key: r["count"] for r in found.groupBy("role_key").count().collect()} == {1: 3, 2: 2997}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
