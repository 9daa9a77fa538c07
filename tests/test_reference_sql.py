"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from reelmart import jobs
from reelmart.plans.sql import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_root

# Jobs that have reference SQL, and the columns (if any) where an
# approximate value is compared with a tolerance instead.
WITH_SQL = sorted(
    os.path.basename(p)[:-4]
    for p in glob.glob(os.path.join(os.path.dirname(jobs.__file__), "plans", "sql", "*.sql"))
    if reference_sql(os.path.basename(p)[:-4]) is not None)


def _duck(folder: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def duck(medium_folder):
    return _duck(medium_folder)


@pytest.fixture(scope="module")
def odd_folder():
    # A small copy of the tables with NULLs, repeated rows and repeated keys.
    folder = data_root() / "odd"
    if not folder.is_dir():
        pytest.skip("no odd tables next to the scale folders")
    return str(folder)


@pytest.fixture(scope="module")
def duck_odd(odd_folder):
    return _duck(odd_folder)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, medium_folder, duck, name):
    actual = getattr(jobs, name)(spark, medium_folder).collect()
    expected = duck.execute(reference_sql(name)).fetchall()
    assert_same_rows(actual, expected, name)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql_on_odd_rows(spark, odd_folder, duck_odd, name):
    actual = getattr(jobs, name)(spark, odd_folder).collect()
    expected = duck_odd.execute(reference_sql(name)).fetchall()
    assert_same_rows(actual, expected, name)
