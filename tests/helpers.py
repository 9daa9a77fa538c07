"""Builders of small hand-made catalogue tables for tests.

Every title, person and credit they build is made up for the tests.
"""

from __future__ import annotations

from reelmart.plans.warehouse import Warehouse, build_frames
from reelmart.schemas import IMPORT_SCHEMAS
from reelmart.sources.tables import ImportTables


def imports_from(spark, **rows) -> ImportTables:
    """Import tables from lists of tuples; tables not given are empty."""
    tables = {name: spark.createDataFrame(rows.get(name, []), schema)
              for name, schema in IMPORT_SCHEMAS.items()}
    return ImportTables(**tables)


def warehouse_from(spark, **rows) -> Warehouse:
    return build_frames(imports_from(spark, **rows))


def title(tconst, title_type="movie", start_year=2000, primary=None, genres="Drama",
          is_adult=False, end_year=None):
    """One title_basics_import row."""
    return (tconst, title_type, primary or f"Title {tconst}", primary or f"Title {tconst}",
            is_adult, start_year, end_year, 90, genres)


def person(nconst, name=None, professions="actor"):
    return (nconst, name or f"Name {nconst}", None, None, professions, None)


def credit(tconst, ordering, nconst, category="actor", job=None, characters=None):
    return (tconst, ordering, nconst, category, job, characters)
