"""Integrity checks of the import tables and the warehouse.

Parquet tables enforce no keys, so each declared constraint is a job that
returns its violations as rows: an empty result means the data passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.integrity import broken_references, duplicate_keys, null_counts, orphans, width_counts
from reelmart.plans.warehouse import Warehouse
from reelmart.plans.warehouse import fact_load_rejects
from reelmart.schemas import (COLUMN_WIDTHS, REQUIRED_COLUMNS, SOURCE_KEYS, SOURCE_REFERENCES,
                              WAREHOUSE_KEYS, WAREHOUSE_REFERENCES)
from reelmart.sources.tables import ImportTables


# The fact build computes its rejects; they are a check of the import tables too.
__all__ = ["source_key_duplicates", "source_orphans", "warehouse_key_duplicates",
           "warehouse_orphans", "null_violations", "width_violations", "fact_load_rejects",
           "crew_without_credit", "known_for_orphans"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def source_key_duplicates(imports: ImportTables) -> DataFrame:
    """Key values of the import tables held by more than one row.

    table_name, id, ordering (NULL for one-column keys), occurrences.
    """
    parts = []
    for table, (id_col, ord_col) in SOURCE_KEYS.items():
        df = imports.table(table)
        keys = [id_col] + ([ord_col] if ord_col else [])
        dup = duplicate_keys(df, keys)
        ordering = F.col(ord_col).cast("int") if ord_col else F.lit(None).cast("int")
        parts.append(dup.select(F.lit(table).alias("table_name"),
                                F.col(id_col).alias("id"), ordering.alias("ordering"),
                                F.col("occurrences").cast("bigint").alias("occurrences")))
    return _union(parts)


def source_orphans(imports: ImportTables) -> DataFrame:
    """Title references of the import tables that name no title (tolerated, reported).

    constraint_name, value, referencing_rows.
    """
    titles = imports.title_basics_import
    parts = [orphans(imports.table(table), col, titles, "tconst")
             .select(F.lit(name).alias("constraint_name"), "value",
                     F.col("referencing_rows").cast("bigint").alias("referencing_rows"))
             for name, table, col in SOURCE_REFERENCES]
    return _union(parts)


def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in cols])


def warehouse_key_duplicates(wh: Warehouse) -> DataFrame:
    """Repeated values of the warehouse's primary and unique keys.

    table_name, key_name (columns joined by ','), key_value (values joined by
    '|', NULL as \\N), occurrences.
    """
    parts = []
    for table, cols in WAREHOUSE_KEYS:
        dup = duplicate_keys(wh.table(table), list(cols))
        parts.append(dup.select(F.lit(table).alias("table_name"),
                                F.lit(",".join(cols)).alias("key_name"),
                                _key_text(list(cols)).alias("key_value"),
                                F.col("occurrences").cast("bigint").alias("occurrences")))
    return _union(parts)


def warehouse_orphans(wh: Warehouse) -> DataFrame:
    """Fact keys that point at no dimension row; a correct build has none.

    table_name, column_name, value, referencing_rows.  Rows are joined only
    for references that are broken.
    """
    broken = broken_references({f"{fact}.{col}": (wh.table(fact), col, wh.table(dim), dim_col)
                                for fact, col, dim, dim_col in WAREHOUSE_REFERENCES})
    parts = [orphans(wh.table(fact) if f"{fact}.{col}" in broken else wh.table(fact).limit(0), col, wh.table(dim), dim_col)
             .select(F.lit(fact).alias("table_name"), F.lit(col).alias("column_name"),
                     F.col("value").cast("bigint").alias("value"),
                     F.col("referencing_rows").cast("bigint").alias("referencing_rows"))
             for fact, col, dim, dim_col in WAREHOUSE_REFERENCES]
    return _union(parts)


def null_violations(imports: ImportTables, wh: Warehouse) -> DataFrame:
    """NULL counts of every column declared NOT NULL: table_name, column_name, null_count."""
    by_table: dict[str, list[str]] = {}
    for table, col in REQUIRED_COLUMNS:
        by_table.setdefault(table, []).append(col)
    parts = []
    for table, cols in by_table.items():
        df = wh.table(table) if hasattr(wh, table) else imports.table(table)
        parts.append(null_counts(df, cols).select(F.lit(table).alias("table_name"),
                                                  "column_name", "null_count"))
    return _union(parts)


def width_violations(wh: Warehouse) -> DataFrame:
    """Counts of text values longer than their declared width.

    table_name, column_name, max_length, violations.
    """
    by_table: dict[str, dict[str, int]] = {}
    for table, col, width in COLUMN_WIDTHS:
        by_table.setdefault(table, {})[col] = width
    parts = [width_counts(wh.table(table), widths)
             .select(F.lit(table).alias("table_name"), "column_name", "max_length", "violations")
             for table, widths in by_table.items()]
    return _union(parts)


def crew_without_credit(imports: ImportTables) -> DataFrame:
    """Crew-listed directors and writers with no matching credit.

    One row per distinct (tconst, category, nconst) taken from the crew's
    director and writer lists for which no credit of that title, person and
    category exists: tconst, category ('director' or 'writer'), nconst.
    Empty list elements are ignored.  The lists are exploded on the
    executors, and the credits side is reduced to distinct keys before the
    anti join.
    """
    from reelmart.plans.staging import stage_crew

    crew = stage_crew(imports.crew_import)
    listed = crew.select("tconst", F.explode("directors").alias("nconst"),
                         F.lit("director").alias("category")) \
        .unionByName(crew.select("tconst", F.explode("writers").alias("nconst"),
                                 F.lit("writer").alias("category")))
    listed = listed.filter(F.col("nconst") != "").dropDuplicates(["tconst", "category", "nconst"])
    credited = imports.principals.filter(F.col("category").isin("director", "writer")
                                         & F.col("nconst").isNotNull()) \
        .select("tconst", "category", "nconst").dropDuplicates(["tconst", "category", "nconst"])
    return listed.join(credited, ["tconst", "category", "nconst"], "left_anti") \
        .select("tconst", "category", "nconst")


def known_for_orphans(imports: ImportTables) -> DataFrame:
    """Known-for title ids of people that name no title: value, referencing_rows.

    ``referencing_rows`` counts the list items holding the id.  Empty list
    elements are ignored.
    """
    from reelmart.plans.staging import stage_name_basics

    items = stage_name_basics(imports.name_basics_import) \
        .select(F.explode("known_for_titles").alias("tconst")).filter(F.col("tconst") != "")
    return orphans(items, "tconst", imports.title_basics_import, "tconst")
