"""What newer dump files change: the rows that count, their effect on the import tables, and a field-by-field diff."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.schemas import DUMP_KINDS, IMPORT_SCHEMAS, SOURCE_KEYS
from reelmart.sources import dump
from reelmart.sources.tables import ImportTables


def key_columns(table: str) -> list[str]:
    return [c for c in SOURCE_KEYS[table] if c]


def sent_rows(lines: DataFrame, parsed: DataFrame | None = None) -> dict[str, DataFrame]:
    """By import table, the last loadable row that the dump files hold for each key.

    "Last" is by (file_name, line_number).  A struct maximum picks it in one
    aggregation, so a key sent many times costs one row per task.
    ``parsed`` may hold the lines as parsed and stored before.
    """
    out = {}
    for kind in DUMP_KINDS.values():
        keys = key_columns(kind.table)
        others = [c for c in kind.columns if c not in keys]
        out[kind.table] = dump.loaded_rows(lines, kind, parsed).groupBy(*keys).agg(
            F.max(F.struct("file_name", "line_number", *others)).alias("r")) \
            .select(*[c if c in keys else F.col(f"r.{c}").alias(c) for c in kind.columns])
    return out


def with_sent_rows(imports: ImportTables, sent: dict[str, DataFrame]) -> ImportTables:
    """The import tables after each sent row has replaced all rows with its key, or was added."""
    def merged(table: str) -> DataFrame:
        keys = key_columns(table)
        gone = sent[table].select(*[F.col(k).alias(f"__{k}") for k in keys])
        rows = imports.table(table)
        return rows.join(gone, [rows[k] == gone[f"__{k}"] for k in keys], "left_anti").unionByName(sent[table])
    return ImportTables(**{table: merged(table) for table in IMPORT_SCHEMAS})


def catalogue_changes(imports: ImportTables, sent: dict[str, DataFrame]) -> DataFrame:
    """New records, and known records with the fields that differ.

    table_name, id, ordering, change ('new' or 'changed'), changed_fields.
    A field differs if any row with the key has another value; NULL equals
    NULL.  Records without a difference give no row.
    """
    parts = []
    for table, (id_col, ord_col) in SOURCE_KEYS.items():
        keys = key_columns(table)
        fields = [f.name for f in IMPORT_SCHEMAS[table].fields if f.name not in keys]
        old = imports.table(table).select(*[F.col(c).alias(f"__{c}") for c in [*keys, *fields]])
        new = sent[table]
        known = F.col(f"__{id_col}").isNotNull()
        compared = new.join(old, [new[k] == old[f"__{k}"] for k in keys], "left").groupBy(*keys).agg(
            F.bool_or(known).alias("known"),
            F.array_compact(F.array(*[F.when(F.bool_or(known & ~F.col(c).eqNullSafe(F.col(f"__{c}"))), F.lit(c))
                                      for c in fields])).alias("changed_fields"))
        parts.append(compared.where("not known or size(changed_fields) > 0").select(
            F.lit(table).alias("table_name"), F.col(id_col).alias("id"),
            (F.col(ord_col) if ord_col else F.lit(None)).cast("int").alias("ordering"),
            F.when(F.col("known"), F.lit("changed")).otherwise(F.lit("new")).alias("change"), "changed_fields"))
    return reduce(DataFrame.unionByName, parts)
