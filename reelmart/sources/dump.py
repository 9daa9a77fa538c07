"""The dump dialect: typed rows, bad lines and per-file outcomes.

Each dump file holds one kind of table.  Line 1 is a header; every other line
is one row of tab-separated fields bound by position.  A field that is exactly
``\\N`` is NULL; otherwise backslash escapes are decoded; quotes are ordinary
characters.  A line is bad when its field count is wrong, a required field is
NULL, or a value fails its type; a file with any bad line loads nothing.

All functions work on a DataFrame of dump lines (file_name, line_number,
line), so the same code serves a table of lines, raw files and a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmart.functions.text import dump_value_sql, quoted_name, sql_string
from reelmart.schemas import DUMP_KINDS, DumpKind

# \z, not $: a field that ends in an escaped line feed is no number.
_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BOOLEANS_TRUE = ["1", "t", "true"]
_BOOLEANS_FALSE = ["0", "f", "false"]

LINE_COLUMNS = ["file_name", "line_number", "line"]


def kind_of(file_name: Column) -> Column:
    """The kind of a dump file: its name before the shard suffix."""
    return F.regexp_extract(file_name, r"^(.*)\.[^.]+\.tsv$", 1)


def with_kind(lines: DataFrame) -> DataFrame:
    return lines.withColumn("kind", kind_of(F.col("file_name")))


def _typed_sql(value: str, dtype: T.DataType) -> str:
    """SQL of the typed value of column ``value`` on a good line."""
    if isinstance(dtype, T.BooleanType):
        return f"lower({value}) IN ({', '.join(sql_string(v) for v in _BOOLEANS_TRUE)})"
    return f"try_cast({value} AS {dtype.simpleString()})"


def _type_fault(value: str, dtype: T.DataType) -> tuple[str, str] | None:
    """SQL that is true if column ``value`` fails its type, and the reason; NULL fails no type."""
    if isinstance(dtype, T.BooleanType):
        known = ", ".join(sql_string(v) for v in _BOOLEANS_TRUE + _BOOLEANS_FALSE)
        return f"lower({value}) NOT IN ({known})", "bad_boolean"
    if isinstance(dtype, (T.IntegerType, T.DecimalType)):
        pattern, reason = (_INT, "bad_integer") if isinstance(dtype, T.IntegerType) else (_DECIMAL, "bad_decimal")
        return (f"{value} IS NOT NULL AND NOT ({value} RLIKE {sql_string(pattern)} "
                f"AND {_typed_sql(value, dtype)} IS NOT NULL)"), reason
    return None


def _fault_sql(kind: DumpKind) -> str:
    """SQL of the leftmost fault of a line of ``kind``, as a struct of reason and field; NULL for a good line."""
    def fault(reason: str, field: str | None = None) -> str:
        name = "CAST(NULL AS STRING)" if field is None else sql_string(field)
        return f"named_struct('reason', {sql_string(reason)}, 'field', {name})"

    tests = [f"WHEN NOT (__n <=> {len(kind.schema.fields)}) THEN {fault('field_count')}"]
    for i, f in enumerate(kind.schema.fields):
        if not f.nullable:
            tests.append(f"WHEN value_{i} IS NULL THEN {fault('null_required', f.name)}")
        wrong = _type_fault(f"value_{i}", f.dataType)
        if wrong:
            tests.append(f"WHEN {wrong[0]} THEN {fault(wrong[1], f.name)}")
    return f"CASE {' '.join(tests)} END"


def parse_lines(lines: DataFrame, kinds: list[DumpKind] | None = None) -> DataFrame:
    """Every line with its kind, its decoded fields and, for a bad line, the leftmost fault.

    Returns file_name, line_number, line, kind, reason, field and the fields
    by position as ``value_0``, ``value_1`` and so on (text, NULL beyond the
    last one).  All kinds are parsed in one pass: each field is decoded
    once, and the tests of the line's own kind are applied to it.  Headers
    (line 1) and good lines have NULL reason; files of a kind that is not
    in ``kinds`` (all, by default) are bad with reason 'unknown_kind'.
    """
    kinds = kinds or list(DUMP_KINDS.values())
    width = range(max(len(k.schema.fields) for k in kinds))
    kept = [*LINE_COLUMNS, "kind"]
    raw = with_kind(lines).selectExpr(*kept, f"split(line, {sql_string(chr(9))}, -1) AS __f") \
        .selectExpr(*kept, "size(__f) AS __n", *[f"try_element_at(__f, {i + 1}) AS __r{i}" for i in width])
    decoded = raw.selectExpr(*kept, "__n", *[f"{dump_value_sql(f'__r{i}')} AS value_{i}" for i in width])
    by_kind = " ".join(f"WHEN kind = {sql_string(k.kind)} THEN {_fault_sql(k)}" for k in kinds)
    unknown = "named_struct('reason', 'unknown_kind', 'field', CAST(NULL AS STRING))"
    return decoded.selectExpr("*", f"CASE WHEN line_number = 1 THEN NULL {by_kind} ELSE {unknown} END AS __fault") \
        .selectExpr(*kept, "__fault.reason AS reason", "__fault.field AS field", *[f"value_{i}" for i in width])


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Every bad data line of parsed lines: file_name, line_number, reason, field, line."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_number", "reason", "field", "line")


def typed_rows(parsed: DataFrame, kind: DumpKind) -> DataFrame:
    """Good lines of ``kind`` with its typed columns: file_name, line_number, columns."""
    return parsed.filter((F.col("kind") == kind.kind) & (F.col("line_number") != 1) & F.col("reason").isNull()) \
        .selectExpr("file_name", "line_number", *[f"{_typed_sql(f'value_{i}', f.dataType)} AS {quoted_name(f.name)}"
                                                  for i, f in enumerate(kind.schema.fields)])


def file_tallies(parsed: DataFrame) -> DataFrame:
    """Per file: file_lines, data_lines and first_bad_line of parsed lines.

    Only counts and a minimum, so it can be kept as streaming state and
    merged in any order.
    """
    data = F.col("line_number") != 1
    return parsed.groupBy("file_name", "kind").agg(
        F.count(F.lit(1)).alias("file_lines"),
        F.sum(F.when(data, 1).otherwise(0)).alias("data_lines"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("line_number"))).alias("first_bad_line"))


def outcome_columns(tallies: DataFrame) -> DataFrame:
    """Report columns from per-file tallies."""
    failed = F.col("first_bad_line").isNotNull()
    return tallies.select(
        "file_name", "kind", F.col("file_lines").cast("bigint").alias("file_lines"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
        F.when(failed, F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
        F.col("first_bad_line").cast("bigint").alias("first_bad_line"),
        F.when(failed, F.lit(0)).otherwise(F.col("data_lines")).cast("bigint").alias("loaded_rows"))


def file_outcomes(parsed: DataFrame) -> DataFrame:
    """Per file of parsed lines: kind, file_lines, data_lines, status, first_bad_line, loaded_rows."""
    return outcome_columns(file_tallies(parsed))


def loaded_rows(lines: DataFrame, kind: DumpKind, parsed: DataFrame | None = None) -> DataFrame:
    """Typed rows of the ``kind`` files that load: file_name, line_number, columns.

    A file with any bad line gives no rows; the anti join is against the
    failed files only, one row per file.  ``parsed`` may hold the stored
    result of :func:`parse_lines`, else only lines of this kind are parsed.
    """
    if parsed is None:
        parsed = parse_lines(lines.filter(F.col("file_name").startswith(kind.kind + ".")
                                          & (kind_of(F.col("file_name")) == kind.kind)), [kind])
    failed = parsed.filter((F.col("kind") == kind.kind) & F.col("reason").isNotNull()).select("file_name").distinct()
    return typed_rows(parsed, kind).join(failed, "file_name", "left_anti")
