"""Text codecs of the dump format: tab-separated fields with backslash escapes.

The expressions are written as Spark SQL text over a named column, so a
parser of many fields is planned with one call per column instead of one
per operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dump's NULL marker: a field that is exactly backslash + N.
NULL_MARKER = "\\N"


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def decode_escapes_sql(field: str) -> str:
    """SQL decoding the dump's backslash escapes in column ``field``.

    \\\\ becomes \\, \\t tab, \\n newline, \\r return.  Escapes are read left to
    right: splitting on the two-character sequence \\\\ first leaves pieces
    in which every backslash starts an escape of its own, so \\\\t decodes to
    the text \\t and not to a tab.  Unknown escapes stay as they are.
    """
    f = quoted_name(field)
    piece = "p"
    for escape, char in (("t", "\t"), ("n", "\n"), ("r", "\r")):
        piece = f"regexp_replace({piece}, {sql_string(chr(92) * 2 + escape)}, {sql_string(char)})"
    backslash = sql_string("\\")
    return (f"CASE WHEN instr({f}, {backslash}) > 0 THEN array_join(transform("
            f"split({f}, {sql_string(chr(92) * 4)}, -1), p -> {piece}), {backslash}) ELSE {f} END")


def dump_value_sql(field: str) -> str:
    """SQL of a raw dump field as text: the bare NULL marker is NULL, the rest decoded."""
    f = quoted_name(field)
    return f"CASE WHEN {f} = {sql_string(NULL_MARKER)} THEN NULL ELSE {decode_escapes_sql(field)} END"


def decode_escapes(field: str) -> Column:
    """Column ``field`` with the dump's backslash escapes decoded."""
    return F.expr(decode_escapes_sql(field))


def dump_value(field: str) -> Column:
    """Column ``field`` as dump text: the bare NULL marker is NULL, the rest decoded."""
    return F.expr(dump_value_sql(field))


def quote_tsv_field(value: Column) -> Column:
    """One field of the bulk-load text format.

    NULL is an empty field; a value holding a tab, a line break or a double
    quote is wrapped in double quotes with inner quotes doubled.
    """
    text = value.cast("string")
    needs_quotes = text.rlike("[\t\n\r\"]")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)
