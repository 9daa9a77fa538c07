"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is a SELECT over the import tables, which are
registered as views under their names.  The shared definitions of the
warehouse tables (``warehouse.sql``) and of parsed dump lines (``dump.sql``)
are prepended as common table expressions.  Surrogate keys follow the rank
of each dimension's natural key, as the Spark build assigns them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = ("warehouse.sql", "dump.sql")


@cache
def _text(name: str) -> str | None:
    path = _HERE / name
    return path.read_text() if path.exists() else None


def reference_sql(query: str) -> str | None:
    """The full SQL of ``query``, or None when it has no reference SQL."""
    body = _text(f"{query}.sql")
    if body is None or f"{query}.sql" in _SHARED:
        return None
    shared = ",\n".join(_strip_comments(_text(n)).rstrip(",") for n in _SHARED if _text(n))
    lines = body.strip().splitlines()
    notes = [ln for ln in lines if ln.startswith("--")]
    query = "\n".join(ln for ln in lines if not ln.startswith("--")).strip()
    head = "\n".join(notes) + "\n" if notes else ""
    if query[:4].upper() == "WITH":
        return f"{head}WITH {shared},\n{query[4:].lstrip()}"
    return f"{head}WITH {shared}\n{query}"


def _strip_comments(text: str) -> str:
    return "\n".join(ln for ln in text.strip().splitlines() if not ln.startswith("--")).strip()
