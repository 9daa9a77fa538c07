"""How many tasks share the rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def tasks_for(table: DataFrame) -> int:
    """The number of tasks for a stored table, so that a task's share does not grow with the table."""
    return tasks_of(table.count())


def tasks_of(rows: int) -> int:
    """The number of tasks for so many rows."""
    return -(-rows // ROWS_PER_TASK)


def dealt(rows: DataFrame, tasks: int, *cols: str) -> DataFrame:
    """Deal rows to ``tasks`` tasks by ``cols``; the rows of a single task are left where they are.

    For grouping by columns that hardly repeat: grouping before the shuffle
    would save nothing, and its memory grows with the files that a task reads.
    """
    return rows.repartition(tasks, *cols) if tasks > 1 else rows
