"""Import dump files continuously as their lines arrive.

Two streaming queries read the same line stream:

* ``landing``: every line with its kind, its decoded fields and, for a bad
  line, the reason and field, appended to a Parquet file sink partitioned
  by kind, which commits each batch exactly once.
* ``status``: per-file tallies (lines, data lines, first bad line) kept in
  the state store and written as per-batch snapshots.

The published tables follow from those two: a file's status is its latest
tally, and the typed rows of a kind are the stored good rows of files that
have no bad line so far, so a file's rows are withdrawn as soon as a bad
line of it arrives, however late.  Once every line has arrived the result
equals a batch import of all lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.schemas import DUMP_KINDS
from reelmart.sources import dump
from reelmart.streaming.common import latest_snapshot, run, snapshot_writer

REPORT_COLUMNS = ["file_name", "kind", "data_lines", "status", "first_bad_line", "loaded_rows"]


@dataclass(frozen=True)
class DumpStreamFolders:
    """Where the streaming import keeps its state and output."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/lines"

    @property
    def status(self) -> str:
        return f"{self.root}/status"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def start(lines: DataFrame, folders: DumpStreamFolders, available_now: bool = True):
    """Start the landing and status queries over the stream ``lines``."""
    parsed = dump.parse_lines(lines)
    landing = (parsed.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", folders.checkpoint("lines"))
               .partitionBy("kind"))
    status = (dump.file_tallies(parsed).writeStream.outputMode("update")
              .option("checkpointLocation", folders.checkpoint("status"))
              .foreachBatch(snapshot_writer(folders.status)))
    if available_now:
        landing = landing.trigger(availableNow=True)
        status = status.trigger(availableNow=True)
    return landing.start(folders.landing), status.start()


def import_stream(lines: DataFrame, folders: DumpStreamFolders,
                  timeout_seconds: float | None = None) -> DataFrame:
    """Process every line available now, then return the current file report."""
    for q in start(lines, folders):
        run(q, timeout_seconds)
    return file_report(lines.sparkSession, folders)


def file_report(spark: SparkSession, folders: DumpStreamFolders) -> DataFrame:
    """Current per-file outcome: file_name, kind, data_lines, status, first_bad_line, loaded_rows."""
    tallies = latest_snapshot(spark, folders.status, ["file_name", "kind"],
                              ["file_lines", "data_lines", "first_bad_line"])
    return dump.outcome_columns(tallies).select(*REPORT_COLUMNS)


def stored_rows(spark: SparkSession, folders: DumpStreamFolders, kind: str) -> DataFrame:
    """Typed rows of ``kind`` stored so far, from files with no bad line so far."""
    failed = file_report(spark, folders).filter(F.col("status") == "failed").select("file_name")
    return dump.typed_rows(spark.read.parquet(folders.landing), DUMP_KINDS[kind]).join(failed, "file_name", "left_anti")
