"""Spark session and storage helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from runtime sizes
# (broadcasting only sides it has measured as small) and splits skewed
# shuffle partitions, which the credit fact needs: one person can own a
# large share of all credits.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "reelmart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder used to cut lineage and to store job output.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    with no such setting gets a fresh temporary folder, since there every
    task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="reelmart-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if _working.get() is not None:
        _working.get().append(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a working table to the shared checkpoint folder and read it back."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# The folders named inside a `working_folders` block, or None outside of one.
_working: ContextVar[list[str] | None] = ContextVar("working", default=None)


@contextmanager
def working_folders(spark: SparkSession):
    """Remove the folders that :func:`fresh_folder` names inside this block at its end.

    For intermediate tables whose readers have all finished by then.
    """
    made: list[str] = []
    token = _working.set(made)
    try:
        yield
    finally:
        _working.reset(token)
        for path in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent Spark actions from a few driver threads at once.

    Each task is a callable that submits its own jobs (a write, a count);
    Spark schedules the concurrent jobs over the free executor cores.
    Returns each task's result by name; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1 or max_workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(copy_context().run, task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
