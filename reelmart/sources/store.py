"""Where builds and stream states outlive a session, and how they are found again."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

from reelmart.session import checkpoint_root


def store_root(spark: SparkSession) -> str:
    """The folder named by ``spark.reelmart.store.dir``, else the shared checkpoint folder."""
    root = spark.conf.get("spark.reelmart.store.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return (root or checkpoint_root(spark)).rstrip("/")


def _files(spark: SparkSession, path: str):
    """Name, size and time of every file below ``path``; empty if there is none."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(place):
        return
    found = system.listFiles(place, True)
    while found.hasNext():
        file = found.next()
        yield file.getPath().toString(), file.getLen(), file.getModificationTime()


def _short(*parts) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def builds_folder(spark: SparkSession, folder: str, tables: list[str], kind: str = "warehouse", layout: str = "") -> str:
    """The folder for builds of the present files of ``tables``: another one as soon as a file or the layout changes."""
    files = sorted(f for table in tables for f in _files(spark, table))
    return f"{store_root(spark)}/{kind}-{_short(folder.rstrip('/'), files, layout)}"


def next_run(builds: str) -> str:
    """A new folder for a build, which sorts after all earlier ones."""
    return f"{builds}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_finished(spark: SparkSession, builds: str, marker: str) -> str | None:
    """The latest build whose last table, ``marker``, is complete; stopped builds are passed over."""
    place = spark._jvm.org.apache.hadoop.fs.Path(builds)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(place):
        return None
    runs = sorted((f"{builds}/{s.getPath().getName()}" for s in system.listStatus(place)), reverse=True)
    done = (r for r in runs if system.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{r}/{marker}/_SUCCESS")))
    return next(done, None)


def state_folder(spark: SparkSession, name: str, source: str, static: list[str] = ()) -> str:
    """The folder that keeps the state of stream ``name`` over the files of ``source`` between sessions.

    Added files go on with the state; if the oldest file is replaced, or any
    file of the ``static`` tables that the stream is joined with, a new
    state begins.
    """
    oldest = min(_files(spark, source), key=lambda f: (f[2], f[0]), default=None)
    others = sorted(f for table in static for f in _files(spark, table))
    return f"{store_root(spark)}/{name}-{_short(source, oldest, others)}"
