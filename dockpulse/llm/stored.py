"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import gc
import time
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dockpulse.session import run_dir

#: Folders of the tables stored since the innermost ``last_stored`` began.
_folders: ContextVar[list[str] | None] = ContextVar("folders", default=None)


def release_shuffles(spark: SparkSession, wait: float = 0) -> None:
    """Let Spark delete the shuffle files of finished work.

    Spark deletes them once the driver's JVM has collected the plans that made
    them, which may be long after a table was stored.  A plan that has only
    just ended is held by the session's listeners; ``wait`` gives them so many
    seconds."""
    gc.collect()
    time.sleep(wait)
    spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows as a table in a new folder under the session's shared folder.

    Later reads neither repeat the work nor depend on the executors that did
    it.  (A checkpoint would compute its last stage twice.)  What earlier
    tables have left in shuffles is released first.
    """
    release_shuffles(df.sparkSession)
    folder = run_dir(df.sparkSession, label)
    if _folders.get() is not None:
        _folders.get().append(folder)
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def last_stored(make: Callable[[], DataFrame], label: str) -> DataFrame:
    """What ``make`` returns, as a stored table.  The tables that ``make`` has
    stored on the way are deleted."""
    outer = _folders.set([])
    try:
        result = make()
        passing = list(_folders.get())
        result = stored(result, label)
        kept = _folders.get()[-1]
    finally:
        _folders.reset(outer)
    if _folders.get() is not None:
        _folders.get().append(kept)
    sc = result.sparkSession.sparkContext
    for folder in passing:
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
    return result
