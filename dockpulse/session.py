"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Calendar columns (date, hour, weekday) of instants follow the session
    zone, so every job pins it before building its plan.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder, which is then set as
    the session's checkpoint folder.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    local = tempfile.mkdtemp(prefix="dockpulse-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    """Path of a named Parquet table in a folder of tables."""
    return os.path.join(sf_dir, f"{name}.parquet")
