"""Small helpers for tables kept on the cluster's shared storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Files that a task may write at once; each holds its rows in memory for a while.
OPEN_FILES = 64


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def write_parted(rows: DataFrame, column: str, path: str) -> None:
    """Write rows anew under ``path``, in one folder per value of ``column``.

    Spark sorts each task's rows by that column first, which spills them all once
    a task reads a large file.  A task that may keep several files open needs no
    sort, but for the rows of any further values."""
    spark, setting = rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, OPEN_FILES)
    try:
        rows.write.mode("overwrite").partitionBy(column).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


class VersionedTable:
    """A table stored as one folder per batch id, ``<root>/v=<batch>``.

    Writing version ``n`` is idempotent, and the current version is the
    largest one whose write completed, so a replayed batch rewrites its own
    version from the version before it.  Only versions written by the same
    instance are ever removed, or by :meth:`replace` in the same process.
    """

    #: Versions that this process wrote by :meth:`replace`, by folder.
    _replaced: dict[str, list[int]] = {}

    def __init__(self, spark: SparkSession, root: str, schema, keep: int = 2):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.keep = keep
        self._written: list[int] = []

    def _folders(self) -> dict[int, bool]:
        """Every version's folder, and whether its write completed."""
        sc = self.spark.sparkContext
        jvm = sc._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return {}
        found = {}
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v="):
                found[int(name[2:])] = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        return found

    def versions(self) -> list[int]:
        return sorted(v for v, complete in self._folders().items() if complete)

    def replace(self, df: DataFrame) -> DataFrame:
        """Make ``df`` the current version and return it as stored.

        It gets a number of its own, also where an interrupted write has left
        a folder, so readers see the version before until it is complete."""
        version = max(self._folders(), default=0) + 1
        self._written = self._replaced.setdefault(self.root, self._written)
        self.write(df, version)
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def read(self, before: int | None = None) -> DataFrame:
        """The newest complete version (older than ``before`` if given);
        an empty table of the declared schema when there is none."""
        versions = [v for v in self.versions() if before is None or v < before]
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"no stored version under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(f"{self.root}/v={versions[-1]}")

    def write(self, df: DataFrame, version: int) -> None:
        """Write version ``version``, then drop versions this instance wrote
        earlier beyond the newest ``keep`` (a replayed batch reads the version
        before its own, so at least two stay)."""
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        if version not in self._written:
            self._written.append(version)
        for old in sorted(self._written)[: -max(self.keep, 2)]:
            delete_folder(self.spark, f"{self.root}/v={old}")
            self._written.remove(old)


class DatedTable:
    """Rows with a ``tbin_utc``, kept per UTC date of it.

    An update writes the dates it touches anew, in a folder of its own version,
    and then an index that says in which version each date now lies.  Until the
    index is complete readers see the table as it was, so a stop at any point
    loses nothing, and the same update can be run again.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.rows = f"{root}/rows"
        self.columns = schema.fieldNames()
        places = [T.StructField("version", T.IntegerType()), T.StructField("bin_date", T.StringType())]
        self.schema = T.StructType([*schema.fields, *places])
        self.index = VersionedTable(spark, f"{root}/index", "bin_date string, version int")
        self._own: set[int] = set()
        self._outdated: dict[str, int] = {}

    def _places(self, before: int | None = None) -> dict[str, int]:
        return {r["bin_date"]: r["version"] for r in self.index.read(before).collect()}

    def _read(self, places: dict[str, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema).select(*self.columns)
        # on partition columns alone, so Spark reads no other folder
        held = F.concat_ws("/", "bin_date", "version").isin([f"{day}/{version}" for day, version in places.items()])
        return self.spark.read.schema(self.schema).parquet(self.rows).filter(held).select(*self.columns)

    def read(self) -> DataFrame:
        return self._read(self._places())

    def update(self, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None) -> None:
        """Replace the dates of ``rows`` by ``merge(stored rows of these dates, rows)``.

        ``rows`` are read more than once.  A batch that may be repeated names its
        ``version``, so that it starts again from the version before."""
        if version is None:
            version = max(self.index.versions(), default=-1) + 1
        bin_date = F.coalesce(F.to_date(F.expr("timestamp_micros(tbin_utc div 1000)")).cast("string"), F.lit("none"))
        touched = [r[0] for r in rows.select(bin_date).distinct().collect()]
        if not touched:
            return
        before = self._places(version)
        merged = merge(self._read({day: before[day] for day in touched if day in before}), rows)
        write_parted(merged.select(*self.columns, bin_date.alias("bin_date")), "bin_date", f"{self.rows}/version={version}")
        places = before | {day: version for day in touched}
        self.index.write(self.spark.createDataFrame(list(places.items()), "bin_date string, version int").coalesce(1), version)
        self._own.add(version)
        # the version before stays whole, for its readers and for a repeated batch
        for day, old in self._outdated.items():
            delete_folder(self.spark, f"{self.rows}/version={old}/bin_date={day}")
        self._outdated = {day: old for day, old in before.items() if places[day] != old and old in self._own}
