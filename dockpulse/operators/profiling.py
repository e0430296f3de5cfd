"""Raw data profiling and the raw quality scorecard.

Every profile is an aggregate that returns a handful of summary rows; no
raw row leaves the executors.  Counts keyed by (station, bin) come from one
hash aggregate that combines map-side, so a heavily repeated key costs one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.functions import expressions as X
from dockpulse.functions.frames import with_row
from dockpulse.schema import ACCEPTED_STATUSES, FLOAT_COLUMNS, KEY_COLUMNS, RAW_COLUMNS

SCORECARD_COLUMNS = [
    "total_rows", "unique_stations", "unique_time_bins", "missing_key_values",
    "rows_with_missing_values", "rows_with_negative_counts",
    "bikes_exceeding_capacity", "inconsistent_bike_totals",
    "closed_station_observations", "unexpected_status_values", "duplicate_rows",
]

NON_KEY_COLUMNS = [c for c in RAW_COLUMNS if c not in ("station_id", "ts_utc", "tbin_utc")]


def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows and columns of Parquet files from their footers."""
    for batch in batches:
        footers = []
        for uri in batch["file_path"].to_pylist():
            store, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            with store.open_input_file(path) as file, ParquetFile(file) as parquet:
                footers.append((parquet.metadata.num_rows, len(parquet.schema_arrow.names)))
        rows, columns = (pa.array([f[i] for f in footers], pa.int64()) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([batch["file_path"], batch["file_size"], rows, columns], ["file_path", "file_size", "row_count", "column_count"])


def profile_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, size in MiB, rows and columns of each Parquet file of a table.

    The files are those that Spark reads, whatever their names; files without
    rows are listed, too, and columns are those of the file's own schema.  Tasks
    read the footers with Arrow, so no data is scanned and the driver keeps
    nothing per file beyond Spark's own listing."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    )
    facts = listed.mapInArrow(read_footers, "file_path string, file_size long, row_count long, column_count long")
    return facts.select("file_path", F.round(F.col("file_size") / F.lit(1048576.0), 2).alias("size_mib"), "row_count", "column_count")


def profile_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Columns of a table with their Spark SQL types, in order."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position bigint, column_name string, data_type string, nullable boolean"
    )


def profile_coverage(raw: DataFrame) -> DataFrame:
    """Earliest and latest observation, distinct bins and stations."""
    return raw.agg(
        F.min("ts_utc").alias("earliest_ts_utc"),
        F.max("ts_utc").alias("latest_ts_utc"),
        F.count_distinct("tbin_utc").alias("unique_time_bins"),
        F.count_distinct("station_id").alias("unique_stations"),
    ).select(
        "earliest_ts_utc", "latest_ts_utc",
        F.timestamp_micros(F.expr("earliest_ts_utc div 1000")).alias("earliest_observed_at"),
        F.timestamp_micros(F.expr("latest_ts_utc div 1000")).alias("latest_observed_at"),
        "unique_time_bins", "unique_stations",
    )


def profile_value_counts(raw: DataFrame, column: str = "status") -> DataFrame:
    """Frequency of each value, NULL included, ranked most frequent first.

    The ranking window runs over the grouped result, one row per distinct
    value, not over raw rows.
    """
    counts = raw.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.asc_nulls_last(column))
    return counts.withColumn("rank", F.row_number().over(order).cast("long"))


def profile_missing(raw: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN for floating columns) per column, only
    columns with some, ranked most missing first."""
    counts = raw.agg(*[
        X.count_if(X.is_missing(c, c in FLOAT_COLUMNS)).alias(c) for c in RAW_COLUMNS
    ])
    long = counts.unpivot([], RAW_COLUMNS, "column_name", "missing").filter(F.col("missing") > 0)
    order = Window.orderBy(F.desc("missing"), F.asc("column_name"))
    return long.withColumn("rank", F.row_number().over(order).cast("long"))


def key_counts(raw: DataFrame) -> DataFrame:
    """Rows per (station_id, tbin_utc) key, NULLs grouping together."""
    return raw.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def profile_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Every row whose (station, bin) key is shared, the first included."""
    return key_counts(raw).agg(
        F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows"))), F.lit(0))
        .cast("long").alias("rows_in_repeated_keys")
    )


def surplus_duplicates(raw: DataFrame) -> DataFrame:
    """Rows beyond the first per repeated (station, bin) key, and the
    number of repeated keys."""
    return key_counts(raw).agg(
        F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows") - 1)), F.lit(0))
        .cast("long").alias("duplicate_rows"),
        X.count_if(F.col("rows") > 1).alias("repeated_keys"),
    )


def profile_rule_counts(raw: DataFrame) -> DataFrame:
    """The profiler's four rule counts.

    A NULL among the bike counts makes the total inconsistent, as missing
    values do in a data-frame profiler; over capacity needs both operands.
    """
    return raw.agg(
        X.count_if(F.col("bikes") < 0).alias("negative_bikes"),
        X.count_if(F.col("capacity") < 0).alias("negative_capacity"),
        X.count_if(F.coalesce(X.inconsistent_total(), F.lit(True))).alias("inconsistent_totals"),
        X.count_if(X.over_capacity()).alias("bikes_over_capacity"),
    )


def raw_quality_scorecard(raw: DataFrame) -> DataFrame:
    """One-row raw quality scorecard: totals, distinct keys, missing
    values, rule violations, unexpected statuses and surplus duplicates.

    Rule counters are one global aggregate (a single partial row per task).
    The distinct figures come from the (station, bin) keys alone, which are
    de-duplicated map-side before they are shuffled; surplus duplicate rows
    are total rows minus distinct keys (NULL keys grouping together).
    """
    missing_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ("station_id", "ts_utc", "tbin_utc")])
    missing_value = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NON_KEY_COLUMNS])
    counters = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        X.count_if(missing_key).alias("missing_key_values"),
        X.count_if(missing_value).alias("rows_with_missing_values"),
        X.count_if(X.negative_count()).alias("rows_with_negative_counts"),
        X.count_if(X.over_capacity()).alias("bikes_exceeding_capacity"),
        X.count_if(X.inconsistent_total()).alias("inconsistent_bike_totals"),
        X.count_if(X.is_closed()).alias("closed_station_observations"),
        X.count_if(F.col("status").isNotNull() & ~F.col("status").isin(ACCEPTED_STATUSES))
        .alias("unexpected_status_values"),
    )
    keys = raw.select(*KEY_COLUMNS).distinct().agg(
        F.count(F.lit(1)).alias("_distinct_keys"),
        F.count_distinct("station_id").alias("unique_stations"),
        F.count_distinct("tbin_utc").alias("unique_time_bins"),
    )
    return with_row(counters, keys).withColumn(
        "duplicate_rows", (F.col("total_rows") - F.col("_distinct_keys")).cast("long")
    ).select(*SCORECARD_COLUMNS)


def profile_report(spark: SparkSession, path: str, raw: DataFrame) -> DataFrame:
    """The whole profile as (section, item, value) text rows: file facts,
    schema, coverage, status counts, missing values, duplicate keys and
    rule counts."""
    def as_items(df: DataFrame, section: str, item: str | None = None) -> DataFrame:
        cols = [c for c in df.columns if c != item]
        if item is None:
            stacked = df.select(
                F.explode(F.array(*[
                    F.struct(F.lit(c).alias("item"), F.col(c).cast("string").alias("value"))
                    for c in cols
                ])).alias("kv")
            )
        else:
            stacked = df.select(
                F.explode(F.array(*[
                    F.struct(
                        F.concat_ws(".", F.coalesce(F.col(item).cast("string"), F.lit("NULL")), F.lit(c)).alias("item"),
                        F.col(c).cast("string").alias("value"),
                    )
                    for c in cols
                ])).alias("kv")
            )
        return stacked.select(F.lit(section).alias("section"), "kv.item", "kv.value")

    parts = [
        as_items(profile_files(spark, path), "files", "file_path"),
        as_items(profile_schema(spark, raw).drop("position"), "schema", "column_name"),
        as_items(profile_coverage(raw), "coverage"),
        as_items(profile_value_counts(raw), "status_counts", "status"),
        as_items(profile_missing(raw), "missing_values", "column_name"),
        as_items(profile_duplicate_rows(raw), "duplicate_keys"),
        as_items(profile_rule_counts(raw), "rule_counts"),
    ]
    return reduce(DataFrame.unionByName, parts)
