"""Delivered source files: fingerprints and contract verdicts.

A delivery row carries the file's bytes and footer facts (column names,
row count).  Both jobs are projections, evaluated in parallel across
deliveries; a file's bytes are hashed where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.schema import RAW_COLUMNS
from dockpulse.sources.snapshots import SourceContractError


def digest() -> Column:
    """SHA-256 of a delivery's bytes, lower-case hex."""
    return F.sha2(F.col("content"), 256)


def missing_names(required: list[str] = RAW_COLUMNS) -> Column:
    """Required columns that a delivery lacks, sorted."""
    names = F.coalesce(F.col("column_names"), F.array().cast("array<string>"))
    return F.array_sort(F.array_except(F.array(*[F.lit(c) for c in sorted(required)]), names))


def verdict(required: list[str] = RAW_COLUMNS) -> Column:
    """The first rule that a delivery breaks, else valid."""
    return (
        F.when(F.col("content").isNull(), F.lit("missing_file"))
        .when(F.size(missing_names(required)) > 0, F.lit("missing_columns"))
        .when(F.col("row_count") == 0, F.lit("no_rows"))
        .otherwise(F.lit("valid"))
    )


def file_fingerprint(deliveries: DataFrame) -> DataFrame:
    """SHA-256 of each delivery's bytes (lower-case hex) and its size."""
    return deliveries.select(
        "delivery_id", "object_name",
        digest().alias("sha256"),
        F.octet_length("content").cast("long").alias("size_bytes"),
    )


def source_contract(deliveries: DataFrame, required: list[str] = RAW_COLUMNS) -> DataFrame:
    """First failing rule per delivery: missing_file, missing_columns,
    no_rows, else valid; with the missing names (sorted) and counts."""
    return deliveries.select(
        "delivery_id", "object_name", verdict(required).alias("verdict"), missing_names(required).alias("_missing"),
        F.size("column_names").alias("_size"), "row_count", "content",
    ).select(
        "delivery_id", "object_name", "verdict",
        F.when(F.col("content").isNull(), F.lit(None).cast("array<string>"))
        .when(F.col("verdict") == "missing_columns", F.col("_missing"))
        .otherwise(F.array().cast("array<string>")).alias("missing_columns"),
        F.when(F.col("content").isNull(), F.lit(None)).otherwise(F.col("_size")).cast("long")
        .alias("column_count"),
        "row_count",
    )


class InvalidSource(SourceContractError):
    """A single-source run met a delivery that is not valid."""


def require_valid(verdicts: DataFrame) -> None:
    """Raise on any verdict other than valid (for a single-source run).

    The message names the first twenty of them and their number.
    """
    failing = verdicts.filter(F.col("verdict") != "valid").select("object_name", "verdict", "missing_columns")
    bad = failing.limit(20).collect()
    if bad:
        raise InvalidSource(f"{failing.count()} invalid deliveries: " + "; ".join(
            f"{r['object_name']}: {r['verdict']}"
            + (f" ({', '.join(r['missing_columns'])})" if r["missing_columns"] else "")
            for r in bad
        ))


def file_deliveries(spark: SparkSession, path_glob: str, source: str) -> DataFrame:
    """Delivery rows for Parquet files on storage, read with the binary file
    source: one row per file with its bytes, footer column names and row
    count.  Footer facts come from Spark's Parquet reader (metadata only)."""
    files = spark.read.format("binaryFile").load(path_glob)
    parquet = spark.read.parquet(path_glob)
    counts = parquet.select(F.col("_metadata.file_path").alias("path")).groupBy("path") \
        .agg(F.count(F.lit(1)).alias("row_count"))
    names = F.array(*[F.lit(c) for c in parquet.columns])
    return (
        files.join(counts, "path", "left")
        .select(
            F.xxhash64("path").alias("delivery_id"),
            F.col("path").alias("object_name"),
            F.lit(source).alias("source"),
            F.col("modificationTime").alias("delivered_at"),
            F.lit(False).alias("overwrite"),
            names.alias("column_names"),
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            "content",
        )
    )
