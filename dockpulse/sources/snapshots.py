"""Reading snapshot Parquet sources by a name-checked schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.schema import RAW_COLUMNS


class SourceContractError(ValueError):
    """A source breaks the snapshot contract (missing path, columns or rows)."""


def missing_columns(columns: list[str], required: list[str] = RAW_COLUMNS) -> list[str]:
    """Required names absent from ``columns``; names are case-sensitive."""
    present = set(columns)
    return sorted(c for c in required if c not in present)


def select_raw(df: DataFrame) -> DataFrame:
    """Keep the fourteen source columns in source order, dropping extras.

    Raises when any required column is absent, naming all of them sorted.
    """
    missing = missing_columns(df.columns)
    if missing:
        raise SourceContractError(f"missing required columns: {', '.join(missing)}")
    return df.select(*[df[c] for c in RAW_COLUMNS])


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot source without touching its values.

    Types are taken as stored; nanosecond instants stay integers.  Parquet
    nanosecond timestamps, if a writer produced them, are read as integers.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return select_raw(spark.read.parquet(path))


def read_raw_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate the raw snapshot source.

    Fails listing the missing required columns, sorted, then fails when the
    source has no rows.  The emptiness probe reads a single row, not the
    whole source.
    """
    df = read_snapshots(spark, path)
    if df.isEmpty():
        raise SourceContractError(f"source has no rows: {path}")
    return df


def validate_source(spark: SparkSession, path: str) -> dict:
    """Validate a snapshot source and report its path, rows and columns
    (extra columns included).  Raises on a missing path, missing columns or
    no rows; the row count reads Parquet footers, no column data."""
    df = spark.read.parquet(path)
    select_raw(df)
    rows = df.count()
    if rows == 0:
        raise SourceContractError(f"source has no rows: {path}")
    return {"path": path, "rows": rows, "columns": len(df.columns)}
