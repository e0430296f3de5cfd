"""DataFrame-level helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def salted_join(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str, salts: int = 16) -> DataFrame:
    """Join ``rows`` (``left`` or ``left_anti``) to a table with one row per key.

    The repeated table is never broadcast: Spark's estimate leaves the repeats out.

    Adaptive execution does not split a hot key where the other side is itself
    an aggregate on that key.  So each key's rows are dealt over ``salts``
    parts, and the narrow per-key table is repeated for each part.  The deal
    follows the row order, so ``rows`` must come straight from stored files,
    where a repeated task reads the same order.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
    repeated = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    return dealt.join(repeated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (a global aggregate) to every
    row of ``df``.

    The row is read through a scalar subquery, so no join is planned; the
    subquery runs once and its single row is inlined.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*cols).alias("_row")).scalar()
    return df.select("*", packed.alias("_row")).select(
        *[df[c] for c in df.columns], *[F.col(f"_row.{c}").alias(c) for c in cols]
    )


def with_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank``, 1 to n in the given order, without one task that sees all rows.

    The rows are sorted over all partitions and stored; a row's rank is its place
    in its partition after the rows of the partitions before.  Only the partitions'
    sizes, one row each, are summed up in one task and broadcast."""
    # the upper bits of this id number the partition, the lower 33 the row in it
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_size"))
    starts = sizes.select("_part", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.shiftleft("_part", 33)).alias("_start"))
    ranked = placed.join(F.broadcast(starts), "_part")
    return ranked.withColumn("rank", F.col("_place") + F.col("_start") + 1).select("rank", *df.columns)
