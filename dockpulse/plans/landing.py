"""Idempotent landing of delivered files against a landing manifest, and
the one-time load of the raw table.

Landing rules per object, deliveries applied in (delivered_at,
delivery_id) order: an invalid delivery is rejected; with no state the
object is landed; an equal digest is skipped (even with overwrite); a
different or unrecorded digest is replaced with overwrite, else refused.

The state an object has before a delivery is the digest of the latest
earlier valid delivery that either allowed overwrite or was the object's
first landing, falling back to the manifest.  That makes every action a
window over the object's deliveries -- no sequential driver loop -- and the
result does not depend on how deliveries are batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.sources.deliveries import digest, verdict
from dockpulse.storage import VersionedTable

MANIFEST_COLUMNS = ["object_name", "source_sha256", "row_count", "source", "landed_at"]


def landing_actions(deliveries: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per delivery: action, digest and the object's state digest after it,
    plus the delivery facts needed to land it."""
    state0 = manifest.select(
        "object_name", F.lit(True).alias("_known"), F.col("source_sha256").alias("_sha0")
    )
    d = (
        # the bytes are read here only; what is shuffled is narrow
        deliveries.select(
            "delivery_id", "object_name", "source", "delivered_at", "overwrite", "row_count",
            (verdict() == "valid").alias("_valid"), digest().alias("sha256"),
        )
        .join(state0, "object_name", "left")
        .withColumn("_known", F.coalesce("_known", F.lit(False)))
    )
    order = Window.partitionBy("object_name").orderBy("delivered_at", "delivery_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # The first valid delivery of an object the manifest does not know lands.
    first_valid = F.min(F.when(F.col("_valid"), F.struct("delivered_at", "delivery_id"))).over(
        Window.partitionBy("object_name"))
    d = d.withColumn(
        "_first_landing",
        ~F.col("_known") & F.col("_valid")
        & (F.struct("delivered_at", "delivery_id") == first_valid),
    )
    sets_state = F.col("_valid") & (F.coalesce("overwrite", F.lit(False)) | F.col("_first_landing"))
    d = d.withColumn(
        "_prev_setter",
        F.last(F.when(sets_state, F.struct(F.col("sha256").alias("sha"))), ignorenulls=True).over(before),
    )
    has_state = F.col("_known") | F.col("_prev_setter").isNotNull()
    state_before = F.when(F.col("_prev_setter").isNotNull(), F.col("_prev_setter.sha")).otherwise(F.col("_sha0"))
    d = d.withColumn("_state_before", state_before).withColumn("_has_state", has_state)
    action = (
        F.when(~F.col("_valid"), F.lit("rejected"))
        .when(~F.col("_has_state"), F.lit("landed"))
        .when(F.col("_state_before").isNotNull() & (F.col("_state_before") == F.col("sha256")), F.lit("skipped"))
        .when(F.coalesce("overwrite", F.lit(False)), F.lit("replaced"))
        .otherwise(F.lit("refused"))
    )
    d = d.withColumn("action", action)
    return d.withColumn(
        "state_sha256",
        F.when(F.col("action").isin("landed", "replaced"), F.col("sha256"))
        .otherwise(F.col("_state_before")),
    ).select(
        "delivery_id", "object_name", "action", "sha256", "state_sha256",
        "source", "delivered_at", "row_count",
    )


def idempotent_landing(deliveries: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per delivery: action, digest and state digest after it."""
    return landing_actions(deliveries, manifest).select(
        "delivery_id", "object_name", "action", "sha256", "state_sha256"
    )


def manifest_after(actions: DataFrame, manifest: DataFrame) -> DataFrame:
    """The manifest after all ``actions`` (see :func:`landing_actions`): the last
    landing or replacement of each object, or its earlier entry when no delivery
    changed it."""
    last = actions.filter(F.col("action").isin("landed", "replaced")).groupBy("object_name").agg(
        F.max(F.struct("delivered_at", "delivery_id", "sha256", "row_count", "source")).alias("_l")
    ).select(
        "object_name",
        F.col("_l.sha256").alias("source_sha256"),
        F.col("_l.row_count").alias("row_count"),
        F.col("_l.source").alias("source"),
        F.col("_l.delivered_at").alias("landed_at"),
    )
    untouched = manifest.select(*MANIFEST_COLUMNS).join(last.select("object_name"), "object_name", "left_anti")
    return untouched.unionByName(last)


def land_deliveries(spark: SparkSession, deliveries: DataFrame, manifest: DataFrame,
                    landing_dir: str) -> DataFrame:
    """Apply deliveries: write landed and replaced bytes under
    ``<landing_dir>/data/source=<label>/delivery_id=<id>/``, then write the
    updated manifest to ``<landing_dir>/manifest``.  Data is written before
    the manifest, so an interrupted run leaves the manifest describing
    landed data only; each delivery's folder is overwritten, not appended
    to, so redoing an interrupted run lands nothing twice.

    Returns the per-delivery actions.
    """
    actions = landing_actions(deliveries, manifest).checkpoint()
    landed = actions.filter(F.col("action").isin("landed", "replaced"))
    (
        landed.join(deliveries.select("delivery_id", "content"), "delivery_id")
        .select("object_name", "sha256", "delivered_at", "content", "source", "delivery_id")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "delivery_id").parquet(f"{landing_dir}/data")
    )
    after = manifest_after(actions, manifest).checkpoint()
    after.write.mode("overwrite").parquet(f"{landing_dir}/manifest")
    return actions.select("delivery_id", "object_name", "action", "sha256", "state_sha256")


def load_once(spark: SparkSession, source: DataFrame, table: str, location: str) -> DataFrame:
    """Create ``table`` (stored under ``location``) from ``source`` only if the
    table does not exist; never replace or append.

    Where an earlier load has stored all rows but the catalog does not know the
    table, those rows become the table.  What an interrupted load has left is
    not read.

    Returns one row: action (loaded or skipped), rows in the table after the
    step, and its column count after a load (NULL when skipped).
    """
    if spark.catalog.tableExists(table):
        rows = spark.table(table).count()
        return spark.createDataFrame(
            [("skipped", rows, None)], "action string, table_rows bigint, table_columns bigint"
        )
    rows = VersionedTable(spark, location, None)
    if not rows.versions():
        rows.replace(source)
    spark.catalog.createTable(table, path=f"{location}/v={rows.versions()[-1]}", source="parquet")
    stored = spark.table(table)
    return spark.createDataFrame(
        [("loaded", stored.count(), len(stored.columns))],
        "action string, table_rows bigint, table_columns bigint",
    )
