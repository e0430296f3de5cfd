"""A Merkle manifest of a dataset: one root for all rows, a proof for each.

Every row is a leaf, the digest of its columns.  The rows of one group (say, a
language) form a tree in id order: every eight neighbours become one node until
one node is left, and the groups' tops form a last tree over it.  Whoever keeps
the root can later tell from a row and its proof whether the row has changed.

A row's place in its tree is written in digits of base eight.  Grouping the
last digit away puts eight children into one struct; four such steps give
blocks of 4,096 leaves, each one row with its whole subtree.  The tops of the
blocks are the leaves of the next, smaller tree.  On the way back each block
learns its path to the root, and from then on its leaves' proofs come from the
nested structs alone.

Null columns have a digest of their own.  A null group comes first, and so does
a null id.  Repeated rows are leaves of their own; rows that share an id are
ordered by their digest.  A text may have any length: only its digest travels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.stored import stored

FAN_OUT, DEPTH = 8, 4
#: Leaves of one block: a row of about 600 KB.
BLOCK = FAN_OUT**DEPTH
NO_PATH = "cast(array() as array<struct<before: string, after: string>>)"


def digest_of_row(*columns: str | Column) -> Column:
    """SHA-256 over the columns, each with its length so that no two rows give
    the same input."""
    values = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    framed = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*framed), 256)


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """The nodes with their ``rank`` in their tree and the tree's ``size``.

    Nodes are sorted in ranges; how many of a tree lie in earlier ranges is read
    off a table with one row per range and tree."""
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stored(ranges.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "ranges")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = ranges.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    return ranges.join(runs, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _nested(nodes: DataFrame) -> DataFrame:
    """Blocks of the trees: ``tree, size, rank, hash, inner``.  ``size`` still
    counts the nodes below."""
    digits = [f"digit_{k}" for k in range(DEPTH)]
    rows = nodes.withColumns({
        digit: F.expr(f"cast(rank div {FAN_OUT**k} % {FAN_OUT} as int)") for k, digit in enumerate(digits)
    }).withColumn("rank", F.expr(f"rank div {BLOCK}")).repartition("tree", "rank")
    for k, digit in enumerate(digits):
        children = F.sort_array(F.collect_list(F.struct(digit, "hash", "inner")))
        rows = rows.groupBy("tree", "size", "rank", *digits[k + 1 :]).agg(children.alias("inner"))
        joined = F.sha2(F.array_join(F.col("inner.hash"), ""), 256)
        rows = rows.withColumn("hash", F.when(F.col("size") > FAN_OUT**k, joined).otherwise(F.col("inner")[0]["hash"]))
    return rows


def _unfolded(blocks: DataFrame) -> DataFrame:
    """The nodes of the blocks, each with its way up added to its block's
    ``path``: what stands before and after it among its siblings."""
    rows = blocks.drop("hash", "rank")
    for k in reversed(range(DEPTH)):
        hashes = F.col("inner.hash")
        beside = F.transform("inner", lambda child, i: F.struct(
            F.array_join(F.slice(hashes, F.lit(1), i), "").alias("before"),
            F.array_join(F.slice(hashes, i + 2, F.lit(FAN_OUT)), "").alias("after"),
            child.alias("child"),
        ))
        step = F.array(F.struct("node.before", "node.after"))
        rows = rows.withColumn("node", F.explode(beside)).withColumns({
            "path": F.when(F.col("size") > FAN_OUT**k, F.concat(step, "path")).otherwise(F.col("path")),
            "inner": F.col("node.child.inner"),
            "hash": F.col("node.child.hash"),
        }).drop("node")
    return rows


def _paths(nodes: DataFrame) -> DataFrame:
    """``tree, rank, path, top`` for the nodes of all trees."""
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "rank", F.expr(NO_PATH).alias("path"), F.col("hash").alias("top"))
    blocks = stored(_nested(nodes.withColumn("inner", F.col("rank"))), "blocks")
    known = _unfolded(blocks.join(_paths(_tops(blocks)), ["tree", "rank"]))
    return stored(known.select("tree", F.col("inner").alias("rank"), "path", "top"), "paths")


def _tops(blocks: DataFrame) -> DataFrame:
    return blocks.select("tree", "rank", F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"), "hash")


def dataset_manifest(
    rows: DataFrame, columns: list[str], claimed: Column | None = None, id_column: str = "doc_id", group_column: str = "lang"
) -> DataFrame:
    """``doc_id, leaf, subroot, root, path, claimed`` for every row.

    ``path`` lists, from the leaf up, the digests before and after the row's own
    node.  ``claimed`` is the digest to be verified, by default the leaf.
    """
    leaf = digest_of_row(*columns)
    leaves = stored(rows.select(
        # null sorts before all groups
        F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("")).alias("tree"),
        F.col(id_column).alias("id"), leaf.alias("hash"), (leaf if claimed is None else claimed).alias("claimed"),
    ), "leaves")
    ranked = _ranked(leaves, ["id", "hash"])
    blocks = stored(_nested(ranked.select("tree", "size", "rank", "hash", F.struct("id", "claimed").alias("inner"))), "blocks")
    above = _paths(_tops(blocks))
    subroots = above.groupBy("tree").agg(F.first("top").alias("hash"))
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash")
    groups = stored(_ranked(groups, ["group"]), "groups")
    last = _paths(groups.drop("group")).select("rank", F.col("path").alias("last"), F.col("top").alias("root"))
    last = groups.join(last, "rank").select(F.col("group").alias("tree"), "last", "root")
    placed = blocks.join(above, ["tree", "rank"]).join(last, "tree").withColumn("path", F.concat("path", "last")).drop("last")
    return _unfolded(placed).select(
        F.col("inner.id").alias("doc_id"), F.col("hash").alias("leaf"), F.col("top").alias("subroot"), "root", "path", F.col("inner.claimed").alias("claimed")
    )


def folded(path: str = "path", start: str = "claimed") -> Column:
    """The root that follows from a digest and its path."""
    return F.aggregate(path, F.col(start), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(path: str = "path") -> Column:
    """A digest of all siblings on a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
