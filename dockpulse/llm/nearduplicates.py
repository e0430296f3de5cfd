"""Near-duplicate documents by fast similarity sketches.

A document's set of word shingles is thrown into the sketch's bins, round
after round, each with its own hash.  A bin keeps the smallest value of the
first round that reaches it; from round ``BINS`` on, round i fills bin
i - ``BINS`` alone, so no bin stays empty.  Two documents agree in a bin with the
probability of their Jaccard similarity, and the number of agreeing bins is
concentrated around it as if the bins were independent.

Bins are cut into bands of four.  Documents that agree in a whole band meet in
a bucket; two documents of similarity 0.85 miss each other in all bands with
a probability below 1e-6.  Documents with equal sets are one class from the
start.  In each bucket, all classes are compared with the smallest one.  Where
a bucket then still spans several components, its classes are compared across
components wherever they share one of their rarest shingles, which linked
ones must.  Two bounds, which no linked pair exceeds, leave out most of the
pairs that a large group of near copies would have there.  So no link between
components is lost, and copies are never paired with each other.  Every link is
confirmed on the full sets.

A document without words is a component of its own; so is a row with a null
id, whose component is null.  Repeated rows get the same result each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.components import connected_components
from dockpulse.llm.shingles import mixed, shingle_sets
from dockpulse.llm.stored import stored
from dockpulse.llm.words import text_slices

BINS, BAND = 80, 4
#: Shingles before a rare one that are compared to tell whether two sets met before.
EARLIER = 64
#: Documents are linked if they share this percentage of their shingles.
MIN_PERCENT = 85
#: A set's parity map has 64 bits in each of so many words.
PARITY_WORDS = 16

_SEEDS = mixed(np.arange(1, 2 * BINS + 1, dtype=np.uint64) << np.uint64(20))
_SALTS = mixed(np.arange(1, 4 * BINS, 4, dtype=np.uint64) << np.uint64(40))
_VALUE = np.uint64((1 << 48) - 1)
_EMPTY = np.uint64((1 << 64) - 1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The bins' values for a set of hashes that isn't empty."""
    bins = np.full(BINS, _EMPTY)
    for number, seed in enumerate(_SEEDS):
        value = mixed(shingles ^ seed)
        ranked = (value & _VALUE) | np.uint64(number << 48)
        if number < BINS:
            np.minimum.at(bins, ((value >> np.uint64(48)) % np.uint64(BINS)).astype(np.int64), ranked)
        elif bins[number - BINS] == _EMPTY:
            bins[number - BINS] = ranked.min()
        if bins.max() != _EMPTY:
            break
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One hash for each band of the sketch."""
    return mixed(mixed(bins ^ _SALTS).reshape(-1, BAND).sum(axis=1, dtype=np.uint64)).view(np.int64)


def sketched(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, bands``; equal sets have equal
    ``set_a`` and ``set_b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                sizes, a, b, bands = [], [], [], []
                for shingles in shingle_sets(part):
                    sizes.append(len(shingles))
                    a.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                    b.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)))
                    bands.append(band_keys(sketch(shingles)) if len(shingles) else [])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(part)),
                        pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    key = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        run, f"doc_id {key}, n_shingles long, set_a long, set_b long, bands array<long>"
    )


def confirmed(pairs: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, np.zeros(0, np.uint64)
        for batch in batches:
            a, b, text_a, text_b = batch.columns
            linked = []
            for first, part in text_slices(text_a):
                for i, own in enumerate(shingle_sets(part), start=first):
                    if b[i] != last:
                        last, known = b[i], next(shingle_sets(text_b.slice(i, 1)))
                    both = len(np.intersect1d(own, known, assume_unique=True))
                    linked.append(100 * both >= MIN_PERCENT * (len(own) + len(known) - both))
            keep = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], ["a", "b"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    key = docs.schema[id_column].dataType.simpleString()
    return (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(run, f"a {key}, b {key}")
    )


def close_in_size(a: str, b: str) -> str:
    """Sets that differ more in size cannot be similar enough."""
    return f"100 * least({a}, {b}) >= {MIN_PERCENT} * greatest({a}, {b})"


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """For each of 1,024 bits, whether an odd number of shingles falls on it.
    Sets differ in at least as many shingles as their maps in bits."""
    odd = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) % 2
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def possibly_linked(x: str, y: str) -> str:
    """Whether two sets can be linked whose first common shingle has the places
    ``rank``: after it they share no more than what is left of either, and they
    differ in no fewer shingles than their parity maps in bits."""
    both = f"({x}.n + {y}.n)"
    needed = f"ceil({MIN_PERCENT} * {both} / {100 + MIN_PERCENT}.0)"
    apart = " + ".join(f"bit_count({x}.parity[{i}] ^ {y}.parity[{i}])" for i in range(PARITY_WORDS))
    return f"least({x}.n - {x}.rank, {y}.n - {y}.rank) + 1 >= {needed} and {apart} <= {both} - 2 * {needed}"


def sharing_rare_shingles(nodes: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Pairs ``a, b`` of nodes in different components that may be linked.

    With each set ordered by how few of the nodes have a shingle, two sets
    that are similar enough share one of their first ``n - 0.85 n + 1``.  So
    texts that have only a common passage in common never meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(2), 1 << 20):
                sets = list(shingle_sets(part))
                sizes = np.array([len(s) for s in sets])
                owner = pa.array(np.repeat(np.arange(first, first + len(part)), sizes))
                maps: list[np.ndarray | None] = [None] * len(owner)
                for at, shingles in zip((np.cumsum(sizes) - sizes).tolist(), sets):
                    maps[at] = parity_map(shingles)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(owner), batch.column(1).take(owner), pa.array(np.repeat(sizes, sizes)),
                        pa.array(np.concatenate(sets).view(np.int64)), pa.array(maps, pa.list_(pa.int64())),
                    ],
                    ["node", "component", "n", "shingle", "parity"],
                )

    key = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("node"), F.col(text_column).alias("text"))
    rows = nodes.join(texts, "node").select("node", "component", "text").mapInArrow(
        run, f"node {key}, component {key}, n long, shingle long, parity array<long>"
    )
    rows = stored(rows, "shingles")
    maps = rows.where("parity is not null").select("node", "parity").dropDuplicates(["node"])
    spread = rows.groupBy("shingle").agg(F.count("*").alias("nodes"), F.min("component").alias("low"), F.max("component").alias("high"))
    order = Window.partitionBy("node").orderBy("nodes", "shingle")
    first = (
        rows.drop("parity").join(stored(spread, "spread"), "shingle")
        .withColumn("rank", F.row_number().over(order))
        .withColumn("earlier", F.collect_list("shingle").over(order.rowsBetween(-EARLIER, -1)))
        .where(f"rank <= n - ceil(n * {MIN_PERCENT} / 100.0) + 1 and low <> high")
        .select("shingle", "node", "component", "n", "rank", "earlier")
    )
    first = stored(first.join(maps, "node"), "rare-shingles")
    x, y = first.alias("x"), first.alias("y")
    # two sets meet at the first shingle that they share, not at each
    once = "x.component < y.component and not arrays_overlap(x.earlier, y.earlier)"
    met = x.join(y, F.expr(f"x.shingle = y.shingle and {close_in_size('x.n', 'y.n')} and {possibly_linked('x', 'y')} and {once}"))
    return met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest id that is reachable over links, and a
    document is kept if that is its own.
    """
    rows = stored(sketched(docs, id_column, text_column), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    classes = rows.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("node"))
    classes = stored(classes, "classes")
    members = (
        rows.join(classes.select("node"), F.col("doc_id") == F.col("node"), "left_semi")
        .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), F.posexplode("bands").alias("band", "key"))
    )
    hubs = members.groupBy("band", "key").agg(F.min(F.struct("node", "n")).alias("hub"), F.count("*").alias("size")).where("size > 1")
    hubs = stored(hubs.select("band", "key", F.col("hub.node").alias("hub"), F.col("hub.n").alias("hub_n")), "hubs")
    met = stored(members.join(hubs, ["band", "key"]), "buckets")
    pairs = met.where(f"node <> hub and {close_in_size('n', 'hub_n')}").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = stored(confirmed(pairs, docs, id_column, text_column), "links")
    components = connected_components(links)

    # what the comparison with one class per bucket has left apart
    placed = met.join(components, "node", "left").select(
        "band", "key", "node", F.coalesce("component", "node").alias("component")
    )
    open_ = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    unsettled = placed.join(open_.select("band", "key"), ["band", "key"]).select("node", "component").distinct()
    rest = sharing_rare_shingles(stored(unsettled, "unsettled"), docs, id_column, text_column)
    rest = rest.join(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"], "left_anti")
    found = stored(confirmed(rest, docs, id_column, text_column), "links")
    if not found.isEmpty():
        components = connected_components(links.union(found))

    named = classes.join(components, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, same, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )
