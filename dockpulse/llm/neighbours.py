"""Approximate nearest neighbours along shifted space-filling curves.

Each curve projects the vectors to a few dimensions of its own, shifts them,
and orders them by their place on a Hilbert curve.  Vectors that are near each
other are likely to be near in some of the orders.  Spark sorts all orders by
ranges and cuts them into blocks; a query is compared with the blocks around
its own, in every order, and the nearest of all that were found are ranked by
their true distance.

How many blocks a query meets per curve is measured: the nearest of up to
``SAMPLE`` queries are looked for among all vectors, and the window is as wide as
it takes to meet ``RECALL`` of them on some curve.  It stays the same few blocks
where vectors form clusters, however many there are, and becomes wide where they
have no structure that a curve could follow.  Equal vectors stand once for each
match they could give, so a vector that many rows share does not fill the windows.

Vectors that are null, empty, zero, or hold null or non-finite components take
no part.  An id that several rows share counts once, with its nearest vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.stored import stored
from dockpulse.llm.topk import first_k
from dockpulse.llm.vectors import as_matrix, best_matches, by_id, from_bytes, in_blocks, usable_vectors

CURVES = 8
#: Queries per vector length that the window is fitted on, and the share of their
#: nearest vectors that it must hold.
SAMPLE, RECALL = 200, 0.96
#: Dimensions of a projection and bits of each; their product is the key's length.
#: The bits tell near copies apart, so that each curve has an order of its own for them.
DIMENSIONS, BITS = 8, 32
BLOCK_ROWS = 1024
#: Blocks whose queries are compared with another block at once.
QUERY_BLOCKS = 16


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of whole coordinates below 2^bits on the Hilbert curve,
    as bytes that sort like it."""
    axes = list(cells.astype(np.int64).T)
    for level in reversed(range(1, bits)):
        side, below = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            # a cell in the upper half mirrors the curve, one in the lower half turns it
            upper = (axis & side) != 0
            turn = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(upper, below, turn)
            if i:
                axes[i] = axis ^ turn
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for level in range(1, bits):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    places = [((axis ^ flip) >> level & 1).astype(np.uint8) for level in reversed(range(bits)) for axis in axes]
    keys = np.packbits(np.stack(places, axis=1), axis=1)
    return keys.view(f"S{keys.shape[1]}").ravel()


def curve_cells(vectors: np.ndarray, curve: int, scale: float) -> np.ndarray:
    """Shifted projections of the vectors as whole coordinates."""
    rng = np.random.default_rng([curve, vectors.shape[1]])
    axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], vectors.shape[1])))[0][:, :DIMENSIONS]
    shift = rng.uniform(0, 0.5, size=axes.shape[1])
    # three deviations to either side of the mean cover the cells
    placed = (vectors @ axes / scale + 3 + shift) / 6.5
    return np.clip(placed * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def on_curves(vectors: DataFrame) -> DataFrame:
    """Every vector once per curve, with its key there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists, dims, scales, is_query = batch.columns
            lengths = dims.to_numpy()
            for size in np.unique(lengths).tolist():
                own = pa.array(lengths == size)
                matrix, scale = as_matrix(lists.filter(own)), scales.filter(own)[0].as_py()
                rows = [v.tobytes() for v in matrix]
                for curve in range(CURVES):
                    keys = hilbert_keys(curve_cells(matrix, curve, scale), BITS)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), size * CURVES + curve)), pa.array(keys, pa.binary()), ids.filter(own), pa.array(rows, pa.binary()), is_query.filter(own)],
                        ["curve", "key", "vec_id", "vector", "is_query"],
                    )

    return vectors.select("vec_id", "vector", "dims", "scale", "is_query").mapInArrow(
        run, "curve long, key binary, vec_id long, vector binary, is_query boolean"
    )


def curve_blocks(points: DataFrame) -> DataFrame:
    """Neighbouring points of each curve in blocks, queries apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            curves, ids = batch.column("curve").to_numpy(), batch.column("vec_id").to_numpy()
            vectors, asked = batch.column("vector"), batch.column("is_query").to_numpy(zero_copy_only=False)
            for curve in np.unique(curves).tolist():
                own = np.flatnonzero(curves == curve)
                for rows in np.array_split(own, -(-len(own) // BLOCK_ROWS)):
                    row: dict[str, list] = {"curve": [curve], "part": [part], "number": [number]}
                    for kind, chosen in (("", rows[~asked[rows]]), ("query_", rows[asked[rows]])):
                        row[f"{kind}ids"] = [ids[chosen].tobytes()]
                        row[f"{kind}matrix"] = [b"".join(vectors.take(pa.array(chosen)).to_pylist())]
                    number += 1
                    yield pa.RecordBatch.from_pydict(row)

    ordered = points.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
    return ordered.mapInArrow(
        run, "curve long, part long, number long, ids binary, matrix binary, query_ids binary, query_matrix binary"
    )


def measured(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each block (``ids, matrix``) to each query that
    it meets (``asked``, a list of blocks of queries)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, matrix, firsts = by_id(*from_bytes(row["ids"], row["matrix"]))
                query_ids, asked = from_bytes(*(b"".join(a[c] for a in row["asked"]) for c in ("ids", "matrix")))
                rough = np.square(asked).sum(axis=1)[:, None] + np.square(matrix).sum(axis=1) - 2 * asked @ matrix.T
                out = []
                for query, vector, near in zip(query_ids, asked, rough):
                    near[ids == query] = np.inf
                    # rounding may swap near ties, so what is about as near is measured, too
                    nearest = np.minimum.reduceat(near, firsts)
                    last = np.partition(nearest, min(k, len(nearest)) - 1)[min(k, len(nearest)) - 1]
                    rows = np.flatnonzero((near <= last * (1 + 1e-9) + 1e-9) & (ids != query))
                    distance = np.sqrt(np.square(matrix[rows] - vector).sum(axis=1))
                    best = first_k(ids[rows], distance, k)
                    out.append((np.full(len(best), query), ids[rows][best], distance[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    return pairs.select("ids", "matrix", "asked").mapInArrow(run, "query_id long, vec_id long, score double")


def fitted_reach(placed: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``dims, reach``: how many blocks to either side a query must look to meet
    ``RECALL`` of its nearest vectors, by a sample of the queries."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for kind, column in (("matches", "ids"), ("sample", "query_ids")):
                    held = np.intersect1d(np.frombuffer(row[column], np.int64), np.array(row[kind], np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(held), row[c])) for c in ("curve", "place")] + [pa.array(held), pa.array([kind == "sample"] * len(held), pa.bool_())],
                        ["curve", "place", "id", "is_query"],
                    )

    order = Window.partitionBy("dims").orderBy(F.xxhash64("vec_id"), "vec_id", "vector")
    sample = asked.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= SAMPLE)
    blocks = in_blocks(sample, SAMPLE).select("dims", F.array(F.struct("ids", "matrix")).alias("asked"))
    # every curve holds all vectors, so one is enough to find the nearest
    met = placed.where((F.col("curve") % CURVES == 0) & (F.length("ids") > 0)).join(blocks, "dims")
    nearest = best_matches(measured(met, k), k, highest=False).select("query_id", "vec_id")
    nearest = stored(nearest.join(sample.select(F.col("vec_id").alias("query_id"), "dims").distinct(), "query_id"), "sample-matches")
    wanted = nearest.groupBy("dims").agg(F.collect_set("vec_id").alias("matches"), F.collect_set("query_id").alias("sample"))
    seen = placed.join(wanted, "dims").select("curve", "place", "ids", "query_ids", "matches", "sample")
    places = seen.mapInArrow(find, "curve long, place long, id long, is_query boolean")
    steps = (
        nearest.join(places.where("is_query").select("curve", F.col("place").alias("from"), F.col("id").alias("query_id")), "query_id")
        .join(places.where("not is_query").select("curve", F.col("place").alias("to"), F.col("id").alias("vec_id")), ["curve", "vec_id"])
        .where(F.floor(F.col("curve") / CURVES) == F.col("dims"))
        .groupBy("dims", "query_id", "vec_id").agg(F.min(F.abs(F.col("from") - F.col("to"))).alias("steps"))
    )
    return steps.groupBy("dims").agg(F.ceil(F.percentile("steps", F.lit(RECALL))).alias("reach"))


def nearest_neighbours(corpus: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query, the ``k`` nearest
    vectors found, by Euclidean distance, without those of its own id."""
    nonzero = F.exists("vector", lambda x: x != 0)
    own = usable_vectors(corpus, id_column, vector_column).where(nonzero)
    asked = usable_vectors(queries, id_column, vector_column).where(nonzero).distinct()
    # one more than k, as one may be the query itself
    copies = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = own.withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy").distinct()
    spread = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) / F.col("dims")
    scales = own.groupBy("dims").agg(F.sqrt(F.avg(spread)).alias("scale"))
    points = few.withColumn("is_query", F.lit(False)).union(asked.withColumn("is_query", F.lit(True))).join(scales, "dims")
    blocks = stored(curve_blocks(on_curves(points)), "curve-blocks")

    order = Window.partitionBy("curve").orderBy("part", "number")
    places = blocks.select("curve", "part", "number", F.row_number().over(order).cast("long").alias("place"))
    placed = blocks.join(places, ["curve", "part", "number"]).withColumn("dims", F.floor(F.col("curve") / CURVES).cast("int"))
    reach = fitted_reach(placed, asked, k)
    # a window never needs more blocks than its curve has
    reach = reach.join(placed.groupBy("dims").agg(F.max("place").alias("last")), "dims")
    around = placed.where("length(query_ids) > 0").join(reach, "dims").select(
        "curve",
        F.floor(F.col("place") / QUERY_BLOCKS).alias("chunk"),
        F.struct(F.col("query_ids").alias("ids"), F.col("query_matrix").alias("matrix")).alias("asked"),
        F.explode(F.sequence(F.greatest(F.lit(1), F.col("place") - F.col("reach")), F.least("last", F.col("place") + F.col("reach")))).alias("place"),
    )
    # a block meets the queries around it together, so it is sent once and not once for each of their blocks
    around = around.groupBy("curve", "place", "chunk").agg(F.collect_list("asked").alias("asked"))
    pairs = placed.where("length(ids) > 0").select("curve", "place", "ids", "matrix").join(around, ["curve", "place"])
    return best_matches(measured(pairs, k), k, highest=False)
