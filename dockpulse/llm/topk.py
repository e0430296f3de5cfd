"""Exact top-k search by inner product over an impact-ordered index.

Vectors hold integers.  A block of them is indexed by dimension and quantised
impact: a posting segment lists the vectors whose component in that dimension
has that magnitude and sign.  Queries take the segments from the highest
impact down and add up scores for all vectors at once.  What a vector's
components below the present impact can still add is bounded by the product of
norms.  A level ends the search once these bounds prove that few vectors can
be among the best; those are scored exactly.  If the proof never comes, all
segments are processed and the remaining candidates scored, however many.

Every block of queries meets every block of vectors once, and a block returns
its best matches only.  Vectors that are null, empty or hold null or
non-finite components take no part, nor do vectors of another length than the
query's.  An id that several rows share counts once, with its best score; of a
repeated query id, each row searches and the best matches are of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.vectors import best_matches, by_id, from_bytes, in_blocks, usable_vectors

BLOCK_ROWS, QUERY_ROWS = 4096, 256
#: Components are quantised to multiples of this.
STEP = 32
#: Candidates per query and wanted match at which exact scoring is cheaper than more segments.
FEW = 4


class ImpactIndex:
    """Posting segments of one block of integer vectors.

    Rows of one id lie together; ``firsts`` has the first row of each."""

    def __init__(self, vectors: np.ndarray, firsts: np.ndarray):
        self.vectors, self.firsts = vectors, firsts
        impact = (np.abs(vectors) // STEP).astype(np.int64)
        rows, dims = np.nonzero(impact)
        signed = impact[rows, dims] * np.sign(vectors[rows, dims]).astype(np.int64)
        order = np.lexsort((rows, dims, signed, -np.abs(signed)))
        rows, dims, signed = rows[order], dims[order], signed[order]
        new = np.flatnonzero((np.diff(dims, prepend=-1) != 0) | (np.diff(signed, prepend=0) != 0))
        self.segments = [
            (int(signed[a]), int(dims[a]), rows[a:b]) for a, b in zip(new, np.append(new[1:], len(rows)))
        ]
        # norms of what is not yet counted once all impacts from a level on are
        self.rest = {}
        for level in {abs(s) for s, _, _ in self.segments} | {0}:
            counted = np.where(impact >= max(level, 1), impact * STEP * np.sign(vectors), 0)
            self.rest[level] = np.sqrt(np.square(vectors - counted).sum(axis=1))

    def search(self, queries: np.ndarray, k: int, barred: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and exact scores that hold each query's ``k`` best.

        ``barred[i, q]`` keeps row i out of query q's matches."""
        scores = np.zeros((len(self.vectors), len(queries)))
        norms = np.sqrt(np.square(queries).sum(axis=1))
        k = min(k, len(self.firsts))
        possible = ~barred
        for i, (signed, dim, rows) in enumerate(self.segments):
            scores[rows] += signed * STEP * queries[:, dim]
            level = abs(signed)
            if i + 1 < len(self.segments) and abs(self.segments[i + 1][0]) == level:
                continue
            slack = self.rest[level][:, None] * norms + 1
            least = np.where(barred, -np.inf, scores - slack)
            if len(self.firsts) < len(least):
                # rows of one id fill one place among the best
                least = np.maximum.reduceat(least, self.firsts, axis=0)
            proven = np.partition(least, len(least) - k, axis=0)[len(least) - k]
            possible = ~barred & (scores + slack >= proven)
            if possible.sum() <= FEW * k * len(queries):
                break
        found = []
        for q, query in enumerate(queries):
            rows = np.flatnonzero(possible[:, q])
            found.append((rows, (self.vectors[rows] @ query).astype(np.int64)))
        return found


def first_k(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` first distinct ids, lowest scores, then ids, first."""
    order = np.lexsort((ids, scores))
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)[:k]]


def search_top_k(corpus: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of
    each query with all vectors but those of its own id.

    Components must be whole numbers below 2^20 in magnitude."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, index, ids = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["ids"] != last:
                    last = row["ids"]
                    ids, vectors, firsts = by_id(*from_bytes(row["ids"], row["matrix"]))
                    index = ImpactIndex(vectors, firsts)
                query_ids, matrix = from_bytes(row["query_ids"], row["query_matrix"])
                found = index.search(matrix, k, ids[:, None] == query_ids)
                out = []
                for query, (rows, scores) in zip(query_ids, found):
                    best = first_k(ids[rows], -scores, k)
                    out.append((np.full(len(best), query), ids[rows][best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    slots = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = in_blocks(usable_vectors(corpus, id_column, vector_column), BLOCK_ROWS)
    rows = rows.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    asked = in_blocks(usable_vectors(queries, id_column, vector_column), QUERY_ROWS).select(
        "dims", F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"), F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")
    )
    pairs = rows.join(asked, ["slot", "dims"]).select("ids", "matrix", "query_ids", "query_matrix")
    found = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    return best_matches(found, k, highest=True)
