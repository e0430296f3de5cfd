"""Vectors in blocks, and the best matches of many queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, vector, dims`` of the rows whose vector has finite components
    only; an id or a vector that is null or empty drops the row."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return df.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.size(vector_column).alias("dims"),
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def in_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """``dims, ids, matrix`` with up to ``rows`` vectors of one length each,
    as bytes of 64-bit integers and floats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors, dims = batch.columns
            lengths = dims.to_numpy()
            for size in np.unique(lengths).tolist():
                own = pa.array(lengths == size)
                chosen, matrix = ids.filter(own).to_numpy(), as_matrix(vectors.filter(own))
                for at in range(0, len(chosen), rows):
                    yield pa.RecordBatch.from_pydict(
                        {"dims": pa.array([size], pa.int32()), "ids": [chosen[at : at + rows].tobytes()], "matrix": [matrix[at : at + rows].tobytes()]}
                    )

    return vectors.select("vec_id", "vector", "dims").mapInArrow(run, "dims int, ids binary, matrix binary")


def from_bytes(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(matrix, np.float64).reshape(len(ids), -1)


def by_id(ids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors in the order of their ids, and the first row of each id."""
    order = np.argsort(ids, kind="stable")
    return ids[order], matrix[order], np.unique(ids[order], return_index=True)[1]


def best_matches(found: DataFrame, k: int, highest: bool) -> DataFrame:
    """The ``k`` of ``query_id, vec_id, score`` with the highest or lowest
    scores per query, ties to the smaller id; an id found several times counts
    once, with its best score."""
    best, order = (F.max, F.desc) if highest else (F.min, F.asc)
    once = found.groupBy("query_id", "vec_id").agg(best("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
