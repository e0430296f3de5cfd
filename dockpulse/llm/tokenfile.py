"""A tokenized corpus on storage: documents in id order as compressed ids.

A token file is a folder of Parquet files whose rows are blocks of one or two
million ids: the documents' ids and sizes, and the range-coded ids with their
checksum.  Documents are sorted by ranges of their id, so each task writes and
compresses its own range, and each block can be read, or found damaged, alone.

A null or empty text is a document of the end id alone; a null document id
comes first.  Rows with the same id are stored one after the other, in no
given order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.llm.bytelevel import byte_level_codes
from dockpulse.llm.rangecoder import BLOCK_IDS, decode_ids, encode_ids
from dockpulse.llm.words import text_slices

END_ID = 2
NAMES = ["part", "block", "n_ids", "doc_ids", "sizes", "coded"]


def write_token_file(
    docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode all documents, each followed by the end id, and store them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = byte_level_codes(vocabulary)
        part, block = TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays([h[0] for h in held])
            sizes = np.concatenate([h[1] for h in held])
            ids = np.concatenate([h[2] for h in held])
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([len(ids)], pa.int64()),
                    one(doc_ids), one(pa.array(sizes, pa.int32())), pa.array([encode_ids(ids)], pa.binary()),
                ],
                NAMES,
            )

        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                flat, sizes = codes.encode(texts)
                flat = np.insert(flat, np.cumsum(sizes), end_id)
                held.append((batch.column(0).slice(first, len(texts)), sizes + 1, flat))
                if sum(len(h[2]) for h in held) >= BLOCK_IDS * 3 // 4:
                    yield flush()
                    held.clear()
                    block += 1
        if held:
            yield flush()

    key = docs.schema[id_column].dataType.simpleString()
    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    ordered.mapInArrow(
        run, f"part int, block int, n_ids long, doc_ids array<{key}>, sizes array<int>, coded binary"
    ).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: its block, its place there, and its ids
    as little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(path).select("part", "block", "doc_ids", "sizes", "coded")
    key = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, block, doc_ids, sizes, coded = (c[i] for c in batch.columns)
                ids = decode_ids(coded.as_py()).astype("<u4").tobytes()
                sizes = sizes.values.to_numpy().astype(np.int64)
                stops = np.cumsum(sizes)
                same = lambda value: pa.array([value.as_py()] * len(sizes), pa.int32())
                cut = [ids[4 * a : 4 * b] for a, b in zip((stops - sizes).tolist(), stops.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [same(part), same(block), doc_ids.values, pa.array(stops - sizes), pa.array(sizes), pa.array(cut, pa.binary())],
                    ["part", "block", "doc_id", "start_in_block", "n_tokens", "ids"],
                )

    return blocks.mapInArrow(
        run, f"part int, block int, doc_id {key}, start_in_block long, n_tokens long, ids binary"
    )


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids lie before each block in the whole file."""
    sizes = spark.read.parquet(path).select("part", "block", "n_ids")
    earlier = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    # one row per written part, then each part's blocks by themselves
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("part_start")
    )
    inside = F.coalesce(F.sum("n_ids").over(earlier(Window.partitionBy("part").orderBy("block"))), F.lit(0))
    return sizes.withColumn("inside", inside).join(parts, "part").select(
        "part", "block", (F.col("part_start") + F.col("inside")).alias("block_start")
    )
