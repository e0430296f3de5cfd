"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits.  Every run of three words is hashed, and a bit is set
if it is set in over half of the hashes.  Documents whose fingerprints differ in
at most three bits are linked.

Three differing bits touch at most three of a fingerprint's parts, so linked
fingerprints agree in all the others and meet in a bucket.  Buckets that grow
too large are cut again by more and smaller parts; the smallest parts leave
twelve bits open, hence no bucket over 4,096.  Within a bucket, each
fingerprint's distances to 16 pivots decide which pairs are worth a look: if two
fingerprints differ by three bits, their distances to any pivot differ by
three at most.  What survives is verified bit by bit.

Copies are one fingerprint from the start, and a bucket reports no more links
than tie its members together.  Words are what lies between spaces, tabs and
line ends, with A-Z in lower case.  A text of one or two words is one run; a null
text or one without words has fingerprint zero, and all of these are linked.  A
row with a null id gets a null component.  Repeated rows get the same result
each.  A long text is hashed in slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockpulse.llm.components import connected_components
from dockpulse.llm.shingles import mixed
from dockpulse.llm.stored import stored

WORDS, SEED = 3, 42
MAX_BITS = 3
#: Number of parts that fingerprints are cut into, for all and for large buckets.
PARTS = (5, 8, 16)
LARGE = 4096
PIVOTS = mixed(np.arange(1, 17, dtype=np.uint64))
#: Word runs hashed at once.
SLICE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The fingerprint of one text."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    runs = max(1, len(words) - WORDS + 1)
    starts, stops = starts[:runs].tolist(), stops[-runs:].tolist()
    counts = np.zeros(64, dtype=np.int64)
    for a in range(0, runs, SLICE):
        hashes = [xxh64_intdigest(line[i:j], SEED) for i, j in zip(starts[a : a + SLICE], stops[a : a + SLICE])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > runs, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` with the 64 bits as a signed integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py()) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    key = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"doc_id {key}, fingerprint long")


def shared_parts(parts: int) -> list[int]:
    """Masks over all but ``MAX_BITS`` of so many parts, as signed integers."""
    edges = np.linspace(0, 64, parts + 1).astype(int).tolist()
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    chosen = [sum(kept) for kept in combinations(masks, parts - MAX_BITS)]
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def close_pairs(values: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints: enough links to tie together what is
    linked within each bucket.  Rows are sorted by bucket, then by the distance to
    the first pivot."""
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    group = np.arange(len(values))
    found = []
    left = group[:-1]
    for step in range(1, len(values)):
        left = left[left + step < len(values)]
        right = left + step
        # further on, the first distance differs even more
        near = (buckets[left] == buckets[right]) & (table[right, 0] - table[left, 0] <= MAX_BITS)
        left, right = left[near], right[near]
        if not len(left):
            break
        apart = group[left] != group[right]
        a, b = left[apart], right[apart]
        possible = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= MAX_BITS
        a, b = a[possible], b[possible]
        linked = np.bitwise_count(values[a] ^ values[b]) <= MAX_BITS
        for pair in zip(a[linked].tolist(), b[linked].tolist()):
            i, j = pair
            while group[i] != i:
                i = group[i]
            while group[j] != j:
                j = group[j]
            if i != j:
                group[max(i, j)] = min(i, j)
                found.append(pair)
        while (group[group] != group).any():
            group = group[group]
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def linked_in_buckets(rows: DataFrame) -> DataFrame:
    """Links ``a, b`` between nodes of the same bucket, from rows of
    ``mask, part, node, fingerprint``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def links(table: pa.Table) -> pa.RecordBatch:
            mask, part, values = (table.column(c).to_numpy() for c in ("mask", "part", "fingerprint"))
            new = (np.diff(mask) != 0) | (np.diff(part) != 0)
            a, b = close_pairs(values.view(np.uint64), np.concatenate([[0], np.cumsum(new)]))
            nodes = table.column("node").combine_chunks()
            return pa.RecordBatch.from_arrays([nodes.take(pa.array(a)), nodes.take(pa.array(b))], ["a", "b"])

        for batch in batches:
            held = pa.concat_tables([*([] if held is None else [held]), pa.Table.from_batches([batch])])
            mask, part = held.column("mask").to_numpy(), held.column("part").to_numpy()
            # the last bucket may go on in the next batch
            ended = np.flatnonzero((mask != mask[-1:]) | (part != part[-1:]))
            if len(ended):
                yield links(held.slice(0, ended[-1] + 1))
                held = held.slice(ended[-1] + 1)
        if held is not None and len(held):
            yield links(held)

    key = rows.schema["node"].dataType.simpleString()
    first = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(PIVOTS.view(np.int64)[0]))))
    ordered = rows.repartition("mask", "part").sortWithinPartitions("mask", "part", first)
    return ordered.select("mask", "part", "node", "fingerprint").mapInArrow(run, f"a {key}, b {key}")


def close_fingerprints(nodes: DataFrame) -> DataFrame:
    """Links ``a, b`` between rows of ``node, fingerprint``, all fingerprints
    distinct."""
    links = None
    for parts in PARTS:
        masks = F.array(*[F.lit(m) for m in shared_parts(parts)])
        rows = nodes.withColumn("mask", F.explode(masks)).withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = stored(rows.groupBy("mask", "part").agg(F.count("*").alias("size")).where("size > 1"), "sizes")
        met = rows.join(sizes, ["mask", "part"])
        last = parts == PARTS[-1]
        found = linked_in_buckets(met if last else met.where(f"size <= {LARGE}"))
        links = found if links is None else links.union(found)
        if last or sizes.where(f"size > {LARGE}").isEmpty():
            return links
        nodes = stored(met.where(f"size > {LARGE}").select("node", "fingerprint").distinct(), "crowded")


def simhash_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row, the fingerprint as
    16 hexadecimal digits; ``component_id`` is the smallest id that is reachable
    over links."""
    rows = stored(fingerprints(docs, id_column, text_column), "fingerprints")
    classes = stored(rows.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes")
    components = connected_components(stored(close_fingerprints(classes), "links"))
    named = stored(classes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")), "named")
    return rows.join(named, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
