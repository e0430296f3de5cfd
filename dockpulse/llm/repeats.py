"""Removing passages that repeat across documents.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id.  Finding such strings needs the suffixes of all
texts in order, but not all of them at once:

1. In every run of ``LENGTH`` bytes, the ``ANCHOR`` bytes with the smallest
   hash are an anchor.  Equal runs have equal anchors, so a repeated run is
   found from the suffixes that start at its anchor.
2. Anchors are dealt by their hash.  Those that occur in one document only are
   left out; the others are looked up in their texts and come back with
   the bytes around them.
3. The suffixes of one deal are sorted, and the common prefixes of neighbours
   are measured: an enhanced suffix array.  A scan with a stack closes its
   common-prefix intervals from the innermost outwards.  An interval is split
   by what precedes its suffixes until ``LENGTH`` bytes are equal; each part is
   a repeated string with all its occurrences, and all but those of the
   smallest document are marked.

Before an anchor is sent anywhere, a task compares it with those it has seen:
where all the bytes around it are equal, only the smallest document's copy
travels, and the others are marked at once.  So a passage in a third of all
documents reaches a deal as one row per task.

Null and empty texts have nothing to remove.  Strings never cross documents.
Rows with the same id count as one document with several texts; a null id
is compared with nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.shingles import _BASE, _INVERSE, _powers, mixed
from dockpulse.llm.stored import release_shuffles, stored
from dockpulse.llm.words import text_slices

LENGTH, ANCHOR = 50, 16
#: Bytes before an anchor that a string of ``LENGTH`` bytes around it may need.
LEFT = LENGTH - ANCHOR
WIDTH = LEFT + LENGTH
#: Bytes of text behind each deal of anchors and each block of documents.
DEAL_BYTES = 8 << 20
#: Anchors that a task compares with each other before it sends them.
HELD_ANCHORS = 1 << 20

_BYTES = mixed(np.arange(3, 259, dtype=np.uint64) << np.uint64(33))


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The smallest (or largest) of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    return choose(values[: len(values) - width + reach], values[width - reach :]) if reach < width else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where anchors start in a text, and their hashes."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * _powers(_INVERSE, len(data) - ANCHOR + 1))
    reach = LENGTH - ANCHOR + 1
    least = _sliding(hashes, reach, np.minimum)
    ends = np.zeros(reach - 1, dtype=np.uint64)
    # an anchor equals the least hash of some run, the largest of those around it
    at = np.flatnonzero(hashes == _sliding(np.concatenate([ends, least, ends]), reach, np.maximum))
    return at, hashes[at]


#: What travels between tasks: the types of the packed columns.
ANCHORS = ("u4", "i8", "i4")
PLACES = ("i8", "i4")
SUFFIXES = ("i8", "u4", "i4", "i4", "i4", f"V{WIDTH}")
SPANS = ("i8", "u4", "i4", "i4")


def packed(key: np.ndarray, columns: list[np.ndarray], types: tuple[str, ...], name: str, done: bool = False) -> pa.RecordBatch:
    """One row per distinct key with the columns' values, compressed."""
    order = np.argsort(key, kind="stable")
    key, columns = key[order], [c[order].astype(t) if t[0] != "V" else c[order] for c, t in zip(columns, types)]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    stops = np.append(starts[1:], len(key))[: len(starts)]
    blobs = [pa.compress(b"".join([c[a:b].tobytes() for c in columns]), "zstd", asbytes=True) for a, b in zip(starts, stops)]
    return pa.RecordBatch.from_arrays(
        [pa.array(key[starts], pa.int32()), pa.array([done] * len(starts), pa.bool_()), pa.array(stops - starts, pa.int32()), pa.array(blobs, pa.binary())],
        [name, "done", "n", "packed"],
    )


def packed_schema(name: str) -> str:
    return f"{name} int, done boolean, n int, packed binary"


def unpacked(table: pa.Table, types: tuple[str, ...], done: bool = False) -> list[np.ndarray]:
    """The columns of all rows that are ``done`` or not."""
    columns: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in types]
    sizes = [np.dtype(t).itemsize for t in types]
    for is_done, n, blob in zip(*(table.column(c).to_pylist() for c in ("done", "n", "packed"))):
        if is_done == done:
            data, at = pa.decompress(blob, n * sum(sizes), "zstd", asbytes=True), 0
            for column, kind, size in zip(columns, types, sizes):
                column.append(np.frombuffer(data, kind, n, at))
                at += n * size
    return [np.concatenate(c) for c in columns]


def _groups(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows by key and document, the start of each row's key among them,
    and whether the key occurs in several documents."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    several = docs[starts] != docs[starts + sizes - 1]
    return order, np.repeat(starts, sizes), np.repeat(several, sizes)


def dealt_anchors(docs: DataFrame, deals: int) -> DataFrame:
    """Anchors of all texts by deal: hashes, documents and places.

    An anchor that several of a task's documents share is known to repeat: one
    occurrence goes to the anchor's deal, and all are done."""

    def send(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        hashes, ids, positions = map(np.concatenate, zip(*held))
        if not len(hashes):
            return
        order, first, several = _groups(hashes, ids)
        hashes, ids, positions = hashes[order], ids[order], positions[order]
        sent = ~several | (first == np.arange(len(first)))
        deal = ((hashes >> np.uint64(32)) % np.uint64(deals)).astype(np.int32)
        # the deal holds the upper bits, so the lower half tells its anchors apart
        yield packed(deal[sent], [hashes[sent] & np.uint64(0xFFFFFFFF), ids[sent], positions[sent]], ANCHORS, "deal")
        yield packed(ids[several] % deals, [ids[several], positions[several]], PLACES, "deal", done=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                at, hashes = anchors(np.frombuffer(text.as_buffer(), np.uint8))
                held.append((hashes, np.full(len(at), doc_id, np.int64), at.astype(np.int32)))
                if len(held) % 256 == 0 and sum(len(h[0]) for h in held) >= HELD_ANCHORS:
                    yield from send(held)
                    held = []
        if held:
            yield from send(held)

    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(
        run, packed_schema("deal")
    )


def repeated_anchors(dealt: DataFrame, blocks: int) -> DataFrame:
    """Documents and places of the anchors that several documents have."""

    def run(table: pa.Table) -> pa.Table:
        hashes, ids, places = unpacked(table, ANCHORS)
        if len(hashes):
            order, _, several = _groups(hashes, ids)
            ids, places = ids[order][several], places[order][several]
        known_ids, known_places = unpacked(table, PLACES, done=True)
        ids, places = np.concatenate([ids, known_ids]), np.concatenate([places, known_places])
        return pa.Table.from_batches([packed(ids % blocks, [ids, places], PLACES, "block")])

    return dealt.groupBy("deal").applyInArrow(run, packed_schema("block"))


def suffixes_in_context(docs: DataFrame, found: DataFrame, deals: int) -> DataFrame:
    """The bytes around each repeated anchor, dealt by the anchor: document,
    checksum of its text, bounds in the text, how many bytes lie before the
    anchor, and the bytes.

    Where a smaller document of the same block has the same bytes around an
    anchor, all of them are a span to remove, and done."""

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        wanted, places = unpacked(found, PLACES)
        order = np.lexsort((places, wanted))
        wanted, places = wanted[order], places[order]
        parts: list[tuple[np.ndarray, ...]] = []
        span = np.arange(-LEFT, LENGTH)
        for doc_id, text in zip(texts.column("doc_id").to_pylist(), texts.column("text").to_pylist()):
            if doc_id is None or text is None:
                continue
            a, b = np.searchsorted(wanted, [doc_id, doc_id + 1])
            data = text.encode("utf-8")
            at = np.unique(places[a:b]).astype(np.int64)
            at = at[at + ANCHOR <= len(data)]
            if not len(at):
                continue
            padded = np.frombuffer(bytes(LEFT) + data + bytes(LENGTH), np.uint8)
            parts.append((
                np.full(len(at), doc_id), np.full(len(at), zlib.crc32(data)), np.maximum(at - LEFT, 0),
                np.minimum(at + LENGTH, len(data)), np.minimum(at, LEFT), padded[at[:, None] + span + LEFT],
            ))
        if not parts:
            return pa.Table.from_batches([packed(np.zeros(0, np.int64), [], (), "deal")])
        ids, tags, starts, ends, lefts, around = map(np.concatenate, zip(*parts))
        # bytes beyond a text are zeros; its bounds tell them from zeros in texts
        sums = mixed((around.astype(np.uint64) * _powers(_BASE, WIDTH)).sum(axis=1, dtype=np.uint64) + (ends - starts).astype(np.uint64) * np.uint64(_INVERSE) + lefts.astype(np.uint64))
        order, first, several = _groups(sums, ids)
        leader = np.empty(len(ids), dtype=np.int64)
        leader[order] = order[first]
        same = (ids > ids[leader]) & (around == around[leader]).all(axis=1) & (lefts == lefts[leader]) & (ends - starts == (ends - starts)[leader])
        anchor = (around[:, LEFT : LEFT + ANCHOR].astype(np.uint64) * _powers(_BASE, ANCHOR)).sum(axis=1, dtype=np.uint64)
        deal = (mixed(anchor) % np.uint64(deals)).astype(np.int32)
        columns = [ids, tags, starts, ends, lefts, around.view(f"V{WIDTH}").ravel()]
        repeat = same & (ends - starts >= LENGTH)
        return pa.Table.from_batches([
            packed(deal[~same], [c[~same] for c in columns], SUFFIXES, "deal"),
            packed(ids[repeat] % deals, [c[repeat] for c in columns[:4]], SPANS, "deal", done=True),
        ])

    return docs.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(run, packed_schema("deal"))


def common_prefixes(rows: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the one before it."""
    differ = rows[1:] != rows[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(shared, np.minimum(limits[1:], limits[:-1]))


def prefix_intervals(shared: list[int], least: int = 1) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals of at least ``least`` bytes, innermost first.

    ``shared[i]`` belongs to rows i and i + 1.  Yields the number of common
    bytes and the first and last row."""
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*shared, 0]):
        first = i
        while stack and stack[-1][0] > depth:
            found, first = stack.pop()
            yield found, first, i
        if depth >= least and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def repeat_groups(around: np.ndarray, lefts: np.ndarray, rights: np.ndarray) -> Iterator[tuple[list[int], int, int]]:
    """Strings of at least ``LENGTH`` bytes with all their occurrences.

    Row i of ``around`` has ``LEFT`` bytes before an anchor and ``LENGTH`` from
    it on, of which ``lefts[i]`` and ``rights[i]`` are text.  Yields rows and
    how far their common string reaches before and after the anchor's start."""
    after = np.ascontiguousarray(around[:, LEFT:])
    before = np.ascontiguousarray(around[:, LEFT - 1 :: -1])
    order = np.argsort(after.view(f"S{LENGTH}").ravel(), kind="stable")
    shared = common_prefixes(after[order], rights[order]).tolist()
    preceded = common_prefixes(before[order], lefts[order]).tolist()
    rows = order.tolist()
    for depth, first, last in prefix_intervals(shared, ANCHOR):
        members = rows[first : last + 1]
        alike = min(preceded[first:last])
        if last - first == 1 or alike == LEFT:
            if alike + depth >= LENGTH:
                yield members, alike, depth
            continue
        if depth == LENGTH:
            yield members, 0, depth
        # what precedes the suffixes differs: the same scan over that
        own = np.array(members)
        own = own[np.argsort(before[own].view(f"S{LEFT}").ravel(), kind="stable")]
        backwards = common_prefixes(before[own], lefts[own]).tolist()
        own = own.tolist()
        for reach, a, b in prefix_intervals(backwards, max(1, LENGTH - depth)):
            yield own[a : b + 1], reach, depth


def repeated_spans(suffixes: DataFrame, blocks: int) -> DataFrame:
    """Bytes to remove: document, checksum of its text, and bounds of spans,
    which may overlap."""

    def run(table: pa.Table) -> pa.Table:
        spans = unpacked(table, SPANS, done=True)
        ids, tags, starts, ends, lefts, around = unpacked(table, SUFFIXES)
        if len(ids):
            around = around.view(np.uint8).reshape(-1, WIDTH)
            at = starts + lefts
            owner = ids.tolist()
            # all strings around an anchor overlap there, so their union is one span
            before, after = [0] * len(ids), [0] * len(ids)
            for members, left, right in repeat_groups(around, lefts, ends - at):
                smallest = min([owner[m] for m in members])
                for m in members:
                    if owner[m] != smallest:
                        if left > before[m]:
                            before[m] = left
                        if right > after[m]:
                            after[m] = right
            before, after = np.array(before, np.int32), np.array(after, np.int32)
            marked = after > 0
            found = ids, tags, at - before, at + after
            spans = [np.concatenate([a, b[marked]]) for a, b in zip(spans, found)]
        return pa.Table.from_batches([packed(spans[0] % blocks, spans, SPANS, "block")])

    return suffixes.groupBy("deal").applyInArrow(run, packed_schema("block"))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching spans as one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The texts' remaining bytes as ``doc_id, n_bytes, removed, kept,
    text_crc32``."""

    def run(texts: pa.Table, spans: pa.Table) -> pa.Table:
        ids, tags, starts, ends = unpacked(spans, SPANS)
        order = np.argsort(ids, kind="stable")
        ids, tags, starts, ends = ids[order], tags[order], starts[order], ends[order]
        sizes, removed, kept, sums = [], [], [], []
        for doc_id, text in zip(texts.column("doc_id").to_pylist(), texts.column("text").to_pylist()):
            data = (text or "").encode("utf-8")
            cut: list[dict[str, int]] = []
            a, b = np.searchsorted(ids, [doc_id, doc_id + 1]) if doc_id is not None else (0, 0)
            own = np.flatnonzero(tags[a:b] == zlib.crc32(data)) + a if b > a else []
            sizes.append(len(data))
            sums.append(zlib.crc32(data))
            if len(own):
                first, last = (x.tolist() for x in merged(starts[own], ends[own]))
                cut = [{"start": s, "end": e} for s, e in zip(first, last)]
                data = b"".join(data[s:e] for s, e in zip([0, *last], [*first, len(data)]))
            removed.append(cut)
            kept.append(data)
        return pa.table([texts.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, span_type), pa.array(kept, pa.binary()), pa.array(sums, pa.int64())], ["doc_id", "n_bytes", "removed", "kept", "text_crc32"])

    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return docs.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        run, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary, text_crc32 long"
    )


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text without the bytes that repeat a smaller document.

    Returns ``doc_id`` (a long), ``n_bytes``, ``removed`` (spans of bytes, none
    touching another), ``kept`` (the bytes that remain) and ``text_crc32``, which
    tells several texts of one id apart."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # an odd number spreads ids that are multiples of a power of two
    deals = ceil(total / DEAL_BYTES) | 1
    blocked = rows.withColumn("block", F.coalesce(F.pmod("doc_id", F.lit(deals)), F.lit(0)).cast("int"))
    found = stored(repeated_anchors(dealt_anchors(rows, deals), deals), "repeated-anchors")
    release_shuffles(docs.sparkSession, wait=2)
    spans = stored(repeated_spans(suffixes_in_context(blocked, found, deals), deals), "repeated-spans")
    release_shuffles(docs.sparkSession, wait=2)
    return without_spans(blocked, spans)
