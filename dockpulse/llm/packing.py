"""Packing documents into training sequences of several lengths.

Whole windows of the longest context are cut off each document first; what is
left is routed to the shortest tier that holds it.  From the longest tier
down, each remainder opens a window of its tier, and the gap behind it is
filled from shorter tiers, the last filler being cut to fit.  So every window
is full; the few ids that remain when a batch runs out of fillers close with
windows of smaller powers of two.  Finished sequences are dealt to step
groups of equal size, largest first, so that every group gets the same number
of ids and a mix of lengths.

Packing works on the batch that a task holds: no document is shuffled, and a
source with a large share of all documents changes nothing.  Sequence ids are
unique across tasks.  A null or empty text is a document of the end id alone.
Repeated rows are packed once each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dockpulse.llm.bytelevel import byte_level_codes
from dockpulse.llm.words import text_slices

#: Window lengths, powers of two, longest first.
TIERS = (1024, 512, 256, 128, 64)
END_ID = 0
#: Ids that one step group aims at.
STEP_TOKENS = 64 * 1024


@dataclass
class Piece:
    document: int
    start: int
    length: int


def pack(sizes: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Sequences as (length, pieces) that hold each id of documents of these
    sizes once."""
    longest = tiers[0]
    sequences: list[tuple[int, list[Piece]]] = []
    waiting: dict[int, list[Piece]] = {t: [] for t in tiers}

    def route(piece: Piece) -> None:
        waiting[min(t for t in tiers if t >= piece.length)].append(piece)

    for document, size in enumerate(sizes):
        whole = size - size % longest
        sequences += [(longest, [Piece(document, at, longest)]) for at in range(0, whole, longest)]
        if size > whole:
            route(Piece(document, whole, size - whole))
    for tier in tiers:
        while waiting[tier]:
            window = [waiting[tier].pop()]
            gap = tier - window[0].length
            while gap:
                # the longest tier whose pieces surely fit, else any piece, cut
                found = next((t for t in tiers if t <= gap and waiting[t]), None) or next(
                    (t for t in reversed(tiers) if t <= tier and waiting[t]), None
                )
                if found is None:
                    break
                piece = waiting[found].pop()
                if piece.length > gap:
                    route(Piece(piece.document, piece.start + gap, piece.length - gap))
                    piece = Piece(piece.document, piece.start, gap)
                window.append(piece)
                gap -= piece.length
            if gap:
                sequences += close(window)
            else:
                sequences.append((tier, window))
    return sequences


def close(pieces: list[Piece]) -> list[tuple[int, list[Piece]]]:
    """The pieces in full windows of powers of two, longest first."""
    total = sum(p.length for p in pieces)
    queue, sequences = pieces[::-1], []
    for length in (1 << b for b in reversed(range(total.bit_length())) if total >> b & 1):
        window, room = [], length
        while room:
            piece = queue.pop()
            if piece.length > room:
                queue.append(Piece(piece.document, piece.start + room, piece.length - room))
                piece = Piece(piece.document, piece.start, room)
            window.append(piece)
            room -= piece.length
        sequences.append((length, window))
    return sequences


def step_groups(lengths: list[int], tokens: int = STEP_TOKENS) -> list[int]:
    """A group for each sequence, so that groups hold about equally many ids:
    the longest sequence left goes to the emptiest group."""
    groups = [(0, g) for g in range(max(1, -(-sum(lengths) // tokens)))]
    given = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        held, group = heapq.heappop(groups)
        given[i] = group
        heapq.heappush(groups, (held + lengths[i], group))
    return given


COLUMNS = {
    "start": "long", "length": "long", "ids": "binary", "doc_tokens": "long",
    "sequence_id": "long", "offset": "long", "tier": "int", "step_group": "long",
}


def pack_documents(
    docs: DataFrame, vocabulary: str, tiers: tuple[int, ...] = TIERS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode and pack all documents; one row per piece of a document.

    ``ids`` are little-endian unsigned 32-bit integers, ``start`` counts the
    document's ids before the piece, ``offset`` the sequence's.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = byte_level_codes(vocabulary)
        # room for 2^38 sequences and step groups in each of 2^24 tasks
        next_sequence = next_group = TaskContext.get().partitionId() << 38
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                flat, sizes = codes.encode(part)
                stops = np.cumsum(sizes)
                flat = np.insert(flat, stops, END_ID).astype("<u4").tobytes()
                sizes = sizes + 1
                begins = (np.cumsum(sizes) - sizes).tolist()
                sizes = sizes.tolist()
                sequences = pack(sizes, tiers)
                groups = step_groups([length for length, _ in sequences])
                rows: list[tuple] = []
                owners: list[int] = []
                for number, ((length, window), group) in enumerate(zip(sequences, groups)):
                    offset = 0
                    for p in window:
                        at = 4 * (begins[p.document] + p.start)
                        owners.append(first + p.document)
                        rows.append(
                            (p.start, p.length, flat[at : at + 4 * p.length], sizes[p.document],
                             next_sequence + number, offset, length, next_group + group)
                        )
                        offset += p.length
                next_sequence += len(sequences)
                next_group += max(groups, default=-1) + 1
                types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
                columns = [pa.array(c, types[t]) for c, t in zip(zip(*rows), COLUMNS.values())]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)), *columns], ["doc_id", *COLUMNS])

    key = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        run, ", ".join([f"doc_id {key}", *(f"`{n}` {t}" for n, t in COLUMNS.items())])
    )
