"""Compression of id sequences by context mixing and range coding.

Each id is predicted by three orders: the id that last followed the two ids
before it, the one that last followed the id before it, and the block's own
frequencies.  Their shares of the code space adapt to how often predictions of
the same confidence came true.

A block is cut into lanes of equal length that are coded side by side with
array operations; all lanes teach and use the same predictions.  A block
starts without any knowledge of others and ends with a checksum, so it can be
decoded, or found damaged, alone.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids in a block at most.
BLOCK_IDS = 1 << 20
#: Below this, ids are counted in an array; larger ones are sorted.
COUNTED_IDS = 1 << 22
#: Steps that a lane takes in a large block.
LANE_STEPS = 128
#: The code space is 2^24: 2^8 shares for the orders times 2^16 for frequencies.
FREQUENCY_BITS, TOTAL_BITS = 16, 24
PAIR_BITS = 18
LEVEL_BITS = 4
LEVELS = 1 << LEVEL_BITS
#: A guess's next level, by its level after it was wrong, then after it was right.
_NEXT_LEVEL = np.array([1, *(n >> 1 for n in range(1, LEVELS)), *(min(n + 1, LEVELS - 1) for n in range(LEVELS))])

HEADER = struct.Struct("<IIIII")
CHECKSUM = struct.Struct("<I")
U = np.uint64
WORD = U(32)
LOW_WORD = U(0xFFFFFFFF)


class DamagedBlock(ValueError):
    """A block whose checksum does not match its bytes."""


class Predictions:
    """What a block's ids have taught so far, for all lanes together.

    For each order, a table holds the expected id and, in its lowest bits, how
    far it is trusted."""

    def __init__(self, lanes: int):
        self.last = np.zeros(lanes, dtype=np.int64)
        self.before = np.zeros(lanes, dtype=np.int64)
        self.tables = [np.zeros(1 << 16, np.int32), np.zeros(1 << PAIR_BITS, np.int32)]
        # per order: how often a guess of each level was wrong, and right
        self.seen = [np.repeat([3, 1], LEVELS), np.repeat([3, 1], LEVELS)]

    def guess(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Order-2 and order-1 guesses and their shares of 256."""
        pair = (self.before * 40503 + self.last * 2654435) >> 3 & (1 << PAIR_BITS) - 1
        self.at = [self.last, pair]
        found = [table[at] for table, at in zip(self.tables, self.at)]
        self.guesses = [f >> LEVEL_BITS for f in found]
        self.levels = [f & LEVELS - 1 for f in found]
        rates = [seen[LEVELS:] * 250 // (seen[:LEVELS] + seen[LEVELS:]) for seen in self.seen]
        two = rates[1][self.levels[1]]
        one = rates[0][self.levels[0]] * (250 - two) >> 8
        one *= self.guesses[0] != self.guesses[1]
        return self.guesses[1], self.guesses[0], two, one

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that followed."""
        for table, at, guess, level, seen in zip(self.tables, self.at, self.guesses, self.levels, self.seen):
            outcome = level + LEVELS * (guess == ids)
            seen += np.bincount(outcome, minlength=2 * LEVELS)
            table[at] = np.where(level == 0, ids, guess) << LEVEL_BITS | _NEXT_LEVEL[outcome]
        self.before, self.last = self.last, ids


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2^16, each at least one."""
    total = 1 << FREQUENCY_BITS
    scaled = np.maximum(1, counts * (total - len(counts)) // counts.sum())
    scaled[np.argmax(scaled)] += total - scaled.sum()
    return scaled


def _narrow(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose interval lies within one value of the upper word, after an
    interval that is small but crosses such a value was cut there."""
    ready = np.flatnonzero(width <= LOW_WORD)
    a, w = low[ready], width[ready]
    crosses = (a ^ (a + w - U(1))) >> WORD != 0
    width[ready] = np.where(crosses, (U(0) - a) & LOW_WORD, w)
    return ready


def kinds(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids, each id's place among them, and how often each occurs."""
    if not len(ids) or ids.max() >= COUNTED_IDS:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    place = np.zeros(len(counts), dtype=np.int64)
    place[known] = np.arange(len(known))
    return known, place[ids], counts[known]


def encode_block(known: np.ndarray, code: np.ndarray, counts: np.ndarray) -> bytes:
    """One block of at most ``BLOCK_IDS`` ids, given by their ``kinds``, with
    65,536 different ones."""
    n = len(code)
    lanes = max(1, n // LANE_STEPS)
    steps = -(-n // lanes)
    share = _frequencies(counts)
    first = np.cumsum(share) - share
    padded = np.zeros(lanes * steps, dtype=np.int64)
    padded[:n] = code
    by_step = padded.reshape(lanes, steps).T.copy()
    low, width = np.zeros(lanes, U), np.full(lanes, ~U(0), U)
    words = np.zeros((lanes, steps + 2), dtype="<u4")
    used = np.zeros(lanes, dtype=np.int64)
    state = Predictions(lanes)
    for step in range(steps):
        now = by_step[step]
        two_id, one_id, two, one = state.guess()
        rest = 256 - two - one
        is_two = (now == two_id) & (two > 0)
        is_one = (now == one_id) & (one > 0) & ~is_two
        start = np.where(is_two, 0, np.where(is_one, two << 16, (two + one << 16) + rest * first[now]))
        size = np.where(is_two, two << 16, np.where(is_one, one << 16, rest * share[now]))
        unit = width >> U(TOTAL_BITS)
        low += unit * start.view(U)
        width = unit * size.view(U)
        ready = _narrow(low, width)
        words[ready, used[ready]] = low[ready] >> WORD
        used[ready] += 1
        low[ready] <<= WORD
        width[ready] <<= WORD
        state.learn(now)
    lane = np.arange(lanes)
    words[lane, used] = low >> WORD
    words[lane, used + 1] = low & LOW_WORD
    used += 2
    table = zlib.compress(np.diff(known, prepend=0).astype("<u4").tobytes() + share.astype("<u4").tobytes())
    payload = words[np.arange(steps + 2) < used[:, None]].tobytes()
    body = used.astype("<u2").tobytes() + table + payload
    head = HEADER.pack(n, lanes, len(known), len(table), len(body))
    return head + body + CHECKSUM.pack(zlib.crc32(head + body))


def decode_block(data: memoryview) -> tuple[np.ndarray, int]:
    """The ids of the block that ``data`` begins with, and its size in bytes."""
    if len(data) < HEADER.size:
        raise DamagedBlock("a block ends before its header does")
    n, lanes, n_kinds, table_size, body_size = HEADER.unpack_from(data)
    end = HEADER.size + body_size
    if len(data) < end + CHECKSUM.size or CHECKSUM.unpack_from(data, end)[0] != zlib.crc32(data[:end]):
        raise DamagedBlock("a block's bytes do not match its checksum")
    steps = -(-n // lanes)
    used = np.frombuffer(data, "<u2", lanes, HEADER.size).astype(np.int64)
    at = HEADER.size + 2 * lanes
    table = np.frombuffer(zlib.decompress(data[at : at + table_size]), "<u4").astype(np.int64)
    known, share = np.cumsum(table[:n_kinds]), table[n_kinds:]
    words = np.frombuffer(data[at + table_size : end], "<u4").astype(U)
    first = np.cumsum(share) - share
    by_slot = np.repeat(np.arange(n_kinds), share)
    place = np.cumsum(used) - used
    value = words[place] << WORD | words[place + 1]
    place += 2
    low, width = np.zeros(lanes, U), np.full(lanes, ~U(0), U)
    by_step = np.zeros((steps, lanes), dtype=np.int64)
    state = Predictions(lanes)
    for step in range(steps):
        two_id, one_id, two, one = state.guess()
        rest = 256 - two - one
        unit = width >> U(TOTAL_BITS)
        found = np.minimum((value - low) // unit, U((1 << TOTAL_BITS) - 1)).astype(np.int64)
        is_two = found < two << 16
        is_one = (found < two + one << 16) & ~is_two
        # exact, as both are far below 2^53
        slot = (np.maximum(found - (two + one << 16), 0) / rest).astype(np.int64)
        now = np.where(is_two, two_id, np.where(is_one, one_id, by_slot[slot]))
        start = np.where(is_two, 0, np.where(is_one, two << 16, (two + one << 16) + rest * first[now]))
        size = np.where(is_two, two << 16, np.where(is_one, one << 16, rest * share[now]))
        low += unit * start.view(U)
        width = unit * size.view(U)
        ready = _narrow(low, width)
        value[ready] = value[ready] << WORD | words[place[ready]]
        place[ready] += 1
        low[ready] <<= WORD
        width[ready] <<= WORD
        by_step[step] = now
        state.learn(now)
    return known[by_step.T.reshape(-1)[:n]].astype(np.int64), end + CHECKSUM.size


def encode_ids(ids: np.ndarray) -> bytes:
    """Any number of ids as blocks in a row."""
    out = []
    todo = [ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)][::-1]
    while todo:
        part = todo.pop()
        found = kinds(part)
        if len(found[0]) > 1 << FREQUENCY_BITS - 1:
            todo += [part[len(part) // 2 :], part[: len(part) // 2]]
        else:
            out.append(encode_block(*found))
    return b"".join(out)


def decode_ids(data: bytes) -> np.ndarray:
    """What ``encode_ids`` was given; fails on damaged blocks."""
    view, out = memoryview(data), [np.zeros(0, dtype=np.int64)]
    while len(view):
        ids, size = decode_block(view)
        out.append(ids)
        view = view[size:]
    return np.concatenate(out)
