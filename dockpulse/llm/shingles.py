"""Word shingles of texts as sets of 64-bit hashes.

Words are what lies between spaces, tabs and line ends, with A-Z in lower
case.  A text's set holds its distinct runs of five words; a shorter text has
one shingle, all its words; a null text or one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5

_BASE, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(WORDS)], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Hash of 64-bit integers in which every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTES[65:91] = _BYTES[97:123]
_GAPS = np.zeros(256, dtype=bool)
_GAPS[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and the number of words per text."""
    data = np.frombuffer(b" ".join([*texts, b""]) or b" ", dtype=np.uint8)
    inside = ~_GAPS[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, stops = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), out=sums[1:])
    words = mixed((sums[stops] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return words, np.diff(np.searchsorted(starts, bounds), prepend=0)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, counts = word_hashes(pc.fill_null(texts.cast(pa.binary()), b"").to_pylist())
    n = max(0, len(words) - WORDS + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(_SHINGLE):
        runs += words[k : k + n] * factor
    runs = mixed(runs)
    at = 0
    for count in counts.tolist():
        if count >= WORDS:
            yield np.unique(runs[at : at + count - WORDS + 1])
        elif count:
            whole = (words[at : at + count] * _SHINGLE[:count]).sum(keepdims=True, dtype=np.uint64)
            yield mixed(whole + np.uint64(count))
        else:
            yield runs[:0]
        at += count
