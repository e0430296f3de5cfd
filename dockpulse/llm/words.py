"""Encoding texts through their distinct words, batch by batch.

Where an encoder treats every word by itself, a text's ids are its words' ids
in a row.  A batch is cut into words, the distinct ones are looked up in (or
added to) a table of bounded size, and the ids are laid out with array
operations.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once within an Arrow batch.
SLICE_BYTES = 4 << 20
#: Distinct words remembered per worker, about 50 MB; the table starts anew beyond.
TABLE_WORDS = 1_000_000
#: What stands between two words of a text that was cut.
CUT = "\x1f"

T = TypeVar("T")
#: Ids of several texts in a row, and how many each text has.
Encoded = tuple[np.ndarray, np.ndarray]
_made: dict[tuple, object] = {}


def worker_cached(make: Callable[..., T], *args) -> T:
    """``make(*args)``, built once per Python worker."""
    key = (make, *args)
    if key not in _made:
        _made[key] = make(*args)
    return _made[key]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in the given folder, else in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of consecutive texts of about ``limit`` bytes with their first
    index; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield start, texts.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(texts):
        yield start, texts.slice(start)


def laid_out(found: Sequence[Sequence[int]]) -> Encoded:
    """Lists of ids as one array and their lengths."""
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())), sizes


def gathered(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ids with these starts and sizes, in a row."""
    take = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    take += np.arange(len(take))
    return ids[take]


class WordCodes:
    """Ids of texts from the ids of their words.

    ``cut`` puts ``CUT`` between a text's words, and ``encode_words`` gives the
    ids of new words.  Texts that have a ``CUT`` of their own or match
    ``irregular`` go to ``encode_text`` whole.
    """

    def __init__(
        self,
        cut: Callable[[pa.Array], pa.Array],
        encode_words: Callable[[list[str]], Encoded],
        encode_text: Callable[[str], Sequence[int]],
        irregular: str,
    ):
        self.cut, self.encode_words, self.encode_text = cut, encode_words, encode_text
        self.irregular = f"{CUT}|{irregular}"
        self._reset()

    def _reset(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.starts = np.zeros(1, dtype=np.int64)

    def _rows(self, words: pa.Array) -> np.ndarray:
        """Row of each of these distinct words in the table of known words."""
        rows = pc.index_in(words, value_set=self.known)
        fresh = rows.is_null()
        new = words.filter(fresh)
        if not len(new):
            return rows.to_numpy()
        found, sizes = self.encode_words(new.to_pylist())
        base, total = int(self.starts[-1]), len(found)
        while base + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[base : base + total] = found
        self.starts = np.concatenate([self.starts, base + np.cumsum(sizes)])
        rows = rows.fill_null(0).to_numpy().copy()
        rows[fresh.to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        return rows

    def _regular(self, texts: pa.Array) -> Encoded:
        lists = pc.split_pattern(self.cut(texts), CUT)
        offsets = lists.offsets.to_numpy().astype(np.int64)
        words = lists.flatten().dictionary_encode()
        if len(self.known) > TABLE_WORDS:
            self._reset()
        rows = self._rows(words.dictionary)[words.indices.to_numpy()]
        starts = self.starts[rows]
        sizes = self.starts[rows + 1] - starts
        bounds = np.concatenate([[0], np.cumsum(sizes)])[offsets - offsets[0]]
        return gathered(self.ids, starts, sizes), np.diff(bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids per text.
        Null texts count as empty."""
        texts = pc.fill_null(texts, "")
        odd = np.flatnonzero(pc.match_substring_regex(texts, self.irregular).to_numpy(zero_copy_only=False))
        ids, sizes, start = [], [], 0
        for i in [*odd.tolist(), len(texts)]:
            if i > start:
                a, b = self._regular(texts.slice(start, i - start))
                ids.append(a)
                sizes.append(b)
            if i < len(texts):
                own = np.asarray(self.encode_text(texts[i].as_py()), dtype=np.int32)
                ids.append(own)
                sizes.append(np.array([len(own)], dtype=np.int64))
            start = i + 1
        empty = np.zeros(0, dtype=np.int64)
        return np.concatenate([empty.astype(np.int32), *ids]), np.concatenate([empty, *sizes])
