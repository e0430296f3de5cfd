"""SentencePiece encoding and decoding of whole texts.

Merge-type vocabularies segment a text by joining, again and again, the
adjacent pair of symbols whose union has the best score.  The pairs wait in an
agenda ordered by score, then by position.  No piece has a word mark after
another character, so pairs never join across words: each distinct word is
segmented once per worker and remembered.  Every newly segmented word is also
encoded by the sentencepiece library, and disagreements are counted.

Null and empty texts encode to the begin and end ids alone and decode to the
empty text.  A text without any space is one long word and costs
O(n log n).  Repeated rows each get their own result.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from dockpulse.llm.words import CUT, Encoded, WordCodes, laid_out, text_slices, worker_cached

MARK = "▁"
#: Words with their marks; only texts with runs of spaces need the pattern.
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Texts whose words do not simply lie between single spaces.
IRREGULAR = f"^$|^ |  | $|{MARK}"


def marked_words(texts: pa.Array) -> pa.Array:
    """Texts cut before each word's mark."""
    return pc.binary_join_element_wise(MARK, pc.replace_substring(texts, " ", CUT + MARK), "")


class PieceEncoder:
    """Segments single words with a merge-type sentencepiece vocabulary."""

    def __init__(self, model_path: str):
        self.library = SentencePieceProcessor(model_file=model_path)
        lib = self.library
        self.ids = {
            lib.id_to_piece(i): i
            for i in range(lib.vocab_size())
            if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))
        }
        self.cost = {piece: -lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    def merge(self, word: str) -> list[str]:
        """The pieces of one word, best-scored pairs joined first."""
        cost = self.cost
        if word in cost and len(word) < 3:
            return [word]
        symbols: list[str] = list(word)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in cost:
                agenda.append((cost[pair], i, pair))
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            # a pair is stale once either of its symbols was joined elsewhere
            if not symbols[i] or j >= n or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                joined = pair + symbols[k]
                if joined in cost:
                    heapq.heappush(agenda, (cost[joined], i, joined))
            h = before[i]
            if h >= 0:
                joined = symbols[h] + pair
                if joined in cost:
                    heapq.heappush(agenda, (cost[joined], h, joined))
        return [s for s in symbols if s]

    def encode(self, word: str) -> list[int]:
        """Ids of one word; characters outside the vocabulary become bytes."""
        ids = self.ids
        out: list[int] = []
        for piece in self.merge(word):
            found = ids.get(piece)
            if found is None:
                out.extend(self.bytes[b] for b in piece.encode("utf-8"))
            else:
                out.append(found)
        return out


class PieceCodec:
    """Encodes and decodes batches of texts, word by word."""

    def __init__(self, model_path: str):
        self.encoder = PieceEncoder(model_path)
        self.library = self.encoder.library
        self.disagreements = 0
        self.codes = WordCodes(marked_words, self._words, self._text, IRREGULAR)

    def _words(self, words: list[str]) -> Encoded:
        """Ids of marked words, checked against the library (which puts the
        first mark itself)."""
        own = [self.encoder.encode(w) for w in words]
        library = self.library.encode([w[1:] for w in words], num_threads=1)
        self.disagreements += sum(a != b for a, b in zip(own, library))
        return laid_out(own)

    def _text(self, text: str) -> list[int]:
        if not text:
            return []
        marked = MARK + text.replace(" ", MARK)
        own = [i for word in WORD.findall(marked) for i in self.encoder.encode(word)]
        library = self.library.encode(text)
        self.disagreements += own != library
        return own

    def round_trip(self, texts: pa.Array) -> tuple[list[bytes], list[str]]:
        """Ids with begin and end as little-endian 32-bit integers, and the
        decoded text, per text."""
        begin, end = self.library.bos_id(), self.library.eos_id()
        flat, sizes = self.codes.encode(texts)
        stops = np.cumsum(sizes)
        ids, decoded = [], []
        for start, stop in zip((stops - sizes).tolist(), stops.tolist()):
            own = np.concatenate([[begin], flat[start:stop], [end]]).astype("<u4")
            ids.append(own.tobytes())
            decoded.append(self.library.decode(own.tolist()))
        return ids, decoded


def piece_round_trip(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id, ids, decoded, n_disagreements``: the ids with begin and
    end id as little-endian unsigned 32-bit integers, the decoded text, and
    how many newly seen words beside the document the agenda segmented unlike
    the library.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_cached(PieceCodec, model_path)
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                before = codec.disagreements
                ids, decoded = codec.round_trip(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(part)),
                        pa.array(ids, pa.binary()),
                        pa.array(decoded, pa.string()),
                        pa.array([codec.disagreements - before] * len(part), pa.int32()),
                    ],
                    ["doc_id", "ids", "decoded", "n_disagreements"],
                )

    key = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        run, f"doc_id {key}, ids binary, decoded string, n_disagreements int"
    )
