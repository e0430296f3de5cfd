"""Finding credentials in texts.

A keyword automaton passes over each text once; the patterns that extract a
credential are only tried, anchored, where a keyword was hit.  Tokens that
embed a checksum count only if it is right.  Runs of hexadecimal digits have
no keyword and are found by their own pattern.

Kinds:

* ``assign``: a name such as ``password`` or ``api_key``, a colon or equals
  sign, and a value of 12 or more characters;
* ``access``: an access key id, ``AKIA`` and capitals or digits, 18 or more
  characters in all;
* ``hex``: 16 or more lower-case hexadecimal digits;
* ``checked``: a platform token of 36 characters after its prefix, whose last
  six are the base-62 CRC-32 of the 30 before them.

Within a kind, matches are leftmost and do not overlap; a match that is too
short is dropped but still consumes its text.  Null and empty texts have no
spans.  Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.words import worker_cached

KINDS = ("assign", "access", "hex", "checked")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Prefixes of tokens that carry a checksum.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
MIN_VALUE, MIN_ACCESS = 12, 18

SPANS = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def crc32_base62(body: str) -> str:
    """The six-digit checksum that such tokens end with."""
    value, digits = zlib.crc32(body.encode("ascii")), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGN_WORDS), ("access", ("akia",)), ("checked", CHECKED_PREFIXES)):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of one text as (kind, start, end), by start, then kind."""
    if not text:
        return []
    # bytes.lower() changes only A-Z, so positions stay the same
    lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    hits: dict[str, list[int]] = {"assign": [], "access": [], "checked": []}
    for last, (kind, size) in worker_cached(_automaton).iter(lower):
        hits[kind].append(last - size + 1)
    spans = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    for kind, pattern in (("assign", ASSIGN), ("access", ACCESS), ("checked", CHECKED)):
        free = 0
        for start in sorted(hits[kind]):
            match = pattern.match(text, start) if start >= free else None
            if not match:
                continue
            free = match.end()
            if (
                (kind == "assign" and len(match[2]) >= MIN_VALUE)
                or (kind == "access" and free - start >= MIN_ACCESS)
                or (kind == "checked" and crc32_base62(match[1]) == match[2])
            ):
                spans.append((kind, start, free))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def with_secret_spans(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows with a column ``secret_spans`` (replacing one of that name)."""
    names = [c for c in docs.columns if c != "secret_spans"]
    at = names.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text.as_py())]
                for text in batch.column(at)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, _ARROW_SPANS)], [*names, "secret_spans"])

    kept = docs.select(*[docs[c] for c in names])
    return kept.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), f"secret_spans {SPANS}"]))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str | None, spans: list[tuple[int, int]], mark: str = "[secret]") -> str | None:
    """The text with each span, or run of overlapping spans, replaced."""
    if text is None or not spans:
        return text
    out, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns, credentials in the text replaced."""
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [redact(t, [s[1:] for s in find_secrets(t)]) for t in (x.as_py() for x in batch.column(at))]
            columns = list(batch.columns)
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
