"""Repair of damaged conversations by generalised LR parsing of their roles.

A sound conversation is empty, or has an optional system turn and then user
and assistant in turn.  A damaged one is parsed row by row with weighted edits:

====== === ==============================================================
keep    0  the row as it is
rerole  3  the row as user or assistant
delete  4  the row goes; blank rows and repeated ones must go
insert  3  an empty user or assistant turn
====== === ==============================================================

A truncated row that stays adds 3.  Parses that are still possible lie in one
graph of stacks: equal stacks are one node, which keeps its cheapest parse, and
of equally cheap ones that with the alphabetically first audit (the edits'
initials in order).  What all of them agree on is written out and forgotten, so
a long conversation needs no more memory than a short one.

Rows are taken by turn, null first, then by role and text.  A null role is no
role, a null text is blank, and rows with a null conversation id form one
conversation.  Repeated rows count as repeated turns.  A text may have any
length.  Other columns take no part.
"""

from __future__ import annotations

import hashlib
import os.path
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: What reduces to T, a run of whole exchanges.
RULES = ("ua", "sua", "Tua")
SOUND = ("", "T")
#: A parse that costs this much more than the best can't win: one deleted
#: system turn and two inserted turns bring any parse to where another one is.
HOPELESS = DELETE + 2 * INSERT
#: Rows after which it is looked for what all parses agree on.
SETTLE = 256


def _shifted(stack: str, role: str) -> str | None:
    """The stack after one more role and the reduction that may follow."""
    stack += role
    return "T" if stack in RULES else stack if any(rule.startswith(stack) for rule in RULES) else None


_STACKS = ("", "s", "u", "su", "T", "Tu")
SHIFT = {(stack, role): to for stack in _STACKS for role in "sua" if (to := _shifted(stack, role)) is not None}
#: The one role besides system that can follow each stack, and the stack after it.
NEXT = {stack: (role, SHIFT[stack, role]) for stack in _STACKS for role in "ua" if (stack, role) in SHIFT}


class Repair:
    """One conversation, fed row by row; ``write`` gets each repaired turn."""

    def __init__(self, write: Callable[[str, str], None]):
        self.write = write
        self.parses = {"": (0, "")}
        self._insert()
        self.held: list[tuple[str, str]] = []
        self.stack, self.audit = "", []
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.turns, self.first, self.last, self.initial = 0, None, None, None

    def _insert(self) -> None:
        for stack in ("", "s", "u", "su", "T", "Tu", "T"):
            if stack in self.parses:
                cost, audit = self.parses[stack]
                to, found = NEXT[stack][1], (cost + INSERT, audit + "I")
                if to not in self.parses or found < self.parses[to]:
                    self.parses[to] = found

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.last
            self.last = turn
        initial = role[:1]
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial

        said = text.rstrip(" \t\n\v\f\r")
        cut = bool(said) and said[-1] not in ".!?"
        if not said:
            self.blank += 1
        elif repeated:
            self.duplicate += 1
        else:
            self.truncated += cut
        self._parse(initial, not said or repeated, TRUNCATED * cut)
        self.held.append((role, text))
        if len(self.held) >= SETTLE:
            self._settle(os.path.commonprefix([audit for _, audit in self.parses.values()]))

    def _parse(self, initial: str, must_go: bool, extra: int) -> None:
        found: dict[str, tuple[int, str]] = {}
        for stack, (cost, audit) in self.parses.items():
            edits = [(stack, (cost + DELETE, audit + "D"))]
            if not must_go:
                edits.append((NEXT[stack][1], (cost + REROLE + extra, audit + "R")))
                if (stack, initial) in SHIFT:
                    edits.append((SHIFT[stack, initial], (cost + KEEP + extra, audit + "K")))
            for to, parse in edits:
                if to not in found or parse < found[to]:
                    found[to] = parse
        self.parses = found
        self._insert()
        limit = min(self.parses.values())[0] + HOPELESS
        self.parses = {stack: parse for stack, parse in self.parses.items() if parse[0] <= limit}

    def _settle(self, edits: str) -> None:
        """Write out these first edits of all parses."""
        row = 0
        for edit in edits:
            role, text = self.held[row] if edit != "I" else ("", "")
            row += edit != "I"
            if edit == "D":
                continue
            if edit == "K":
                self.stack = SHIFT[self.stack, role[:1]]
            else:
                expected, self.stack = NEXT[self.stack]
                role = ROLES[expected]
            self.write(role, text)
        del self.held[:row]
        self.audit.append(edits)
        self.parses = {stack: (cost, audit[len(edits):]) for stack, (cost, audit) in self.parses.items()}

    def finish(self) -> tuple:
        cost, audit = min(self.parses[stack] for stack in SOUND if stack in self.parses)
        self._settle(audit)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, "".join(self.audit)


def _ordered(rows: DataFrame, lost: Column | None, names: tuple[str, str, str, str]) -> DataFrame:
    """``conv_id, turn, role, text, repeated, lost`` with each conversation's
    rows in a row.  One shuffle serves both orders."""
    conversation, turn, role, text = names
    plain = rows.select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
        (F.lit(False) if lost is None else F.coalesce(lost, F.lit(False))).alias("lost"),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "lost", "role", "text").orderBy("turn")
    order = ["conv_id", "turn", "role", "text"]
    return plain.withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions(*order)


def _finished(batches: Iterator[pa.RecordBatch], start: Callable[[object], Repair]) -> Iterator[tuple[pa.DataType, list[tuple]]]:
    """After each batch of sorted rows, the conversations that have ended: key
    and results, and the key's Arrow type."""
    key, repair, kind, done = None, None, pa.null(), []
    for batch in batches:
        kind = batch.schema.field(0).type
        for own, turn, role, text, lost, repeated in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or own != key:
                if repair is not None:
                    done.append((key, *repair.finish()))
                key, repair = own, start(own)
            if not lost:
                repair.add(turn, role, text, repeated)
        yield kind, done
        done = []
    if repair is not None:
        yield kind, [(key, *repair.finish())]


NAMES = ("conv_id", "turn", "role", "text")
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_report(rows: DataFrame, lost: Column | None = None, names: tuple[str, str, str, str] = NAMES) -> DataFrame:
    """One row per conversation: missing turns, faulty rows by their first
    fault, neighbours whose roles don't follow each other, and the cheapest
    repair with its cost, audit and digest (lines of ``role:text``).

    ``lost`` marks rows that are known to be missing.  They take no part but
    keep their conversation in the report.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = []

        def start(key: object) -> Repair:
            digest, between = hashlib.sha256(), []
            digests.append(digest)

            def write(role: str, text: str) -> None:
                digest.update(f"{'\n' if between else ''}{role}:{text}".encode())
                between[:] = [True]

            return Repair(write)

        for kind, done in _finished(batches, start):
            if done:
                keys, *counts, audits = zip(*done)
                hashes = [d.hexdigest() for d in digests[: len(done)]]
                del digests[: len(done)]
                columns = [pa.array(keys, kind), *(pa.array(c, pa.int64()) for c in counts), pa.array(audits), pa.array(hashes)]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", *COUNTS, "audit", "repaired_sha256"])

    key = rows.schema[names[0]].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return _ordered(rows, lost, names).mapInArrow(run, f"conv_id {key}, {counts}, audit string, repaired_sha256 string")


def repaired_conversations(rows: DataFrame, names: tuple[str, str, str, str] = NAMES) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``turn`` from 0,
    ``role`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []

        def start(key: object) -> Repair:
            turns = count()
            return Repair(lambda role, text: out.append((key, next(turns), role, text)))

        for kind, _ in _finished(batches, start):
            if out:
                keys, turns, roles, texts = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(turns), pa.array(roles), pa.array(texts)], list(NAMES))
                out.clear()

    key = rows.schema[names[0]].dataType.simpleString()
    return _ordered(rows, None, names).mapInArrow(run, f"conv_id {key}, turn long, role string, text string")
