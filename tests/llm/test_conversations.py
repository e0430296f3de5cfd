"""Conversation repair against a search over all edits.  All turns are made up
for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from dockpulse.llm import conversations
from dockpulse.llm.conversations import Repair, repair_report, repaired_conversations

SOUND = re.compile(r"(s?(ua)+)?\Z")


def cheapest(rows):
    """Shortest path over (rows read, roles written), without any merging."""
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if i == len(rows) and SOUND.match(roles):
            return cost, audit, "\n".join(out)
        if len(roles) > len(rows) + 2 or not re.match(r"s?(ua)*u?\Z", roles):
            continue
        steps = [("I", 3, i, r, f"{r}:") for r in ("user", "assistant")]
        if i < len(rows):
            role, text, must_go, extra = rows[i]
            steps.append(("D", 4, i + 1, "", None))
            if not must_go:
                steps.append(("K", extra, i + 1, role, f"{role}:{text}"))
                steps += [("R", 3 + extra, i + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for edit, price, at, role, line in steps:
            if edit == "K" and role[:1] not in "sua":
                continue
            heapq.heappush(queue, (cost + price, audit + edit, at, roles + role[:1], out if line is None else (*out, line)))


def run_repair(rows):
    lines = []
    repair = Repair(lambda role, text: lines.append(f"{role}:{text}"))
    for turn, (role, text, repeated, _) in enumerate(rows):
        repair.add(turn, role, text, repeated)
    *_, cost, audit = repair.finish()
    return cost, audit, "\n".join(lines)


@pytest.mark.parametrize("settle", [2, 256])
def test_repair_is_the_cheapest_and_first(monkeypatch, settle):
    monkeypatch.setattr(conversations, "SETTLE", settle)
    rng = random.Random(5)
    for _ in range(400):
        rows = []
        for _ in range(rng.randrange(7)):
            text = rng.choice(["Fine.", "Fine.", "Why?", "cut off", " \n"])
            must_go = rng.random() < 0.15 or not text.strip()
            rows.append((rng.choice(["user", "assistant", "system", "tool", " "]), text, must_go, 3 * (text == "cut off" and not must_go)))
        assert run_repair(rows) == cheapest(rows), rows


def test_long_conversations_keep_little(monkeypatch):
    repair = Repair(lambda role, text: None)
    for turn in range(20_000):
        repair.add(turn, "user" if turn % 3 else "assistant", "Fine.", False)
        assert len(repair.held) <= 2 * conversations.SETTLE
    assert len(repair.finish()[-1]) >= 20_000


def test_report_by_hand(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
        # turn 1 is missing, the answer repeats, the last one stops half-way
        (2, 0, "user", "Why?"), (2, 2, "assistant", "Because."), (2, 2, "assistant", "Because."), (2, 3, "user", "And then"),
        (3, None, None, None),
        (4, 0, "user", "Lost."),
        (None, 0, "assistant", "Who?"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("lost", F.col("text") == "Lost.")
    df = df.withColumn("repeated", F.lit("a column of another meaning"))
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(df, F.col("lost")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hello?\nassistant:Hello!")),
        2: (1, 0, 1, 1, 1, 8, "KKDD", sha("user:Why?\nassistant:Because.")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:Who?")),
    }
    turns = repaired_conversations(df.where("conv_id = 2")).orderBy("turn").collect()
    assert [tuple(t) for t in turns] == [(2, 0, "user", "Why?"), (2, 1, "assistant", "Because.")]


def test_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert repair_report(empty).collect() == [] and repaired_conversations(empty).collect() == []
