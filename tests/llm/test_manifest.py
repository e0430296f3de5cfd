"""The dataset manifest against a tree built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from dockpulse.llm.manifest import dataset_manifest, digest_of_row, folded, siblings_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top, and each node's siblings on the way up."""
    siblings, places = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, below = [], []
        for a in range(0, len(nodes), 8):
            run = nodes[a : a + 8]
            for i, members in enumerate(places[a : a + 8]):
                for m in members:
                    siblings[m] += run[:i] + run[i + 1 :]
            above.append(sha(*run))
            below.append([m for members in places[a : a + 8] for m in members])
        nodes, places = above, below
    return nodes[0], siblings


def expected(rows) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        members = sorted(((r[0] is not None, r[0] or 0, leaf(*r)) for r in groups[g]))
        trees[g] = members, *tree([m[2] for m in members])
    root, across = tree([trees[g][1] for g in order])
    return sorted(
        (m[2], top, root, sha(*siblings, *last))
        for g, last in zip(order, across)
        for members, top, paths in [trees[g]]
        for m, siblings in zip(members, paths)
    )


@pytest.mark.parametrize("depth", [1, 4])
def test_manifest_equals_a_tree_in_memory(spark, monkeypatch, depth):
    monkeypatch.setattr("dockpulse.llm.manifest.DEPTH", depth)
    monkeypatch.setattr("dockpulse.llm.manifest.BLOCK", 8**depth)
    sizes = {"en": 600, "de": 65, "fr": 8, "é": 9, "": 1, None: 2, **{f"x{i}": 1 for i in range(4)}}
    rows = [(i * 7 % 1000, g, f"text {g} {i}") for g, n in sizes.items() for i in range(n)]
    rows += [rows[3], rows[3], (3, "en", None), (None, "en", "no id"), (None, None, None), (5, "de", "long " * 20_000)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns({"hash": F.lit(1), "tree": F.lit("x")})
    found = dataset_manifest(df, ["doc_id", "lang", "text"]).withColumn("folded", folded()).withColumn("proof", siblings_digest()).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found) == expected(rows)
    assert all(r["folded"] == r["root"] for r in found)


def test_a_changed_row_is_found(spark):
    df = spark.createDataFrame([(i, "en", f"Text {i}") for i in range(20)], "doc_id long, lang string, text string")
    claimed = digest_of_row("doc_id", F.when(F.col("doc_id") == 7, F.lower("text")).otherwise(F.col("text")))
    found = dataset_manifest(df, ["doc_id", "text"], claimed).where(folded() != F.col("root")).collect()
    assert [r["doc_id"] for r in found] == [7]


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, "only")], "doc_id long, lang string, text string")
    row = dataset_manifest(one, ["text"]).first()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf("only") and row["path"] == []
    assert dataset_manifest(one.where("doc_id > 1"), ["text"]).collect() == []
