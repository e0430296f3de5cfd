"""SimHash fingerprints and links against all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockpulse.llm import simhash


def slow_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: dict[int, int]) -> dict[int, int]:
    """Smallest reachable key for each key, by comparing all pairs."""
    group = {k: k for k in values}
    keys = sorted(values)
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if group[a] < group[b] and (values[a] ^ values[b]).bit_count() <= 3:
                    group[b], changed = group[a], True
    return group


@pytest.mark.parametrize("slice_", [2, 1 << 16])
def test_fingerprints(monkeypatch, slice_):
    monkeypatch.setattr(simhash, "SLICE", slice_)
    texts = [None, "", " \n", "One", "one two", "a b c", "É Über x y Z", "a b c a b c a b", "The the THE the", "word " * 500 + "end"]
    assert [simhash.fingerprint(t) for t in texts] == [slow_fingerprint(t) for t in texts]


@pytest.mark.parametrize("large", [3, 4096])
def test_links_equal_all_pairs(spark, monkeypatch, large):
    monkeypatch.setattr(simhash, "LARGE", large)
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)]
    for centre in values[:3]:
        for _ in range(60):  # a crowd around one fingerprint, some of it linked over others
            value = centre
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                value ^= 1 << bit
            values.append(value)
    values = dict(enumerate(dict.fromkeys(values)))
    rows = [(k, v - (1 << 64) if v >> 63 else v) for k, v in values.items()]
    links = simhash.close_fingerprints(spark.createDataFrame(rows, "node long, fingerprint long").repartition(5))
    found = [(r["a"], r["b"]) for r in links.collect()]
    assert all((values[a] ^ values[b]).bit_count() <= 3 for a, b in found)
    group = {k: k for k in values}
    for _ in values:
        for a, b in found:
            group[a] = group[b] = min(group[a], group[b])
    assert group == components(values)


def test_documents(spark):
    base = " ".join(f"word{i}" for i in range(300))
    texts = [None, base, base.upper(), base + " more", "other words here", "", "ein anderer Text ganz ohne Kopie"]
    rows = [(10 - i, t, "x") for i, t in enumerate(texts)] + [(9, base, "x"), (None, base, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component string")
    found = simhash.simhash_duplicates(df).collect()
    expected = components({i: slow_fingerprint(t) for i, t, _ in rows if i is not None})
    assert sorted((r["doc_id"] or 0, r["fingerprint"], r["component_id"] or 0) for r in found) == sorted(
        (i or 0, f"{slow_fingerprint(t):016x}", expected.get(i, 0)) for i, t, _ in rows
    )
    assert simhash.simhash_duplicates(df.where(F.lit(False))).collect() == []
