"""Vector searches against all pairs, and url rules against plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockpulse.llm import neighbours, topk, urls

SCHEMA = "vec_id long, embedding array<double>, score string"


@pytest.fixture(scope="module")
def vectors():
    """Clusters of whole-number vectors; many rows share one vector."""
    rng = np.random.default_rng(3)
    centres = rng.integers(-400, 400, (12, 16))
    rows = (centres[rng.integers(0, 12, 900)] + rng.integers(-60, 60, (900, 16))).astype(float)
    rows[300:600] = rows[0]
    return rows


def ranked(rows):
    out: dict[int, list[tuple[int, float]]] = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def as_table(spark, vectors):
    odd = [(2000, None, ""), (2001, [None] * 16, ""), (2002, [float("nan")] * 16, ""), (2003, [], ""), (2004, [float("inf")] * 16, "")]
    return spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)] + odd, SCHEMA)


def test_top_k_is_exact(spark, vectors):
    table = as_table(spark, vectors)
    found = ranked(topk.search_top_k(table, table.where("vec_id % 100 = 0"), 10).collect())
    ids = np.arange(len(vectors))
    assert sorted(found) == list(range(0, 900, 100))
    for query, matches in found.items():
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((ids, -scores)) if i != query][:10]
        assert matches == [(i, scores[i]) for i in best]


def test_neighbours_reach_the_recall(spark, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    table = as_table(spark, vectors)
    found = ranked(neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), 10).collect())
    ids, hits = np.arange(len(vectors)), 0
    assert sorted(found) == list(range(0, 900, 100))
    for query, matches in found.items():
        distance = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        best = [i for i in np.lexsort((ids, distance)) if i != query][:10]
        hits += len({i for i, _ in matches} & set(best))
        assert len(matches) == 10 and all(s == distance[i] for i, s in matches)
    assert hits >= 0.9 * 10 * len(found)


def test_neighbours_among_near_copies_reach_the_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(3000, 32))
    copies = rng.permutation(3000)[:1000]
    rows[copies] = rows[0] + rng.normal(size=(1000, 32)) * 0.001
    table, asked = as_table(spark, rows), copies[:40].tolist()
    found = ranked(neighbours.nearest_neighbours(table, table.where(F.col("vec_id").isin(asked)), 10).collect())
    hits = 0
    for query in asked:
        distance = np.square(rows - rows[query]).sum(axis=1)
        hits += len({i for i, _ in found[query]} & set(np.argsort(distance)[1:11].tolist()))
    assert hits >= 0.95 * 10 * len(asked)


def test_windows_stay_small_where_vectors_form_clusters(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    reaches, fit = [], neighbours.fitted_reach

    def fitted(placed, asked, k):
        reach = fit(placed, asked, k)
        reaches.append((reach.first()["reach"], placed.agg(F.max("place")).first()[0]))
        return reach

    monkeypatch.setattr(neighbours, "fitted_reach", fitted)
    rng = np.random.default_rng(5)
    clusters = rng.normal(size=(100, 32))[rng.integers(0, 100, 4000)] + rng.normal(size=(4000, 32)) * 0.01
    for rows in (clusters, rng.normal(size=(4000, 32))):
        table = as_table(spark, rows)
        found = ranked(neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), 10).collect())
        hits = 0
        for query, matches in found.items():
            distance = np.square(rows - rows[query]).sum(axis=1)
            hits += len({i for i, _ in matches} & set(np.argsort(distance)[1:11].tolist()))
        assert hits >= 0.9 * 10 * len(found)
    (near, blocks), (far, _) = reaches
    assert near <= 1 < far and blocks > 50


def test_repeated_rows_take_one_place(spark):
    rng = np.random.default_rng(4)
    rows = rng.integers(-400, 400, (400, 16)).astype(float)
    rows[1:4] = rows[0] + rng.integers(-20, 20, (3, 16))
    table = as_table(spark, rows)
    # id 1 has one vector many times, id 2 many vectors
    others = [(2, (rows[0] + i % 9).tolist(), "") for i in range(40)]
    table = table.union(spark.createDataFrame([(1, rows[1].tolist(), "")] * 60 + others, SCHEMA)).coalesce(1)
    held = {i: [v] for i, v in enumerate(rows)}
    held[2] += [np.array(v) for _, v, _ in others]
    asked = table.where("vec_id = 0")
    product = {i: max(v @ rows[0] for v in own) for i, own in held.items() if i}
    distance = {i: min(np.sqrt(np.square(v - rows[0]).sum()) for v in own) for i, own in held.items() if i}
    best = sorted(product.items(), key=lambda x: (-x[1], x[0]))[:10]
    nearest = sorted(distance.items(), key=lambda x: (x[1], x[0]))[:10]
    assert ranked(topk.search_top_k(table, asked, 10).collect()) == {0: best}
    assert ranked(neighbours.nearest_neighbours(table, asked, 10).collect()) == {0: nearest}


def test_hilbert_neighbours_touch():
    side = np.arange(16)
    cells = np.array([(x, y) for x in side for y in side])
    order = cells[np.argsort(neighbours.hilbert_keys(cells, 4))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_searches_of_nothing(spark, vectors):
    none = as_table(spark, vectors[:1]).limit(0)
    assert topk.search_top_k(none, none, 3).isEmpty()
    assert neighbours.nearest_neighbours(none, none, 3).isEmpty()


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
URLS = [
    None, "", "no scheme", "http://", "http://Example.COM/en/1?x=/de/", "https://www.example.com/en/", "http://a.www.example.com/en/x",
    "http://example-x.com/en/", "http://notexample.com/en/", "http://net/es/1", "http://a.net/es", "http://a.net/es/#top", "ftp://b.org/es/", "http://com", "x://y://com/",
]


def plain_verdict(url):
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    cut = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else "allow"


def test_url_rules_equal_plain_python(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS * 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r["page_id"]: tuple(r)[1:] for r in urls.judge_urls(pages, rules).collect()}
    assert found == {i: plain_verdict(u) for i, u, _ in rows}
    assert urls.judge_urls(pages.limit(0), rules).isEmpty()
    assert urls.judge_urls(pages, rules.limit(0)).where(F.col("rule").isNotNull()).isEmpty()
