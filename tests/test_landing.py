"""Landing rules against a plain sequential replay of the deliveries, and
the idempotency laws of landing and loading."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from dockpulse.plans import jobs, landing
from dockpulse.schema import RAW_COLUMNS
from dockpulse.session import run_dir
from dockpulse.sources import deliveries


def replay(delivered, manifest):
    """Apply deliveries one by one, as the landing rules read."""
    state = {r["object_name"]: r["source_sha256"] for r in manifest}
    out = {}
    for d in sorted(delivered, key=lambda r: (r["delivered_at"], r["delivery_id"])):
        content = d["content"]
        names = d["column_names"] or []
        valid = content is not None and all(c in names for c in RAW_COLUMNS) and d["row_count"] != 0
        sha = hashlib.sha256(content).hexdigest() if content is not None else None
        obj = d["object_name"]
        if not valid:
            action = "rejected"
        elif obj not in state:
            action = "landed"
        elif state[obj] is not None and state[obj] == sha:
            action = "skipped"
        elif d["overwrite"]:
            action = "replaced"
        else:
            action = "refused"
        if action in ("landed", "replaced"):
            state[obj] = sha
        out[d["delivery_id"]] = (obj, action, sha, state.get(obj))
    return out, state


def test_actions_match_sequential_replay(spark):
    for sf in ("sf0.01", "sf0.1", "odd"):
        tables = os.path.join(os.environ["TEST_DATA_DIR"], sf)
        if not os.path.isdir(tables):
            continue
        dels = jobs.deliveries_df(spark, tables)
        man = jobs.manifest_df(spark, tables)
        expected, final_state = replay(dels.collect(), man.collect())
        got = {
            r["delivery_id"]: (r["object_name"], r["action"], r["sha256"], r["state_sha256"])
            for r in landing.idempotent_landing(dels, man).collect()
        }
        assert got == expected, sf
        after = {r["object_name"]: r["source_sha256"] for r in landing.manifest_after(landing.landing_actions(dels, man), man).collect()}
        assert after == final_state, sf


def test_verdicts(spark):
    names = [c for c in RAW_COLUMNS if c not in ("lat", "bikes")]
    facts = [
        (1, None, RAW_COLUMNS, 5), (2, b"x", names, 0), (3, b"x", None, 5),
        (4, b"x", RAW_COLUMNS, 0), (5, b"x", [*RAW_COLUMNS, "extra"], 5), (6, b"", RAW_COLUMNS, None),
    ]
    table = spark.createDataFrame(
        [(i, f"file-{i}", content, columns, n) for i, content, columns, n in facts],
        "delivery_id long, object_name string, content binary, column_names array<string>, row_count long")
    assert [tuple(r) for r in deliveries.source_contract(table).orderBy("delivery_id").collect()] == [
        (1, "file-1", "missing_file", None, None, 5),
        (2, "file-2", "missing_columns", ["bikes", "lat"], 12, 0),
        (3, "file-3", "missing_columns", sorted(RAW_COLUMNS), None, 5),
        (4, "file-4", "no_rows", [], 14, 0),
        (5, "file-5", "valid", [], 15, 5),
        (6, "file-6", "valid", [], 14, None),
    ]


def test_landing_reads_the_bytes_once(spark, odd_dir):
    plan = landing.landing_actions(jobs.deliveries_df(spark, odd_dir), jobs.manifest_df(spark, odd_dir))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Relation") == 2 and text.count("sha2(") == 1


def test_rerun_with_resulting_manifest_changes_nothing(spark, odd_dir):
    dels = jobs.deliveries_df(spark, odd_dir)
    root = run_dir(spark, "landing-test")
    landing.land_deliveries(spark, dels, jobs.manifest_df(spark, odd_dir), root)
    manifest = spark.read.parquet(f"{root}/manifest")
    again = landing.idempotent_landing(dels, manifest)
    assert again.filter(F.col("action").isin("landed", "replaced")).count() == 0
    data = spark.read.parquet(f"{root}/data")
    assert set(data.columns) >= {"object_name", "sha256", "content", "source"}
    assert data.filter(F.sha2("content", 256) != F.col("sha256")).count() == 0


def test_load_once_loads_then_skips(spark, small_dir):
    raw = jobs.raw(spark, small_dir)
    root = run_dir(spark, "load-test")
    name = "raw_load_test_" + root.rsplit("-", 1)[-1]
    first = landing.load_once(spark, raw, name, f"{root}/raw").first()
    second = landing.load_once(spark, raw.limit(3), name, f"{root}/raw").first()
    assert first["action"] == "loaded" and first["table_columns"] == 14
    assert second["action"] == "skipped" and second["table_columns"] is None
    assert first["table_rows"] == second["table_rows"] == raw.count()


def test_interrupted_landing_redone_lands_nothing_twice(spark, odd_dir):
    dels = jobs.deliveries_df(spark, odd_dir)
    manifest = jobs.manifest_df(spark, odd_dir)
    root = run_dir(spark, "landing-redo")
    # The same deliveries applied twice from the same starting manifest, as
    # when a run stops after writing data but before the manifest.
    landing.land_deliveries(spark, dels, manifest, root)
    landing.land_deliveries(spark, dels, manifest, root)
    data = spark.read.parquet(f"{root}/data")
    landed = landing.idempotent_landing(dels, manifest).filter(F.col("action").isin("landed", "replaced"))
    assert data.count() == landed.count()
    assert data.select("delivery_id").distinct().count() == landed.count()
