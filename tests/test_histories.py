"""Issue reports and station histories against rows worked out by hand, on the
panel of ``tests/panel.py`` and on readings made up here."""

from __future__ import annotations

import pytest

from dockpulse.operators import quality
from dockpulse.operators.staging import staging_snapshots
from dockpulse.schema import RAW_SCHEMA
from tests.panel import B1, panel_rows
from tests.test_literal_results import rows
from tests.test_planning_and_flows import BIN, NOON, readings


@pytest.fixture(scope="module")
def gappy(spark):
    """Two stations with gaps, a repeated reading, and readings without a key."""
    bins = [(0, 1, 0, "OK"), (0, 1, 0, "OK"), (1, 1, 0, "OK"), (4, 1, 0, "OK"), (5, 1, 9, "OK"), (6, 1, 9, "OK"),
            (2, 2, 0, "CLOSED"), (9, 2, 3, "OK"), (20, None, 0, "OK")]
    return readings(spark, *[(NOON + b * BIN, s, bikes, 9, status) for b, s, bikes, status in bins], (None, 1, 0, 9, "OK"))


def test_issue_codes(spark, tmp_path):
    odd = (None, B1, 5, -2, 1, 3, 4, "ok", 48.0, 2.0, None, 1.0, 1.0, float("nan"))
    table = spark.createDataFrame([*panel_rows(), panel_rows()[3], odd], RAW_SCHEMA)
    clean, quarantine = quality.write_clean_and_quarantine(table, str(tmp_path / "rows"))
    found = spark.read.schema(quality.ISSUE_SCHEMA).parquet(quarantine).collect()
    assert sorted((r["station_id"], r["bikes"], r["issues"]) for r in found) == [
        (1, 12, ["missing_value", "over_capacity"]),
        (2, 5, ["repeated_key"]), (2, 5, ["repeated_key"]),
        (2, 8, ["inconsistent_total"]),
        (4, -1, ["negative_count"]),
        (5, -2, ["missing_key", "missing_value", "negative_count", "inconsistent_total", "unexpected_status"]),
    ]
    assert spark.read.parquet(clean).count() == 14 - 6


def test_exact_duplicates(spark):
    odd = (None, B1, 5, 2, 9, 2, 0, None, float("nan"), 2.0, "a", None, 1.0, 1.0)
    other = (*odd[:10], "A", *odd[11:])
    table = spark.createDataFrame([odd, odd, odd, other, *panel_rows(), panel_rows()[0]], RAW_SCHEMA)
    assert rows(quality.exact_duplicate_rows(table), "station_id", "name", "copies") == [(1, "Old", 2), (5, "a", 3)]
