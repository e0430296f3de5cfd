"""Each query with a DuckDB statement returns the same rows as the
statement, on the deliberately dirty tables (NULLs, repeats, odd values)."""

from __future__ import annotations

import pytest

from dockpulse import sql
from dockpulse.plans import jobs
from tests.conftest import duck
from tests.frames import assert_same_rows, duck_rows, spark_rows

NAMES = sorted(sql.statements())


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, odd_dir, name):
    actual = spark_rows(getattr(jobs, name)(spark, odd_dir))
    expected = duck_rows(duck(odd_dir), sql.statement(name))
    assert_same_rows(actual, expected)
