"""Order-insensitive comparison of query results, with float tolerance.

Rows are compared as plain Python values (Spark ``collect`` and DuckDB
``fetchall``), so NULL, NaN, integers and instants keep their identity.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, statement: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(statement)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple(
        (0, "") if v is None else (1, "nan") if isinstance(v, float) and math.isnan(v)
        else (1, f"{v:.6e}") if isinstance(v, float) else (1, repr(v))
        for v in row
    )


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    (acols, arows), (ecols, erows) = actual, expected
    assert acols == ecols, (acols, ecols)
    a = sorted(arows, key=_key)
    e = sorted(erows, key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(acols, ra, re_):
            assert _close(x, y, rel), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"
