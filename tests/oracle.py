"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("candidate_filings", "asset_declarations", "seat_counts")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return x == y


def assert_same(spark_df, folder: str, sql: str, digits: int = 7, rel: float = 1e-9):
    """Same columns and, after an order-insensitive sort, the same rows.

    Rows are sorted on values rounded to ``digits`` significant digits and
    compared with a relative tolerance, so floating-point results that
    differ only in the last bits still match.
    """
    cols, expected = duck(folder, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a = sorted(((normalise([r], digits)[0], normalise([r], 17)[0]) for r in got), key=lambda t: (_key(t[0]), _key(t[1])))
    b = sorted(((normalise([r], digits)[0], normalise([r], 17)[0]) for r in expected), key=lambda t: (_key(t[0]), _key(t[1])))
    assert len(a) == len(b), (len(a), len(b))
    for (_, x), (_, y) in zip(a, b):
        assert _close(x, y, rel), (x, y)
