"""Row-set comparison of a Spark DataFrame with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "loan_extracts", "loan_status_events", "score_outcomes", "scorecard_weights", "tuning_grid",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.{digits}g}")
    return v


def _same(a, b, digits: int) -> bool:
    """Equal, or doubles that were rounded apart."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1.01 * 10.0 ** (1 - digits))
    return a == b


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_equal(spark_df, con, sql: str, digits: int = 9):
    """Return (ok, message) comparing rows as multisets, doubles to ``digits`` digits or nearly so."""
    got_cols = spark_df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(_norm(v, digits) for v in r) for r in res.fetchall()]
    got = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    if len(got) != len(want):
        return False, f"row counts differ: spark {len(got)} vs sql {len(want)}"
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(got_s, want_s):
        if not all(map(lambda x, y: _same(x, y, digits), a, b)):
            return False, f"first differing row:\n spark {a}\n sql   {b}"
    return True, "ok"
