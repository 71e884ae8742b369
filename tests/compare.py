"""Row-by-row comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row, idx):
    out = []
    for i in idx:
        v = row[i]
        out.append((0, "") if v is None else (1, v))
    return tuple(out)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isinf(a) or isinstance(b, float) and math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_matches_sql(df, con, sql: str, keys: list[str], rel: float = 1e-9, abs_tol: float = 1e-9):
    got_cols = df.columns
    rel_res = con.sql(sql)
    want_cols = list(rel_res.columns)
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in rel_res.fetchall()]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    idx = [got_cols.index(k) for k in keys] if keys else list(range(len(got_cols)))
    got.sort(key=lambda r: _sort_key(r, idx))
    want.sort(key=lambda r: _sort_key(r, idx))
    bad = []
    for g, w in zip(got, want):
        for c, a, b in zip(got_cols, g, w):
            if not _close(a, b, rel, abs_tol):
                bad.append((c, a, b, g))
                break
        if len(bad) >= 5:
            break
    assert not bad, f"{len(bad)}+ rows differ, first: {bad[:5]}"
