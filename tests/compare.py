"""Row comparison helpers for checking DataFrame results against reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def canon_rows(rows) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in rows]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(actual, expected, ordered: bool = False):
    a = canon_rows(actual)
    e = canon_rows(expected)
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i} differs:\n  got      {x}\n  expected {y}"


def assert_matches_sql(df, con, sql: str, ordered: bool = False):
    expected = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected.columns], (df.columns, expected.columns)
    assert_same_rows(df.collect(), expected.fetchall(), ordered)
