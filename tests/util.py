"""Order-insensitive row comparison with a tolerance for doubles."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else repr(x)) for x in row)


def close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    return a == b


def compare_rows(got, want) -> str:
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    for a, b in zip(sorted(got, key=_key), sorted(want, key=_key)):
        if not close(a, b):
            return f"differs: {a!r} vs {b!r}"
    return "match"
