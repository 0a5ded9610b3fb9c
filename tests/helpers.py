"""Comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(df, con, sql):
    rel = con.sql(sql)
    expected_cols = rel.columns
    expected = rel.fetchall()
    got = df.collect()
    assert df.columns == expected_cols
    a, b = bag(got), bag(expected)
    assert a == b, f"only spark: {list((a - b).items())[:3]} only oracle: {list((b - a).items())[:3]}"
    return got
