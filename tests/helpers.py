"""Small helpers for comparing DataFrames with expected rows."""

from __future__ import annotations

import math
from collections import Counter


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) + 0.0
    if isinstance(value, int) and not isinstance(value, bool):
        return float(value)
    return value


def rows(df, cols=None) -> Counter:
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def expected(table, cols=None) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in table)
