"""Run reference SQL in DuckDB over the source tables and compare with Spark results."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

SOURCE_TABLES = ("erp_items", "erp_aliases", "erp_orders", "erp_locations", "wms_units", "erp_locations_later", "wms_moves")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, root: str, sql: str) -> int:
    """Spark result and DuckDB result are equal as multisets, column names included."""
    cols, expected = duckdb_rows(root, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum((got - want).values())} extra, "
                             f"{sum((want - got).values())} missing\n extra {extra}\n missing {missing}")
    return sum(got.values())
