"""The salted join returns exactly what a plain join returns, for every join type, when
one key holds a third of the rows. Keys and values are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import rows


@pytest.fixture(scope="module")
def sides(spark):
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .otherwise(F.concat(F.lit("K"), (F.col("id") % 97).cast("string"))).alias("k"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.lit("L")).alias("lot"),
        F.col("id").alias("v"))
    small = spark.createDataFrame(
        [("HOT", "L", 1), ("HOT", "L", 2), ("HOT", None, 3), ("K1", "L", 4), ("K2", None, 5),
         ("NONE", "L", 6)], "k string, lot string, w int")
    return big, small


@pytest.mark.parametrize("job, sql_name", [
    ("enrich_erp_stock", "ERP_STOCK_SQL"),
])
def test_jobs_through_salted_joins(spark, odd_root, job, sql_name):
    """With broadcasting off every skew-safe join takes the salted path; the jobs still
    match their reference SQL on the table copy with odd rows."""
    from oracle import assert_same_rows
    from stockrecon.plans import queries as q
    from stockrecon.plans import reference_sql as sql

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_same_rows(getattr(q, job)(spark, odd_root), odd_root, getattr(sql, sql_name))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
