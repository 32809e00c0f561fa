"""Alias components against a union-find, sketches within their error bounds, and the
source checks. Items and codes built here are made up for the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stockrecon.config import MISSING_TOKENS, WHITESPACE
from stockrecon.operators import aliases, approx, checks
from stockrecon.plans import queries as q
from stockrecon.sources.tables import ERP_ALIASES, ERP_LOCATIONS, read_source


def union_find_components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for item, code in links:
        a, b = find(("i", item)), find(("c", code))
        if a != b:
            parent[a] = b
    groups = {}
    for item, code in links:
        groups.setdefault(find(("i", item)), (set(), set()))
        groups[find(("i", item))][0].add(item)
        groups[find(("i", item))][1].add(code)
    out = {}
    for items, codes in groups.values():
        for item in items:
            out[item] = (min(items), len(items), len(codes))
    return out


def expected_links(rows):
    links = set()
    for itno, alwt, alwq, popn in rows:
        if alwt == 3 and alwq == "WMS" and popn is not None:
            code = popn.strip(WHITESPACE)
            if code not in MISSING_TOKENS:
                links.add((itno, code))
    return links


def test_components_of_a_chain(spark):
    data = [("I5", 3, "WMS", "A"), ("I3", 3, "WMS", "A"), ("I3", 3, "WMS", " B"),
            ("I9", 3, "WMS", "B\t"), ("I9", 3, "WMS", "C"), ("I1", 3, "WMS", "D"),
            ("I2", 3, "WMS", "N/A"), ("I4", 1, "WMS", "A"), ("I7", 3, "WMS", None)]
    df = spark.createDataFrame(data, ERP_ALIASES)
    got = {r["ITNO"]: (r["component"], r["items"], r["codes"])
           for r in aliases.alias_item_components(df).collect()}
    assert got == {"I3": ("I3", 3, 3), "I5": ("I3", 3, 3), "I9": ("I3", 3, 3), "I1": ("I1", 1, 1)}


def test_components_match_union_find(spark, small_root):
    df = read_source(spark, small_root, "erp_aliases")
    want = union_find_components(expected_links([tuple(r) for r in df.collect()]))
    got = {r["ITNO"]: (r["component"], r["items"], r["codes"])
           for r in aliases.alias_item_components(df).collect()}
    assert got == want


def test_distinct_lots_within_five_percent(spark, small_root):
    out = q.approx_distinct_lots(spark, small_root).collect()
    from stockrecon.plans.stock import StockTables

    exact = {r["depot"]: (r["n"], r["lots"]) for r in StockTables(spark, small_root).erp_stock
             .groupBy("depot").agg(F.count(F.lit(1)).alias("n"),
                                   F.countDistinct("lot").alias("lots")).collect()}
    for r in out:
        n, lots = exact[r["depot"]]
        assert r["lines"] == n
        assert abs(r["lots_estimate"] - lots) <= 0.05 * lots


def test_hot_codes(spark, small_root):
    units = read_source(spark, small_root, "wms_units")
    total = units.count()
    counts = {r["sku"]: r["n"] for r in units.groupBy(
        F.btrim("GECART", F.lit(WHITESPACE)).alias("sku")).agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["sku"]: r["rows_estimate"] for r in approx.hot_codes(units, 0.01).collect()}
    assert "W099999001" in got
    for sku, n in counts.items():
        if n >= 0.01 * total:
            assert sku in got
    for sku, est in got.items():
        assert counts[sku] >= 0.009 * total
        assert abs(est - counts[sku]) <= 0.001 * total


def test_schema_mismatch_fails_before_counting(spark, small_root):
    bad = read_source(spark, small_root, "erp_locations").withColumn("STQT", F.col("STQT").cast("string"))
    good = read_source(spark, small_root, "wms_units")
    with pytest.raises(checks.SchemaMismatch):
        checks.validate_sources({"erp_locations": bad, "wms_units": good})
    locations = read_source(spark, small_root, "erp_locations")
    with pytest.raises(checks.SchemaMismatch):
        checks.validate_sources({"erp_locations": locations.drop("WHSL"), "wms_units": good})
    # A column the reconciliation does not read may change.
    out = checks.validate_sources({"erp_locations": locations.drop("changed_at"), "wms_units": good})
    assert out.count() == 12


def test_checks_list_all_six_even_at_zero(spark):
    clean = spark.createDataFrame([("I1", "100", "STOCK", "L", 1.0, None)], ERP_LOCATIONS)
    out = checks.source_check_counts(clean, checks.STOCK_SOURCES[0]).collect()
    assert {r["check"]: r["violations"] for r in out} == {
        "rows": 1, "null_key": 0, "padded_text": 0, "bad_quantity": 0,
        "negative_quantity": 0, "repeated_rows": 0}


def test_quarantine_and_clean_input_partition_the_rows(spark, small_root):
    for spec in checks.STOCK_SOURCES:
        df = read_source(spark, small_root, spec.table)
        assert (checks.quarantined_rows(df, spec).count() + checks.clean_rows(df, spec).count()
                == df.count())
