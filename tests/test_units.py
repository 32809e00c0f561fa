"""Single behaviours: cleaning quirks, extract fan-out, allocation edge cases.
All codes and quantities are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from stockrecon.operators import allocate as alloc
from stockrecon.operators import standardize
from stockrecon.sources import extract
from stockrecon.sources.tables import ERP_ALIASES, ERP_ITEMS, ERP_LOCATIONS

from helpers import expected, rows

N = None
ERP_STOCK = ("sku string, erp_sku string, lot string, depot string, category string, "
             "item_type string, erp_qty double, is_sms int, is_150 int")
WMS_STOCK = "sku string, lot string, quality string, wms_qty double, category string"
DEMANDS = "sku string, lot string, category string, depot string, demand double, copies long"


def _locations(spark, data):
    return spark.createDataFrame([(*r, N) for r in data], ERP_LOCATIONS)


def test_alias_rows_repeat_stock(spark):
    locs = _locations(spark, [("I1", "100", "STOCK", "L", 5.0), ("I2", "100", "STOCK", "L", 3.0)])
    aliases = spark.createDataFrame([
        ("I1", 3, "WMS", "W1"), ("I1", 3, "WMS", "W9"),  # two aliases: stock under each
        ("I2", 3, "WMS", "W2"), ("I2", 3, "WMS", "W2"),  # the same alias twice: doubled
        ("I2", 1, "WMS", "X"), ("I2", 3, "EAN", "Y"),    # not WMS aliases
    ], ERP_ALIASES)
    items = spark.createDataFrame([("I1", "A01", N, N), ("I2", "A06", N, N)], ERP_ITEMS)
    out = extract.extract_erp_stock(locs, aliases, items)
    assert rows(out, ["SKU", "WMS", "Quantite"]) == expected(
        [("I1", "W1", 5), ("I1", "W9", 5), ("I2", "W2", 6)])


def test_extract_drops_external_and_missing_depots_and_keeps_nan(spark):
    locs = _locations(spark, [("I1", N, "STOCK", "L", 1.0), ("I1", "300", "STOCK", "L", 1.0),
                              ("I1", "100", "STOCK", "L", float("nan")),
                              ("I1", "100", "STOCK", "L", 2.0),
                              ("I2", "150", "STOCK", N, N)])
    empty_aliases = spark.createDataFrame([], ERP_ALIASES)
    empty_items = spark.createDataFrame([], ERP_ITEMS)
    out = extract.extract_erp_stock(locs, empty_aliases, empty_items)
    assert rows(out, ["SKU", "Depot", "Type", "Quantite", "WMS"]) == expected(
        [("I1", "100", N, float("nan"), "N/A"), ("I2", "150", N, N, "N/A")])


def test_lot_tokens_and_whitespace(spark):
    raw = spark.createDataFrame([
        ("\tK1 ", "A01", "100", "STOCK", "null", "1", "N/A"),
        ("K2", "A01", "100", "STOCK", "NONE", "1", "N/A"),
        ("K3", "A01", "100", "STOCK", " n/a ", "1", "N/A"),
        ("K4", "A01", "100", "STOCK", "　", "1", "N/A"),
        ("K5", "A01", "100", "STOCK", "nan", "1", "N/A"),
    ], "SKU string, Type string, Depot string, Emplacement string, Lot string, "
       "Quantite string, WMS string")
    out = standardize.standardize_erp(raw)
    assert rows(out, ["erp_sku", "lot"]) == expected(
        [("K1", "null"), ("K2", "NONE"), ("K3", "n/a"), ("K4", N), ("K5", N)])


def _allocate(spark, stock_rows, demand):
    erp = spark.createDataFrame(
        [("S", f"E{i}" if len(r) == 1 else r[1], N, "100", "STOCK", "A01", float(r[0]), 0, 0)
         for i, r in enumerate(stock_rows)], ERP_STOCK)
    demands = spark.createDataFrame([("S", N, "STOCK", "100", float(demand), 1)], DEMANDS)
    return alloc.update_lines(alloc.allocate(demands, erp)), alloc.unmet_demand(demands, erp)


def test_demand_beyond_positive_stock(spark):
    lines, unmet = _allocate(spark, [(4,), (0,), (-3,)], 10)
    assert rows(lines, ["STQI"]) == expected([(4,)])
    assert rows(unmet, ["demand", "available", "unmet"]) == expected([(10, 4, 6)])


def test_take_is_truncated_after_allocation(spark):
    lines, _ = _allocate(spark, [(7,), (4,)], 7.5)
    assert rows(lines, ["STQI"]) == expected([(7,), (0,)])


def test_ties_broken_by_erp_item(spark):
    lines, _ = _allocate(spark, [(5, "KB"), (5, "KA")], 6)
    assert rows(lines, ["ITNO", "STQI"]) == expected([("KA", 5), ("KB", 1)])


def test_no_positive_demand_gives_no_lines(spark):
    erp = spark.createDataFrame([("S", "E", N, "100", "STOCK", "A01", 5.0, 0, 0)], ERP_STOCK)
    withdrawals = spark.createDataFrame(
        [("S", N, "STOCK", 0.0, -1.0)], "sku string, lot string, category string, "
                                        "withdraw_100 double, withdraw_total double")
    lines = alloc.update_lines(alloc.allocate(alloc.withdrawal_demands(withdrawals), erp))
    assert lines.columns == list(alloc.UPDATE_LINE_COLUMNS)
    assert lines.count() == 0


def test_demands_need_depot_columns(spark):
    df = spark.createDataFrame([("S", N, "STOCK", 1.0)], "sku string, lot string, category string, x double")
    with pytest.raises(ValueError):
        alloc.withdrawal_demands(df)


def test_as_coded_demands_are_spread_independently(spark):
    erp = spark.createDataFrame([("S", "E", "L", "100", "STOCK", "A01", 5.0, 0, 0)], ERP_STOCK)
    withdrawals = spark.createDataFrame(
        [("S", "L", "STOCK", 3.0), ("S", "L", "STOCK", 3.0), ("S", "L", "STOCK", 4.0)],
        "sku string, lot string, category string, withdraw_100 double")
    lines = alloc.update_lines(alloc.allocate(alloc.withdrawal_demands(withdrawals, summed=False), erp))
    assert rows(lines, ["STQI"]) == expected([(3,), (3,), (4,)])
    summed = alloc.update_lines(alloc.allocate(alloc.withdrawal_demands(withdrawals), erp))
    assert rows(summed, ["STQI"]) == expected([(5,)])


def test_busy_key_spread_over_many_slices(spark):
    """One key holding every row, with many equal quantities: the running sum crosses
    slice boundaries and must still add up exactly."""
    n = 400
    erp = spark.range(n).select(
        F.lit("S").alias("sku"), F.format_string("E%04d", (F.col("id") % 37).cast("int")).alias("erp_sku"),
        F.lit(None).cast("string").alias("lot"), F.lit("100").alias("depot"),
        F.lit("STOCK").alias("category"), F.lit("A01").alias("item_type"),
        ((F.col("id") % 5) + 1).cast("double").alias("erp_qty"),
        F.lit(0).alias("is_sms"), F.lit(0).alias("is_150")).repartition(13)
    total = sum((i % 5) + 1 for i in range(n))
    demand = total - 17.5
    demands = spark.createDataFrame([("S", N, "STOCK", "100", demand, 1)], DEMANDS)
    taken = alloc.allocate(demands, erp).collect()
    assert abs(sum(r["take"] for r in taken) - demand) < 1e-9
    assert all(0 < r["take"] <= r["erp_qty"] for r in taken)
    ordered = sorted(taken, key=lambda r: (-r["erp_qty"], r["erp_sku"]))
    assert sum(1 for r in ordered if r["take"] < r["erp_qty"]) == 1
