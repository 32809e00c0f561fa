"""Cases worked out by hand for alias groups, folded keys, snapshots and gap splits."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockrecon.functions.text import fold_key
from stockrecon.operators import reports
from stockrecon.operators.aliases import alias_item_components
from stockrecon.operators.allocate import withdrawal_demands
from stockrecon.plans import queries

from helpers import expected, rows

GAPS = "sku string, category string, lot string, gap double"


def test_a_long_chain_of_aliases_is_one_component(spark):
    links = [(f"I{i:04d}", 3, "WMS", f"W{i + j}") for i in range(1000) for j in (0, 1)]
    found = alias_item_components(spark.createDataFrame(links, "ITNO string, ALWT int, ALWQ string, POPN string"))
    assert found.count() == 1000
    assert rows(found.select("component", "items", "codes").distinct()) == expected([("I0000", 1000, 1001)])


def test_keys_fold_letter_by_letter(spark):
    df = spark.createDataFrame([("LO\u03a3 ",), ("LO\u03c3",), ("\u0130",)], "k string")
    assert [r.k for r in df.select(fold_key("k").alias("k")).collect()] == ["lo\u03c3", "lo\u03c3", "i"]


def test_long_depot_names_stay_whole(spark):
    depot = "d" * 100
    df = spark.createDataFrame([("S", "L", "STOCK", 2.0)], f"sku string, lot string, category string, withdraw_{depot} double")
    assert withdrawal_demands(df).first()["depot"] == depot


def test_results_of_two_snapshots_stay_readable(spark, small_root, odd_root):
    first = queries.extract_purchase_orders(spark, small_root)
    count = first.count()
    queries.extract_purchase_orders(spark, odd_root).count()
    assert first.agg(F.count("PO")).first()[0] <= first.count() == count


def test_drift_between_snapshots(spark):
    before = spark.createDataFrame([("a", "S", None, 2.0), ("b", "S", "L", 1.0), ("c", "S", "L", 3.0), ("d", "S", "L", 0.0)], GAPS)
    after = spark.createDataFrame([("a", "S", None, 2.0), ("c", "S", "L", 5.0), ("e", "S", "L", -1.0)], GAPS)
    found = reports.reconciliation_drift(before, after)
    assert rows(found) == expected([("a", "S", None, 2, 2, 0, "UNCHANGED"), ("b", "S", "L", 1, 0, -1, "RESOLVED"),
                                    ("c", "S", "L", 3, 5, 2, "CHANGED"), ("e", "S", "L", 0, -1, -1, "NEW")])


def test_gap_split_into_category_lot_and_missing(spark):
    # Lot L: 5 units under another category; lot M: 2 fewer than the net of lot L.
    gaps = spark.createDataFrame([("a", "S", "L", 8.0), ("a", "D", "L", -5.0), ("a", "S", "M", -2.0)], GAPS)
    assert rows(reports.gap_decomposition(gaps)) == expected([("a", 15, 5, 2, 1)])
