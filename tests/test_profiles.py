"""Reconciliation profiles from configuration, folded keys, and key tracing. Codes and
quantities built here are made up for the test."""

from __future__ import annotations

import pytest

from stockrecon.config import flow_from_spec
from stockrecon.operators import relaxed

from helpers import rows

ERP_STOCK = ("sku string, erp_sku string, lot string, depot string, category string, "
             "item_type string, erp_qty double, is_sms int, is_150 int")
WMS_STOCK = "sku string, lot string, quality string, wms_qty double, category string"
N = None

DEFAULT_SPECS = [
    {"name": "with_lot", "lot_mode": "with_lot", "erp_keys": ["category", "lot", "item_type", "sku"],
     "join_keys": ["category", "lot", "sku"]},
    {"name": "no_lot", "lot_mode": "no_lot", "sum_wms": True, "wms_keys": ["category", "sku"],
     "erp_keys": ["category", "item_type", "sku"], "join_keys": ["sku", "category"]},
]


def test_flow_settings_are_checked():
    with pytest.raises(ValueError):
        flow_from_spec({**DEFAULT_SPECS[0], "lot_mode": "some"})
    with pytest.raises(ValueError):
        flow_from_spec({**DEFAULT_SPECS[0], "colour": "red"})
    with pytest.raises(ValueError):
        flow_from_spec({**DEFAULT_SPECS[1], "wms_keys": []})


def _respell(df, fn):
    from pyspark.sql import functions as F
    return df.select(*[fn(F.col(c)).alias(c) if c in ("sku", "lot", "category") else F.col(c)
                       for c in df.columns])


def test_folded_keys_ignore_case_and_trailing_spaces(spark):
    from pyspark.sql import functions as F

    erp = spark.createDataFrame([
        ("Sa", "E1", "Lx", "100", "STOCK", "A01", 5.0, 0, 0),
        ("sa ", "E2", "lx", "150", "stock", "A01", 2.0, 0, 0),
        ("Sb", "E3", N, "400", "NDISP", "A06", 3.0, 0, 0),
        ("Sc", "E4", "L1", "100", "STOCK", "A01", 7.0, 0, 0),
    ], ERP_STOCK)
    wms = spark.createDataFrame([
        ("SA", "LX ", "STD", 4.0, "Stock"), ("sb", N, "CAT", 1.0, "ndisp"),
        ("SB ", N, "QUA", 2.0, "NDISP"), ("Sc", "l1", "STD", 9.0, "STOCK"),
    ], WMS_STOCK)
    qty = ["wms_qty", "stock_100", "stock_150", "stock_400", "erp_total", "gap"]
    base = rows(relaxed.reconcile_relaxed_keys(wms, erp), qty)
    assert rows(relaxed.reconcile_relaxed_keys(_respell(wms, F.upper), _respell(erp, F.lower)), qty) == base
    padded = _respell(erp, lambda c: F.when(c.isNotNull(), F.concat(c, F.lit("  "))))
    assert rows(relaxed.reconcile_relaxed_keys(wms, padded), qty) == base
    by_sku = {r["sku"].lower().strip(): r["erp_total"] for r in
              relaxed.reconcile_relaxed_keys(wms, erp).collect()}
    assert by_sku == {"sa": 7.0, "sb": 3.0, "sc": 7.0}
