"""The hand-worked case: small extracts whose expected results were derived by hand
from the documented behaviour. Codes and quantities are made up for the test."""

from __future__ import annotations

import pytest
from stockrecon.operators import classify, standardize

from helpers import expected, rows

N = None
ERP_RAW = [
    (" KA1 ", "A01", "100", "STOCK", "L1 ", "10", "N/A"),
    ("KA1", "A01", "150", "STOCK", "L1", "5", "N/A"),
    ("KB1", "A01", "100", "STOCK", "", "7", "WB"),
    ("KB2", "A01", "100", "STOCK", N, "4", " WB "),
    ("KC1", "A06", "400", "NDISP", "L2", "9", ""),
    ("KD1", "A01", "200", "DES", "L3", "6", "N/A"),
    ("KE1", N, "100", "REJET", "N/A", "3", "N/A"),
    ("KF1", "A01", "100", "STOCK", "PO7", "abc", "nan"),
    ("KG1", "A01", "100", "STOCK", "None", "2", "WG"),
    ("KG2", "A06", "400", "STOCK", "NaN", "8", "WG"),
]
WMS_RAW = [
    ("KA1", "STD", "3", "L1"),
    ("WB", "STD", "1", N),
    ("WB", " STD", "1", ""),
    ("KC1", "CAT", "2", "L2"),
    ("KC1", "QUA", "3", "L2"),
    ("KD1", "BLO", "4", "L3"),
    ("KH1", "ZZZ", "5", N),
    ("WG", "STD", "12", N),
    ("KF1", "STD", "1", N),
]
PO_RAW = [("150", "PO7"), ("150", "PO7"), ("150", "L1 ")]


@pytest.fixture(scope="module")
def tables(spark):
    erp_raw = spark.createDataFrame(
        ERP_RAW, "SKU string, Type string, Depot string, Emplacement string, Lot string, "
                 "Quantite string, WMS string")
    wms_raw = spark.createDataFrame(
        WMS_RAW, "SKU string, Qualite_Origine string, Stock_en_VL string, Lot_1 string")
    po_raw = spark.createDataFrame(PO_RAW, "Depot string, PO string")
    erp_stock = classify.enrich_erp(standardize.standardize_erp(erp_raw), po_raw)
    wms_stock = classify.map_wms_quality(standardize.standardize_wms(wms_raw))
    return erp_stock, wms_stock


def test_erp_stock(tables):
    erp_stock, _ = tables
    assert rows(erp_stock) == expected([
        ("KA1", "KA1", "L1", "100", "STOCK", "A01", 10, 0, 0),
        ("KA1", "KA1", "L1", "150", "STOCK", "A01", 5, 0, 0),
        ("WB", "KB1", N, "100", "STOCK", "A01", 7, 0, 0),
        ("WB", "KB2", N, "100", "STOCK", "A01", 4, 0, 0),
        ("KC1", "KC1", "L2", "400", "NDISP", "A06", 9, 1, 0),
        ("KD1", "KD1", "L3", "200", "DES", "A01", 6, 0, 0),
        ("KE1", "KE1", N, "100", "REJET", "None", 3, 0, 0),
        ("KF1", "KF1", "PO7", "100", "STOCK", "A01", 0, 0, 1),
        ("WG", "KG1", N, "100", "STOCK", "A01", 2, 0, 0),
        ("WG", "KG2", N, "400", "STOCK", "A06", 8, 1, 0),
    ])
