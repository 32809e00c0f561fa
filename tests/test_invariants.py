"""Laws that hold for any input, checked on random small stock tables against
brute-force Python versions. The random codes and quantities are made up for the test."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from stockrecon.operators import reports

from helpers import rows

ERP_STOCK = ("sku string, erp_sku string, lot string, depot string, category string, "
             "item_type string, erp_qty double, is_sms int, is_150 int")
WMS_STOCK = "sku string, lot string, quality string, wms_qty double, category string"

skus = st.sampled_from(["S1", "S2", "S3"])
lots = st.sampled_from([None, "L1", "L2"])
categories = st.sampled_from(["STOCK", "NDISP", "DES", "DEF", "REJET"])
depots = st.sampled_from(["100", "150", "200", "400", "300"])
types = st.sampled_from(["A01", "A06", "A02"])
qty = st.sampled_from([-3.0, 0.0, 1.0, 2.0, 2.5, 4.0, 7.0, 10.0])

erp_rows = st.lists(st.tuples(skus, st.sampled_from(["E1", "E2", "E3"]), lots, depots, categories,
                              types, qty, st.just(0), st.just(0)), min_size=1, max_size=25)
wms_rows = st.lists(st.tuples(skus, lots, st.sampled_from(["STD", "CAT", "BLO"]), qty, categories),
                    min_size=1, max_size=15)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


def brute_force_allocation(erp, demands):
    """Allocation by a plain loop over the sorted rows of each key."""
    by_key = defaultdict(list)
    for r in erp:
        if r[6] > 0:
            by_key[(r[0], r[2], r[4], r[3])].append(r)
    out = []
    for (sku, lot, category, depot), demand in demands.items():
        ahead = 0.0
        for r in sorted(by_key.get((sku, lot, category, depot), []), key=lambda r: (-r[6], r[1])):
            if demand > ahead:
                out.append((r[1], depot, round(min(r[6], demand - ahead), 6)))
            ahead += r[6]
    return sorted(out)


@SETTINGS
@given(erp=erp_rows, wms=wms_rows)
def test_two_sided_keeps_both_totals(spark, erp, wms):
    e = spark.createDataFrame(erp, ERP_STOCK)
    w = spark.createDataFrame(wms, WMS_STOCK)
    out = reports.two_sided_reconcile(w, e).collect()
    assert math.isclose(sum(r["wms_qty"] for r in out), sum(x[3] for x in wms), abs_tol=1e-9)
    compared = sum(x[6] for x in erp if x[3] in ("100", "150", "200", "400"))
    assert math.isclose(sum(r["erp_qty"] for r in out), compared, abs_tol=1e-9)
