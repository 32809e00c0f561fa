"""Audit queries over the stock tables: returns left out, comparison over every depot,
ERP-only stock, blind spots and key tracing.

Joins that involve the lot always also key on ``sku`` and ``category``: lotless rows are
common, and a join on the lot alone would send all of them to one partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.config import (
    ALL_DEPOTS,
    COMPARED_DEPOTS,
    ERP_RETURN_CATEGORY,
    WMS_RETURN_QUALITY,
)
from stockrecon.operators.reconcile import key_equals, pivot_depots, stock_columns

MATCH_KEYS = ("sku", "category", "lot")


def not_equal_safe(c: str, value: str) -> Column:
    """True unless the column equals ``value``; a NULL counts as different."""
    return ~F.col(c).eqNullSafe(F.lit(value))


def exclude_returns(wms_stock: DataFrame, erp_stock: DataFrame) -> DataFrame:
    """Both stock tables in one, returned goods left out (WMS quality ``RET``, ERP
    category ``RETOUR``, byte for byte)."""
    wms = wms_stock.where(not_equal_safe("quality", WMS_RETURN_QUALITY)).select(
        F.lit("WMS").alias("side"), "sku", "lot", F.col("quality").alias("code"),
        F.lit(None).cast("string").alias("depot"), F.col("wms_qty").alias("qty"))
    erp = erp_stock.where(not_equal_safe("category", ERP_RETURN_CATEGORY)).select(
        F.lit("ERP").alias("side"), "sku", "lot", F.col("category").alias("code"),
        "depot", F.col("erp_qty").alias("qty"))
    return wms.unionByName(erp)


def _with_total(df: DataFrame, depots: tuple[str, ...], name: str = "erp_total") -> DataFrame:
    return df.withColumn(name, reduce(lambda a, b: a + b, [F.col(c) for c in stock_columns(depots)]))


def compare_all_depots(wms_stock: DataFrame, erp_stock: DataFrame,
                       depots: tuple[str, ...] = ALL_DEPOTS) -> DataFrame:
    """Every WMS line against the ERP stock of every depot, per matched item type.

    WMS returns with a lot are left out; lotless lines are kept one by one. An unmatched
    line shows NULL item type and stock, so it stands out from matched zero stock.
    """
    wms = (wms_stock
           .where(F.col("lot").isNull() | not_equal_safe("quality", WMS_RETURN_QUALITY))
           .select("sku", "lot", "quality", "category", "wms_qty"))
    erp = _with_total(pivot_depots(erp_stock, depots, ("sku", "category", "lot", "item_type")), depots)
    joined = wms.join(erp, key_equals(wms, erp, MATCH_KEYS), "left")
    return joined.select(wms["sku"], wms["lot"], wms["quality"], erp["item_type"], wms["category"],
                         wms["wms_qty"], *[erp[c] for c in stock_columns(depots)], erp["erp_total"])


def nonzero_depot(comparison: DataFrame, depot: str = "400") -> DataFrame:
    """Comparison lines with a lot whose ``depot`` stock is not 0 (NULL counts as not 0)."""
    stock = F.col(f"stock_{depot}")
    return comparison.where(F.col("lot").isNotNull() & (stock.isNull() | (stock != 0)))


def missing_lots(erp_stock: DataFrame, wms_stock: DataFrame) -> DataFrame:
    """Distinct ERP lots (returns excluded) that no WMS line carries, whatever the SKU.

    Both sides are deduplicated before the set difference, so the many lotless rows
    reach the shuffle as a single NULL per task.
    """
    erp_lots = erp_stock.where(not_equal_safe("category", ERP_RETURN_CATEGORY)).select("lot").distinct()
    wms_lots = wms_stock.where(not_equal_safe("quality", WMS_RETURN_QUALITY)).select("lot").distinct()
    return erp_lots.subtract(wms_lots)


def wms_presence_keys(wms_stock: DataFrame, exclude_returns_with_lot: bool = False) -> DataFrame:
    """Distinct WMS keys ``(sku, category, lot)``; lotless rows give a NULL lot."""
    rows = wms_stock
    if exclude_returns_with_lot:
        rows = rows.where(F.col("lot").isNull() | not_equal_safe("quality", WMS_RETURN_QUALITY))
    return rows.select(*MATCH_KEYS).distinct()


def orphan_stock(erp_stock: DataFrame, wms_stock: DataFrame,
                 depots: tuple[str, ...] = ALL_DEPOTS) -> DataFrame:
    """ERP stock with no WMS counterpart, per (sku, category, lot, item type), spread over
    the depots. WMS returns with a lot do not count as a counterpart."""
    erp = _with_total(pivot_depots(erp_stock, depots, ("sku", "category", "lot", "item_type")), depots)
    keys = wms_presence_keys(wms_stock, exclude_returns_with_lot=True)
    return (erp.join(keys, key_equals(erp, keys, MATCH_KEYS), "left_anti")
            .select("sku", "category", "lot", "item_type", *stock_columns(depots), "erp_total"))


def depot_blind_spot(erp_stock: DataFrame, wms_stock: DataFrame,
                     compared: tuple[str, ...] = COMPARED_DEPOTS) -> DataFrame:
    """ERP rows outside the compared depots that a WMS key matches: the reconciliation
    leaves them out and the residuals do not list them."""
    outside = erp_stock.where(~F.col("depot").isin(*compared))
    keys = wms_presence_keys(wms_stock)
    return (outside.join(keys, key_equals(outside, keys, MATCH_KEYS), "left_semi")
            .select("erp_sku", "sku", "lot", "depot", "category", "erp_qty"))


TRACE_COLUMNS = ("stage", "sku", "lot", "category", "wms_qty", "erp_qty")


def trace_key(erp_stock: DataFrame, wms_stock: DataFrame, reconciliation: DataFrame,
              orphans: DataFrame, field: str = "sku", value: str = "W099999001") -> DataFrame:
    """Rows of every stage whose ``field`` (``sku`` or ``lot``) equals ``value``."""
    if field not in ("sku", "lot"):
        raise ValueError(f"field must be 'sku' or 'lot', not {field!r}")
    null_qty = F.lit(None).cast("double")

    def stage(df: DataFrame, name: str, wms_qty: Column, erp_qty: Column) -> DataFrame:
        return df.where(F.col(field) == value).select(
            F.lit(name).alias("stage"), "sku", "lot", "category",
            wms_qty.alias("wms_qty"), erp_qty.alias("erp_qty"))

    parts = [
        stage(erp_stock, "erp_stock", null_qty, F.col("erp_qty")),
        stage(wms_stock, "wms_stock", F.col("wms_qty"), null_qty),
        stage(reconciliation, "reconciliation", F.col("wms_qty"), F.col("erp_total")),
        stage(orphans, "orphans", null_qty, F.col("erp_total")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
