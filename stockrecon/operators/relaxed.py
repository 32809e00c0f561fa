"""Comparisons under the keys a case-insensitive source database would see.

``fold`` removes trailing spaces and lower-cases. These jobs show what changes when
keys compare folded: spellings that differ only so, and the reconciliation under
folded keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.config import COMPARED_DEPOTS
from stockrecon.functions.text import fold_key
from stockrecon.operators.reconcile import stock_columns

FOLDED = ("sku", "category", "lot")


def _folded(df: DataFrame) -> DataFrame:
    return df.select("*", *[fold_key(c).alias(f"f_{c}") for c in FOLDED])


def key_spelling_conflicts(erp_stock: DataFrame, wms_stock: DataFrame) -> DataFrame:
    """Key spellings of the two systems that are equal folded but differ byte for byte,
    with the quantity each side holds under exactly that spelling."""
    erp = (_folded(erp_stock.where(F.col("lot").isNotNull()))
           .groupBy("sku", "lot", "category", "f_sku", "f_lot", "f_category")
           .agg(F.sum("erp_qty").alias("erp_qty")))
    wms = (_folded(wms_stock.where(F.col("lot").isNotNull()))
           .groupBy("sku", "lot", "category", "f_sku", "f_lot", "f_category")
           .agg(F.sum("wms_qty").alias("wms_qty")))
    e, w = erp.alias("e"), wms.alias("w")
    on = [F.col(f"e.f_{c}") == F.col(f"w.f_{c}") for c in FOLDED]
    differs = reduce(lambda a, b: a | b, [F.col(f"e.{c}") != F.col(f"w.{c}") for c in FOLDED])
    return (e.join(w, on, "inner").where(differs)
            .select(F.col("e.sku").alias("erp_sku_key"), F.col("e.lot").alias("erp_lot"),
                    F.col("e.category").alias("erp_category"), F.col("w.sku").alias("wms_sku"),
                    F.col("w.lot").alias("wms_lot"), F.col("w.category").alias("wms_category"),
                    "e.erp_qty", "w.wms_qty"))


def reconcile_relaxed_keys(wms_stock: DataFrame, erp_stock: DataFrame,
                           depots: tuple[str, ...] = COMPARED_DEPOTS) -> DataFrame:
    """The default reconciliation with sku, category and lot compared folded.

    WMS lines with a lot stay as they are; lotless lines are summed per folded
    (sku, category) and shown with the smallest spelling of the group. ERP rows that
    differ only by folding sum together. Depots, item types and qualities stay
    byte-exact.
    """
    erp = (_folded(erp_stock.where(F.col("depot").isin(*depots)))
           .groupBy("f_sku", "f_category", "f_lot", "item_type")
           .agg(*[F.sum(F.when(F.col("depot") == d, F.col("erp_qty")).otherwise(F.lit(0.0)))
                  .alias(f"stock_{d}") for d in depots]))
    wms = _folded(wms_stock)
    with_lot = wms.where(F.col("lot").isNotNull()).select(
        "sku", "lot", "quality", "category", "wms_qty", "f_sku", "f_category", "f_lot")
    lotless = (wms.where(F.col("lot").isNull()).groupBy("f_sku", "f_category")
               .agg(F.min("sku").alias("sku"), F.min("category").alias("category"),
                    F.sum("wms_qty").alias("wms_qty"))
               .select("sku", F.lit(None).cast("string").alias("lot"),
                       F.lit(None).cast("string").alias("quality"), "category", "wms_qty",
                       "f_sku", "f_category", F.lit(None).cast("string").alias("f_lot")))
    side = with_lot.unionByName(lotless)
    joined = side.join(erp, [side["f_sku"] == erp["f_sku"], side["f_category"] == erp["f_category"],
                             side["f_lot"].eqNullSafe(erp["f_lot"])], "left")
    stocks = [F.coalesce(erp[c], F.lit(0.0)).alias(c) for c in stock_columns(depots)]
    out = joined.select(side["sku"], side["lot"], side["quality"], erp["item_type"],
                        side["category"], side["wms_qty"], *stocks)
    total = reduce(lambda a, b: a + b, [F.col(c) for c in stock_columns(depots)])
    return (out.withColumn("erp_total", total)
            .withColumn("gap", F.col("wms_qty") - F.col("erp_total")))
