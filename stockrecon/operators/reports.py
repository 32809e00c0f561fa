"""Summaries of the reconciliation, residual and withdrawal tables.

Plain grouped aggregations: Spark sums partially on the map side before the shuffle,
so a busy key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.operators.reconcile import pivot_depots, stock_columns


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def withdrawal_summary(lines: DataFrame) -> DataFrame:
    """Update lines per depot and location category: lines, distinct items, distinct
    non-empty lots and units."""
    return lines.groupBy("WHLO", "WHSL").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("ITNO").alias("items"),
        F.countDistinct(F.when(F.col("BANO") != "", F.col("BANO"))).alias("lots"),
        F.sum("STQI").cast("long").alias("units"),
    )


def post_withdrawal_balance(withdrawals: DataFrame) -> DataFrame:
    """Per category: totals before and after the withdrawals, surplus rows and the surplus
    rows the withdrawals clear."""
    surplus = F.col("gap") < 0
    return withdrawals.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("wms_qty").alias("wms_qty"),
        F.sum("erp_total").alias("erp_total"),
        F.sum("gap").alias("gap"),
        F.sum("withdraw_total").alias("withdraw_total"),
        F.sum("erp_total_after").alias("erp_total_after"),
        F.sum("gap_after").alias("gap_after"),
        _count_if(surplus).alias("surplus_rows"),
        _count_if(surplus & (F.abs(F.col("gap_after")) < 1e-9)).alias("cleared_rows"),
    )


def gap_by_category(reconciliation: DataFrame) -> DataFrame:
    """Reconciliation totals per category, repeated quantities counted as they stand."""
    return reconciliation.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("wms_qty").alias("wms_qty"),
        F.sum("erp_total").alias("erp_total"),
        F.sum("gap").alias("gap"),
        _count_if(F.col("gap") < 0).alias("surplus_lines"),
        _count_if(F.col("gap") > 0).alias("shortage_lines"),
        _count_if(F.col("item_type").isNull()).alias("unmatched_lines"),
    )


def gap_rollup(reconciliation: DataFrame) -> DataFrame:
    """Net gap per category and item type, with a subtotal per category and a grand total.

    ``grouping_id`` tells the subtotal rows from detail rows whose item type is NULL.
    """
    level = (F.when(F.grouping_id("category", "item_type") == 0, "detail")
             .when(F.grouping_id("category", "item_type") == 1, "category")
             .otherwise("total"))
    return (reconciliation.rollup("category", "item_type")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("gap").alias("gap"),
                 F.sum(F.greatest(-F.col("gap"), F.lit(0.0))).alias("surplus"),
                 F.sum(F.greatest(F.col("gap"), F.lit(0.0))).alias("shortage"),
                 level.alias("level"))
            .select("level", "category", "item_type", "lines", "gap", "surplus", "shortage"))


def two_sided_reconcile(wms_stock: DataFrame, erp_stock: DataFrame,
                        depots: tuple[str, ...] = ("100", "150", "200", "400")) -> DataFrame:
    """WMS and ERP stock per (sku, category, lot) from both sides, item types and
    qualities ignored, so nothing counts twice.

    Written as one union and one grouped sum rather than a full outer join: the two sides
    share a single shuffle with map-side partial sums, which a busy key cannot skew.
    """
    zero = F.lit(0.0)
    wms = wms_stock.select("sku", "category", "lot", F.col("wms_qty"), zero.alias("erp_qty"),
                           F.lit(1).alias("in_wms"), F.lit(0).alias("in_erp"))
    erp = erp_stock.where(F.col("depot").isin(*depots)).select(
        "sku", "category", "lot", zero.alias("wms_qty"), F.col("erp_qty"),
        F.lit(0).alias("in_wms"), F.lit(1).alias("in_erp"))
    both = wms.unionByName(erp).groupBy("sku", "category", "lot").agg(
        F.sum("wms_qty").alias("wms_qty"), F.sum("erp_qty").alias("erp_qty"),
        F.max("in_wms").alias("in_wms"), F.max("in_erp").alias("in_erp"))
    status = (F.when((F.col("in_wms") == 1) & (F.col("in_erp") == 1), "BOTH")
              .when(F.col("in_wms") == 1, "WMS_ONLY").otherwise("ERP_ONLY"))
    return both.select("sku", "category", "lot", "wms_qty", "erp_qty",
                       (F.col("wms_qty") - F.col("erp_qty")).alias("gap"), status.alias("status"))


def top_gaps(two_sided: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` SKUs with the largest absolute net gap, ranked 1 to ``n``.

    The sort and limit plan as a top-k (each task keeps its best ``n``), so only ``n``
    rows per task reach the final ranking.
    """
    per_sku = (two_sided.groupBy("sku").agg(F.sum("gap").alias("net_gap"))
               .withColumn("abs_gap", F.abs("net_gap")))
    order = [F.col("abs_gap").desc(), F.col("sku").asc()]
    top = per_sku.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def residual_summary(residual_rows: DataFrame) -> DataFrame:
    """Unmatched ERP stock per depot, category and reason."""
    return residual_rows.groupBy("depot", "category", "residual_reason").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("sku").alias("skus"),
        F.sum("erp_qty").alias("erp_qty"))


def stock_conservation_check(marked_erp_stock: DataFrame,
                             compared: tuple[str, ...] = ("100", "150", "400")) -> DataFrame:
    """Per depot: all ERP stock, the residual part, the matched part, and matched stock
    that no comparison covers (depots outside ``compared``).

    ``marked_erp_stock`` carries a boolean ``matched`` per row (see
    :func:`stockrecon.operators.residuals.mark_matched`), so one pass gives both sums.
    """
    is_compared = F.col("depot").isin(*compared)
    return (marked_erp_stock.groupBy("depot").agg(
        F.sum("erp_qty").alias("erp_qty"),
        F.sum(F.when(~F.col("matched"), F.col("erp_qty")).otherwise(F.lit(0.0))).alias("residual_qty"))
        .withColumn("matched_qty", F.col("erp_qty") - F.col("residual_qty"))
        .withColumn("compared", F.coalesce(is_compared, F.lit(False)))
        .withColumn("uncovered_qty",
                    F.when(F.col("compared"), F.lit(0.0)).otherwise(F.col("matched_qty"))))


def category_mismatch(erp_stock: DataFrame, wms_stock: DataFrame,
                      depots: tuple[str, ...] = ("100", "150", "200", "400")) -> DataFrame:
    """Lots both systems hold under no common category, with the categories of each side
    (sorted, byte order) and their quantities."""
    def side(df: DataFrame, qty: str, name: str) -> DataFrame:
        return df.where(F.col("lot").isNotNull()).groupBy("sku", "lot").agg(
            F.array_sort(F.collect_set("category")).alias(f"{name}_categories"),
            F.sum(qty).alias(qty))

    erp = side(erp_stock.where(F.col("depot").isin(*depots)), "erp_qty", "erp")
    wms = side(wms_stock, "wms_qty", "wms")
    return (erp.join(wms, ["sku", "lot"], "inner")
            .where(F.size(F.array_intersect("erp_categories", "wms_categories")) == 0)
            .select("sku", "lot", "erp_categories", "wms_categories", "erp_qty", "wms_qty"))


def po_lot_stock(erp_stock: DataFrame) -> DataFrame:
    """ERP stock on lots that are depot-150 purchase orders, per depot and category."""
    return erp_stock.where(F.col("is_150") == 1).groupBy("depot", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("lot").alias("lots"),
        F.countDistinct("sku").alias("skus"), F.sum("erp_qty").alias("erp_qty"))


def erp_stock_by_depot(erp_stock: DataFrame,
                       depots: tuple[str, ...] = ("100", "150", "200", "400")) -> DataFrame:
    """ERP stock spread into one column per physical depot, with the total."""
    wide = pivot_depots(erp_stock.where(F.col("depot").isin(*depots)), depots,
                        ("sku", "category", "lot", "item_type"))
    total = F.lit(0.0)
    for c in stock_columns(depots):
        total = total + F.col(c)
    return wide.withColumn("erp_total", total)


def negative_stock_report(erp_stock: DataFrame) -> DataFrame:
    """ERP stock lines with a negative quantity."""
    return erp_stock.where(F.col("erp_qty") < 0)


def items_without_master(erp_stock: DataFrame, missing_type: str = "None") -> DataFrame:
    """ERP stock of items whose type reads ``None`` (no item master row, or no type)."""
    return erp_stock.where(F.col("item_type") == missing_type).groupBy("erp_sku", "depot").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("erp_qty").alias("erp_qty"))


def alias_type_conflicts(erp_stock: DataFrame,
                         depots: tuple[str, ...] = ("100", "150", "400")) -> DataFrame:
    """Reconciliation keys whose compared ERP stock spans several item types."""
    return (erp_stock.where(F.col("depot").isin(*depots))
            .groupBy("sku", "category", "lot")
            .agg(F.countDistinct("item_type").alias("item_types"),
                 F.countDistinct("erp_sku").alias("items"),
                 F.sum("erp_qty").alias("erp_qty"))
            .where(F.col("item_types") > 1))


def quality_conflicts(wms_stock: DataFrame) -> DataFrame:
    """WMS keys with a lot held under several lines (qualities or sites)."""
    return (wms_stock.where(F.col("lot").isNotNull())
            .groupBy("sku", "lot", "category")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("quality").alias("qualities"),
                 F.sum("wms_qty").alias("wms_qty"))
            .where(F.col("lines") > 1))


def unmapped_qualities(wms_stock: DataFrame, unmapped: str = "UNMAPPED_REFLEX") -> DataFrame:
    """Quality codes the category table does not know, with the stock they carry."""
    return (wms_stock.where(F.col("category") == unmapped).groupBy("quality")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("sku").alias("skus"),
                 F.sum("wms_qty").alias("wms_qty")))


def unmatched_wms_stock(reconciliation: DataFrame) -> DataFrame:
    """WMS stock with no ERP match in the compared depots, per key."""
    return (reconciliation.where(F.col("item_type").isNull())
            .groupBy("sku", "category", "lot")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("quality").alias("qualities"),
                 F.sum("wms_qty").alias("wms_qty")))


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once, with their number of occurrences
    (NULL equals NULL, NaN equals NaN)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def _settled(value: Column) -> Column:
    """``value``, or 0 when it is only a rounding difference."""
    return F.when(F.abs(value) < 0.000001, F.lit(0.0)).otherwise(value)


def reconciliation_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Gap per (sku, category, lot) in two :func:`two_sided_reconcile` results, and whether
    it is NEW, RESOLVED, CHANGED or UNCHANGED. Keys without any gap are left out."""
    none = F.lit(0.0)
    both = (before.select("sku", "category", "lot", F.col("gap").alias("b"), none.alias("a"))
            .unionByName(after.select("sku", "category", "lot", none.alias("b"), F.col("gap").alias("a"))))
    gaps = both.groupBy("sku", "category", "lot").agg(_settled(F.sum("b")).alias("gap_before"),
                                                      _settled(F.sum("a")).alias("gap_after"))
    change = _settled(F.col("gap_after") - F.col("gap_before"))
    status = (F.when(F.col("gap_before") == 0, "NEW").when(F.col("gap_after") == 0, "RESOLVED")
              .when(F.col("change") == 0, "UNCHANGED").otherwise("CHANGED"))
    return (gaps.where((F.col("gap_before") != 0) | (F.col("gap_after") != 0))
            .withColumn("change", change).withColumn("status", status))


def gap_decomposition(two_sided: DataFrame) -> DataFrame:
    """Per SKU: units under another category of the same lot, units under another lot, and
    the net gap that remains when both are set off."""
    lots = two_sided.groupBy("sku", "lot").agg(F.sum(F.abs("gap")).alias("gross"), F.sum("gap").alias("net"))
    skus = lots.groupBy("sku").agg(F.sum("gross").alias("gross"), F.sum(F.abs("net")).alias("by_lot"),
                                   F.sum("net").alias("net"))
    return skus.select("sku", _settled(F.col("gross")).alias("gross_gap"),
                       _settled((F.col("gross") - F.col("by_lot")) / 2).alias("category_units"),
                       _settled((F.col("by_lot") - F.abs("net")) / 2).alias("lot_units"),
                       _settled(F.col("net")).alias("net_gap"))
