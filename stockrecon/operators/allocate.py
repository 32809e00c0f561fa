"""From withdrawals to ERP stock update lines.

1. :func:`withdrawal_demands` turns the ``withdraw_<d>`` columns into one demand row per
   key ``(sku, lot, category, depot)`` and positive amount.
2. :func:`allocate` spreads each demand over the ERP stock rows of its key that hold
   stock, largest first (ties by ERP item): a row takes ``min(erp_qty, demand - ahead)``
   while ``demand > ahead``, ``ahead`` being the stock of the rows before it. Demand the
   rows cannot cover is not allocated (see :func:`unmet_demand`).
3. :func:`update_lines` formats each taking row as an ERP stock update line.

The running sum ``ahead`` belongs to the stock rows alone, so it is computed once per key,
however many demands the key has, and without ever gathering one key in one task (see
:func:`stockrecon.operators.running.totals_before`). Only rows that the key's largest demand
reaches go on to meet the demands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.config import DEFAULT_EXPORT, ExportFormat
from stockrecon.operators.reconcile import key_equals
from stockrecon.operators.running import totals_before
from stockrecon.operators.withdraw import WITHDRAW_PREFIX
from stockrecon.sources.stages import save_scratch

DEMAND_KEYS = ("sku", "lot", "category", "depot")
UPDATE_LINE_COLUMNS = ("CONO", "WHLO", "ITNO", "WHSL", "BANO", "STQI", "STAG", "BREM", "RSCD")


def withdrawal_demands(withdrawals: DataFrame, summed: bool = True) -> DataFrame:
    """One demand per key and positive ``withdraw_<d>`` value.

    With ``summed`` the demands of one key are added up, so stock is never promised twice.
    Without it every positive withdrawal stays its own demand, as the legacy code treats
    them; identical demands are then counted in ``copies`` rather than repeated.
    """
    depot_cols = [c for c in withdrawals.columns
                  if c.startswith(WITHDRAW_PREFIX) and c != f"{WITHDRAW_PREFIX}total"]
    missing = [k for k in ("sku", "lot", "category") if k not in withdrawals.columns]
    if missing or not depot_cols:
        raise ValueError(f"withdrawals lack columns: {missing or 'withdraw_<depot>'}")
    long = (withdrawals.where(F.greatest(*depot_cols, F.lit(0.0)) > 0)  # most rows withdraw nothing
            .unpivot(["sku", "lot", "category"], depot_cols, "depot", "demand")
            .where(F.col("demand") > 0)
            .withColumn("depot", F.substr(F.col("depot"), F.lit(len(WITHDRAW_PREFIX) + 1))))
    if summed:
        return (long.groupBy(*DEMAND_KEYS).agg(F.sum("demand").alias("demand"))
                .withColumn("copies", F.lit(1).cast("long")))
    return long.groupBy(*DEMAND_KEYS, "demand").agg(F.count(F.lit(1)).alias("copies"))


def _stock_within_reach(demands: DataFrame, erp_stock: DataFrame) -> DataFrame:
    """Stock rows that the largest demand of their key reaches, each with the stock ``ahead`` of
    it in its key."""
    stock = erp_stock.where(F.col("erp_qty") > 0).select(*DEMAND_KEYS, "erp_sku", "erp_qty")
    largest = demands.groupBy(*DEMAND_KEYS).agg(F.max("demand").alias("_largest"))
    wanted = stock.join(largest, key_equals(stock, largest, DEMAND_KEYS)).select(
        *[stock[c] for c in stock.columns], "_largest", F.xxhash64(*[stock[c] for c in stock.columns]).alias("_tie"))
    # Saved, since sorting reads it twice: to find the slices, and to fill them.
    ordered = totals_before(save_scratch(wanted, "wanted_stock"), DEMAND_KEYS,
                            (F.col("erp_qty").desc(), "erp_sku", "_tie"), ahead="erp_qty")
    return ordered.where(F.col("ahead") < F.col("_largest")).select(*stock.columns, "ahead")


def allocate(demands: DataFrame, erp_stock: DataFrame) -> DataFrame:
    """Rows that take stock, with ``take``: one row per taking ERP row and distinct demand,
    whose ``copies`` say how often it is made."""
    demands = save_scratch(demands.select(*DEMAND_KEYS, "demand", "copies"), "demands")
    stock = _stock_within_reach(demands, erp_stock)
    return (stock.join(demands, key_equals(stock, demands, DEMAND_KEYS))
            .where(F.col("demand") > F.col("ahead"))
            .select(*[stock[c] for c in stock.columns if c != "ahead"], "demand", "copies",
                    F.least(F.col("erp_qty"), F.col("demand") - F.col("ahead")).alias("take")))


def update_lines(allocations: DataFrame, export: ExportFormat = DEFAULT_EXPORT) -> DataFrame:
    """ERP stock update lines, one per taking row (and demand copy).

    ``ITNO`` is the ERP item, ``BANO`` the lot or an empty text, ``STQI`` the quantity
    taken truncated toward zero (a line of 0 is kept).
    """
    repeated = allocations.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(
        F.lit(export.company).cast("int").alias("CONO"),
        F.col("depot").alias("WHLO"),
        F.col("erp_sku").alias("ITNO"),
        F.col("category").alias("WHSL"),
        F.coalesce(F.col("lot"), F.lit("")).alias("BANO"),
        F.col("take").cast("long").alias("STQI"),
        F.lit(export.status).cast("int").alias("STAG"),
        F.lit(export.remark).alias("BREM"),
        F.lit(export.reason).alias("RSCD"),
    )


def unmet_demand(demands: DataFrame, erp_stock: DataFrame) -> DataFrame:
    """Demand per key beyond the positive ERP stock of that key."""
    available = (erp_stock.where(F.col("erp_qty") > 0)
                 .groupBy(*DEMAND_KEYS).agg(F.sum("erp_qty").alias("available")))
    d = demands.groupBy(*DEMAND_KEYS).agg(F.sum("demand").alias("demand"))
    joined = d.join(available, key_equals(d, available, DEMAND_KEYS), "left")
    return (joined.select(*[d[k] for k in DEMAND_KEYS], d["demand"],
                          F.coalesce(available["available"], F.lit(0.0)).alias("available"))
            .where(F.col("demand") > F.col("available"))
            .withColumn("unmet", F.col("demand") - F.col("available")))
