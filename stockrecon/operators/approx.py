"""Cheap sketches for run monitoring: distinct lots, gap quantiles and busy codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.config import WHITESPACE


def approx_distinct_lots(erp_stock: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per depot: exact row count and a HyperLogLog++ estimate of distinct lots."""
    return erp_stock.groupBy("depot").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("lot", rsd).cast("double").alias("lots_estimate"))


def approx_gap_quantiles(reconciliation: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per category: row count and approximate median and 95th percentile of the gap.

    ``accuracy`` bounds the rank error to ``lines / accuracy``; each value returned is a
    gap of the category.
    """
    return reconciliation.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("gap", 0.5, accuracy).alias("gap_p50"),
        F.percentile_approx("gap", 0.95, accuracy).alias("gap_p95"))


def hot_codes(units: DataFrame, share: float = 0.01) -> DataFrame:
    """WMS article codes (trimmed) holding at least ``share`` of all handling units.

    Counts per code are summed map-side before the shuffle, so the busy codes this looks
    for cost no more than others; the total row count enters as a scalar subquery.
    """
    code = F.btrim(F.col("GECART"), F.lit(WHITESPACE)).alias("sku")
    counts = units.groupBy(code).agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = units.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows_estimate") >= F.lit(share) * total)
