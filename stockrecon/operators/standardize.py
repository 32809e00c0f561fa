"""Cleaning of the two stock extracts into the clean ERP and WMS tables.

Each is a single projection: every input row gives one output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.config import DEFAULT_CLEANING, Cleaning
from stockrecon.functions.text import clean_lot, clean_text, coerce_quantity, resolve_sku

CLEAN_ERP_COLUMNS = ("sku", "erp_sku", "lot", "depot", "category", "item_type", "erp_qty")
CLEAN_WMS_COLUMNS = ("sku", "lot", "quality", "wms_qty")


def standardize_erp(erp_extract: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING) -> DataFrame:
    """Clean ERP extract: ``sku`` is the WMS alias, or the ERP item when it has none.

    The location becomes ``category`` as it is; a missing type reads ``None`` so that items
    without an item master row still group together downstream.
    """
    return erp_extract.select(
        resolve_sku("WMS", "SKU", cleaning).alias("sku"),
        clean_text("SKU", cleaning).alias("erp_sku"),
        clean_lot("Lot", cleaning).alias("lot"),
        clean_text("Depot", cleaning).alias("depot"),
        clean_text("Emplacement", cleaning).alias("category"),
        clean_text("Type", cleaning).alias("item_type"),
        coerce_quantity("Quantite").alias("erp_qty"),
    )


def standardize_wms(wms_extract: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING) -> DataFrame:
    """Clean WMS extract: trimmed SKU, quality and lot; missing lots NULL; quantity a number."""
    return wms_extract.select(
        clean_text("SKU", cleaning).alias("sku"),
        clean_lot("Lot_1", cleaning).alias("lot"),
        clean_text("Qualite_Origine", cleaning).alias("quality"),
        coerce_quantity("Stock_en_VL").alias("wms_qty"),
    )
