"""The three extracts: ERP stock, WMS stock and depot-150 purchase orders.

They reproduce what the source databases return, byte for byte: nothing is trimmed or
case-folded here; cleaning happens in :mod:`stockrecon.operators.standardize`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.config import (
    EXTERNAL_DEPOTS,
    PO_DEPOT,
    WMS_ACTIVITY,
    WMS_ALIAS_QUALIFIER,
    WMS_ALIAS_TYPE,
    WMS_STOCK_TYPES,
)

ERP_EXTRACT_COLUMNS = ("SKU", "Type", "Depot", "Emplacement", "Lot", "Quantite", "WMS")
WMS_EXTRACT_COLUMNS = ("SKU", "Qualite_Origine", "Stock_en_VL", "Lot_1")
PO_EXTRACT_COLUMNS = ("Depot", "PO")


def wms_aliases(aliases: DataFrame) -> DataFrame:
    """Alias rows that carry the WMS code of an item (type 3, qualifier ``WMS``)."""
    return aliases.where((F.col("ALWT") == WMS_ALIAS_TYPE)
                         & (F.col("ALWQ") == WMS_ALIAS_QUALIFIER))


def stock_positions(locations: DataFrame) -> DataFrame:
    """Location rows of internal depots, summed per item, depot, location and lot. Sums of
    sums are the same, so the result may stand for the location rows."""
    return (locations
            .where(F.col("WHLO").isNotNull() & ~F.col("WHLO").isin(*EXTERNAL_DEPOTS))
            .groupBy("ITNO", "WHLO", "WHSL", "BANO")
            .agg(F.sum("STQT").alias("STQT")))


def counted_units(units: DataFrame) -> DataFrame:
    """Units of the active stock types, summed per site, article, quality and lot (and the two
    filtered columns). The result may stand for the unit rows."""
    return (units
            .where((F.col("GECACT") == WMS_ACTIVITY) & F.col("GECTST").isin(*WMS_STOCK_TYPES))
            .groupBy("GECACT", "GECTST", "GECDPO", "GECART", "GECQAL", "GELOTF")
            .agg(F.sum("GEQGEI").alias("GEQGEI")))


def extract_erp_stock(locations: DataFrame, aliases: DataFrame, items: DataFrame) -> DataFrame:
    """ERP stock per item, item type, depot, location, lot and WMS alias.

    Rows of external depots and rows without a depot are left out. Every WMS alias row of
    an item repeats its stock (two alias rows, even identical ones, double it), as the
    source query does. A missing alias reads ``N/A``.

    The location rows are summed per position before the join: it then sees one row per
    position instead of one per source row. Summing partial sums keeps the source
    semantics (NULL when all quantities are NULL, NaN when any is NaN). Aliases and item
    types are put side by side per item, equal rows once with their number. A position then
    meets each combination once, and no grouping has to follow. That leaves adaptive execution
    free to split the positions of a busy item over several tasks.
    """
    alias_codes = wms_aliases(aliases).select("ITNO", "POPN")
    per_item = (alias_codes.join(items.select("ITNO", "ITTY"), "ITNO", "full")
                .groupBy("ITNO", "ITTY", "POPN").agg(F.count(F.lit(1)).alias("_times")))
    return (
        stock_positions(locations).join(per_item, "ITNO", "left")
        .withColumn("Quantite", F.col("STQT") * F.coalesce("_times", F.lit(1)))
        .select(
            F.col("ITNO").alias("SKU"),
            F.col("ITTY").alias("Type"),
            F.col("WHLO").alias("Depot"),
            F.col("WHSL").alias("Emplacement"),
            F.col("BANO").alias("Lot"),
            F.col("Quantite"),
            F.coalesce(F.col("POPN"), F.lit("N/A")).alias("WMS"),
        )
    )


def extract_wms_stock(units: DataFrame) -> DataFrame:
    """WMS stock of the active stock types per site, SKU, quality and lot.

    The site groups but is not returned, so one SKU, quality and lot can appear once per
    site. Repeated unit rows each count, as in the source query.
    """
    return (
        units
        .where((F.col("GECACT") == WMS_ACTIVITY) & F.col("GECTST").isin(*WMS_STOCK_TYPES))
        .groupBy("GECACT", "GECDPO", "GECART", "GECQAL", "GELOTF")
        .agg(F.sum("GEQGEI").alias("Stock_en_VL"))
        .select(
            F.col("GECART").alias("SKU"),
            F.col("GECQAL").alias("Qualite_Origine"),
            F.col("Stock_en_VL"),
            F.col("GELOTF").alias("Lot_1"),
        )
    )


def extract_purchase_orders(orders: DataFrame, depot: int = PO_DEPOT) -> DataFrame:
    """Purchase orders received in ``depot``, compared as a number; repeats kept."""
    depot_number = F.trim(F.col("WHLO")).try_cast("int")
    return orders.where(depot_number == depot).select(
        F.col("WHLO").alias("Depot"), F.col("PUNO").alias("PO"))
