"""Stock categories and membership flags.

The WMS gets its category from the quality code; the ERP category is the raw location,
unless the location rules are applied (:func:`classify_location`).
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.config import (
    LOCATION_RULES,
    QUALITY_CATEGORIES,
    SATELLITE_DEPOTS,
    UNMAPPED_ERP_CATEGORY,
    UNMAPPED_WMS_CATEGORY,
    LocationRule,
)


def quality_category(quality: Column | str,
                     mapping: dict[str, str] = QUALITY_CATEGORIES,
                     default: str = UNMAPPED_WMS_CATEGORY) -> Column:
    """Category of a quality code by exact lookup in a map literal; unknown codes and
    NULL get ``default``."""
    q = F.col(quality) if isinstance(quality, str) else quality
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, q), F.lit(default))


def map_wms_quality(clean_wms: DataFrame,
                    mapping: dict[str, str] = QUALITY_CATEGORIES) -> DataFrame:
    """WMS stock table: the clean WMS rows with their stock category."""
    return clean_wms.withColumn("category", quality_category("quality", mapping))


def flag_depot(clean_erp: DataFrame, depots: tuple[str, ...] = SATELLITE_DEPOTS) -> DataFrame:
    """``is_sms`` is 1 for rows held in a satellite depot, else 0."""
    return clean_erp.withColumn("is_sms", F.col("depot").isin(*depots).cast("int"))


def flag_po_lot(clean_erp: DataFrame, po_extract: DataFrame) -> DataFrame:
    """``is_150`` is 1 when the row's lot is one of the listed purchase-order numbers.

    Order numbers are compared as stored (not trimmed). The order list is deduplicated
    first so repeated orders never repeat rows. Lotless rows can match no order, so they
    get a join key no order can hold, spread by item and depot: they would otherwise all
    hash to the partition of the NULL key. A lot carried by very many rows is split by adaptive
    execution.
    """
    orders = (po_extract.where(F.col("PO").isNotNull())
              .select(F.col("PO").alias("_po_key")).distinct()
              .withColumn("_po_hit", F.lit(1)))
    lotless_key = F.concat_ws("\u0000", F.lit(""), "erp_sku", "depot", "category")
    keyed = clean_erp.withColumn("_po_key", F.coalesce(F.col("lot"), lotless_key))
    return (keyed.join(orders, "_po_key", "left")
            .withColumn("is_150", F.coalesce(F.col("_po_hit"), F.lit(0)))
            .drop("_po_key", "_po_hit"))


def enrich_erp(clean_erp: DataFrame, po_extract: DataFrame) -> DataFrame:
    """ERP stock table: the clean ERP rows with the ``is_sms`` and ``is_150`` flags."""
    return clean_erp.transform(flag_depot).transform(lambda df: flag_po_lot(df, po_extract))


def location_category(depot: Column | str, location: Column | str,
                      rules: tuple[LocationRule, ...] = LOCATION_RULES,
                      default: str = UNMAPPED_ERP_CATEGORY) -> Column:
    """Category of the first rule whose depots and location match, else ``default``."""
    d = F.col(depot) if isinstance(depot, str) else depot
    loc = F.col(location) if isinstance(location, str) else location
    result = None
    for rule in rules:
        cond = d.isin(*rule.depots) & (loc == rule.location)
        result = F.when(cond, rule.category) if result is None else result.when(cond, rule.category)
    return F.lit(default) if result is None else result.otherwise(default)


def classify_location(erp_stock: DataFrame,
                      rules: tuple[LocationRule, ...] = LOCATION_RULES) -> DataFrame:
    """ERP stock rows whose category comes from the depot and location rules; the raw
    location is kept in ``location``."""
    return erp_stock.select(
        "sku", "erp_sku", "lot", "depot",
        F.col("category").alias("location"),
        location_category("depot", "category", rules).alias("category"),
        "item_type", "erp_qty", "is_sms", "is_150",
    )
