"""Audits of the ERP item aliases: repeated alias rows and groups of items that share
WMS codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.config import DEFAULT_CLEANING, Cleaning
from stockrecon.operators.components import connected_components
from stockrecon.sources.extract import wms_aliases
from stockrecon.sources.stages import save_scratch


def alias_fanout_audit(aliases: DataFrame) -> DataFrame:
    """Items with several WMS alias rows, which the ERP extract repeats stock for.

    ``repeated_rows`` counts alias rows beyond one per distinct code (a NULL code counts
    as one code).
    """
    has_null = F.max(F.when(F.col("POPN").isNull(), 1).otherwise(0))
    return (wms_aliases(aliases).groupBy("ITNO")
            .agg(F.count(F.lit(1)).alias("alias_rows"),
                 F.countDistinct("POPN").alias("aliases"),
                 (F.count(F.lit(1)) - F.countDistinct("POPN") - has_null).alias("repeated_rows"))
            .where(F.col("alias_rows") > 1)
            .select("ITNO", "alias_rows", "aliases", F.col("repeated_rows").cast("long")))


def alias_links(aliases: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING) -> DataFrame:
    """Distinct (item, code) links of the WMS aliases; codes trimmed, missing codes out."""
    code = F.btrim(F.col("POPN"), F.lit(cleaning.whitespace))
    return (wms_aliases(aliases)
            .select("ITNO", code.alias("code"))
            .where(F.col("code").isNotNull() & ~F.col("code").isin(*cleaning.tokens))
            .distinct())


def alias_item_components(aliases: DataFrame) -> DataFrame:
    """Groups of items linked through shared WMS codes, by chains of any length.

    Items and codes are the nodes of a graph, told apart by a first letter that sorts items
    before codes, so a component's smallest node is its smallest item number. Widely shared
    codes are never gathered in one task (see :mod:`stockrecon.operators.components`).
    """
    links = save_scratch(alias_links(aliases), "alias_links")
    nodes = save_scratch(connected_components(
        links.select(F.concat(F.lit("I"), "ITNO").alias("item"), F.concat(F.lit("W"), "code").alias("wms")),
        "item", "wms"), "alias_components")
    is_item = F.col("node").startswith("I")
    sizes = nodes.groupBy("component").agg(F.count_if(is_item).alias("items"),
                                           F.count_if(~is_item).alias("codes"))
    return (nodes.where(is_item).join(sizes, "component")
            .select(F.expr("substring(node, 2)").alias("ITNO"),
                    F.expr("substring(component, 2)").alias("component"), "items", "codes"))
