"""The stock tables of a run, built lazily from the five source tables.

``StockTables`` names every intermediate table of the default run (extracts, clean
tables, classified stock tables) as DataFrames over one snapshot. The extracts and clean
tables stay lazy, so Catalyst prunes columns and pushes the source filters into the
Parquet scans. The two stock tables feed several branches of most jobs (one per
reconciliation flow, for instance); they are saved once as Parquet stage tables in the
shared folder and read back, so the sources are scanned once and a lost executor
recomputes from the saved tables, not from the sources. (``DataFrame.checkpoint`` would
compute each table twice: once to count it, once more to write it.)
"""

from __future__ import annotations

import posixpath
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockrecon.config import DEFAULT_CLEANING, QUALITY_CATEGORIES, Cleaning
from stockrecon.operators.classify import enrich_erp, map_wms_quality
from stockrecon.operators.standardize import standardize_erp, standardize_wms
from stockrecon.sources.extract import (
    extract_erp_stock,
    extract_purchase_orders,
    extract_wms_stock,
)
from stockrecon.sources.stages import save_scratch
from stockrecon.sources.tables import SCHEMAS, read_source, table_path


class StockTables:
    """Intermediate tables of a run over the source tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, cleaning: Cleaning = DEFAULT_CLEANING,
                 quality_categories: dict[str, str] = QUALITY_CATEGORIES,
                 materialize: bool = True, later: bool = False):
        self.spark = spark
        self.root = root
        self.cleaning = cleaning
        self.quality_categories = quality_categories
        self.materialize = materialize
        self.later = later

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        return save_scratch(df, name)

    @classmethod
    def from_saved(cls, spark: SparkSession, run_root: str) -> "StockTables":
        """Stock tables of an earlier run, read from its saved ``erp_stock`` and
        ``wms_stock`` stages, so reports over one snapshot need not rebuild them."""
        from stockrecon.sources.stages import load_stage

        tables = cls(spark, run_root, materialize=False)
        tables.__dict__["erp_stock"] = load_stage(spark, posixpath.join(run_root, "erp_stock"))
        tables.__dict__["wms_stock"] = load_stage(spark, posixpath.join(run_root, "wms_stock"))
        return tables

    def source(self, name: str) -> DataFrame:
        """A source table; stock tables come from the later snapshot if ``later`` is set."""
        if self.later and name in ("erp_locations", "wms_units"):
            return self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.root, f"{name}_later"))
        return read_source(self.spark, self.root, name)

    @cached_property
    def erp_extract(self) -> DataFrame:
        return extract_erp_stock(self.source("erp_locations"), self.source("erp_aliases"),
                                 self.source("erp_items"))

    @cached_property
    def wms_extract(self) -> DataFrame:
        return extract_wms_stock(self.source("wms_units"))

    @cached_property
    def po_extract(self) -> DataFrame:
        return extract_purchase_orders(self.source("erp_orders"))

    @cached_property
    def erp_clean(self) -> DataFrame:
        return standardize_erp(self.erp_extract, self.cleaning)

    @cached_property
    def wms_clean(self) -> DataFrame:
        return standardize_wms(self.wms_extract, self.cleaning)

    @cached_property
    def erp_stock(self) -> DataFrame:
        return self._shared("erp_stock", enrich_erp(self.erp_clean, self.po_extract))

    @cached_property
    def wms_stock(self) -> DataFrame:
        return self._shared("wms_stock", map_wms_quality(self.wms_clean, self.quality_categories))
