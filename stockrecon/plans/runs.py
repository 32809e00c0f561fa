"""Staged runs: the default reconciliation run and the correction run.

A run saves every stage under a caller-given root, one Parquet dataset per table, and
each stage reads the saved tables of the stage before it. A stopped run can therefore
resume at any stage, and each stage's work is cut from the lineage of the previous one
(a lost executor recomputes from saved tables, never from the sources). Every save
replaces the dataset whole.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.config import CORRECTION_PROFILE, DEFAULT_PROFILE, Profile
from stockrecon.operators import allocate as alloc
from stockrecon.operators import classify
from stockrecon.operators import reconcile as rec
from stockrecon.operators import residuals as res
from stockrecon.operators import standardize
from stockrecon.operators import withdraw as wd
from stockrecon.plans.stock import StockTables
from stockrecon.sources.files import write_csv
from stockrecon.sources.stages import load_stage, save_stage

STAGES = ("extraction", "preprocessing", "processing")
STAGE_DATASETS = {
    "extraction": ("erp_extract", "wms_extract", "po_extract", "erp_clean", "wms_clean"),
    "preprocessing": ("erp_stock", "wms_stock"),
    "processing": ("reconciliation", "residuals"),
}
SAVED_COUNTS = T.StructType([T.StructField("dataset", T.StringType(), False),
                             T.StructField("row_count", T.LongType(), False)])
UPDATE_LINES_SCHEMA = T.StructType([
    T.StructField("CONO", T.IntegerType()), T.StructField("WHLO", T.StringType()),
    T.StructField("ITNO", T.StringType()), T.StructField("WHSL", T.StringType()),
    T.StructField("BANO", T.StringType()), T.StructField("STQI", T.LongType()),
    T.StructField("STAG", T.IntegerType()), T.StructField("BREM", T.StringType()),
    T.StructField("RSCD", T.StringType()),
])


class StageStore:
    """Saved datasets of a run under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        save_stage(df, self.path(name))
        return self.load(name)

    def load(self, name: str) -> DataFrame:
        return load_stage(self.spark, self.path(name))

    def counts(self, names: tuple[str, ...]) -> DataFrame:
        """One row per dataset with the number of rows saved (read from the Parquet
        footers, not by rescanning the data)."""
        parts = [self.load(n).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n).alias("dataset"), "row_count") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def check_stage(stage: str) -> None:
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {', '.join(STAGES)}")


def run_stage(spark: SparkSession, stage: str, source_root: str, run_root: str,
              profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Run one stage of the default run from the saved output of the stage before it.

    ``extraction`` reads the source tables under ``source_root``; the later stages read
    only what the previous stage saved under ``run_root``. Returns the saved datasets
    with their row counts.
    """
    check_stage(stage)
    store = StageStore(spark, run_root)
    if stage == "extraction":
        t = StockTables(spark, source_root)
        erp_extract = store.save("erp_extract", t.erp_extract)
        wms_extract = store.save("wms_extract", t.wms_extract)
        store.save("po_extract", t.po_extract)
        store.save("erp_clean", standardize.standardize_erp(erp_extract, t.cleaning))
        store.save("wms_clean", standardize.standardize_wms(wms_extract, t.cleaning))
    elif stage == "preprocessing":
        store.save("erp_stock", classify.enrich_erp(store.load("erp_clean"), store.load("po_extract")))
        store.save("wms_stock", classify.map_wms_quality(store.load("wms_clean")))
    else:
        erp_stock, wms_stock = store.load("erp_stock"), store.load("wms_stock")
        store.save("reconciliation", rec.reconcile(wms_stock, erp_stock, profile))
        store.save("residuals", res.residuals(erp_stock, wms_stock))
    return store.counts(STAGE_DATASETS[stage])


def stock_reconciliation_run(spark: SparkSession, source_root: str, run_root: str) -> DataFrame:
    """The whole default run: the three stages in order, every dataset saved."""
    counts = [run_stage(spark, stage, source_root, run_root) for stage in STAGES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def resume_from_stages(spark: SparkSession, run_root: str,
                       profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Rerun the comparison stage from the saved stock tables alone; returns the
    reconciliation as saved."""
    run_stage(spark, "processing", "", run_root, profile)
    return StageStore(spark, run_root).load("reconciliation")


def correction_run(spark: SparkSession, source_root: str, run_root: str,
                   profile: Profile = CORRECTION_PROFILE) -> DataFrame:
    """Whole correction job, from the source tables to the ERP stock update file.

    Saves the stock tables, the reconciliation, the withdrawal table and the update lines,
    writes the lines as one CSV file as well (folder ``update_file``) and returns them.
    """
    store = StageStore(spark, run_root)
    t = StockTables(spark, source_root, materialize=False)
    erp_stock = store.save("erp_stock", t.erp_stock)
    wms_stock = store.save("wms_stock", t.wms_stock)
    reconciliation = store.save("reconciliation", rec.reconcile(wms_stock, erp_stock, profile))
    withdrawals = store.save("withdrawals", wd.plan_withdrawals(reconciliation))
    demands = alloc.withdrawal_demands(withdrawals, summed=True)
    lines = store.save("update_lines", alloc.update_lines(alloc.allocate(demands, erp_stock)))
    write_csv(lines, store.path("update_file"), single_file=True)
    return lines
