"""Runnable jobs over a snapshot of the source tables.

Each function takes a Spark session and the folder holding the source tables
(``erp_locations``, ``erp_aliases``, ``erp_items``, ``erp_orders``, ``wms_units``, one
Parquet dataset each) and returns the job's result as a DataFrame. Jobs that save tables
write them under the session's checkpoint folder (see :mod:`stockrecon.session`) and
return what they read back. Jobs that read a stock table once build it lazily
(``materialize=False``); jobs that read it in several branches save it once first.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.config import (
    AS_CODED_PROFILE,
    CORRECTION_PROFILE,
    DEFAULT_PROFILE,
    NULL_AWARE_CLEANING,
    profile_from_spec,
)
from stockrecon.operators import aliases, approx, audit, checks, classify, relaxed
from stockrecon.operators import allocate as alloc
from stockrecon.operators import reports
from stockrecon.operators import withdraw as wd
from stockrecon.plans import runs
from stockrecon.plans.stock import StockTables
from stockrecon.session import work_path
from stockrecon.streaming import jobs as streams
from stockrecon.streaming import moves as move_streams
from stockrecon.sources.files import read_csv_as_text, write_csv
from stockrecon.sources.stages import save_and_load, save_scratch, save_stage, scratch_table_path
from stockrecon.sources.tables import read_source, table_path


def _saved(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """The job's result, saved in a folder of its own: a later call leaves it alone."""
    return save_scratch(df, name)


def _compared_stock(spark: SparkSession, root: str) -> StockTables:
    """Stock tables for a reconciliation alone, which reads the WMS side once per flow and the
    ERP side once: only the WMS side is saved first."""
    t = StockTables(spark, root, materialize=False)
    t.wms_stock = save_scratch(t.wms_stock, "wms_stock")
    return t


def extract_erp_stock(spark: SparkSession, root: str) -> DataFrame:
    """ERP stock extract, as the ERP database returns it; saved as Parquet."""
    return _saved(spark, "erp_extract", StockTables(spark, root).erp_extract)


def extract_wms_stock(spark: SparkSession, root: str) -> DataFrame:
    """WMS stock extract, as the WMS database returns it; saved as Parquet."""
    return _saved(spark, "wms_extract", StockTables(spark, root).wms_extract)


def extract_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Purchase orders of depot 150; saved as Parquet."""
    return _saved(spark, "po_extract", StockTables(spark, root).po_extract)


def standardize_erp_stock(spark: SparkSession, root: str) -> DataFrame:
    """Clean ERP table; saved as Parquet."""
    return _saved(spark, "erp_clean", StockTables(spark, root).erp_clean)


def standardize_wms_stock(spark: SparkSession, root: str) -> DataFrame:
    """Clean WMS table; saved as Parquet."""
    return _saved(spark, "wms_clean", StockTables(spark, root).wms_clean)


def map_wms_quality(spark: SparkSession, root: str) -> DataFrame:
    """WMS stock table (clean WMS rows with their category); saved as Parquet."""
    return _saved(spark, "wms_stock", StockTables(spark, root, materialize=False).wms_stock)


def enrich_erp_stock(spark: SparkSession, root: str) -> DataFrame:
    """ERP stock table (clean ERP rows with their flags); saved as Parquet."""
    return _saved(spark, "erp_stock", StockTables(spark, root, materialize=False).erp_stock)


def _update_lines(t: StockTables, withdrawals: DataFrame) -> DataFrame:
    demands = alloc.withdrawal_demands(withdrawals, summed=True)
    return alloc.update_lines(alloc.allocate(demands, t.erp_stock))


# Audits over the stock tables.

def exclude_returns(spark: SparkSession, root: str) -> DataFrame:
    """Stock of both systems with returned goods left out."""
    t = StockTables(spark, root, materialize=False)
    return audit.exclude_returns(t.wms_stock, t.erp_stock)


def compare_all_depots(spark: SparkSession, root: str) -> DataFrame:
    """Each WMS line against the ERP stock of every depot, unmatched lines left empty."""
    t = StockTables(spark, root, materialize=False)
    return audit.compare_all_depots(t.wms_stock, t.erp_stock)


def nonzero_depot(spark: SparkSession, root: str) -> DataFrame:
    """Comparison lines with a lot where depot 400 holds stock or nothing matched."""
    return audit.nonzero_depot(compare_all_depots(spark, root), "400")


def missing_lots(spark: SparkSession, root: str) -> DataFrame:
    """ERP lots that appear nowhere in the WMS, returns excluded."""
    t = StockTables(spark, root, materialize=False)
    return audit.missing_lots(t.erp_stock, t.wms_stock)


def orphan_stock(spark: SparkSession, root: str) -> DataFrame:
    """ERP stock without WMS counterpart, per key and item type, spread over depots."""
    t = StockTables(spark, root, materialize=False)
    return audit.orphan_stock(t.erp_stock, t.wms_stock)


def classify_location(spark: SparkSession, root: str) -> DataFrame:
    """ERP stock rows categorised by the depot and location rules."""
    return classify.classify_location(StockTables(spark, root, materialize=False).erp_stock)


def depot_blind_spot(spark: SparkSession, root: str) -> DataFrame:
    """ERP stock outside the compared depots that a WMS key matches."""
    t = StockTables(spark, root, materialize=False)
    return audit.depot_blind_spot(t.erp_stock, t.wms_stock)


def alias_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Items whose stock the ERP extract repeats because of several WMS alias rows."""
    return aliases.alias_fanout_audit(read_source(spark, root, "erp_aliases"))


def alias_item_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of items tied together through shared WMS codes."""
    return aliases.alias_item_components(read_source(spark, root, "erp_aliases"))


def alias_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation keys whose ERP stock spans several item types."""
    return reports.alias_type_conflicts(StockTables(spark, root, materialize=False).erp_stock)


def items_without_master(spark: SparkSession, root: str) -> DataFrame:
    """ERP stock of items with no item master row (type reads None)."""
    return reports.items_without_master(StockTables(spark, root, materialize=False).erp_stock)


def key_spelling_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys spelled differently by the two systems only by case or trailing spaces."""
    t = StockTables(spark, root, materialize=False)
    return relaxed.key_spelling_conflicts(t.erp_stock, t.wms_stock)


def quality_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """WMS keys with a lot held under several lines."""
    return reports.quality_conflicts(StockTables(spark, root, materialize=False).wms_stock)


def unmapped_qualities(spark: SparkSession, root: str) -> DataFrame:
    """WMS quality codes without category, with the stock they carry."""
    return reports.unmapped_qualities(StockTables(spark, root, materialize=False).wms_stock)


def repeated_source_rows(spark: SparkSession, root: str) -> DataFrame:
    """ERP location rows delivered more than once."""
    return reports.repeated_rows(read_source(spark, root, "erp_locations"))


def negative_stock_report(spark: SparkSession, root: str) -> DataFrame:
    """ERP stock lines with a negative quantity."""
    return reports.negative_stock_report(StockTables(spark, root, materialize=False).erp_stock)


def po_lot_stock(spark: SparkSession, root: str) -> DataFrame:
    """ERP stock on depot-150 purchase-order lots, per depot and category."""
    return reports.po_lot_stock(StockTables(spark, root, materialize=False).erp_stock)


def erp_stock_by_depot(spark: SparkSession, root: str) -> DataFrame:
    """ERP stock in one column per physical depot."""
    return reports.erp_stock_by_depot(StockTables(spark, root, materialize=False).erp_stock)


# Reports over the reconciliation and the residuals.


def two_sided_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Both sides per key, showing stock only one system holds."""
    t = StockTables(spark, root, materialize=False)
    return reports.two_sided_reconcile(t.wms_stock, t.erp_stock)


def top_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The hundred SKUs with the largest net stock difference."""
    return reports.top_gaps(two_sided_reconcile(spark, root), 100)


def category_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Lots both systems hold under no common category."""
    t = StockTables(spark, root, materialize=False)
    return reports.category_mismatch(t.erp_stock, t.wms_stock)


def reconcile_relaxed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation with keys compared case- and trailing-space-insensitively."""
    t = StockTables(spark, root)
    return relaxed.reconcile_relaxed_keys(t.wms_stock, t.erp_stock)


# Sketches.

def approx_distinct_lots(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct lots per ERP depot."""
    return approx.approx_distinct_lots(StockTables(spark, root, materialize=False).erp_stock)


def approx_hot_skus(spark: SparkSession, root: str) -> DataFrame:
    """WMS codes holding at least 1% of all handling units."""
    return approx.hot_codes(read_source(spark, root, "wms_units"), 0.01)


# Source checks.

def validate_sources(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations per stock source table and check; saved as a table. The tables are
    read with the schema their files carry, so a changed column type is reported."""
    tables = {s.table: spark.read.parquet(table_path(root, s.table)) for s in checks.STOCK_SOURCES}
    return _saved(spark, "source_checks", checks.validate_sources(tables))


def quarantine_bad_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Source rows with a missing, non-numeric or negative quantity, saved apart from
    the clean rows of each table (saved as the clean input)."""
    parts = []
    for spec in checks.STOCK_SOURCES:
        df = read_source(spark, root, spec.table)
        save_stage(checks.clean_rows(df, spec), scratch_table_path(spark, spec.table))
        parts.append(checks.quarantined_rows(df, spec))
    return _saved(spark, "quarantine", reduce(lambda a, b: a.unionByName(b), parts))


# Staged runs, stage tables and file exports.

# Sites merged but qualities kept: WMS lines with a lot are summed per key and quality,
# so a key held on several sites counts once per quality.
SITE_MERGED_FLOWS = [
    {"name": "with_lot_by_quality", "lot_mode": "with_lot", "sum_wms": True,
     "wms_keys": ["sku", "lot", "category", "quality"],
     "erp_keys": ["category", "lot", "item_type", "sku"],
     "join_keys": ["category", "lot", "sku"]},
    {"name": "no_lot", "lot_mode": "no_lot", "sum_wms": True,
     "wms_keys": ["category", "sku"],
     "erp_keys": ["category", "item_type", "sku"],
     "join_keys": ["sku", "category"]},
]


def parquet_stage(spark: SparkSession, root: str) -> DataFrame:
    """ERP stock table saved as a Parquet stage and read back."""
    erp_stock = StockTables(spark, root, materialize=False).erp_stock
    return save_and_load(erp_stock, scratch_table_path(spark, "erp_stock"))


def _run_root(spark: SparkSession, root: str) -> str:
    """Folder of the default run over ``root``: one per source folder, so that stages of
    different snapshots can be run in turn."""
    return work_path(spark, "runs", hashlib.sha1(root.encode()).hexdigest()[:16])


def stock_reconciliation_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole default run, every stage saved; one row per saved dataset."""
    return runs.stock_reconciliation_run(spark, root, _run_root(spark, root))


def run_named_stage(spark: SparkSession, root: str, stage: str = "extraction") -> DataFrame:
    """One named stage of the default run; one row per dataset it saved."""
    return runs.run_stage(spark, stage, root, _run_root(spark, root))


def correction_run(spark: SparkSession, root: str) -> DataFrame:
    """The correction job from the source tables to the ERP update file."""
    return runs.correction_run(spark, root, scratch_table_path(spark, "correction"))


# Streaming jobs. Each keeps its checkpoint and result under a folder of its own per
# source folder, so a rerun over the same sources resumes instead of counting again. A
# checkpoint only fits the query plan that wrote it: STREAM_LAYOUT names the current
# plans and changes whenever one of them does, so a changed job starts afresh.
STREAM_LAYOUT = "sums-2"


def _stream_base(spark: SparkSession, name: str, root: str) -> str:
    return work_path(spark, "streams", STREAM_LAYOUT, name,
                     hashlib.sha1(root.encode()).hexdigest()[:16])


def stream_dedup_units(spark: SparkSession, root: str) -> DataFrame:
    """Handling units from the WMS stream, each unit written once."""
    run = streams.StreamRun(spark, _stream_base(spark, "dedup_units", root))
    streams.dedup_units(streams.read_stream(spark, root, "wms_units"), run.out, run.checkpoint)
    return run.result()


def stream_hourly_moves(spark: SparkSession, root: str) -> DataFrame:
    """Units and quantity per event-time hour and quality from the WMS stream."""
    run = streams.StreamRun(spark, _stream_base(spark, "hourly_moves", root))
    streams.hourly_moves(streams.read_stream(spark, root, "wms_units"), run.out, run.checkpoint)
    return run.result()


def stream_watermarked_moves(spark: SparkSession, root: str) -> DataFrame:
    """Hourly moves with bounded state; rows later than the watermark are dropped."""
    run = streams.StreamRun(spark, _stream_base(spark, "watermarked_moves", root))
    streams.watermarked_moves(streams.read_stream(spark, root, "wms_units"), run.out,
                              run.checkpoint)
    return run.result()


def stream_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation kept current as WMS handling units stream in."""
    return streams.run_reconcile_stream(spark, root, _stream_base(spark, "reconcile", root))


def stream_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Residuals kept current as ERP location rows stream in."""
    return streams.run_residuals_stream(spark, root, _stream_base(spark, "residuals", root))


def stream_restated_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly movement totals, published once an hour is over and again when late rows change them."""
    return move_streams.run_restated_hours(spark, root, _stream_base(spark, "restated_hours", root))


def stream_unit_moves(spark: SparkSession, root: str) -> DataFrame:
    """Each handling unit's last move with the movement message that reported it."""
    return move_streams.run_unit_moves(spark, root, _stream_base(spark, "unit_moves", root))


# Intermediate withdrawal tables, for inspection before update lines are sent.


# Comparisons of a later snapshot, and of where a difference comes from.

def reconciliation_drift(spark: SparkSession, root: str) -> DataFrame:
    """Change of the gap per key from the first snapshot to the later one (the tables
    ``erp_locations_later`` and ``wms_units_later``)."""
    before = two_sided_reconcile(spark, root)
    later = StockTables(spark, root, materialize=False, later=True)
    return reports.reconciliation_drift(before, reports.two_sided_reconcile(later.wms_stock, later.erp_stock))


def gap_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Each SKU's difference split into wrong category, wrong lot and really missing."""
    return reports.gap_decomposition(two_sided_reconcile(spark, root))
