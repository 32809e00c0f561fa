"""Structured Streaming jobs over the WMS handling units and the ERP location rows.

Every job reads its source table as a file stream, keeps its progress and state in a
checkpoint folder, and writes a result table; restarting with the same checkpoint
resumes where the last committed micro-batch ended, so no input row counts twice.

* :func:`dedup_units` drops redelivered units (state: the unit ids seen).
* :func:`hourly_moves` counts units per event-time hour and quality, late rows included.
* :func:`watermarked_moves` does the same with a watermark, so state stays bounded and
  rows later than the watermark are dropped.
* :func:`run_reconcile_stream` keeps the reconciliation current as units arrive.
* :func:`run_residuals_stream` keeps the residuals current as ERP location rows arrive.

The two stock jobs keep the sums of the arrived rows as the state of a streaming aggregation.
Each micro-batch saves all sums in a folder of its own, and the result comes from the last
complete one by the same joins as in the batch jobs.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.config import NULL_TEXT, WHITESPACE
from stockrecon.operators import classify, residuals, standardize
from stockrecon.operators import reconcile as rec
from stockrecon.plans.stock import StockTables
from stockrecon.sources.extract import counted_units, extract_erp_stock, extract_wms_stock, stock_positions
from stockrecon.sources.stages import (
    child_names,
    is_complete,
    is_directory,
    load_stage,
    remove_own_folder,
    save_scratch,
    save_stage,
)
from stockrecon.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Source table ``name`` under ``root`` as a file stream with its declared schema.

    A table stored as a folder streams every Parquet file that lands in it; a table
    stored as a single file streams that file.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, file_name = posixpath.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def run_available(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def dedup_units(units: DataFrame, out: str, checkpoint: str) -> None:
    """Write each handling unit once, whatever the number of deliveries.

    The file sink commits each micro-batch atomically in its log, and the deduplication
    state lives in the checkpoint, so a restart writes no unit twice.
    """
    deduped = units.dropDuplicates(["unit_id"])
    run_available(deduped.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)


def _move_counts(units: DataFrame) -> DataFrame:
    quality = F.btrim(F.coalesce(F.col("GECQAL"), F.lit(NULL_TEXT)), F.lit(WHITESPACE))
    qty = F.coalesce(F.nanvl(F.col("GEQGEI"), F.lit(0.0)), F.lit(0.0))
    return units.select(F.col("moved_at"), quality.alias("quality"), qty.alias("qty"))


def _hourly(moves: DataFrame) -> DataFrame:
    return (moves.groupBy(F.window("moved_at", "1 hour"), "quality")
            .agg(F.count(F.lit(1)).alias("units"), F.sum("qty").alias("qty"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "quality", "units", "qty"))


def _overwrite_each_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        save_stage(batch, out)
    return write


def hourly_moves(units: DataFrame, out: str, checkpoint: str) -> None:
    """Units and quantity per event-time hour and quality; every row counts however late.

    Without a watermark the state keeps one row per hour and quality (bounded by the
    time span, not by the number of units); each micro-batch rewrites the whole result.
    """
    counts = _hourly(_move_counts(units))
    run_available(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out)),
         checkpoint)


def watermarked_moves(units: DataFrame, out: str, checkpoint: str,
                      delay: str = "2 hours") -> None:
    """Hourly moves with a watermark of ``delay``: an hour is written once the watermark
    passes its end, its state is then dropped, and rows arriving after that are ignored."""
    counts = _hourly(_move_counts(units.withWatermark("moved_at", delay)))
    run_available(counts.writeStream.format("parquet").outputMode("append").option("path", out),
         checkpoint)


class StreamRun:
    """Folders of one streaming job over the source tables under ``root``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    @property
    def out(self) -> str:
        return posixpath.join(self.base, "out")

    @property
    def checkpoint(self) -> str:
        return posixpath.join(self.base, "checkpoint")

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.out)


def _streamed_sums(sums: DataFrame, base: str) -> DataFrame:
    """The current rows of the streaming aggregation ``sums``, kept under ``base``.

    A micro-batch that is run again after a stop finds the same state and replaces its own
    folder, so every source row counts once. Folders that this run wrote and no longer needs
    are removed.
    """
    spark, folder, written = sums.sparkSession, posixpath.join(base, "sums"), []

    def save(batch: DataFrame, batch_id: int) -> None:
        written.append(posixpath.join(folder, f"{batch_id:012d}"))
        save_stage(batch, written[-1])
        if len(written) > 1:
            remove_own_folder(spark, written.pop(0))

    run_available(sums.writeStream.outputMode("complete").foreachBatch(save), posixpath.join(base, "checkpoint"))
    for name in sorted(child_names(spark, folder), reverse=True):
        if is_complete(spark, posixpath.join(folder, name)):
            return load_stage(spark, posixpath.join(folder, name))
    return spark.createDataFrame([], sums.schema)


def run_reconcile_stream(spark: SparkSession, root: str, base: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Reconciliation of all handling units that have arrived in ``root`` with the ERP stock as
    it is now."""
    units = _streamed_sums(counted_units(read_stream(spark, root, "wms_units", max_files_per_trigger)), base)
    wms_stock = classify.map_wms_quality(standardize.standardize_wms(extract_wms_stock(units)))
    return save_scratch(rec.reconcile(save_scratch(wms_stock, "wms_stock"),
                                      StockTables(spark, root, materialize=False).erp_stock), "reconciliation")


def run_residuals_stream(spark: SparkSession, root: str, base: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Residuals among all ERP location rows that have arrived in ``root``, by the other tables
    as they are now."""
    locations = _streamed_sums(stock_positions(read_stream(spark, root, "erp_locations", max_files_per_trigger)), base)
    t = StockTables(spark, root, materialize=False)
    extract = extract_erp_stock(locations, t.source("erp_aliases"), t.source("erp_items"))
    erp_stock = classify.enrich_erp(standardize.standardize_erp(extract), t.po_extract)
    return save_scratch(residuals.residuals(erp_stock, t.wms_stock), "residuals")
