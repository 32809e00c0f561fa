"""Streaming jobs: after the whole table has arrived in several files, over one or more
restarts, the results equal the batch jobs and no row counts twice."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from stockrecon.sources.tables import SCHEMAS, table_path
from stockrecon.streaming import jobs

from helpers import rows

TABLES = ("erp_items", "erp_aliases", "erp_orders", "erp_locations", "wms_units")


def split_snapshot(small_root: str, streamed: str, parts: int) -> tuple[str, list[str]]:
    """A copy of the snapshot where ``streamed`` is a folder; returns the root and the
    part files, in arrival order, not yet placed in that folder."""
    root = tempfile.mkdtemp(prefix="run-")
    staging = tempfile.mkdtemp(prefix="run-")
    for name in TABLES:
        if name != streamed:
            shutil.copy(os.path.join(small_root, f"{name}.parquet"), root)
    os.makedirs(os.path.join(root, f"{streamed}.parquet"))
    table = pq.read_table(os.path.join(small_root, f"{streamed}.parquet"))
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return root, files


def arrive(root: str, streamed: str, files: list[str]) -> None:
    for f in files:
        shutil.copy(f, os.path.join(root, f"{streamed}.parquet", os.path.basename(f)))


def test_dedup_units_writes_each_unit_once(spark, small_root):
    root, files = split_snapshot(small_root, "wms_units", 3)
    run = jobs.StreamRun(spark, tempfile.mkdtemp(prefix="run-"))
    arrive(root, "wms_units", files[:2])
    jobs.dedup_units(jobs.read_stream(spark, root, "wms_units", 1), run.out, run.checkpoint)
    arrive(root, "wms_units", files[2:] + files[:1])  # the first file delivered again
    jobs.dedup_units(jobs.read_stream(spark, root, "wms_units", 1), run.out, run.checkpoint)
    out = run.result()
    source = spark.read.parquet(os.path.join(small_root, "wms_units.parquet"))
    assert out.count() == out.select("unit_id").distinct().count()
    assert rows(out) == rows(source.distinct())


def test_hourly_moves_count_every_row(spark, small_root):
    root, files = split_snapshot(small_root, "wms_units", 3)
    run = jobs.StreamRun(spark, tempfile.mkdtemp(prefix="run-"))
    arrive(root, "wms_units", files)
    jobs.hourly_moves(jobs.read_stream(spark, root, "wms_units", 1), run.out, run.checkpoint)
    out = run.result()
    source = spark.read.parquet(os.path.join(small_root, "wms_units.parquet"))
    assert out.agg(F.sum("units")).first()[0] == source.count()
    assert out.columns == ["window_start", "window_end", "quality", "units", "qty"]


def test_watermark_drops_only_rows_that_are_too_late(spark):
    """Three made-up deliveries: the hour of 10:00 closes when 14:00 has been seen, so of the
    last delivery the 10:30 row is dropped and the 13:30 row is counted."""
    root = tempfile.mkdtemp(prefix="run-")
    folder = os.path.join(root, "wms_units.parquet")
    run = jobs.StreamRun(spark, tempfile.mkdtemp(prefix="run-"))
    for times in (["10:10"], ["14:00", "13:10"], ["10:30", "13:30"], ["23:00"], ["23:30"]):
        (spark.createDataFrame([(f"2026-06-01 {t}:00", "STD", 1.0) for t in times], "t string, GECQAL string, GEQGEI double")
         .select(F.to_timestamp("t").alias("moved_at"), "GECQAL", "GEQGEI")
         .coalesce(1).write.mode("append").parquet(folder))
        jobs.watermarked_moves(jobs.read_stream(spark, root, "wms_units"), run.out, run.checkpoint, "2 hours")
    found = {r["hour"]: r["units"] for r in
             run.result().select(F.date_format("window_start", "HH:mm").alias("hour"), "units").collect()}
    assert found == {"10:00": 1, "13:00": 2, "14:00": 1}


def test_no_residuals_is_an_empty_result(spark):
    """One made-up item that both systems hold."""
    root = tempfile.mkdtemp(prefix="run-")
    made = {"erp_items": [("I1", "A01", None, None)], "erp_aliases": [], "erp_orders": [],
            "erp_locations": [("I1", "100", "STOCK", "L1", 5.0, None)],
            "wms_units": [(1, "WLF", "020", "D1", "I1", "STD", "L1", 5.0, None)]}
    for name, values in made.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(table_path(root, name))
    base = tempfile.mkdtemp(prefix="run-")
    assert jobs.run_residuals_stream(spark, root, base).collect() == []
    spark.createDataFrame([("I2", "100", "STOCK", None, 3.0, None)], SCHEMAS["erp_locations"]).write.mode(
        "append").parquet(table_path(root, "erp_locations"))
    assert [r["erp_sku"] for r in jobs.run_residuals_stream(spark, root, base).collect()] == ["I2"]
    spark.createDataFrame([(2, "WLF", "020", "D1", "I2", "STD", None, 3.0, None)], SCHEMAS["wms_units"]).write.mode(
        "append").parquet(table_path(root, "wms_units"))
    assert jobs.run_residuals_stream(spark, root, base).collect() == []
