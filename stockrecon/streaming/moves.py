"""Structured Streaming jobs over the movement messages of the WMS.

* :func:`run_restated_hours` publishes hourly totals delivery by delivery, and again whenever
  late movements change them.
* :func:`run_unit_moves` traces each handling unit's last move to the message that reported it.

Both resume from their checkpoints: a micro-batch that is run again after a stop reads the same
rows and replaces what it wrote.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.operators.movements import hourly_changes, nearest_moves, restated_hours
from stockrecon.sources.stages import child_names, is_complete, save_scratch, save_stage
from stockrecon.sources.tables import SCHEMAS, read_source
from stockrecon.streaming.jobs import read_stream, run_available


def land_deliveries(moves: DataFrame, folder: str) -> list[int]:
    """Lays each delivery of ``moves`` into a folder ``part=<delivery>`` of its own, below
    ``folder``; returns the deliveries in order.

    A stored table mixes the rows of all deliveries; a stream has to see them one by one. All
    deliveries that are new since the last call are split in one pass. A delivery counts as whole
    once it is in the table.
    """
    spark = moves.sparkSession

    def landed() -> list[int]:
        landings = (posixpath.join(folder, name) for name in child_names(spark, folder))
        return sorted(int(name.removeprefix("part=")) for path in landings if is_complete(spark, path)
                      for name in child_names(spark, path) if name.startswith("part="))

    before = landed()
    new = moves.where(F.col("delivery") > before[-1]) if before else moves
    if new.isEmpty():
        return before
    parts = new.withColumn("part", F.col("delivery")).hint("rebalance", F.col("part"))
    save_stage(parts, posixpath.join(folder, f"after-{before[-1] if before else 'start'}"), ("part",))
    return landed()


def run_restated_hours(spark: SparkSession, root: str, base: str) -> DataFrame:
    """All publications of hourly totals after the deliveries that have arrived in ``root``.

    Each micro-batch is one delivery, and saves what it adds to each hour and quality. These sums
    grow with the time span, not with the number of movements. A later delivery only adds
    publications, so those of earlier runs stay as they were.
    """
    moves = read_source(spark, root, "wms_moves")
    landing, sums = posixpath.join(base, "deliveries"), posixpath.join(base, "sums")

    def add(batch: DataFrame, batch_id: int) -> None:
        save_stage(hourly_changes(batch), posixpath.join(sums, f"{batch_id:06d}"))

    deliveries = land_deliveries(moves, landing)
    done = sum(is_complete(spark, posixpath.join(sums, name)) for name in child_names(spark, sums))
    # The last sums may have been saved without the stream noting it, so it looks at them again.
    for delivery in deliveries[max(done - 1, 0):]:
        # With a pattern as path, the stream can take up files of an earlier delivery again.
        arrived = spark.readStream.schema(SCHEMAS["wms_moves"]).parquet(
            posixpath.join(landing, "*", f"part={delivery}"))
        run_available(arrived.writeStream.foreachBatch(add), posixpath.join(base, "checkpoint"))
    changes = hourly_changes(moves.limit(0))
    if deliveries:
        changes = spark.read.schema(changes.schema).parquet(posixpath.join(sums, "*"))
    return save_scratch(restated_hours(changes), "restated_hours")


def run_unit_moves(spark: SparkSession, root: str, base: str) -> DataFrame:
    """The movement message behind each handling unit's last move, as far as both have arrived.

    No row is ever too late, so a join of the two streams would keep both of them as state and put
    out every pair of a busy article. Instead each stream appends its keys and times to a table,
    every row once, and the nearest movement is looked up over both tables.
    """
    arrived = []
    for name, row_id in (("wms_units", "unit_id"), ("wms_moves", "move_id")):
        rows = read_stream(spark, root, name).select(row_id, "GECART", "GECDPO", "moved_at")
        out = posixpath.join(base, name)
        run_available(rows.writeStream.format("parquet").outputMode("append").option("path", out),
                      posixpath.join(base, f"{name}_checkpoint"))
        arrived.append(spark.read.schema(rows.schema).parquet(out))
    return save_scratch(nearest_moves(*arrived), "unit_moves")
