"""Streams of movement messages: results equal the reference SQL, and restarts repeat nothing."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockrecon.operators import movements
from stockrecon.plans import discrepancies_sql as sql
from stockrecon.streaming import moves as streams

from helpers import rows
from oracle import SOURCE_TABLES, assert_same_rows


@pytest.mark.parametrize("snapshot", ["small_root", "odd_root"])
def test_restated_hours_match_reference_sql(spark, request, snapshot):
    root = request.getfixturevalue(snapshot)
    changes = movements.hourly_changes(spark.read.parquet(os.path.join(root, "wms_moves.parquet")))
    assert assert_same_rows(movements.restated_hours(changes), root, sql.RESTATED_HOURS_SQL)


@pytest.mark.parametrize("snapshot", ["small_root", "odd_root"])
def test_unit_moves_match_reference_sql(spark, request, snapshot):
    root, base = request.getfixturevalue(snapshot), tempfile.mkdtemp(prefix="run-")
    found = streams.run_unit_moves(spark, root, base)
    assert_same_rows(found, root, sql.UNIT_MOVES_SQL)
    assert rows(streams.run_unit_moves(spark, root, base)) == rows(found)


def test_restated_hours_resume(spark, small_root, monkeypatch):
    """Three deliveries, then a stop after the sums of the fourth are saved but not noted, then the rest."""
    table = pq.read_table(os.path.join(small_root, "wms_moves.parquet"))
    root, base = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")

    for name in SOURCE_TABLES:
        if name != "wms_moves":
            os.symlink(os.path.join(small_root, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))

    def arrive(last: int) -> None:
        pq.write_table(table.filter(pc.less_equal(table["delivery"], last)), os.path.join(root, "wms_moves.parquet"))

    arrive(3)
    first = streams.run_restated_hours(spark, root, base)
    assert_same_rows(first, root, sql.RESTATED_HOURS_SQL)
    arrive(4)
    real = streams.save_stage

    def stop(df, path, *parts):
        real(df, path, *parts)
        if not parts:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(streams, "save_stage", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        streams.run_restated_hours(spark, root, base)
    monkeypatch.setattr(streams, "save_stage", real)
    arrive(6)
    assert_same_rows(streams.run_restated_hours(spark, root, base), root, sql.RESTATED_HOURS_SQL)


def test_nearest_moves_of_made_up_rows(spark):
    """Equally near movements, exactly an hour, a microsecond more, other hours and null keys."""
    def table(made, row_id):
        return spark.createDataFrame(made, f"{row_id} long, GECART string, GECDPO string, t string").withColumn(
            "moved_at", F.to_timestamp("t"))

    units = table([(1, "A", "D1", "2026-06-01 10:30:00"), (1, "A", "D1", "2026-06-01 10:30:00"),
                   (2, " B", "D1", "2026-06-01 10:00:00"), (3, "C", "D1", "2026-06-01 10:00:00"),
                   (4, None, "D1", "2026-06-01 10:00:00"), (5, "b", "D1", "2026-06-01 10:00:00")], "unit_id")
    moves = table([(9, "A", "D1", "2026-06-01 10:20:00"), (7, "A", "D1", "2026-06-01 10:40:00"),
                   (8, "A", "D1", "2026-06-01 10:40:00"), (5, "B", "D1 ", "2026-06-01 09:00:00"),
                   (4, "C", "D1", "2026-06-01 11:00:00.000001"), (3, None, "D1", "2026-06-01 10:00:00")], "move_id")
    assert {(r.unit_id, r.move_id) for r in movements.nearest_moves(units, moves).collect()} == {(1, 7), (2, 5)}
