"""Explanations of stock differences and movement reports against reference SQL, and against
small made-up tables worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockrecon.operators import movements


def test_sessions_end_after_more_than_the_gap(spark):
    times = ["10:00:00.000", "11:00:00.000", "12:00:00.001", "12:59:59.000", "23:30:00.000"]
    moves = spark.createDataFrame([(f"2026-06-01 {t}", " A ", None, 1.0) for t in times] + [
        ("2026-06-02 00:15:00", "A", None, None)], "t string, GECART string, GECDPO string, GEQGEI double")
    found = movements.movement_sessions(moves.withColumn("moved_at", F.to_timestamp("t"))).orderBy("started_at").collect()
    assert [(r.site, r.moves, r.qty) for r in found] == [("None", 2, 2.0), ("None", 2, 2.0), ("None", 2, 1.0)]
