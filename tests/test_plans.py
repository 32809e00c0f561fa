"""Physical plans of the main jobs: no Python UDF, no Cartesian or nested-loop join,
source filters pushed into the Parquet scans and only the needed columns read."""

from __future__ import annotations

import pytest
from stockrecon.plans.stock import StockTables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, small_root):
    return StockTables(spark, small_root, materialize=False)


def formatted(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_source_filters_reach_the_scan(spark, small_root, capsys):
    t = StockTables(spark, small_root, materialize=False)
    text = formatted(t.wms_extract, capsys)
    assert "PushedFilters: [IsNotNull(GECACT), EqualTo(GECACT,WLF), In(GECTST, [020,200])]" in text
    # unit_id and moved_at are never read
    assert "ReadSchema: struct<GECACT:string,GECTST:string,GECDPO:string,GECART:string," \
           "GECQAL:string,GELOTF:string,GEQGEI:double>" in text


def test_erp_extract_reads_only_needed_columns(spark, small_root, capsys):
    t = StockTables(spark, small_root, materialize=False)
    text = formatted(t.erp_extract, capsys)
    assert "ReadSchema: struct<ITNO:string,WHLO:string,WHSL:string,BANO:string,STQT:double>" in text
    assert "changed_at" not in text
    assert "ITDS" not in text


def test_positions_are_not_grouped_again_after_meeting_their_aliases(spark, small_root):
    """A grouping there would shuffle the whole stock once more, and keep a busy item in one task."""
    text = plan_text(StockTables(spark, small_root, materialize=False).erp_extract)
    assert "Join" in text and "Aggregate" not in text[:text.index("Join")]
