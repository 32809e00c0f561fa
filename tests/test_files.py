"""Stage tables and the CSV update file: exact round trips, replacement of earlier
output, and refusal to read an incomplete stage. Values are made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest

from stockrecon.plans.runs import UPDATE_LINES_SCHEMA, check_stage
from stockrecon.sources.files import read_csv, read_csv_as_text, write_csv
from stockrecon.sources.stages import load_stage, save_and_load, save_stage

from helpers import rows

ODD_LINES = [
    (100, "100", "I1", "STOCK", "", 3, 2, "ECART", "X01"),
    (100, "150", "I,2", "STOCK", 'L"1', 0, 2, "ECART", "X01"),
    (100, "400", " I3 ", "NDISP", "line\nbreak", 12, 2, "ECART", "X01"),
    (100, "400", " I3 ", "NDISP", "line\nbreak", 12, 2, "ECART", "X01"),
]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(ODD_LINES, UPDATE_LINES_SCHEMA)
    path = os.path.join(scratch(), "update_file")
    write_csv(df, path, single_file=True)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        text = fh.read()
    assert text.startswith("CONO,WHLO,ITNO,WHSL,BANO,STQI,STAG,BREM,RSCD\n")
    assert '"I,2"' in text and '"L""1"' in text and ',"",' in text
    assert rows(read_csv(spark, path, UPDATE_LINES_SCHEMA)) == rows(df)
    as_text = read_csv_as_text(spark, path, tuple(df.columns)).collect()
    assert {r["BANO"] for r in as_text} == {"", 'L"1', "line\nbreak"}
    assert {r["CONO"] for r in as_text} == {"100"}


def test_empty_update_file_has_header_only(spark):
    path = os.path.join(scratch(), "update_file")
    write_csv(spark.createDataFrame([], UPDATE_LINES_SCHEMA), path, single_file=True)
    assert read_csv(spark, path, UPDATE_LINES_SCHEMA).count() == 0
    texts = [open(os.path.join(path, f), encoding="utf-8").read()
             for f in os.listdir(path) if f.endswith(".csv")]
    assert texts == ["CONO,WHLO,ITNO,WHSL,BANO,STQI,STAG,BREM,RSCD\n"]


def test_stage_round_trip_and_replacement(spark):
    path = os.path.join(scratch(), "stage")
    df = spark.createDataFrame([("a", None, 1.5), ("a", None, 1.5), (None, "x", float("nan"))],
                               "k string, v string, q double")
    back = save_and_load(df, path)
    assert back.schema == df.schema
    assert rows(back) == rows(df)
    save_stage(df.limit(1), path)
    assert load_stage(spark, path).count() == 1


def test_incomplete_stage_is_refused(spark):
    path = os.path.join(scratch(), "stage")
    save_stage(spark.range(3), path)
    os.remove(os.path.join(path, "_SUCCESS"))  # as if the write had stopped midway
    with pytest.raises(FileNotFoundError):
        load_stage(spark, path)
    save_stage(spark.range(5), path)
    assert load_stage(spark, path).count() == 5


def test_unknown_stage_is_rejected_before_writing(spark):
    root = scratch()
    with pytest.raises(ValueError):
        check_stage("loading")
    assert os.listdir(root) == []


def test_resume_reads_only_saved_tables(spark, small_root):
    from stockrecon.plans import runs

    root = scratch()
    runs.run_stage(spark, "extraction", small_root, root)
    runs.run_stage(spark, "preprocessing", small_root, root)
    first = rows(runs.resume_from_stages(spark, root))
    # A second resume, after a stop that left the reconciliation half written, gives the
    # same result: the output is replaced whole.
    os.remove(os.path.join(root, "reconciliation", "_SUCCESS"))
    assert rows(runs.resume_from_stages(spark, root)) == first
