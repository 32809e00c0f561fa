"""Fill-in-the-middle examples against a plain Python version."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from stockrecon.llm import queries
from stockrecon.llm.fill_middle import MiddleFormat, fill_in_middle, restored

# Made up for the test: texts with odd line breaks, markers and characters.
TEXTS = ["one\ntwo\nthree", "\n\n\n", "no break", "$1 \\2 ${x}\n\\", "", None, "a <P> b\nc", "日本\n🙂é\r\n x",
         "x\n" * 5000, "y" * 100_000, "<\nP>\n<S\n>"]
DOCS = "doc_id long, text string, form string, output string"


def by_hand(doc_id: int, text: str | None, rate: int = 100) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash", "clash") for i in range(6 * len(TEXTS))]
    return spark.createDataFrame(rows + rows[:3], DOCS)


@pytest.mark.parametrize("rate", [100, 40])
def test_outputs_equal_a_plain_version(documents, rate):
    made = fill_in_middle(documents, MiddleFormat(rate=rate))
    texts = {r.doc_id: r.text for r in documents.collect()}
    found = made.select("*", restored(F.col("output"), F.col("form")).alias("back")).collect()
    assert len(found) == documents.count()
    for row in found:
        n, form, _, _, output = by_hand(row.doc_id, texts[row.doc_id], rate)
        assert (row.n, row.form, row.output) == (n, form, output)
        assert row.back == (texts[row.doc_id] or "")


def test_digests_of_the_job(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r.doc_id: r.text for r in documents.collect()}
    for row in queries.fill_middles(spark, str(tmp_path)).collect():
        *sizes, output = by_hand(row.doc_id, texts[row.doc_id])
        assert [row.n, row.form, row.prefix_chars, row.middle_chars] == sizes
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_other_units_markers_and_missing_rows(spark, documents):
    words = MiddleFormat(unit=r"(\s*)[^\s]++(\s+\z)?|\s++", prefix="$p\\", suffix="[s]", middle="100%")
    row = spark.createDataFrame([(None, "a few words  here ")], "doc_id long, text string")
    made = fill_in_middle(row, words).select("*", restored(F.col("output"), F.col("form"), words).alias("back"))
    assert [r.back for r in made.collect()] == ["a few words  here "]
    assert fill_in_middle(documents.limit(0)).collect() == []
