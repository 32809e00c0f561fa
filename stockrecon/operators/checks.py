"""Arrival checks on the two stock source tables, and the quarantine of bad quantities.

Every check depends only on a row's values, so identical rows share their outcome: the
rows are first counted per distinct row (one grouped aggregation, which also gives the
number of repeated rows) and the checks are then summed over those counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.config import WHITESPACE
from stockrecon.sources.tables import SCHEMAS


class SourceSpec:
    """Which columns of a source table hold the item, the lot and the quantity, and which
    columns the reconciliation reads from it."""

    def __init__(self, table: str, item: str, lot: str, quantity: str, read: tuple[str, ...]):
        self.table, self.item, self.lot, self.quantity = table, item, lot, quantity
        self.read = read


STOCK_SOURCES = (
    SourceSpec("erp_locations", "ITNO", "BANO", "STQT", ("ITNO", "WHLO", "WHSL", "BANO", "STQT")),
    SourceSpec("wms_units", "GECART", "GELOTF", "GEQGEI",
               ("GECACT", "GECTST", "GECDPO", "GECART", "GECQAL", "GELOTF", "GEQGEI")),
)

CHECKS = ("rows", "null_key", "padded_text", "bad_quantity", "negative_quantity", "repeated_rows")


class SchemaMismatch(ValueError):
    """A source table lacks a column the jobs read, or holds it with another type."""


def check_schema(df: DataFrame, table: str, columns: tuple[str, ...] | None = None) -> None:
    """Fail when a declared column of ``table`` (or only those in ``columns``) is missing
    or has another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in SCHEMAS[table].fields:
        if columns is not None and field.name not in columns:
            continue
        if field.name not in actual:
            problems.append(f"{field.name} missing")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def is_bad_quantity(q: Column) -> Column:
    return q.isNull() | F.isnan(q) | q.isin(float("inf"), float("-inf"))


def is_padded(df: DataFrame) -> Column:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    padded = [F.coalesce(F.col(c) != F.btrim(F.col(c), F.lit(WHITESPACE)), F.lit(False))
              for c in texts]
    return reduce(lambda a, b: a | b, padded) if padded else F.lit(False)


def source_check_counts(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Violations per check for one source table, all six checks listed even at 0."""
    check_schema(df, spec.table, spec.read)
    q = F.col(spec.quantity)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_n")).otherwise(0)), F.lit(0)).cast("long")

    totals = per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        weighted(F.col(spec.item).isNull()).alias("null_key"),
        weighted(is_padded(df)).alias("padded_text"),
        weighted(is_bad_quantity(q)).alias("bad_quantity"),
        weighted(q < 0).alias("negative_quantity"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )
    return (totals.unpivot([], list(CHECKS), "check", "violations")
            .select(F.lit(spec.table).alias("table_name"), "check", "violations"))


def validate_sources(tables: dict[str, DataFrame],
                     specs: tuple[SourceSpec, ...] = STOCK_SOURCES) -> DataFrame:
    """Check counts for every stock source table. Schemas are checked for all tables
    before anything is counted."""
    for spec in specs:
        check_schema(tables[spec.table], spec.table, spec.read)
    parts = [source_check_counts(tables[s.table], s) for s in specs]
    return reduce(lambda a, b: a.unionByName(b), parts)


def quarantine_reason(q: Column) -> Column:
    """Why a quantity is quarantined, NULL when it is usable."""
    return (F.when(q.isNull(), "missing")
            .when(F.isnan(q) | q.isin(float("inf"), float("-inf")), "not_a_number")
            .when(q < 0, "negative"))


def quarantined_rows(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Rows of a source table whose quantity is missing, not a number or negative."""
    reason = quarantine_reason(F.col(spec.quantity))
    return df.where(reason.isNotNull()).select(
        F.lit(spec.table).alias("table_name"), F.col(spec.item).alias("item"),
        F.col(spec.lot).alias("lot"), F.col(spec.quantity).alias("quantity"),
        reason.alias("reason"))


def clean_rows(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Rows of a source table whose quantity is usable: the complement of the quarantine."""
    return df.where(quarantine_reason(F.col(spec.quantity)).isNull())
