"""Source tables: declared schemas and readers.

Sources are read with an explicit schema, never inferred, so a type change upstream
fails loudly instead of silently changing results. Reads go through
``spark.read.parquet`` so filters and column pruning reach the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ERP_ITEMS = T.StructType([
    T.StructField("ITNO", T.StringType()),
    T.StructField("ITTY", T.StringType()),
    T.StructField("ITDS", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
ERP_ALIASES = T.StructType([
    T.StructField("ITNO", T.StringType()),
    T.StructField("ALWT", T.IntegerType()),
    T.StructField("ALWQ", T.StringType()),
    T.StructField("POPN", T.StringType()),
])
ERP_ORDERS = T.StructType([
    T.StructField("PUNO", T.StringType()),
    T.StructField("WHLO", T.StringType()),
    T.StructField("SUNO", T.StringType()),
    T.StructField("PUSL", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
ERP_LOCATIONS = T.StructType([
    T.StructField("ITNO", T.StringType()),
    T.StructField("WHLO", T.StringType()),
    T.StructField("WHSL", T.StringType()),
    T.StructField("BANO", T.StringType()),
    T.StructField("STQT", T.DoubleType()),
    T.StructField("changed_at", T.TimestampType()),
])
WMS_UNITS = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("GECACT", T.StringType()),
    T.StructField("GECTST", T.StringType()),
    T.StructField("GECDPO", T.StringType()),
    T.StructField("GECART", T.StringType()),
    T.StructField("GECQAL", T.StringType()),
    T.StructField("GELOTF", T.StringType()),
    T.StructField("GEQGEI", T.DoubleType()),
    T.StructField("moved_at", T.TimestampType()),
])
WMS_MOVES = T.StructType([
    T.StructField("move_id", T.LongType()),
    T.StructField("delivery", T.IntegerType()),
    T.StructField("GECDPO", T.StringType()),
    T.StructField("GECART", T.StringType()),
    T.StructField("GECQAL", T.StringType()),
    T.StructField("GEQGEI", T.DoubleType()),
    T.StructField("moved_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "erp_items": ERP_ITEMS,
    "erp_aliases": ERP_ALIASES,
    "erp_orders": ERP_ORDERS,
    "erp_locations": ERP_LOCATIONS,
    "wms_units": WMS_UNITS,
    "wms_moves": WMS_MOVES,
}


def table_path(root: str, name: str) -> str:
    """Location of source table ``name`` under ``root`` (one Parquet dataset per table)."""
    return posixpath.join(root, f"{name}.parquet")


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Sources:
    """The source tables of one snapshot, read lazily from ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_source(self.spark, self.root, name)
        raise AttributeError(name)
