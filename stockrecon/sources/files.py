"""CSV export of the ERP update lines, and reading it back.

The file follows RFC 4180: a header row, fields holding a comma, a quote or a line break
quoted with double quotes, quotes doubled inside. An empty text is written as an empty
quoted field (``""``), which reads back as an empty text, not as NULL; white space
inside values is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A NULL marker that never occurs in a value, so that "" reads back as an empty text.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV at ``path``, replacing what was there.

    ``single_file`` gathers the rows into one file through a shuffle into one partition;
    the work before it keeps its parallelism (``coalesce`` would not).
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written by :func:`write_csv` with an explicit schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_csv_as_text(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Read a CSV written by :func:`write_csv`, every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv(spark, path, schema)
