"""Reading a source table through a database connection.

The ERP and WMS extracts come from relational databases. Reading a table in parallel
slices lets every executor fetch a part: either ranges of a numeric or date column, or
one slice per caller-given predicate (for text keys such as item numbers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               column: str | None = None, lower_bound: int | str | None = None,
               upper_bound: int | str | None = None, num_partitions: int | None = None,
               predicates: list[str] | None = None) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised query with an alias).

    With ``column`` and its bounds the read is split into ``num_partitions`` ranges; with
    ``predicates`` into one slice per predicate, which must together cover each row
    exactly once. Without either, one task reads the whole table.
    """
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    if column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def hash_slices(key: str, num_slices: int, hash_sql: str = "MOD(ABS({hash}), {n}) = {i}",
                hash_expr: str | None = None) -> list[str]:
    """Predicates that cut a table into ``num_slices`` disjoint slices by a hash of a text
    key, for databases where the key has no numeric range. ``hash_expr`` is the
    database's hash of ``key`` (for example ``CHECKSUM(ITNO)``). Rows with a NULL key go
    to the first slice."""
    expr = hash_expr or key
    slices = [hash_sql.format(hash=expr, n=num_slices, i=i) for i in range(num_slices)]
    slices[0] = f"({slices[0]}) OR {key} IS NULL"
    return slices
