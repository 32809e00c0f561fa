"""Searches of query vectors against data vectors, block against block.

Both sides are cut into blocks of bounded size; each pair of blocks that has to meet is one
group of a Spark cogroup, so a task never holds more than two blocks however many vectors
are alike. The best results of the blocks are then ranked per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from stockrecon.sources.stages import save_scratch

QUERY_BLOCK = 20000


def usable(vector: Column) -> Column:
    """True for a vector that is neither NULL nor holds a NULL or non-finite component."""
    size = F.lit(float("inf"))
    good = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < size), F.lit(False)))
    return F.coalesce(good, F.lit(False))


def by_length(points: DataFrame) -> list[DataFrame]:
    """The rows of ``points`` apart by the length of their vector ``v``, since only vectors of
    one length can be compared; empty vectors are left out. There are as many lengths as models
    that made the vectors."""
    lengths = points.select(F.size("v").alias("length")).distinct().where(F.col("length") > 0)
    return [points.where(F.size("v") == r["length"]) for r in lengths.orderBy("length").collect()]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of a list column as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def search_blocks(data: DataFrame, queries: DataFrame,
                  search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search(data, queries)`` for each ``block`` of data and each ``part`` of the queries that
    need it. ``data`` has ``block``; ``queries`` has ``part`` and ``block``, a row for each block
    that a query needs. A block is copied only to the parts with a query for it."""
    queries = save_scratch(queries, "queries")
    needed = queries.select("block", F.col("part").alias("for_part")).distinct()
    data = data.join(needed, "block").withColumnRenamed("for_part", "part")
    nothing = to_arrow_schema(data.sparkSession.createDataFrame([], schema).schema).empty_table()

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            return search(left, right)
        return nothing

    return (data.groupBy("block", "part").cogroup(queries.groupBy("block", "part"))
            .applyInArrow(both, schema))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best results of each query with their ``rank``; ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(ids) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(ids) - k)[len(ids) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))
