"""Exact search for the highest inner products by a Voronoi join.

Pivots divide the data vectors into cells. Each cell is summed up by its pivot c, its radius
r and its size. For a query q no vector of the cell can score above q.c + |q| r, so once k
scores are known from a small sample, cells that can't beat the k-th of them are left out.
Queries are grouped by their own cell and its neighbours, and the data of a cell is copied only
to the groups with a query that needs it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.llm.vector_blocks import QUERY_BLOCK, best, by_length, matrix, ranked, search_blocks, usable
from stockrecon.sources.stages import save_scratch

CELL_BLOCK = 20000
FOUND = "query_id long, vec_id long, score long"
#: Sums of products below this are exact in doubles.
EXACT = float(1 << 53)


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Integer inner products; in exact 64-bit arithmetic when doubles could round."""
    reach = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * data.shape[1]
    if reach < EXACT:
        return (queries @ data.T).astype(np.int64)
    return queries.astype(np.int64) @ data.astype(np.int64).T


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                pivots: int = 48, sample: int = 2000) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors: ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries. Components
    x count as floor(``scale`` * x). Vectors that are NULL, or hold a NULL or non-finite
    component, take no part; vectors of different lengths are never compared. Ties go to the
    smaller id. Fewer than ``k`` others: all of them. The pivots and the first bound of each query come
    from ``sample`` vectors chosen by a hash of their id; they decide how much is searched,
    never what is found.
    """
    points = by_length(save_scratch(vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("id"), quantised(F.col("embedding"), scale).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks")), "points"))
    found = [_search(group, k, pivots, sample) for group in points]
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame(
        [], "query_id long, rank int, vec_id long, score long")


def _search(points: DataFrame, k: int, pivots: int, sample: int) -> DataFrame:
    """:func:`exact_top_k` over ``points`` (``id``, ``v``, ``asks``) of one length."""
    known = points.orderBy(F.xxhash64("id"), "id").limit(sample).select("id", "v").toArrow()
    known_ids, known_v = known.column("id").to_numpy(), matrix(known.column("v"))
    centres = known_v[:pivots]

    @F.arrow_udf(T.StructType([T.StructField("cell", T.IntegerType()), T.StructField("far", T.DoubleType())]))
    def nearest(v: pa.Array) -> pa.Array:
        rows = matrix(v)
        far = ((rows ** 2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(axis=1)
               if len(rows) else np.zeros((0, len(centres))))
        cell = far.argmin(axis=1)
        exact = np.sqrt(((rows - centres[cell]) ** 2).sum(axis=1)) if len(rows) else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(exact)], ["cell", "far"])

    placed = save_scratch(points.withColumn("p", nearest("v")).select("id", "v", "asks", "p.*"), "cells")
    cells = placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("far").alias("far"),
                                       F.count_if("asks").alias("asks")).orderBy("cell").toPandas()
    blocks = np.ceil(cells["rows"].to_numpy() / CELL_BLOCK).astype(int)
    first = np.concatenate(([0], np.cumsum(blocks)))
    radius, centre = cells["far"].to_numpy(), centres[cells["cell"].to_numpy()]

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def needed(ids: pa.Array, v: pa.Array) -> pa.Array:
        out = []
        for own, q in zip(ids.to_numpy(), matrix(v), strict=True):
            scores = np.sort((known_v @ q)[known_ids != own])
            least = scores[-k] if len(scores) >= k else -np.inf
            reach = centre @ q + np.sqrt(q @ q) * radius
            cells_in = np.flatnonzero(reach + 1e-9 * np.abs(reach) + 1 >= least)
            out.append(np.concatenate([np.arange(first[c], first[c + 1]) for c in cells_in]
                                      or [np.zeros(0, int)]))
        return pa.array(out, pa.list_(pa.int32()))

    by_cell = F.create_map(*[F.lit(int(x)) for c, start, n in zip(cells["cell"], first, blocks)
                             for x in (c, start * (1 << 20) + n)])
    place = by_cell[F.col("cell")]
    data = placed.select("id", "v", (F.shiftright(place, 20) + F.pmod(
        F.xxhash64("id"), place.bitwiseAND((1 << 20) - 1))).cast("int").alias("block"))
    # Queries of one cell need much the same blocks. Cells that lie near each other share a part
    # until it is full, since each part gets its own copy of the data that it needs.
    asks = cells["asks"].to_numpy()
    order = np.argsort(((centre - centre[0]) ** 2).sum(axis=1), kind="stable")
    begin = np.empty(len(asks), int)
    begin[order] = (np.cumsum(asks[order]) - asks[order]) // QUERY_BLOCK
    parts_of = F.create_map(*[F.lit(int(x)) for c, start, n in zip(cells["cell"], begin, asks)
                              for x in (c, start * (1 << 20) + n // QUERY_BLOCK + 1)])
    parts = parts_of[F.col("cell")]
    part = F.shiftright(parts, 20) + F.pmod(F.xxhash64("id"), parts.bitwiseAND((1 << 20) - 1))
    queries = placed.where("asks").select("id", "v", part.alias("part"), F.explode(needed("id", "v")).alias("block"))

    def search(data: pa.Table, queries: pa.Table) -> pa.Table:
        ids, v = data.column("id").to_numpy(), matrix(data.column("v"))
        asked, q = queries.column("id").to_numpy(), matrix(queries.column("v"))
        found = []
        for at in range(0, len(asked), 256):
            for own, scores in zip(asked[at:at + 256], _products(q[at:at + 256], v), strict=True):
                others = np.flatnonzero(ids != own)
                top = others[best(ids[others], scores[others], k)]
                found.append((np.full(len(top), own), ids[top], scores[top]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return ranked(search_blocks(data, queries, search, FOUND), k)
