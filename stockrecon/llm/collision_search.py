"""Approximate nearest neighbours by counting hash collisions around the query.

Every data vector is projected on random lines, and each line keeps its vectors sorted. A
query opens a window around its own place on every line. A vector that lies in the windows of
enough lines is close with high probability and is verified with its exact cosine. The windows
widen (virtual rehashing: wider windows stand for coarser hash buckets, from the same arrays)
until a vector as near as the k-th verified one would hardly be missed.

Near vectors collide on more lines than far ones. How often depends only on the distance and
the width, so the last width follows from the k-th distance, for any size and spread of data.
"""

from __future__ import annotations

from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.vector_blocks import QUERY_BLOCK, best, by_length, matrix, ranked, search_blocks, usable
from stockrecon.sources.stages import save_scratch

BLOCK = 16384
FOUND = "query_id long, vec_id long, score double"
#: Half width of the first windows.
FIRST_WIDTH = 0.3
#: A vector at the k-th distance is missed as rarely as a normal value beyond this deviation.
DEVIATIONS = 2.0


def width_per_distance(threshold: float, lines: int) -> float:
    """Half width, in units of a vector's distance, at which the vector collides on
    ``threshold`` of the lines but for a chance set by :data:`DEVIATIONS`."""
    z = DEVIATIONS ** 2 / lines
    share = (threshold + z / 2 + (z * (threshold * (1 - threshold) + z / 4)) ** 0.5) / (1 + z)
    return NormalDist().inv_cdf((1 + share) / 2)


class CollisionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray, lines: int, seed: int):
        self.unit = vectors / np.sqrt((vectors ** 2).sum(axis=1))[:, None]
        self.lines = np.random.default_rng(seed).normal(size=(vectors.shape[1], lines))
        places = (self.unit @ self.lines).T
        self.order = np.argsort(places, axis=1, kind="stable").astype(np.int32)
        self.places = np.take_along_axis(places, self.order, axis=1)

    def windows(self, queries: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Window ends [start or end, line, query] as positions in the arrays."""
        at = queries @ self.lines
        return np.array([[np.searchsorted(p, at[:, j] + side * widths, "left" if side < 0 else "right")
                          for j, p in enumerate(self.places)] for side in (-1, 1)])

    def candidates(self, windows: np.ndarray, threshold: float, fewest: int) -> np.ndarray:
        """Vectors that collide with a query on ``threshold`` of the lines, or at least the
        ``fewest`` that collide most; ``windows`` are the query's."""
        counts = np.zeros(len(self.unit), np.int16)
        for line, start, end in zip(self.order, *windows.tolist(), strict=True):
            counts[line[start:end]] += 1
        if len(counts) <= fewest:
            return np.arange(len(counts))
        most = np.partition(counts, len(counts) - fewest)[len(counts) - fewest]
        return np.flatnonzero(counts >= min(threshold * len(self.order), most))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, lines: int = 128,
                    threshold: float = 0.46, seed: int = 5) -> DataFrame:
    """About the ``k`` nearest other vectors of each query by cosine: ``query_id``, ``rank``
    (from 1), ``vec_id``, ``score`` (the exact cosine).

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries. All vectors
    are indexed, in blocks. Vectors that are NULL, zero, or hold a NULL or non-finite
    component take no part; vectors of different lengths are never compared. Ties go to the
    smaller id.
    """
    nonzero = F.exists("embedding", lambda x: x != 0)
    points = by_length(save_scratch(vectors.where(usable(F.col("embedding")) & nonzero).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks")), "points"))
    found = [_search(group, k, lines, threshold, seed) for group in points]
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame(
        [], "query_id long, rank int, vec_id long, score double")


def _search(points: DataFrame, k: int, lines: int, threshold: float, seed: int) -> DataFrame:
    """:func:`nearest_vectors` over ``points`` (``id``, ``v``, ``asks``) of one length."""
    sizes = points.agg(F.count("*").alias("rows"), F.count_if("asks").alias("asks")).first()
    blocks = -(-sizes["rows"] // BLOCK) or 1
    data = points.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    parts = F.lit(sizes["asks"] // QUERY_BLOCK + 1)
    queries = points.where("asks").select(
        "id", "v", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(data: pa.Table, queries: pa.Table) -> pa.Table:
        ids, asked = data.column("id").to_numpy(), queries.column("id").to_numpy()
        index = CollisionIndex(matrix(data.column("v")), lines, seed)
        q = matrix(queries.column("v"))
        q /= np.sqrt((q ** 2).sum(axis=1))[:, None]
        reach, found = width_per_distance(threshold, lines), []
        for at in range(0, len(asked), 512):
            rows = np.arange(at, min(at + 512, len(asked)))
            widths = np.full(len(rows), FIRST_WIDTH)
            while len(rows):
                windows, needed = index.windows(q[rows], widths), np.zeros(len(rows))
                for i, row in enumerate(rows):
                    near = index.candidates(windows[:, :, i], threshold, 10 * k + 1)
                    whole, near = len(near) == len(ids), near[ids[near] != asked[row]]
                    scores = (index.unit[near] * q[row]).sum(axis=1)  # alike for equal vectors
                    top = best(ids[near], scores, k)
                    needed[i] = 0 if whole else reach * np.sqrt(max(0, 2 - 2 * scores[top[-1]]))
                    if needed[i] <= widths[i]:
                        found.append((np.full(len(top), asked[row]), ids[near[top]], scores[top]))
                rows, widths = rows[needed > widths], needed[needed > widths]
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return ranked(search_blocks(data, queries, search, FOUND), k)
