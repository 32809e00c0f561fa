"""Near-duplicate texts by SimHash fingerprints, searched with BK-trees.

1. Each text gets a 64-bit fingerprint: a bit is 1 when it is set in over half of the
   hashes of the text's word shingles. Similar texts differ in few bits.
2. Equal fingerprints are merged before the search, so copies never meet in pairs.
3. Fingerprints within ``distance`` bits share some of the blocks that the 64 bits are cut
   into: with b blocks, at least b - distance of them are equal. Each choice of that many
   blocks and their value is a shard. b grows with the number of fingerprints, so a shard
   holds a few dozen at any size of the corpus.
4. Every shard is searched through a BK-tree: children hang under their parent by their
   distance to it, and by the triangle inequality only edges within the radius need
   following. Each shard returns links that join its close fingerprints into groups (not
   all pairs). Shards that are still large are split over several trees that every
   fingerprint of the shard visits.
5. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.operators.components import connected_components
from stockrecon.sources.stages import save_scratch

BITS = 64
SEED = 42
#: Hashes counted at a time, so very long texts need little memory.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text, as an unsigned number; 0 without any word."""
    words = (text or b"").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    shingle_words = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles]), np.uint8)
    hashes = hashes.reshape(-1, BITS // 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        ones += np.unpackbits(hashes[at:at + CHUNK], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """Fingerprint of a text column as a signed 64-bit number (NULL: 0)."""
    @F.arrow_udf(T.LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.large_binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


class BKTree:
    """Numbers in a tree whose edges carry the Hamming distance from child to parent."""

    def __init__(self, root: int):
        self.values = [root]
        self.children: list[dict[int, int]] = [{}]

    def add(self, value: int) -> None:
        node = 0
        while True:
            distance = (value ^ self.values[node]).bit_count()
            child = self.children[node].get(distance)
            if child is None:
                self.children[node][distance] = len(self.values)
                self.values.append(value)
                self.children.append({})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """Positions, in order of insertion, of the values within ``radius`` bits."""
        found, todo = [], [0]
        while todo:
            node = todo.pop()
            distance = (value ^ self.values[node]).bit_count()
            if distance <= radius:
                found.append(node)
            for edge, child in self.children[node].items():
                if distance - radius <= edge <= distance + radius:
                    todo.append(child)
        return found


def _shard_links(prints: list[int], ids: list[int], own: list[bool], radius: int):
    """Links that join the close fingerprints of one tree: its own ones (which it holds)
    and visitors (which only look). Links already implied by earlier ones are left out."""
    group = list(range(len(prints)))

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    tree, held = None, []
    for x in sorted(range(len(prints)), key=lambda x: not own[x]):
        near = tree.within(prints[x], radius) if tree else []
        for y in near:
            a, b = top(x), top(held[y])
            if a != b:
                group[max(a, b)] = min(a, b)
                yield ids[x], ids[held[y]]
        if own[x]:
            if tree:
                tree.add(prints[x])
            else:
                tree = BKTree(prints[x])
            held.append(x)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Columns (print, id, own) of one tree after the other, from batches ordered by tree."""
    rest = None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("choice", "value", "tree")])
        prints = batch.column("print").to_numpy().view(np.uint64)  # a sign is no bit
        rows = [prints.tolist(), batch.column("id").to_pylist(), batch.column("own").to_pylist()]
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(rows[0])], strict=True):
            key, part = tuple(keys[:, a]), [r[a:b] for r in rows]
            if rest and rest[0] == key:
                part = [x + y for x, y in zip(rest[1], part, strict=True)]
            elif rest:
                yield tuple(rest[1])
            rest = (key, part)
    if rest:
        yield tuple(rest[1])


def block_masks(prints: int, distance: int, shard_size: int) -> list[int]:
    """Bit masks of the block choices: two numbers within ``distance`` bits agree under at
    least one mask. The number of blocks is the smallest that leaves about ``shard_size``
    of ``prints`` evenly spread numbers in a shard."""
    blocks = distance + 1
    while blocks < 2 * (distance + 1) and prints >> (BITS // blocks * (blocks - distance)) > shard_size:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [sum(c) for c in combinations(parts, blocks - distance)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_links(prints: DataFrame, distance: int, shard_size: int = 64,
                tree_size: int = 20000) -> DataFrame:
    """Links (``a``, ``b``) between the ids of fingerprints within ``distance`` bits;
    ``prints`` has one row (``print``, ``id``) per fingerprint. The links join every close
    pair through a chain of close pairs, without listing all pairs of a dense group."""
    masks = [F.lit(_signed(m)) for m in block_masks(prints.count(), distance, shard_size)]
    values = F.array(*[F.col("print").bitwiseAND(m) for m in masks])
    rows = prints.select("print", "id", F.posexplode(values).alias("choice", "value"))
    large = (rows.groupBy("choice", "value").count().where(F.col("count") > tree_size)
             .select("choice", "value", F.ceil(F.col("count") / tree_size).cast("int").alias("trees")))
    trees = F.coalesce("trees", F.lit(1))
    rows = (rows.join(large, ["choice", "value"], "left")
            .withColumn("home", F.pmod(F.xxhash64("print"), trees).cast("int"))
            .withColumn("tree", F.explode(F.sequence(F.lit(0), trees - 1)))
            .select("choice", "value", "tree", "print", "id", (F.col("home") == F.col("tree")).alias("own")))

    def search(batches):
        for shard in _shards(batches):
            if len(shard[0]) > 1:
                links = list(_shard_links(*shard, distance))
                if links:
                    a, b = zip(*links, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                                     ["a", "b"])

    return (rows.repartition("choice", "value", "tree")
            .sortWithinPartitions("choice", "value", "tree")
            .mapInArrow(search, "a long, b long"))


def _fingerprints(documents: DataFrame, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``print`` of every row, and each ``print`` of a named row once with its
    smallest ``doc_id`` as ``id``."""
    prints = save_scratch(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        fingerprint_column(F.col("text"), shingle_words).alias("print")), "fingerprints")
    return prints, save_scratch(prints.groupBy("print").agg(F.min("doc_id").alias("id"))
                                .where(F.col("id").isNotNull()), "distinct_fingerprints")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of
    ``documents`` (columns ``doc_id``, a long, and ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints at most
    ``distance`` bits apart, a document's own included. Texts without words have
    fingerprint zero and are linked like any other. Texts shorter than a shingle are one
    shingle. Repeated rows are each returned. A row without ``doc_id`` joins the group of
    its fingerprint (NULL if it has no named member) but names none.
    """
    prints, merged = _fingerprints(documents, shingle_words)
    groups = connected_components(close_links(merged, distance), "a", "b")
    named = (merged.join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("print", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(named, "print", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``documents`` without near-duplicates: of each group of texts joined by fingerprints at
    most ``distance`` bits apart, the row with the smallest ``doc_id`` stays. Different texts
    that share a ``doc_id`` are judged each by its own group; rows without ``doc_id`` stay.

    Only ids travel to the texts: those of the rows that go, and of repeated ids.
    """
    prints, merged = _fingerprints(documents, shingle_words)
    links = close_links(merged.select("print", F.col("print").alias("id")), distance)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "print")
    first = F.min(F.struct(F.col("id").alias("doc_id"), "print"))
    stay = (merged.join(groups, "print", "left").groupBy(F.coalesce("component", "print").alias("group"))
            .agg(first.alias("first")).select("first.*", F.lit(True).alias("stays")))
    marked = save_scratch(
        prints.where(F.col("doc_id").isNotNull()).join(stay, ["doc_id", "print"], "left")
        .groupBy("doc_id").agg(F.count("*").alias("rows"), F.count("stays").alias("stay"))
        .where((F.col("rows") > 1) | (F.col("stay") == 0))
        .select(F.col("doc_id").alias("marked"), "stay"), "marked")
    same_id = documents["doc_id"].cast("long") == marked["marked"]
    kept = documents.join(marked, same_id, "left_anti")
    repeated = marked.where(F.col("stay") > 0)
    if repeated.isEmpty():
        return kept
    again = documents.join(repeated, same_id, "left_semi").select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        fingerprint_column(F.col("text"), shingle_words).alias("print"))
    return kept.unionByName(again.join(stay, ["doc_id", "print"], "left_semi")
                            .dropDuplicates(["doc_id", "print"]).select("row.*"))
