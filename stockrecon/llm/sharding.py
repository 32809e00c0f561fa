"""Shards of near-equal size that keep equal texts together.

Texts are put in an order by hash; equal texts form one group that is never cut. The groups
are then divided into contiguous shards so that the largest shard is as small as possible:
a capacity is feasible when filling shard after shard up to it uses no more shards than
there are, and the smallest feasible one is found by binary search.

The search works on sums over ranges of the order, not on all groups. Ranges in which a cut
could fall are split further until they hold single groups, so the result is exact while
only the sums of a bounded number of ranges leave the cluster.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockrecon.sources.stages import save_scratch

FIRST_BITS, MORE_BITS, ALL_BITS = 14, 8, 64
#: Rows numbered together when documents get their slots.
ROWS_PER_BIN = 5000


@dataclass(frozen=True, order=True)
class Range:
    """Groups whose place, cut to its first ``bits``, is ``prefix``."""
    start: int
    bits: int
    prefix: int
    bytes: int
    groups: int


def _ranges(groups: DataFrame, bits: int, within: list[Range]) -> list[Range]:
    """Sums of the groups per prefix of ``bits``, inside the given ranges (none: all)."""
    if within:
        parent = F.shiftright("place", ALL_BITS - within[0].bits)
        groups = groups.where(parent.isin([r.prefix for r in within]))
    prefix = F.shiftright("place", ALL_BITS - bits)
    found = groups.groupBy(prefix.alias("prefix")).agg(F.sum("bytes").alias("bytes"),
                                                       F.count("*").alias("groups")).collect()
    return [Range(r["prefix"] << (ALL_BITS - bits), bits, r["prefix"], r["bytes"], r["groups"])
            for r in found]


def _fill(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Where each shard ends when filled up to ``capacity`` one after the other: positions
    in ``ends``, the running sizes. Stops early when a piece is larger than the capacity."""
    cuts, full = [], 0
    while len(cuts) < shards and (not cuts or cuts[-1] < len(ends)):
        cut = bisect_right(ends, full + capacity)
        if cut == (cuts[-1] if cuts else 0):
            break
        cuts.append(cut)
        full = ends[cut - 1]
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """Smallest capacity with which ``sizes``, in this order, fit in ``shards`` shards."""
    ends = list(accumulate(sizes))
    if not ends:
        return 0
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, middle, shards)[-1:] == [len(ends)]:
            high = middle
        else:
            low = middle + 1
    return low


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """First place of each shard but the first, for ``groups`` of ``place`` and ``bytes``."""
    ranges = sorted(_ranges(groups, FIRST_BITS, []))
    largest = groups.agg(F.max("bytes")).first()[0] or 0
    while True:
        sizes = [r.bytes for r in ranges]
        ends = list(accumulate(sizes))
        capacity = smallest_capacity(sizes, shards)
        if not ranges:
            return []
        # With any capacity from `least` to `capacity`, cut i lies between low and high.
        least = max(largest, -(-ends[-1] // shards))
        low = high = 0
        open_ranges = set()
        for _ in range(shards - 1):
            at = bisect_right(ends, low + least)
            low = ends[at - 1] if at else 0
            high = min(ends[-1], high + capacity)
            open_ranges.update(r for r in ranges[at:bisect_right(ends, high) + 1] if r.groups > 1)
        if not open_ranges:
            cuts = _fill(ends, capacity, shards)
            return [ranges[c].start for c in cuts if c < len(ranges)]
        bits = min(r.bits for r in open_ranges)
        split = [r for r in open_ranges if r.bits == bits]
        ranges = sorted([r for r in ranges if r not in set(split)]
                        + _ranges(groups, min(ALL_BITS, bits + MORE_BITS), split))


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (with ``place``, equal for equal texts, and ``size``) plus ``shard``.

    A group larger than an even share gets a shard of its own; the others share the rest.
    """
    groups = save_scratch(rows.groupBy("place").agg(F.sum("size").alias("bytes")), "text_groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    large = (groups.where(F.col("bytes") * shards > total)
             .orderBy(F.desc("bytes"), "place").limit(shards).collect())
    alone: list[int] = []
    for group in large:
        if len(alone) < shards - 1 and group["bytes"] * (shards - len(alone)) > total:
            alone.append(group["place"])
            total -= group["bytes"]
    starts = shard_starts(groups.where(~F.col("place").isin(alone)), shards - len(alone))
    shard = reduce(lambda n, start: n + (F.col("place") >= start).cast("int"), starts, F.lit(len(alone)))
    own = [F.when(F.col("place") == place, i) for i, place in enumerate(alone)]
    return rows.withColumn("shard", F.coalesce(*own, shard))


def number_slots(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` plus ``slot``: their number within the shard, without gaps from 0. Rows are
    numbered in bins by a hash of their id, and each bin continues the one before."""
    bins = rows.count() // (shards * ROWS_PER_BIN) + 1
    binned = rows.withColumn("bin", F.pmod(F.xxhash64("doc_id", F.lit("bin")), F.lit(bins)))
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = save_scratch(binned.groupBy("shard", "bin").agg(F.count("*").alias("rows"))
                           .select("shard", "bin", F.coalesce(F.sum("rows").over(before), F.lit(0))
                                   .alias("offset")), "bin_offsets")
    within = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("doc_id"))
    return (binned.withColumn("within", within).join(offsets, ["shard", "bin"])
            .withColumn("slot", (F.col("offset") + F.col("within") - 1).cast("long"))
            .drop("bin", "within", "offset"))


def shard_texts(documents: DataFrame, shards: int = 24, overhead: int = 8) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` of every row of
    ``documents`` (columns ``doc_id`` and ``text``).

    ``size`` is the text's UTF-8 bytes plus ``overhead``; NULL reads as an empty text.
    Equal texts share a shard. Fewer groups than shards leave shards empty.
    """
    text: Column = F.coalesce("text", F.lit(""))
    rows = save_scratch(documents.select(
        "doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("place")), "text_sizes")
    return number_slots(save_scratch(assign_shards(rows, shards), "shards"), shards).drop("place")
