"""Groups spelling variants of words: which words differ by one letter, and which of them is the
common form of a rarer one.

Words that differ by one letter are found with a trie kept as a table of edges. A search state
says how much of a word is still to be read, in which node it stands and whether its one edit is
spent. All states move down the trie together, one join with the edge table per level; a state
that ends on a word with its edit spent has found a neighbour. Chains of nodes without a branch
are single edges, so the number of levels grows with the branching, not with the longest word.
"""

from __future__ import annotations

from functools import reduce
from math import log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.sources.stages import save_scratch

#: Runs of these letters are words.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ROOT = 0
#: Multiplier of the rolling hash that names the nodes.
STEP = np.uint64(0x9E3779B97F4A7C15)


def word_runs(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of letters in whole texts, A to Z in lower case.
    NULL texts have none."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    lower = F.when(F.lower("run") == F.col("run"), F.col("run")).otherwise(F.translate("run", UPPER, LOWER))
    return runs.select("doc_id", lower.alias("word"))


def _prefixes(words: DataFrame) -> DataFrame:
    """One row per word and place in it: ``id``, ``at``, ``node`` (names what was read so far)
    and ``next`` (the letter there, empty at the end). Should two prefixes ever get the same
    name, that only adds search states, as every pair found is compared in the end."""
    def walk(batches):
        for batch in batches:
            ids, texts = batch.column("id").to_numpy(), batch.column("word").to_pylist()
            sizes = np.array(list(map(len, texts)), np.int64) + 1
            starts = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) - np.repeat(starts, sizes)
            codes = np.frombuffer("".join(t + "\0" for t in texts).encode("utf-32-le"), "<u4")
            powers = np.cumprod(np.full(sizes.max(initial=0), STEP))
            sums = np.cumsum(codes * powers[at]) - codes * powers[at]
            node = sums - np.repeat(sums[starts], sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, sizes)), pa.array(at.astype(np.int32)), pa.array(node.view(np.int64)),
                 pa.array([chr(c) if c else "" for c in codes.tolist()], pa.string())],
                ["id", "at", "node", "next"])

    return words.select("id", "word").mapInArrow(walk, "id long, at int, node long, next string")


def _build_trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges of the trie of ``words`` (``id``, ``word``), and the ``node`` of each ``id``.

    An edge leads from ``node`` to ``child`` over a ``label``, which begins with ``first``;
    ``onward`` holds the first letters of the child's own edges, and ``ends`` is true if the
    child is a word."""
    prefixes = save_scratch(_prefixes(words).where(F.col("at") > 0), "prefixes")
    kept = (prefixes.groupBy("node").agg(F.collect_set("next").alias("next"))
            .where((F.size("next") > 1) | F.array_contains("next", ""))
            .select("node", F.array_join("next", "").alias("onward"), F.array_contains("next", "").alias("ends")))
    stops = save_scratch(prefixes.join(kept, "node").groupBy("id").agg(F.array_sort(F.collect_list(
        F.struct("at", "node", "onward", "ends"))).alias("stops")), "stops")
    steps = stops.join(words, "id").select("word", "stops", F.posexplode("stops").alias("i", "stop"))
    before = F.when(F.col("i") > 0, F.get("stops", F.col("i") - 1))
    start = F.coalesce(before["at"], F.lit(0))
    edges = steps.select(
        F.coalesce(before["node"], F.lit(ROOT)).alias("node"), F.col("stop.node").alias("child"),
        F.substring("word", start + 1, F.col("stop.at") - start).alias("label"), "stop.onward", "stop.ends")
    edges = edges.distinct().withColumn("first", F.left("label", F.lit(1)))
    return save_scratch(edges, "edges"), stops.select("id", F.element_at("stops", -1)["node"].alias("node"))


def _one_edit(some: Column, label: Column) -> Column:
    return F.levenshtein(some, label, 1) == 1


def _next_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Where ``states`` (``id``, ``rest`` of the word, ``node``, ``edited``) can go over one edge.

    An edit replaces a letter by a later one of the alphabet or leaves a letter out; the other
    word of a pair would find the opposite edit. Edited states go only where the next letter
    of the rest leads on."""
    rest, label = F.col("rest"), F.col("label")
    size = F.length(label)
    begun = F.left(rest, size)

    def moved(goes: Column, read: Column, edited: bool) -> Column:
        return F.struct(goes.alias("goes"), F.substring(rest, read + 1, F.length(rest)).alias("rest"),
                        F.lit(edited).alias("edited"))

    fresh = states.where(~F.col("edited")).join(edges, "node").select("id", "child", "onward", "ends", F.inline(
        F.filter(F.array(
            moved((begun == label) & (F.length(rest) > size), size, False),
            moved((begun < label) & (F.length(rest) >= size) & _one_edit(begun, label), size, True),
            moved((F.length(rest) > size) & _one_edit(F.left(rest, size + 1), label), size + 1, True)),
            lambda move: move["goes"])))
    spent = (states.where("edited").withColumn("first", F.left(rest, F.lit(1))).join(edges, ["node", "first"])
             .where(begun == label).select("id", "child", "onward", "ends", F.lit(True).alias("goes"),
                                           F.substring(rest, size + 1, F.length(rest)).alias("rest"), "edited"))
    leads_on = F.when(rest == "", F.col("ends")).otherwise(F.contains("onward", F.left(rest, F.lit(1))))
    return (fresh.unionByName(spent).where(~F.col("edited") | leads_on)
            .select("id", "rest", F.col("child").alias("node"), "edited"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``id``, ``word``, ``n``; distinct) that differ by exactly one
    inserted, deleted or replaced letter, each in both directions: ``word``, ``n``, ``near``,
    ``near_n``."""
    edges, nodes = _build_trie(words)
    states = words.select("id", F.col("word").alias("rest"), F.lit(ROOT).cast("long").alias("node"),
                          F.lit(False).alias("edited"))
    # All words start at the root, which has one edge per letter of the alphabet at most.
    level, found = F.broadcast(edges.where(F.col("node") == ROOT)), []
    while True:
        reached = save_scratch(_next_states(states, level), "states")
        found.append(reached.where(F.col("rest") == "").select("id", "node"))
        states, level = reached.where(F.col("rest") != ""), edges
        if states.isEmpty():
            break
    met = reduce(DataFrame.unionByName, found).distinct()
    other = nodes.join(words, "id").select("node", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = save_scratch(met.join(other, "node").join(words, "id").where(_one_edit(F.col("word"), F.col("near")))
                         .select("word", "n", "near", "near_n"), "pairs")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def group_variants(runs: DataFrame, shortest: int = 6, fewest: int = 5, ratio: int = 5) -> DataFrame:
    """Spelling variants among the words of ``runs`` (one row per occurrence, column ``word``)
    that have at least ``shortest`` letters and ``fewest`` occurrences.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``: a word's form is the
    most frequent of the words that differ by one letter (ties: the first in code-point order),
    if it occurs at least ``ratio`` times as often; its root is the last word that forms lead
    to, or the word itself. NULL words are left out."""
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in circles")
    words = save_scratch(
        runs.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= fewest).select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    best = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    enough = -F.col("best")["col1"] >= ratio * F.col("n")
    near = save_scratch(best.select("word", "n_near", F.when(enough, F.col("best.near")).alias("form"),
                                    F.when(enough, -F.col("best")["col1"]).alias("form_n")), "near")
    # Each form is ratio times as frequent as the word before, and each join doubles the steps.
    roots = near.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(int(log2(log(most, ratio) + 1)) + 1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = save_scratch(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "roots")
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
