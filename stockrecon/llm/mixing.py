"""Mixes sources to target weights by budgets that flow down a tree.

The leaves of the tree (say domain, language, source) hold documents. A token budget starts
at the root and is shared out level by level by the weights of the nodes. No node gets more
than its leaves can supply, each document being used at most ``most_epochs`` times; what a
node can't use goes to its siblings by their weights. Only when a whole branch is short does
its rest reach the branches beside it, one level up.

A leaf meets its budget with whole epochs and the start of one more. An epoch is the leaf's
documents in an order given by a hash of seed, epoch and id. The place where the last epoch
ends is found from token sums over slices of that order; only the slice with the end in it
is sorted, so a leaf with a third of all documents is no burden for any task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockrecon.sources.stages import save_scratch

#: Documents per slice of a leaf's order, on average over all leaves.
SLICE_ROWS = 1000


def _weight(levels: list[str], weights: dict[tuple[str, ...], float], default: float) -> Column:
    """Weight of the node named by ``levels``: of its whole path, else ``default``."""
    own = {path: w for path, w in weights.items() if len(path) == len(levels)}
    result = F.lit(float(default))
    for path, weight in own.items():
        here = [F.col(c) == v for c, v in zip(levels, path, strict=True)]
        match = here[0]
        for part in here[1:]:
            match &= part
        result = F.when(match, float(weight)).otherwise(result)
    return result


def leaf_budgets(supply: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float],
                 target: float | None, most_epochs: int, default_weight: float = 1.0) -> DataFrame:
    """``supply`` (``levels`` and ``tokens``, one row per leaf) plus each leaf's ``budget``.

    At each level the budget of a node is shared among its children: in order of how soon
    they run out, a child either takes all it can or its share of what is left.
    """
    capacity = F.col("tokens") * float(most_epochs)
    everything = supply.agg(F.sum("tokens")).first()[0] or 0
    target = float(everything if target is None else target)
    nodes = supply.withColumn("budget", F.lit(target)).withColumn("room", capacity)
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[:depth - 1]
        children = nodes.groupBy(*path).agg(F.sum("room").alias("able"), F.first("budget").alias("whole"))
        children = children.withColumn("weight", _weight(path, weights, default_weight))
        # Children without weight come last and get only what the others can't use.
        runs_out = F.when(F.col("weight") > 0, F.col("able") / F.col("weight")).otherwise(F.lit(float("inf")))
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        order = siblings.orderBy("runs_out", *path)
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        later = order.rowsBetween(0, Window.unboundedFollowing)
        children = (children.withColumn("runs_out", runs_out)
                    .withColumn("left", F.greatest(F.lit(0.0), F.col("whole") - F.coalesce(
                        F.sum("able").over(earlier), F.lit(0.0))))
                    .withColumn("level", F.col("left") / F.nullif(F.sum("weight").over(later), F.lit(0.0))))
        full = F.coalesce(F.col("runs_out") <= F.col("level"), F.lit(False))
        level = F.max(F.when(~full, F.col("level"))).over(siblings)
        children = children.withColumn("share", F.when(full, F.col("able")).otherwise(
            F.when(F.col("weight") > 0, F.col("weight") * level)
            .otherwise(F.when(level.isNull(), F.least("left", "able")).otherwise(0.0))))
        nodes = nodes.drop("budget").join(children.select(*path, F.col("share").alias("budget")), path)
    return nodes.select(*levels, "tokens", F.least("budget", "room").alias("budget"))


def _order(seed: int, epoch: Column, doc_id: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, doc_id)


def _last_places(rows: DataFrame, plan: DataFrame, levels: list[str], seed: int) -> DataFrame:
    """``plan`` plus ``last``: the place in the order of the last document that fits in the
    started epoch (NULL: none)."""
    slices = max(1, rows.count() // SLICE_ROWS)
    width = (1 << 64) // slices + 1
    placed = (rows.join(plan, levels).where(F.col("rest") > 0)
              .withColumn("place", _order(seed, F.col("epochs"), F.col("doc_id")))
              .withColumn("slice", F.floor(F.col("place") / float(width))))
    sums = placed.groupBy(*levels, "slice", "rest").agg(F.sum("n_tokens").alias("tokens"))
    upto = Window.partitionBy(*levels).orderBy("slice")
    sums = (sums.withColumn("after", F.sum("tokens").over(upto))
            .withColumn("before", F.col("after") - F.col("tokens")))
    whole = (sums.where(F.col("after") <= F.col("rest")).groupBy(*levels)
             .agg(F.max("slice").alias("slice")))
    cut = (sums.where((F.col("before") <= F.col("rest")) & (F.col("after") > F.col("rest")))
           .select(*levels, "slice", "before"))
    running = F.sum("n_tokens").over(Window.partitionBy(*levels).orderBy("place"))
    ends = (placed.join(cut, [*levels, "slice"]).withColumn("used", F.col("before") + running)
            .where(F.col("used") <= F.col("rest")).select(*levels, "place"))
    full_ends = placed.join(whole, [*levels, "slice"]).select(*levels, "place")
    last = ends.unionByName(full_ends).groupBy(*levels).agg(F.max("place").alias("last"))
    return plan.join(last, levels, "left")


def mix_sources(documents: DataFrame, levels: dict[str, Column], tokens: Column,
                weights: dict[tuple[str, ...], float], target_tokens: float | None = None,
                most_epochs: int = 4, seed: int = 11, details: str | None = None) -> DataFrame:
    """``documents`` as mixed: each row once per epoch that uses it, with its own columns.
    ``details`` names a further column (replacing one of that name), a struct of the tree's
    columns, ``n_tokens`` and ``epoch`` (from 0).

    ``levels`` names the tree's levels, from the top, and gives their columns (NULL reads as
    ``unknown``); ``tokens`` counts a document's tokens. ``weights`` are by path, such as
    ``("web",)`` or ``("web", "en")``, and relative to those of the siblings; others weigh 1.
    ``target_tokens`` is by default what the documents hold, each used once. A leaf without
    tokens is left out. Repeated rows are used alike.
    """
    names = list(levels)
    node = [F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in levels.items()]
    mixed = F.struct(*node, F.coalesce(tokens.cast("long"), F.lit(0)).alias("n_tokens"))
    rows = save_scratch(documents.select("doc_id", mixed.alias("m")).select("doc_id", "m.*"), "token_counts")
    supply = save_scratch(rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"))
                          .where(F.col("tokens") > 0), "supply")
    budgets = leaf_budgets(supply, names, weights, target_tokens, most_epochs)
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    plan = save_scratch(budgets.select(*names, epochs.alias("epochs"), F.greatest(
        F.lit(0.0), F.col("budget") - epochs * F.col("tokens")).alias("rest")), "leaf_plan")
    plan = save_scratch(_last_places(rows, plan, names, seed), "leaf_ends")
    plan = plan.select(F.struct(*names).alias("leaf"), "epochs", "last")

    own = [F.col("d")[c].alias(c) for c in documents.columns if c != details]
    more = [F.struct("m.*", "epoch").alias(details)] if details else []
    started = F.coalesce(_order(seed, F.col("epochs"), F.col("d.doc_id")) <= F.col("last"), F.lit(False))
    uses = F.col("epochs") + started.cast("long")
    return (documents.select(F.struct("*").alias("d"), mixed.alias("m"))
            .withColumn("leaf", F.struct(*[F.col("m")[n].alias(n) for n in names]))
            .join(plan, "leaf").where(uses > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), uses - 1)))
            .select(*own, *more))
