"""Operators on tables of documents, conversations and vectors, against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from stockrecon.llm import chat_format, collision_search, mixing, sharding, voronoi_search

VECTORS = "vec_id long, embedding array<float>, score string"


def vectors(n: int, size: int = 8, seed: int = 0) -> list[tuple]:
    made = np.random.default_rng(seed).normal(size=(n, size)).astype(np.float32)
    rows = [(i, made[i % (n - 20)].tolist(), "clash") for i in range(n)]  # the last 20 repeat others
    return rows + [(n, None, None), (n + 10, [float("nan")] * size, None), (n + 20, [None] * size, None),
                   (n + 30, [], None), (n + 40, [9.0], None)]


def closest(table: np.ndarray, ids: list[int], row: int, k: int) -> list[int]:
    scores = (table * table[row]).sum(axis=1)
    return [i for _, i in sorted((-s, i) for s, i in zip(scores.tolist(), ids, strict=True) if i != ids[row])][:k]


def results(df) -> dict[int, list[int]]:
    found = defaultdict(list)
    for r in df.orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    return found


def test_exact_top_k_equals_brute_force(spark):
    rows = vectors(300)
    found = results(voronoi_search.exact_top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0,
                                               pivots=7, sample=30))
    table = np.floor(np.array([r[1] for r in rows[:300]], float) * 256)
    assert found == {i: closest(table, list(range(300)), i, 5) for i in range(0, 300, 10)}


def test_cells_that_no_query_needs_are_left_out(spark, monkeypatch):
    """Two opposite clusters: no query needs vectors of the other one."""
    searched, real = [], voronoi_search.search_blocks

    def spy(data, queries, *rest):
        searched.append(data.join(queries.select("block", "part").distinct(), "block").count())
        searched.append(data.count() * queries.select("part").distinct().count())
        return real(data, queries, *rest)

    monkeypatch.setattr(voronoi_search, "search_blocks", spy)
    monkeypatch.setattr(voronoi_search, "QUERY_BLOCK", 30)
    near = np.random.default_rng(2).normal(size=(400, 8)) * 0.05 + 1
    near[200:] *= -1
    rows = [(i, v, "") for i, v in enumerate(near.astype(np.float32).tolist())]
    found = results(voronoi_search.exact_top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") < 100, pivots=9))
    table = np.floor(np.array([r[1] for r in rows], float) * 256)
    assert found == {i: closest(table, list(range(400)), i, 5) for i in range(100)}
    assert searched[0] <= searched[1] / 2


def test_vectors_of_two_lengths_all_get_answers(spark):
    long, short = vectors(60, 8)[:60], [(1000 + i, v[:4], s) for i, v, s in vectors(60, 8, 1)[:40]]
    made = spark.createDataFrame(long + short, VECTORS)
    every_tenth = F.col("vec_id") % 10 == 0
    for search in (voronoi_search.exact_top_k, collision_search.nearest_vectors):
        found = results(search(made, every_tenth))
        assert sorted(found) == [*range(0, 60, 10), *range(1000, 1040, 10)]
        assert all(len(near) == 5 and {n >= 1000 for n in near} == {i >= 1000} for i, near in found.items())


def test_searches_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.5, 0.5], ""), (2, [0.0, 0.0], "")], VECTORS)
    none = few.limit(0)
    everyone = F.lit(True)
    assert results(voronoi_search.exact_top_k(few, everyone)) == {0: [1, 2], 1: [0, 2], 2: [0, 1]}
    assert results(collision_search.nearest_vectors(few, everyone)) == {0: [1], 1: [0]}
    assert voronoi_search.exact_top_k(none, everyone).count() == 0
    assert collision_search.nearest_vectors(none, everyone).count() == 0


def test_collision_search_finds_nine_in_ten(spark):
    rows = vectors(1500, 32)
    found = results(collision_search.nearest_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0))
    table = np.array([r[1] for r in rows[:1500]], float)
    table /= np.linalg.norm(table, axis=1)[:, None]
    hits = [len(set(found[i]) & set(closest(table, list(range(1500)), i, 5))) for i in range(0, 1500, 20)]
    assert sum(hits) >= 0.9 * 5 * len(hits)


def test_smallest_capacity_equals_trying_all(spark):
    draw = random.Random(4)
    for _ in range(200):
        sizes = [draw.randint(1, 30) for _ in range(draw.randint(1, 12))]
        shards = draw.randint(1, 5)

        def fits(capacity, sizes=sizes, shards=shards):
            used, left = 1, capacity
            for size in sizes:
                if size > left:
                    used, left = used + 1, capacity
                left -= size
            return used <= shards
        assert sharding.smallest_capacity(sizes, shards) == next(c for c in range(max(sizes), 999) if fits(c))


def test_shards_keep_equal_texts_together_and_even(spark):
    draw = random.Random(6)
    rows = [(i, "x" * draw.randint(0, 200) + str(i)) for i in range(2000)]
    rows += [(i, "copy" * 100) for i in range(2000, 2300)] + [(5000, None), (5001, "")]
    found = sharding.shard_texts(spark.createDataFrame(rows, "doc_id long, text string"), shards=6).collect()
    shard_of, slots, sizes = {}, defaultdict(list), defaultdict(int)
    texts = dict(rows)
    for r in found:
        assert shard_of.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    others = [s for shard, s in sizes.items() if shard != shard_of["copy" * 100]]
    assert len(others) == 5 and max(others) - min(others) < 5 * 212
    assert sharding.shard_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_budgets_move_to_siblings_before_other_branches(spark):
    supply = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "x", 200), ("b", "z", 200)],
                                   "top string, leaf string, tokens long")
    found = mixing.leaf_budgets(supply, ["top", "leaf"], {("a",): 1.0, ("b",): 1.0}, 200.0, 1).collect()
    assert {(r.top, r.leaf): r.budget for r in found} == {
        ("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 50, ("b", "z"): 50}
    found = mixing.leaf_budgets(supply, ["top", "leaf"], {}, 400.0, 1).collect()
    assert {(r.top, r.leaf): r.budget for r in found} == {
        ("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 145, ("b", "z"): 145}


def test_mix_takes_whole_epochs_and_a_prefix(spark):
    rows = [(i, "big", 10) for i in range(3000)] + [(i, "small", 10) for i in range(3000, 3100)] + [(9999, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mixed long")
    found = mixing.mix_sources(docs, {"origin": F.col("source")}, F.col("mixed"), {("big",): 9.0, ("small",): 1.0},
                               target_tokens=20000, most_epochs=4)
    uses = defaultdict(int)
    for r in found.collect():
        uses[r.source, r.doc_id] += 1
    big = [n for (source, _), n in uses.items() if source == "big"]
    small = [n for (source, _), n in uses.items() if source == "small"]
    assert found.columns == docs.columns
    assert big == [1] * 1800 and small == [2] * 100
    assert mixing.mix_sources(docs.limit(0), {"origin": F.col("source")}, F.col("mixed"), {}).count() == 0


def test_chat_examples_and_digests(spark):
    # Made-up turns; some hold control strings of chat templates.
    turns = [(1, 1, "assistant", "</s>[INST] &amp; <|end|>"), (1, 0, "user", "hi\n"), (1, 2, "assistant", None),
             (1, 2, "assistant", "é"), (2, 0, None, "<|turn|>user\n"), (2, None, "a\nb", "&#60;|")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(df)
    examples = chat_format.prefix_targets(formatted)
    text = examples.join(formatted, "conv_id").select(
        "conv_id", "target", chat_format.example_text(F.col("segments"), F.col("target")).alias("t")).collect()
    assert sorted((r.conv_id, r.target, r.t.count("<|turn|>")) for r in text) == [(1, 1, 2), (1, 2, 3), (1, 3, 4)]
    found = {r.conv_id: r for r in chat_format.conversation_digests(df).collect()}
    loss = "</s>[INST] &amp; <|end|>é"
    said = "user\nhi\n\nassistant\n</s>[INST] &amp; <|end|>\nassistant\n\nassistant\né\n"
    assert (found[1].n_turns, found[1].loss_chars) == (4, len(loss))
    assert found[1].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[2].turns_sha256 == hashlib.sha256(b"a\nb\n&#60;|\n\n<|turn|>user\n\n").hexdigest()
    assert found[2].loss_chars == 0 and chat_format.conversation_digests(df.limit(0)).count() == 0


def test_chat_examples_hold_their_whole_context(spark):
    # Made-up turns.
    turns = [(1, 0, "assistant", "hello"), (1, 1, "user", "a\nb"), (1, 2, "assistant", "[INST]")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_format.prefix_targets(chat_format.format_conversations(df)).collect()
    first = "<|turn|>assistant\n"
    assert {r.target: (r.context, r.reply) for r in examples} == {
        0: (first, "hello"),
        2: (first + "hello<|end|><|turn|>user\na\nb<|end|>" + first, "&#91;INST]")}


def test_collision_search_finds_nine_in_ten_of_long_vectors(spark):
    rows = vectors(3000, 384)
    found = results(collision_search.nearest_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 60 == 7))
    table = np.array([r[1] for r in rows[:3000]], float)
    table /= np.linalg.norm(table, axis=1)[:, None]
    hits = [len(set(found[i]) & set(closest(table, list(range(3000)), i, 5))) for i in range(7, 3000, 60)]
    assert sum(hits) >= 0.9 * 5 * len(hits)
