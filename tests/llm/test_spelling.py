"""Spelling variants against a plain comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from stockrecon.llm.spelling import group_variants, word_runs


def differ_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def by_hand(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [v for v in counts if differ_by_one(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("alphabet, longest", [("ab", 9), ("abcdeé", 5), ("aÿ", 14)])
def test_groups_equal_a_comparison_of_all_pairs(spark, alphabet, longest):
    draw = random.Random(longest)
    made = {"".join(draw.choice(alphabet) for _ in range(draw.randint(2, longest))) for _ in range(150)}
    counts = {word: draw.choice([1, 2, 3, 4, 9, 20, 45, 300]) for word in sorted(made)}
    runs = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)], "word string")
    found = group_variants(runs, shortest=3, fewest=2, ratio=2)
    kept = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert Counter(map(tuple, found.collect())) == Counter(by_hand(kept, 2))


def test_long_words_take_few_levels(spark):
    """Two long words that differ in the middle, one that is a letter shorter, and a lone one."""
    long = "ab" * 20_000
    words = {long: 50, long[:9000] + "x" + long[9001:]: 5, long[:-1]: 7, "z" * 30_000: 5}
    runs = spark.createDataFrame([(w,) for w, n in words.items() for _ in range(n)], "word string")
    assert set(map(tuple, group_variants(runs).collect())) == by_hand(words, 5)


def test_runs_of_letters(spark):
    rows = [(1, "Don't ÉCOLE, naïve9Straße\nŒuvre ×÷"), (2, None), (3, ""), (3, "A")]
    found = word_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == Counter([
        (1, "don"), (1, "t"), (1, "École"), (1, "naïve"), (1, "straße"),
        (1, "uvre"), (1, "×÷"), (3, "a")])


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([(None,), ("short",)], "word string")).collect() == []
    with pytest.raises(ValueError, match="ratio"):
        group_variants(spark.createDataFrame([], "word string"), ratio=1)
