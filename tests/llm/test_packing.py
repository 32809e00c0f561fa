"""Packed sequences: ids against whole-text encoding, places against the rules, and the number
of sequences against the least possible."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockrecon.llm import packing, queries


@pytest.fixture(scope="module")
def tokenizer_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def whole_text_ids(tokenizer_file):
    tokenizer = Tokenizer.from_str(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_by_word_ids_equal_those_of_whole_texts(tokenizer_file, whole_text_ids):
    draw = random.Random(5)
    letters = "aabcdeSTt's'.,!?İŉǅ²¼\xad\xa0  \n\t\r\x0b\x1c\x85  é́ßΣİ日本🙂019"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(2000)]
    texts += ["<|endoftext|> don't <|startoftext|>", "x" * 3000]
    words = packing.WordTokenizer(tokenizer_file)
    for text in texts:
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == whole_text_ids(text), repr(text)


def used_sequences(histogram: np.ndarray) -> int:
    """Checks a plan piece by piece; the number of sequences it takes."""
    plan = packing.plan_sequences(histogram)
    capacity, filled = len(histogram) - 1, defaultdict(list)
    for length in np.flatnonzero(histogram):
        own = plan["length"] == length
        firsts = plan["first"][own]
        assert firsts[0] == 0 and (np.diff(firsts) > 0).all()
        for number in range(histogram[length]):
            at = np.flatnonzero(own)[np.searchsorted(firsts, number, side="right") - 1]
            along, within = divmod(number - plan["first"][at], plan["each"][at])
            filled[plan["sequence"][at] + along].append((plan["offset"][at] + within * length, length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(filled)


@pytest.mark.parametrize("kind", ["mixed", "short", "long", "one length", "single piece", "halves and more"])
def test_plans_are_valid_and_close_to_the_least_number(kind):
    draw = np.random.default_rng(3)
    lengths = {"mixed": draw.integers(1, 257, 4000), "short": draw.integers(1, 9, 4000),
               "long": np.append(draw.integers(129, 257, 500), [256] * 9), "one length": np.full(1000, 86),
               "single piece": np.array([5]), "halves and more": np.array([128] * 7 + [129] * 3)}[kind]
    histogram = np.bincount(lengths, minlength=257)
    least = {"long": 509, "one length": 500, "halves and more": 7}.get(kind, -(-lengths.sum() // 256))
    assert least <= used_sequences(histogram) <= 1.01 * least + 1


def test_patterns_fill_a_sequence_and_are_bounded(monkeypatch):
    lengths = np.arange(1, 301)
    every = packing.full_patterns(lengths, 300)
    assert (every.sum(axis=1) == 300).all() and len(np.unique(every, axis=0)) == len(every) == 7651
    monkeypatch.setattr(packing, "MOST_PATTERNS", 1000)
    assert len(packing.full_patterns(lengths, 300)) < 2000


def test_packed_documents_hold_every_token_once(spark, whole_text_ids, tmp_path, monkeypatch):
    """Made-up texts: empty, missing, repeated, exactly full and much longer than a sequence."""
    monkeypatch.setattr(packing, "NUMBERED_TOGETHER", 20)
    texts = [None, "", "a b", "a " * 2047, "a " * 2048, "word, " * 5000] + ["same text"] * 50
    documents = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(2, "a b", "clash", 1)]
    spark.createDataFrame(documents, "doc_id long, text string, piece string, length int").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = queries.pack_sequences(spark, str(tmp_path)).collect()
    pieces, sequences = defaultdict(list), defaultdict(int)
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences[row.sequence_id]
        sequences[row.sequence_id] += row.length
        pieces[row.doc_id].append((row.piece, row.start, row.length, row.ids_crc32))
    assert max(sequences.values()) <= 2048 and len(sequences) == -(-sum(sequences.values()) // 2048)
    assert len(pieces.pop(2)) == 2
    for doc_id, own in pieces.items():
        ids = np.array(whole_text_ids(texts[doc_id]) + [0], "<u4").tobytes()
        assert sorted(own) == [(i, at, min(2048, len(ids) // 4 - at), zlib.crc32(ids[4 * at:4 * at + 8192]))
                               for i, at in enumerate(range(0, len(ids) // 4, 2048))]


def test_no_documents(spark, tokenizer_file):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_pieces(packing.cut_documents(nothing, tokenizer_file)).collect() == []
