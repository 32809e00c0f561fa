"""Tokenizing workers forget words before their memory grows too large."""

from __future__ import annotations

import os
from sys import getsizeof

from stockrecon.llm import byte_bpe, packing, queries
from stockrecon.llm.word_memory import ENTRY, WordMemory


def test_size_is_that_of_the_words_kept():
    memory = WordMemory(20_000)
    for n in range(3000):
        memory.keep(f"é{n}", b"ids!" * (n % 5))
        memory.keep("x" * 100_000, b"too long to keep")
        assert memory.size <= 20_000
        assert f"é{n}" in memory.found
    assert memory.size == sum(ENTRY + getsizeof(w) + getsizeof(ids) for w, ids in memory.found.items())


def test_texts_without_spaces_fill_no_memory():
    """Made-up texts of 3,000 characters, each a single word."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe = byte_bpe.ByteBPE(queries.rank_file(folder))
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    for n in range(50):
        text = "".join(chr(0x4E00 + (7 * n + i * i) % 5000) for i in range(3000))
        assert bpe.decode(memoryview(bpe.encode(text)).cast("i")) == text.encode()
        words.encode(text.encode())
    assert bpe.memory.size < 10_000 and words.memory.size < 10_000
