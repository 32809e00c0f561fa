"""Words and their token ids that a tokenizing worker remembers, within a number of bytes."""

from __future__ import annotations

from sys import getsizeof

#: Longer words hardly come again.
LONGEST = 40
#: Bytes that an entry takes besides the word and its ids, about.
ENTRY = 120


class WordMemory:
    """``found`` maps words to ids; look words up there. When it grows beyond ``most_bytes``,
    the words that came first are forgotten, half of all; frequent ones soon come back."""

    def __init__(self, most_bytes: int):
        self.most_bytes = most_bytes
        self.found: dict = {}
        self.size = 0

    def keep(self, word: str | bytes, ids: bytes) -> None:
        if len(word) > LONGEST or word in self.found:
            return
        self.found[word] = ids
        self.size += ENTRY + getsizeof(word) + getsizeof(ids)
        if self.size > self.most_bytes:
            for old in list(self.found)[:len(self.found) // 2 + 1]:
                self.size -= ENTRY + getsizeof(old) + getsizeof(self.found.pop(old))
